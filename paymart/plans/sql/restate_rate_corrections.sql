-- mart_metrics after loading the rates of every day whose delivered base
-- rates are new or differ from the stored ones, and refreshing those days.
WITH all_inc AS (
    SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({conformed_rate_feed}) WHERE len(reasons) = 0
),
corrected AS (
    SELECT DISTINCT i.date_update AS d FROM all_inc i
    WHERE i.currency_code = 420 AND NOT EXISTS (
        SELECT 1 FROM fx_rates r WHERE r.date_update = i.date_update AND r.currency_code = i.currency_code
          AND r.currency_code_with = i.currency_code_with AND r.currency_with_div = i.currency_with_div)
      OR i.currency_code = 420 AND EXISTS (
        SELECT 1 FROM fx_rates r WHERE r.date_update = i.date_update AND r.currency_code = i.currency_code
          AND r.currency_code_with = i.currency_code_with AND r.currency_with_div <> i.currency_with_div)
),
rinc AS (SELECT * FROM all_inc WHERE date_update IN (SELECT d FROM corrected)),
new_rates AS ({upserted_rates@inc=rinc}),
minc AS (
    SELECT * FROM ({daily_metrics_all_days@fx_rates=new_rates})
    WHERE date_update IN (SELECT d FROM corrected)
)
{upserted_mart@inc=minc}
