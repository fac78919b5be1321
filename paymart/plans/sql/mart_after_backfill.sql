-- mart_metrics after the daily schedule over 2022-10-01 .. 2022-10-31: both
-- feeds upserted for every day, then every day's metrics upserted.
WITH inc AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM ({conformed_payment_feed})
    WHERE len(reasons) = 0 AND business_day BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
),
new_payments AS ({upserted_payments}),
rinc AS (
    SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({conformed_rate_feed})
    WHERE len(reasons) = 0 AND date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
),
new_rates AS ({upserted_rates@inc=rinc}),
minc AS (
    SELECT * FROM ({daily_metrics_all_days@payments=new_payments,fx_rates=new_rates})
    WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
)
{upserted_mart@inc=minc}
