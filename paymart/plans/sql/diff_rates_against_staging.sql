-- The 2022-10-20 rate increment classified against stored rates.
WITH inc AS (
    SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({conformed_rate_feed}) WHERE len(reasons) = 0 AND date_update = DATE '2022-10-20'
)
SELECT i.date_update, i.currency_code, i.currency_code_with, i.currency_with_div AS new_rate,
       min(r.currency_with_div) AS old_rate,
       CASE WHEN count(r.currency_with_div) = 0 THEN 'insert'
            WHEN bool_or(r.currency_with_div <> i.currency_with_div) THEN 'update' ELSE 'unchanged' END AS change
FROM inc i LEFT JOIN fx_rates r
  ON r.date_update = i.date_update AND r.currency_code = i.currency_code AND r.currency_code_with = i.currency_code_with
GROUP BY i.date_update, i.currency_code, i.currency_code_with, i.currency_with_div
