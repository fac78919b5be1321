-- Rate keys stored more than once.
SELECT date_update, currency_code, currency_code_with, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT currency_with_div) AS BIGINT) AS distinct_rates
FROM fx_rates GROUP BY ALL HAVING count(*) > 1
