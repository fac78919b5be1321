-- Local turnover, base rate and converted total per day and currency.
WITH e AS ({eligible_payments}),
r AS (SELECT date_update, currency_code_with AS currency_from, min(currency_with_div) AS rate
      FROM fx_rates WHERE currency_code = 420 GROUP BY ALL),
t AS (SELECT date_update, currency_from, CAST(sum(amount) AS DECIMAL(38,0)) AS amount_local FROM e GROUP BY ALL)
SELECT t.date_update, t.currency_from, CAST(t.amount_local AS BIGINT) AS amount_local, r.rate,
       CAST(round(coalesce(t.amount_local * r.rate, t.amount_local)) AS BIGINT) AS amount_total
FROM t LEFT JOIN r USING (date_update, currency_from)
