-- Change of converted turnover from the calendar day before, split into payments and rate.
WITH e AS ({eligible_payments}),
t AS (SELECT date_update, currency_from, CAST(sum(amount) AS DECIMAL(30,0)) AS amount FROM e GROUP BY ALL),
r AS (
    SELECT date_update, currency_code_with AS currency_from, min(currency_with_div) AS rate
    FROM fx_rates WHERE currency_code = 420 GROUP BY ALL
),
k AS (
    SELECT DISTINCT d.date_update, t.currency_from
    FROM (SELECT DISTINCT date_update FROM t) d JOIN t ON t.date_update IN (d.date_update, CAST(d.date_update - INTERVAL 1 DAY AS DATE))
),
v AS (
    SELECT k.*, coalesce(a.amount, 0) AS l1, coalesce(b.amount, 0) AS l0, coalesce(ra.rate, 1) AS r1, coalesce(rb.rate, 1) AS r0,
           (ra.rate IS NULL) <> (rb.rate IS NULL) AS rate_gap
    FROM k
    LEFT JOIN t a USING (date_update, currency_from)
    LEFT JOIN t b ON b.date_update = k.date_update - INTERVAL 1 DAY AND b.currency_from = k.currency_from
    LEFT JOIN r ra ON ra.date_update = k.date_update AND ra.currency_from = k.currency_from
    LEFT JOIN r rb ON rb.date_update = k.date_update - INTERVAL 1 DAY AND rb.currency_from = k.currency_from
)
SELECT date_update, currency_from, CAST(l1 * r1 - l0 * r0 AS DECIMAL(38,3)) AS change,
       CAST((l1 - l0) * r0 AS DECIMAL(38,3)) AS turnover_effect, CAST(l1 * (r1 - r0) AS DECIMAL(38,3)) AS rate_effect, rate_gap
FROM v
