-- Mart metrics for every day: counts, distinct senders and the converted total.
WITH e AS ({eligible_payments}),
r AS (
    SELECT date_update, currency_code_with AS currency_from, min(currency_with_div) AS rate
    FROM fx_rates WHERE currency_code = 420 GROUP BY ALL
),
t AS (
    SELECT date_update, currency_from, CAST(sum(amount) AS DECIMAL(38,0)) AS amount_local,
           count(*) AS n, count(DISTINCT account_number_from) AS senders
    FROM e GROUP BY ALL
)
SELECT t.date_update, t.currency_from,
       CAST(round(coalesce(t.amount_local * r.rate, t.amount_local)) AS BIGINT) AS amount_total,
       CAST(t.n AS BIGINT) AS cnt_transactions,
       CAST(round(CAST(t.n AS DECIMAL(38,0)) / t.senders) AS BIGINT) AS avg_transactions_per_account,
       CAST(t.senders AS BIGINT) AS cnt_accounts_make_transactions
FROM t LEFT JOIN r USING (date_update, currency_from)
