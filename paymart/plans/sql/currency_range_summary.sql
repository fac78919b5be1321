-- Per currency over 2022-10-01 .. 2022-10-31: days, transactions, distinct senders, summed daily totals.
WITH e AS (SELECT * FROM ({eligible_payments}) WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'),
d AS (SELECT * FROM ({daily_metrics_all_days}) WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'),
s AS (SELECT currency_from, count(DISTINCT account_number_from) AS senders FROM e GROUP BY ALL)
SELECT d.currency_from, CAST(count(*) AS BIGINT) AS days_active, CAST(sum(d.cnt_transactions) AS BIGINT) AS cnt_transactions,
       CAST(any_value(s.senders) AS BIGINT) AS cnt_accounts_make_transactions, CAST(sum(d.amount_total) AS BIGINT) AS amount_total
FROM d JOIN s USING (currency_from) GROUP BY d.currency_from
