-- Mart keys stored more than once.
SELECT date_update, currency_from, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (amount_total, cnt_transactions, avg_transactions_per_account, cnt_accounts_make_transactions)) AS BIGINT) AS distinct_rows
FROM mart_metrics GROUP BY ALL HAVING count(*) > 1
