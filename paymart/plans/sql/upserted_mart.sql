-- mart_metrics after upserting the rows of the enclosing statement's CTE inc.
SELECT m.date_update, m.currency_from,
       CASE WHEN i.currency_from IS NULL THEN m.amount_total ELSE i.amount_total END AS amount_total,
       CASE WHEN i.currency_from IS NULL THEN m.cnt_transactions ELSE i.cnt_transactions END AS cnt_transactions,
       CASE WHEN i.currency_from IS NULL THEN m.avg_transactions_per_account ELSE i.avg_transactions_per_account END AS avg_transactions_per_account,
       CASE WHEN i.currency_from IS NULL THEN m.cnt_accounts_make_transactions ELSE i.cnt_accounts_make_transactions END AS cnt_accounts_make_transactions
FROM mart_metrics m LEFT JOIN inc i ON m.date_update = i.date_update AND m.currency_from = i.currency_from
UNION ALL
SELECT i.date_update, i.currency_from, i.amount_total, i.cnt_transactions, i.avg_transactions_per_account, i.cnt_accounts_make_transactions
FROM inc i
WHERE NOT EXISTS (SELECT 1 FROM mart_metrics m WHERE m.date_update = i.date_update AND m.currency_from = i.currency_from)
