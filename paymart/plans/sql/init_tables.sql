-- The three tables and their increment twins, column by column, with their rows.
WITH c AS (
    SELECT * FROM (VALUES
        ('payments', 1, 'operation_id', 'string'), ('payments', 2, 'account_number_from', 'bigint'), ('payments', 3, 'account_number_to', 'bigint'),
        ('payments', 4, 'currency_code', 'bigint'), ('payments', 5, 'country', 'string'), ('payments', 6, 'status', 'string'),
        ('payments', 7, 'transaction_type', 'string'), ('payments', 8, 'amount', 'bigint'), ('payments', 9, 'transaction_dt', 'timestamp_ntz'),
        ('fx_rates', 1, 'currency_code', 'bigint'), ('fx_rates', 2, 'currency_code_with', 'bigint'), ('fx_rates', 3, 'date_update', 'date'),
        ('fx_rates', 4, 'currency_with_div', 'decimal(5,3)'),
        ('mart_metrics', 1, 'date_update', 'date'), ('mart_metrics', 2, 'currency_from', 'bigint'), ('mart_metrics', 3, 'amount_total', 'bigint'),
        ('mart_metrics', 4, 'cnt_transactions', 'bigint'), ('mart_metrics', 5, 'avg_transactions_per_account', 'bigint'),
        ('mart_metrics', 6, 'cnt_accounts_make_transactions', 'bigint')
    ) t (table_name, position, column_name, data_type)
),
n AS (SELECT 'payments' AS table_name, count(*) AS rows FROM payments UNION ALL SELECT 'mart_metrics', count(*) FROM mart_metrics)
SELECT table_name, position, column_name, data_type, coalesce(rows, 0) AS row_count FROM c LEFT JOIN n USING (table_name)
UNION ALL
SELECT table_name || '_inc', position, column_name, data_type, 0 FROM c
