-- Metrics before and after loading transactions_batch_9.csv, for the days that it touches.
WITH inc AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM (SELECT *, row_number() OVER (PARTITION BY operation_id, transaction_dt
                                       ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
          FROM ({conformed_payment_feed}) WHERE len(reasons) = 0 AND split_part(source_file, '/', -1) = 'transactions_batch_9.csv')
    WHERE rn = 1
),
new_payments AS ({upserted_payments}),
o AS ({daily_metrics_all_days}),
n AS ({daily_metrics_all_days@payments=new_payments})
SELECT date_update, currency_from, o.amount_total, o.cnt_transactions, o.avg_transactions_per_account, o.cnt_accounts_make_transactions,
       n.amount_total, n.cnt_transactions, n.avg_transactions_per_account, n.cnt_accounts_make_transactions
FROM o FULL JOIN n USING (date_update, currency_from)
WHERE date_update IN (SELECT CAST(transaction_dt AS DATE) FROM inc)
