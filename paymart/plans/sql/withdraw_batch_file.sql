-- payments as all files but transactions_batch_5.csv leave them.
WITH inc AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM (SELECT *, row_number() OVER (PARTITION BY operation_id, transaction_dt
                                       ORDER BY received_at DESC, source_file DESC, line_no DESC) AS rn
          FROM ({conformed_payment_feed}) WHERE len(reasons) = 0 AND split_part(source_file, '/', -1) <> 'transactions_batch_5.csv')
    WHERE rn = 1
)
{upserted_payments}
