-- Conformed rows delivered by more than one valid line.
SELECT operation_id, transaction_dt, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files, min(received_at) AS first_received_at
FROM ({conformed_payment_feed}) WHERE len(reasons) = 0
GROUP BY operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt
HAVING count(*) > 1
