-- Operations stored more than once.
SELECT operation_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT transaction_dt) AS BIGINT) AS distinct_timestamps,
       CAST(count(DISTINCT (account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt)) AS BIGINT) AS distinct_rows
FROM payments GROUP BY operation_id HAVING count(*) > 1
