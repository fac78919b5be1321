-- Eligible rows of 2022-10-20 tagged with their currency's row count.
SELECT operation_id, transaction_dt, CAST(transaction_dt AS DATE) AS date_update, currency_code AS currency_from,
       account_number_from, amount,
       CAST(count(*) OVER (PARTITION BY currency_code) AS BIGINT) AS total_currency_transactions
FROM payments
WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
  AND CAST(transaction_dt AS DATE) = DATE '2022-10-20'
