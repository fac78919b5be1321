-- Every stored payments row with its transaction day.
SELECT *, CAST(transaction_dt AS DATE) AS transaction_date FROM payments
