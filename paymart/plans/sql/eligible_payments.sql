-- Stored transactions that count toward the mart, all days.
SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code AS currency_from, account_number_from, amount
FROM payments
WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0
