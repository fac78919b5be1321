-- payments after a strict load of 2022-10-20: unchanged if any line in scope is rejected.
WITH c AS ({conformed_payment_feed}),
bad AS (SELECT 1 FROM c WHERE len(reasons) > 0 AND (business_day = DATE '2022-10-20' OR business_day IS NULL)),
inc AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM c WHERE len(reasons) = 0 AND business_day = DATE '2022-10-20'
)
SELECT * FROM payments WHERE EXISTS (SELECT 1 FROM bad)
UNION ALL
SELECT * FROM ({upserted_payments}) WHERE NOT EXISTS (SELECT 1 FROM bad)
