-- payments after upserting the rows of the enclosing statement's CTE inc:
-- stored rows with an increment key take its values, new keys are added.
SELECT p.operation_id,
       CASE WHEN i.operation_id IS NULL THEN p.account_number_from ELSE i.account_number_from END AS account_number_from,
       CASE WHEN i.operation_id IS NULL THEN p.account_number_to ELSE i.account_number_to END AS account_number_to,
       CASE WHEN i.operation_id IS NULL THEN p.currency_code ELSE i.currency_code END AS currency_code,
       CASE WHEN i.operation_id IS NULL THEN p.country ELSE i.country END AS country,
       CASE WHEN i.operation_id IS NULL THEN p.status ELSE i.status END AS status,
       CASE WHEN i.operation_id IS NULL THEN p.transaction_type ELSE i.transaction_type END AS transaction_type,
       CASE WHEN i.operation_id IS NULL THEN p.amount ELSE i.amount END AS amount,
       p.transaction_dt
FROM payments p LEFT JOIN inc i ON p.operation_id = i.operation_id AND p.transaction_dt = i.transaction_dt
UNION ALL
SELECT i.operation_id, i.account_number_from, i.account_number_to, i.currency_code, i.country, i.status,
       i.transaction_type, i.amount, i.transaction_dt
FROM inc i
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.operation_id = i.operation_id AND p.transaction_dt = i.transaction_dt)
