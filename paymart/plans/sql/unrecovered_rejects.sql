-- Rejected lines whose operation and time no valid line and no stored payment holds.
WITH c AS ({conformed_payment_feed}),
good AS (
    SELECT operation_id, transaction_dt FROM c WHERE len(reasons) = 0
    UNION SELECT operation_id, transaction_dt FROM payments
)
SELECT source_file, line_no, received_at, business_day, operation_id, reasons
FROM c
WHERE len(reasons) > 0
  AND NOT EXISTS (SELECT 1 FROM good g WHERE g.operation_id = c.operation_id AND g.transaction_dt = c.transaction_dt)
