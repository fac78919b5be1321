-- Typed values and reasons of every transaction feed line.
SELECT source_file, line_no, operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, reasons
FROM ({conformed_payment_feed})
