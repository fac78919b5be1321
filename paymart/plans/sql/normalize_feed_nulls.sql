-- Feed lines with missing-value tokens as NULL.
SELECT
    CASE WHEN operation_id IN ({null_tokens}) THEN NULL ELSE operation_id END AS operation_id,
    CASE WHEN account_number_from IN ({null_tokens}) THEN NULL ELSE account_number_from END AS account_number_from,
    CASE WHEN account_number_to IN ({null_tokens}) THEN NULL ELSE account_number_to END AS account_number_to,
    CASE WHEN currency_code IN ({null_tokens}) THEN NULL ELSE currency_code END AS currency_code,
    CASE WHEN country IN ({null_tokens}) THEN NULL ELSE country END AS country,
    CASE WHEN status IN ({null_tokens}) THEN NULL ELSE status END AS status,
    CASE WHEN transaction_type IN ({null_tokens}) THEN NULL ELSE transaction_type END AS transaction_type,
    CASE WHEN amount IN ({null_tokens}) THEN NULL ELSE amount END AS amount,
    CASE WHEN transaction_dt IN ({null_tokens}) THEN NULL ELSE transaction_dt END AS transaction_dt,
    source_file, line_no
FROM payment_feed
