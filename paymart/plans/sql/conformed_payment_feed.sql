-- Every payment_feed line conformed to the staging types, with its reasons.
-- Building block of the feed oracles; {null_tokens} is the token list.
SELECT
    source_file, line_no, received_at, raw_record,
    CASE WHEN regexp_full_match(op, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN lower(op) END AS operation_id,
    CASE WHEN regexp_full_match(af, '-?[0-9]+(\.0+)?') THEN try_cast(regexp_extract(af, '^(-?[0-9]+)', 1) AS BIGINT) END AS account_number_from,
    CASE WHEN regexp_full_match(at_, '-?[0-9]+(\.0+)?') THEN try_cast(regexp_extract(at_, '^(-?[0-9]+)', 1) AS BIGINT) END AS account_number_to,
    CASE WHEN regexp_full_match(cc, '-?[0-9]+(\.0+)?') THEN try_cast(regexp_extract(cc, '^(-?[0-9]+)', 1) AS BIGINT) END AS currency_code,
    CASE WHEN strlen(co) <= 50 THEN co END AS country,
    CASE WHEN strlen(st) <= 15 THEN st END AS status,
    CASE WHEN strlen(tt) <= 50 THEN tt END AS transaction_type,
    CASE WHEN regexp_full_match(am, '-?[0-9]+(\.0+)?') THEN try_cast(regexp_extract(am, '^(-?[0-9]+)', 1) AS BIGINT) END AS amount,
    ts AS transaction_dt,
    CAST(ts AS DATE) AS business_day,
    list_sort(list_distinct([
        CASE WHEN op IS NULL THEN 'operation_id:null'
             WHEN NOT regexp_full_match(op, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'operation_id:bad_uuid' END,
        CASE WHEN af IS NULL THEN 'account_number_from:null'
             WHEN NOT regexp_full_match(af, '-?[0-9]+(\.0+)?') OR try_cast(regexp_extract(af, '^(-?[0-9]+)', 1) AS BIGINT) IS NULL THEN 'account_number_from:bad_integer' END,
        CASE WHEN at_ IS NULL THEN 'account_number_to:null'
             WHEN NOT regexp_full_match(at_, '-?[0-9]+(\.0+)?') OR try_cast(regexp_extract(at_, '^(-?[0-9]+)', 1) AS BIGINT) IS NULL THEN 'account_number_to:bad_integer' END,
        CASE WHEN cc IS NULL THEN 'currency_code:null'
             WHEN NOT regexp_full_match(cc, '-?[0-9]+(\.0+)?') OR try_cast(regexp_extract(cc, '^(-?[0-9]+)', 1) AS BIGINT) IS NULL THEN 'currency_code:bad_integer' END,
        CASE WHEN co IS NULL THEN 'country:null' WHEN strlen(co) > 50 THEN 'country:too_long' END,
        CASE WHEN st IS NULL THEN 'status:null' WHEN strlen(st) > 15 THEN 'status:too_long' END,
        CASE WHEN tt IS NULL THEN 'transaction_type:null' WHEN strlen(tt) > 50 THEN 'transaction_type:too_long' END,
        CASE WHEN am IS NULL THEN 'amount:null'
             WHEN NOT regexp_full_match(am, '-?[0-9]+(\.0+)?') OR try_cast(regexp_extract(am, '^(-?[0-9]+)', 1) AS BIGINT) IS NULL THEN 'amount:bad_integer' END,
        CASE WHEN td IS NULL THEN 'transaction_dt:null' WHEN ts IS NULL THEN 'transaction_dt:bad_timestamp' END
    ])) AS reasons
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                  AND coalesce(try_cast(substr(td, 12, 2) AS INT), 0) < 24
             THEN try_cast(substr(td, 1, 10) || ' ' ||
                           CASE WHEN length(td) >= 19 THEN substr(td, 12, 8) ELSE '00:00:00' END || '.' ||
                           rpad(substr(regexp_extract(td, '\.([0-9]{1,9})', 1), 1, 3), 3, '0') AS TIMESTAMP)
        END AS ts
    FROM (
        SELECT source_file, line_no, received_at,
            concat_ws(',', CASE WHEN operation_id IS NULL THEN '' WHEN instr(operation_id, ',') > 0 OR instr(operation_id, '"') > 0 OR instr(operation_id, chr(10)) > 0 OR instr(operation_id, chr(13)) > 0 THEN concat('"', replace(operation_id, '"', '""'), '"') ELSE operation_id END, CASE WHEN account_number_from IS NULL THEN '' WHEN instr(account_number_from, ',') > 0 OR instr(account_number_from, '"') > 0 OR instr(account_number_from, chr(10)) > 0 OR instr(account_number_from, chr(13)) > 0 THEN concat('"', replace(account_number_from, '"', '""'), '"') ELSE account_number_from END, CASE WHEN account_number_to IS NULL THEN '' WHEN instr(account_number_to, ',') > 0 OR instr(account_number_to, '"') > 0 OR instr(account_number_to, chr(10)) > 0 OR instr(account_number_to, chr(13)) > 0 THEN concat('"', replace(account_number_to, '"', '""'), '"') ELSE account_number_to END, CASE WHEN currency_code IS NULL THEN '' WHEN instr(currency_code, ',') > 0 OR instr(currency_code, '"') > 0 OR instr(currency_code, chr(10)) > 0 OR instr(currency_code, chr(13)) > 0 THEN concat('"', replace(currency_code, '"', '""'), '"') ELSE currency_code END, CASE WHEN country IS NULL THEN '' WHEN instr(country, ',') > 0 OR instr(country, '"') > 0 OR instr(country, chr(10)) > 0 OR instr(country, chr(13)) > 0 THEN concat('"', replace(country, '"', '""'), '"') ELSE country END, CASE WHEN status IS NULL THEN '' WHEN instr(status, ',') > 0 OR instr(status, '"') > 0 OR instr(status, chr(10)) > 0 OR instr(status, chr(13)) > 0 THEN concat('"', replace(status, '"', '""'), '"') ELSE status END, CASE WHEN transaction_type IS NULL THEN '' WHEN instr(transaction_type, ',') > 0 OR instr(transaction_type, '"') > 0 OR instr(transaction_type, chr(10)) > 0 OR instr(transaction_type, chr(13)) > 0 THEN concat('"', replace(transaction_type, '"', '""'), '"') ELSE transaction_type END, CASE WHEN amount IS NULL THEN '' WHEN instr(amount, ',') > 0 OR instr(amount, '"') > 0 OR instr(amount, chr(10)) > 0 OR instr(amount, chr(13)) > 0 THEN concat('"', replace(amount, '"', '""'), '"') ELSE amount END, CASE WHEN transaction_dt IS NULL THEN '' WHEN instr(transaction_dt, ',') > 0 OR instr(transaction_dt, '"') > 0 OR instr(transaction_dt, chr(10)) > 0 OR instr(transaction_dt, chr(13)) > 0 THEN concat('"', replace(transaction_dt, '"', '""'), '"') ELSE transaction_dt END) AS raw_record,
            CASE WHEN operation_id IN ({null_tokens}) THEN NULL ELSE operation_id END AS op,
            CASE WHEN account_number_from IN ({null_tokens}) THEN NULL ELSE account_number_from END AS af,
            CASE WHEN account_number_to IN ({null_tokens}) THEN NULL ELSE account_number_to END AS at_,
            CASE WHEN currency_code IN ({null_tokens}) THEN NULL ELSE currency_code END AS cc,
            CASE WHEN country IN ({null_tokens}) THEN NULL ELSE country END AS co,
            CASE WHEN status IN ({null_tokens}) THEN NULL ELSE status END AS st,
            CASE WHEN transaction_type IN ({null_tokens}) THEN NULL ELSE transaction_type END AS tt,
            CASE WHEN amount IN ({null_tokens}) THEN NULL ELSE amount END AS am,
            CASE WHEN transaction_dt IN ({null_tokens}) THEN NULL ELSE transaction_dt END AS td
        FROM payment_feed
    ) raw
) parsed
