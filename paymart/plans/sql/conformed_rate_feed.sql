-- Every rate_feed line conformed to the staging types, with its reasons.
SELECT
    source_file, line_no, raw_record,
    CASE WHEN regexp_full_match(cc, '-?[0-9]+(\.0+)?') THEN try_cast(regexp_extract(cc, '^(-?[0-9]+)', 1) AS BIGINT) END AS currency_code,
    CASE WHEN regexp_full_match(cw, '-?[0-9]+(\.0+)?') THEN try_cast(regexp_extract(cw, '^(-?[0-9]+)', 1) AS BIGINT) END AS currency_code_with,
    CAST(ts AS DATE) AS date_update,
    CASE WHEN regexp_full_match(rt, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(rt AS DECIMAL(5,3)) END AS currency_with_div,
    CAST(ts AS DATE) AS business_day,
    list_sort(list_distinct([
        CASE WHEN cc IS NULL THEN 'currency_code:null'
             WHEN NOT regexp_full_match(cc, '-?[0-9]+(\.0+)?') OR try_cast(regexp_extract(cc, '^(-?[0-9]+)', 1) AS BIGINT) IS NULL THEN 'currency_code:bad_integer' END,
        CASE WHEN cw IS NULL THEN 'currency_code_with:null'
             WHEN NOT regexp_full_match(cw, '-?[0-9]+(\.0+)?') OR try_cast(regexp_extract(cw, '^(-?[0-9]+)', 1) AS BIGINT) IS NULL THEN 'currency_code_with:bad_integer' END,
        CASE WHEN du IS NULL THEN 'date_update:null' WHEN ts IS NULL THEN 'date_update:bad_date' END,
        CASE WHEN rt IS NULL THEN 'currency_with_div:null'
             WHEN NOT regexp_full_match(rt, '-?[0-9]+(\.[0-9]+)?') THEN 'currency_with_div:bad_decimal'
             WHEN try_cast(rt AS DECIMAL(5,3)) IS NULL THEN 'currency_with_div:overflow' END
    ])) AS reasons
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(du, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
                  AND coalesce(try_cast(substr(du, 12, 2) AS INT), 0) < 24
             THEN try_cast(substr(du, 1, 10) || ' ' ||
                           CASE WHEN length(du) >= 19 THEN substr(du, 12, 8) ELSE '00:00:00' END || '.000' AS TIMESTAMP)
        END AS ts
    FROM (
        SELECT source_file, line_no,
            concat_ws(',', CASE WHEN currency_code IS NULL THEN '' WHEN instr(currency_code, ',') > 0 OR instr(currency_code, '"') > 0 OR instr(currency_code, chr(10)) > 0 OR instr(currency_code, chr(13)) > 0 THEN concat('"', replace(currency_code, '"', '""'), '"') ELSE currency_code END, CASE WHEN currency_code_with IS NULL THEN '' WHEN instr(currency_code_with, ',') > 0 OR instr(currency_code_with, '"') > 0 OR instr(currency_code_with, chr(10)) > 0 OR instr(currency_code_with, chr(13)) > 0 THEN concat('"', replace(currency_code_with, '"', '""'), '"') ELSE currency_code_with END, CASE WHEN date_update IS NULL THEN '' WHEN instr(date_update, ',') > 0 OR instr(date_update, '"') > 0 OR instr(date_update, chr(10)) > 0 OR instr(date_update, chr(13)) > 0 THEN concat('"', replace(date_update, '"', '""'), '"') ELSE date_update END, CASE WHEN currency_with_div IS NULL THEN '' WHEN instr(currency_with_div, ',') > 0 OR instr(currency_with_div, '"') > 0 OR instr(currency_with_div, chr(10)) > 0 OR instr(currency_with_div, chr(13)) > 0 THEN concat('"', replace(currency_with_div, '"', '""'), '"') ELSE currency_with_div END) AS raw_record,
            CASE WHEN currency_code IN ({null_tokens}) THEN NULL ELSE currency_code END AS cc,
            CASE WHEN currency_code_with IN ({null_tokens}) THEN NULL ELSE currency_code_with END AS cw,
            CASE WHEN date_update IN ({null_tokens}) THEN NULL ELSE date_update END AS du,
            CASE WHEN currency_with_div IN ({null_tokens}) THEN NULL ELSE currency_with_div END AS rt
        FROM rate_feed
    ) raw
) parsed
