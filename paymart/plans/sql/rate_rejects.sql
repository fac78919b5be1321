-- Quarantined rate lines of load day 2022-10-20 (undated lines are in scope every day).
SELECT DATE '2022-10-20' AS load_day, source_file, line_no, raw_record, reasons
FROM ({conformed_rate_feed})
WHERE len(reasons) > 0 AND (date_update = DATE '2022-10-20' OR date_update IS NULL)
