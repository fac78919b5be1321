-- Quarantined feed lines of load day 2022-10-20 (undated lines are in scope every day).
SELECT DATE '2022-10-20' AS load_day, source_file, line_no, raw_record, reasons
FROM ({conformed_payment_feed})
WHERE len(reasons) > 0 AND (business_day = DATE '2022-10-20' OR business_day IS NULL)
