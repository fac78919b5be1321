-- Typed values and reasons of every rate history line.
SELECT source_file, line_no, currency_code, currency_code_with, date_update, currency_with_div, reasons
FROM ({conformed_rate_feed})
