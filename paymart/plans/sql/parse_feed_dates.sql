-- Wall-clock timestamp and business day of every feed line.
SELECT source_file, line_no, transaction_dt, business_day FROM ({conformed_payment_feed})
