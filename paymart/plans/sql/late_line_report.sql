-- Valid lines per file and arrival lag in days.
SELECT source_file, min(received_at) AS received_at,
       CAST(CAST(received_at AS DATE) - business_day AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS lines
FROM ({conformed_payment_feed}) WHERE len(reasons) = 0
GROUP BY source_file, CAST(CAST(received_at AS DATE) - business_day AS INTEGER)
