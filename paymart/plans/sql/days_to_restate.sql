-- Business days touched by valid lines of files received after 2022-10-25 00:00.
SELECT business_day, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM ({conformed_payment_feed})
WHERE received_at > TIMESTAMP '2022-10-25 00:00:00' AND len(reasons) = 0 AND business_day IS NOT NULL
GROUP BY ALL
