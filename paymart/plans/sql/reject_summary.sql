-- Rejected feed lines per business day and reason.
SELECT business_day, reason, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT business_day, unnest(reasons) AS reason FROM ({conformed_payment_feed}) WHERE len(reasons) > 0)
GROUP BY ALL
