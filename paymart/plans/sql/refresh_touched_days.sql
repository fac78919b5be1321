-- mart_metrics after importing and refreshing every business day touched by
-- valid lines of files received after 2022-10-25 00:00.
WITH c AS ({conformed_payment_feed}),
touched AS (
    SELECT DISTINCT business_day AS d FROM c
    WHERE received_at > TIMESTAMP '2022-10-25 00:00:00' AND len(reasons) = 0 AND business_day IS NOT NULL
),
inc AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM c WHERE len(reasons) = 0 AND business_day IN (SELECT d FROM touched)
),
new_payments AS ({upserted_payments}),
rinc AS (
    SELECT DISTINCT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({conformed_rate_feed}) WHERE len(reasons) = 0 AND date_update IN (SELECT d FROM touched)
),
new_rates AS ({upserted_rates@inc=rinc}),
minc AS (
    SELECT * FROM ({daily_metrics_all_days@payments=new_payments,fx_rates=new_rates})
    WHERE date_update IN (SELECT d FROM touched)
)
{upserted_mart@inc=minc}
