-- payments after loading every business day from 2022-10-01 to 2022-10-31.
WITH inc AS (
    SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status,
           transaction_type, amount, transaction_dt
    FROM ({conformed_payment_feed})
    WHERE len(reasons) = 0 AND business_day BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'
)
{upserted_payments}
