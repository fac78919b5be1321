-- Exact distinct senders per day and currency (the estimate must stay within 5%).
SELECT date_update, currency_from, CAST(count(DISTINCT account_number_from) AS DOUBLE) AS accounts_estimate
FROM ({eligible_payments}) GROUP BY ALL
