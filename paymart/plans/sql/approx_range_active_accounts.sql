-- Exact distinct senders per currency over 2022-10-01 .. 2022-10-31 (the estimate must stay within 5%).
SELECT currency_from, CAST(count(DISTINCT account_number_from) AS DOUBLE) AS accounts_estimate
FROM ({eligible_payments}) WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31' GROUP BY ALL
