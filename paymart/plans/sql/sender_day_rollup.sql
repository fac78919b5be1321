-- Amount and count of eligible transactions per day, currency and sender.
SELECT date_update, currency_from, account_number_from,
       CAST(sum(amount) AS BIGINT) AS amount_sum, CAST(count(*) AS BIGINT) AS cnt_transactions
FROM ({eligible_payments}) GROUP BY ALL
