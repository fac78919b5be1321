-- Stored mart rows with no eligible transaction behind them.
SELECT m.* FROM mart_metrics m
WHERE NOT EXISTS (SELECT 1 FROM ({eligible_payments}) e WHERE e.date_update = m.date_update AND e.currency_from = m.currency_from)
