-- The flagship mart metrics for 2022-10-20.
SELECT * FROM ({daily_metrics_all_days}) WHERE date_update = DATE '2022-10-20'
