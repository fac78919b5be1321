-- mart_metrics after upserting the metrics of 2022-10-20.
WITH inc AS (SELECT * FROM ({daily_metrics_all_days}) WHERE date_update = DATE '2022-10-20')
{upserted_mart}
