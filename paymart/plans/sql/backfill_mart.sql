-- mart_metrics after upserting the metrics of every day from 2022-10-01 to 2022-10-31.
WITH inc AS (SELECT * FROM ({daily_metrics_all_days}) WHERE date_update BETWEEN DATE '2022-10-01' AND DATE '2022-10-31')
{upserted_mart}
