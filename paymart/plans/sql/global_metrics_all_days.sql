-- The flagship mart metrics for every day.
{daily_metrics_all_days}
