-- mart_metrics after a daily run of 2022-10-20.
{mart_after_daily_run}
