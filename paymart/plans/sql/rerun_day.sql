-- mart_metrics after a daily run of 2022-10-20 stopped part way and run again.
{mart_after_daily_run}
