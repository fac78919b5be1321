-- mart_metrics after a backfill of 2022-10-01 .. 2022-10-31 stopped part way and restarted.
{mart_after_backfill}
