-- mart_metrics after the schedule over 2022-10-01 .. 2022-10-31.
{mart_after_backfill}
