-- mart_metrics when two of three daily runs are undone: as after the run of 2022-10-23 alone.
{mart_after_daily_run@20=23}
