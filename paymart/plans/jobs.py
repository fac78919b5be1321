"""The daily jobs: import feeds, refresh the mart, and ranges of days.

Every job takes the delivered feeds as DataFrames of text lines (from
:mod:`paymart.sources.feeds`, CSV or landed) and a
:class:`~paymart.sources.tables.Warehouse`.  A range of days is one Spark job
per step, not one per day: since every merge key holds the row's day, days
are independent and all of them are validated, merged and published
together, ending exactly as if each day had run on its own, in order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators import validate as V
from paymart.operators.merge import classify_changes, classify_rate_changes
from paymart.operators.metrics import daily_metrics, eligible_payments
from paymart.plans.runs import Run, distinct_days, upsert_step
from paymart.schemas import FX_RATES, MART, PAYMENTS, BASE_CURRENCY, TableSpec
from paymart.session import materialize
from paymart.sources.tables import Warehouse


@dataclass
class LoadReport:
    table_name: str
    lines_in_scope: int = 0
    rejected: int = 0
    increment_rows: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    failed_days: tuple = ()


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _conformer(spec: TableSpec):
    return V.conform_payment_feed if spec is PAYMENTS else V.conform_rate_feed


def load_feed(
    run: Run,
    spec: TableSpec,
    feed: DataFrame,
    days: Sequence[dt.date],
    *,
    strict: bool = False,
    per_day_conflicts: bool = False,
    report: bool = False,
    undated_once: bool = False,
    latest: bool = False,
) -> LoadReport:
    """Validate, quarantine and upsert the given load days of one feed.

    Order of effects: conformed lines of the days are materialised once;
    conflicts (two different rows for one merge key) and, in strict mode,
    rejects are checked before anything is written; then the increment is
    replaced, the rejects of each load day are replaced and the target days
    are upserted through the staging folder.  With ``per_day_conflicts`` a
    day with conflicts fails alone (reported in ``failed_days``); otherwise
    the whole job fails.  With ``latest``, payments have no conflicts: of the
    lines for one key, the last one delivered counts.  Lines of withdrawn files
    are left out.
    """
    wh = run.wh
    days = sorted(set(days))
    out = LoadReport(spec.name)
    if not days:
        return out
    day_col = spec.day_of()
    conformed = _conformer(spec)(wh.without_withdrawn(feed))
    # Undated lines are in scope, too. The day is named once, as the filter parses it anew for each mention.
    scoped = conformed.filter(F.coalesce("business_day", F.lit(days[0])).isin(days))
    scoped = materialize(scoped, run.stage_path(f"{spec.name}_lines"))
    if strict:
        n = V.rejects(scoped, days).count()
        if n:
            raise V.RejectedLinesError(f"{spec.name}: {n} line(s) cannot be loaded")
    if latest and spec is PAYMENTS:
        valid = scoped.filter((F.size("reasons") == 0) & F.col("business_day").isin(days))
        checked = V.latest_per_key(valid, spec).withColumn("conflict", F.lit(False))
    else:
        checked = V.dedupe_by_key(V.valid_rows(scoped, spec, days), spec)
    checked = materialize(checked, run.stage_path(f"{spec.name}_checked"))
    failed = distinct_days(checked.filter("conflict").select(day_col.alias("day")))
    if failed and not per_day_conflicts:
        raise V.ConflictingRowsError(f"{spec.name}: conflicting rows for one key on {failed}")
    good = [d for d in days if d not in set(failed)]
    out.failed_days = tuple(failed)
    if failed:
        run.mark(f"{spec.name}:conflicts", "failed", {"days": [d.isoformat() for d in failed]})
    increment = V.increment_of(checked, spec).filter(day_col.isin(good) if good else F.lit(False))
    rejects = V.rejects(scoped, good, undated_once) if good else None
    if report:
        in_scope = V.in_scope(scoped, good) if good else None
        if in_scope is not None:
            agg = in_scope.agg(
                F.count(F.lit(1)).alias("n"), F.sum((F.size("reasons") > 0).cast("long")).alias("r")
            ).first()
            out.lines_in_scope, out.rejected = int(agg["n"] or 0), int(agg["r"] or 0)
        target = wh.read_days(spec, good) if good else wh.read(spec).limit(0)
        diff = (
            classify_changes(increment, target, spec)
            if spec is PAYMENTS
            else classify_rate_changes(increment, target, spec)
        )
        counts = {r["change"]: r["n"] for r in diff.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
        out.inserted = int(counts.get("insert", 0))
        out.updated = int(counts.get("update", 0))
        out.unchanged = int(counts.get("unchanged", 0))
        out.increment_rows = out.inserted + out.updated + out.unchanged
    wh.replace_increment(spec, increment)
    if rejects is not None:
        wh.replace_rejects(spec.name, rejects, good)
    run.checkpoint_stop(f"{spec.name}:increment")
    inc = wh.read_increment(spec)
    touched = distinct_days(inc.select(day_col.alias("day")))
    upsert_step(run, spec, inc, touched)
    return out


def load_both(run: Run, feed: DataFrame, rate_feed: DataFrame, days: Sequence[dt.date], **options) -> list[LoadReport]:
    """Load both feeds; one that a rule refuses does not keep the other from loading."""
    reports, refused = [], []
    for spec, lines in ((PAYMENTS, feed), (FX_RATES, rate_feed)):
        try:
            reports.append(load_feed(run, spec, lines, days, **options))
        except (V.ConflictingRowsError, V.RejectedLinesError) as error:
            refused.append(error)
    if refused:
        raise refused[0]
    return reports


def failed_days(wh: Warehouse, job: str) -> DataFrame:
    """Days that runs of a job left out because of conflicting rows: attempt, table_name, day."""
    days = F.from_json(F.get_json_object("detail", "$.days"), "array<date>")
    return wh.run_log(job).filter("state = 'failed'").select(
        "attempt", F.substring_index("step", ":", 1).alias("table_name"), F.explode(days).alias("day")
    )


def refresh_mart(run: Run, days: Sequence[dt.date]) -> None:
    """Recompute the given days' metrics and upsert them (nothing deleted)."""
    wh = run.wh
    days = sorted(set(days))
    metrics = daily_metrics(eligible_payments(wh.read_days(PAYMENTS, days)), wh.read(FX_RATES, days=days), days[0], days[-1])
    wh.replace_increment(MART, metrics)
    inc = wh.read_increment(MART)
    touched = distinct_days(inc.select(F.col("date_update").alias("day")))
    upsert_step(run, MART, inc, touched)


# ----------------------------------------------------------------- entry points


def import_transactions_day(wh: Warehouse, feed: DataFrame, day: dt.date, *, strict: bool = False, stop_at=None) -> LoadReport:
    run = Run(wh, f"import_transactions:{day}:{'strict' if strict else 'lenient'}", stop_at)
    rep = load_feed(run, PAYMENTS, feed, [day], strict=strict, report=True)
    run.finish()
    return rep


def import_rates_day(wh: Warehouse, rate_feed: DataFrame, day: dt.date, *, stop_at=None) -> LoadReport:
    run = Run(wh, f"import_rates:{day}", stop_at)
    rep = load_feed(run, FX_RATES, rate_feed, [day], report=True)
    run.finish()
    return rep


def import_day(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame, day: dt.date) -> list[LoadReport]:
    """The daily import: both feeds for one day, with a report of each load."""
    run = Run(wh, f"import_day:{day}")
    reports = load_both(run, feed, rate_feed, [day], report=True, latest=True)
    run.finish()
    return reports


def refresh_mart_day(wh: Warehouse, day: dt.date, *, stop_at=None) -> None:
    run = Run(wh, f"refresh_mart:{day}", stop_at)
    refresh_mart(run, [day])
    run.finish()


def daily_run(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame, day: dt.date, *, stop_at=None) -> list[LoadReport]:
    """One scheduled day: import both feeds, then refresh the day's mart rows."""
    run = Run(wh, f"daily_run:{day}", stop_at)
    reports = load_both(run, feed, rate_feed, [day], latest=True)
    refresh_mart(run, [day])
    run.finish()
    return reports


def backfill_import(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame, start: dt.date, end: dt.date, *, stop_at=None) -> list[LoadReport]:
    """Import both feeds for every day in [start, end]; a day with conflicting
    rows fails alone and is reported."""
    run = Run(wh, f"backfill_import:{start}:{end}", stop_at)
    days = day_range(start, end)
    reports = load_both(run, feed, rate_feed, days, per_day_conflicts=True)
    run.finish()
    return reports


def backfill_mart(wh: Warehouse, start: dt.date, end: dt.date, *, stop_at=None) -> None:
    run = Run(wh, f"backfill_mart:{start}:{end}", stop_at)
    refresh_mart(run, day_range(start, end))
    run.finish()


def backfill(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame, start: dt.date, end: dt.date, *, stop_at=None) -> list[LoadReport]:
    """The whole schedule over [start, end]: import every day, then refresh
    every day's mart rows.  Restartable: run it again after a stop."""
    run = Run(wh, f"backfill:{start}:{end}", stop_at)
    days = day_range(start, end)
    reports = load_both(run, feed, rate_feed, days, per_day_conflicts=True)
    refresh_mart(run, days)
    run.finish()
    return reports


def build_warehouse(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame, start: dt.date, end: dt.date) -> list[LoadReport]:
    """Start from delivered feeds alone: create the tables, import every day and compute the mart."""
    wh.init_tables()
    return backfill(wh, feed, rate_feed, start, end)


def refresh_days(
    wh: Warehouse, feed: DataFrame | None, rate_feed: DataFrame | None, days: Sequence[dt.date], job: str, stop_at=None
) -> list[dt.date]:
    """Import and refresh exactly ``days`` (in one pass per step), with those
    that an unfinished run of the job had planned.  Returns the days done; one
    with conflicting rows is left out and can be read with :func:`failed_days`."""
    run = Run(wh, job, stop_at)
    days, failed = run.plan_days(days), set()
    if days:
        for spec, lines in ((PAYMENTS, feed), (FX_RATES, rate_feed)):
            if lines is not None:
                failed.update(load_feed(run, spec, lines, days, per_day_conflicts=True).failed_days)
        refresh_mart(run, days)
    run.finish()
    return [d for d in days if d not in failed]


def touched_days(feed: DataFrame, since: dt.datetime) -> list[dt.date]:
    """Business days of valid lines in files received after ``since``."""
    from paymart.operators.reports import days_to_restate

    return distinct_days(days_to_restate(V.conform_payment_feed(feed), since), "business_day")


def refresh_touched_days(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame, since: dt.datetime) -> list[dt.date]:
    days = touched_days(feed, since)
    return refresh_days(wh, feed, rate_feed, days, f"refresh_touched:{since.isoformat()}")


def corrected_rate_days(wh: Warehouse, rate_feed: DataFrame, base: int = BASE_CURRENCY) -> list[dt.date]:
    """Days whose delivered base rates are new or differ from the staged ones."""
    checked = V.rates_increment(V.conform_rate_feed(rate_feed))
    inc = V.increment_of(checked, FX_RATES).filter(F.col("currency_code") == F.lit(base))
    diff = classify_rate_changes(inc, wh.read(FX_RATES), FX_RATES)
    return distinct_days(diff.filter(F.col("change").isin("insert", "update")).select(F.col("date_update").alias("day")))


def restate_rate_corrections(wh: Warehouse, rate_feed: DataFrame, *, stop_at=None) -> list[dt.date]:
    return refresh_days(wh, None, rate_feed, corrected_rate_days(wh, rate_feed), "restate_rates", stop_at)


def merge_whole_feed(wh: Warehouse, spec: TableSpec, feed: DataFrame, latest: bool = False) -> None:
    """Upsert every valid line of a whole feed, all business days at once; any
    conflicting key fails the job before writing, or with ``latest``, the last
    line delivered counts."""
    conformed = _conformer(spec)(feed)
    days = distinct_days(conformed, "business_day")  # also those with rejected lines only
    run = Run(wh, f"merge_all:{spec.name}")
    load_feed(run, spec, feed, days, undated_once=True, latest=latest)
    run.finish()


def report_frame(spark, reports: Sequence[LoadReport]) -> DataFrame:
    rows = [
        (r.table_name, r.lines_in_scope, r.rejected, r.increment_rows, r.inserted, r.updated, r.unchanged)
        for r in reports
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, lines_in_scope bigint, rejected bigint, increment_rows bigint, "
        "inserted bigint, updated bigint, unchanged bigint",
    )


__all__ = [
    "LoadReport",
    "backfill",
    "backfill_import",
    "backfill_mart",
    "build_warehouse",
    "daily_run",
    "import_day",
    "import_rates_day",
    "import_transactions_day",
    "load_feed",
    "merge_whole_feed",
    "refresh_mart",
    "refresh_mart_day",
    "refresh_touched_days",
    "restate_rate_corrections",
]
