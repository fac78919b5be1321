"""Look at a batch file before it is loaded, and take a faulty one back afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators import validate as V
from paymart.operators.merge import upsert_rows
from paymart.operators.metrics import global_metrics
from paymart.plans.jobs import refresh_mart
from paymart.plans.runs import Run, distinct_days, replace_step
from paymart.schemas import MART, PAYMENTS
from paymart.session import materialize
from paymart.sources.tables import Warehouse


def of_file(feed: DataFrame, name: str) -> DataFrame:
    """Lines of all files with this name, whatever folder they lay in."""
    return feed.where(F.substring_index("source_file", "/", -1) == F.lit(name))


def preview_file(feed: DataFrame, payments: DataFrame, rates: DataFrame, name: str) -> DataFrame:
    """Each day's metrics before and after loading a file, for the days that it touches; nothing is stored."""
    valid = V.valid_lines(V.conform_payment_feed(of_file(feed, name)))
    increment = materialize(V.latest_per_key(valid, PAYMENTS), label="preview")
    day = PAYMENTS.day_of()
    touched = distinct_days(increment.select(day.alias("day")))
    stored = payments.where(day.isin(touched) if touched else F.lit(False))
    named = lambda rows, prefix: rows.withColumnsRenamed({c: f"{prefix}_{c}" for c in MART.value_columns})
    old = named(global_metrics(stored, rates), "old")
    new = named(global_metrics(upsert_rows(stored, increment, PAYMENTS), rates), "new")
    return old.join(new, list(MART.merge_key), "full")


def withdraw_file(wh: Warehouse, feed: DataFrame, name: str, before: int) -> list[dt.date]:
    """Undo the loading of a file: payments become what the other files alone would have left.

    ``before`` is the version of the payments table that no file of ``feed`` had reached.
    Only days with valid lines of the file are rewritten, and refreshed in the mart. The
    file's lines leave the quarantine, and later imports leave it out until it is
    delivered again. Withdrawing it once more changes nothing. Returns the days.
    """
    run = Run(wh, f"withdraw:{name}")
    feed = wh.without_withdrawn(feed)
    deliveries = materialize(of_file(feed, name).select("source_file", "received_at").distinct(), label="deliveries")
    if deliveries.isEmpty():
        return []
    lines = V.valid_lines(V.conform_payment_feed(feed))
    days = distinct_days(of_file(lines, name), "business_day")
    if days:
        others = lines.where(F.col("business_day").isin(days)).join(deliveries, ["source_file", "received_at"], "left_anti")
        given = wh.table(PAYMENTS.name).read(days, version=before)
        if PAYMENTS.name in wh.base:
            held = [dt.date.fromisoformat(part) for part in wh.table(PAYMENTS.name).parts(before)]
            rest = wh.base[PAYMENTS.name].withColumn(PAYMENTS.day_column, PAYMENTS.day_of()).where(F.col(PAYMENTS.day_column).isin([d for d in days if d not in held]))
            given = given.unionByName(rest)
        replace_step(run, PAYMENTS, upsert_rows(given, others, PAYMENTS, V.LATEST, wh.buckets_per_day), days)
        refresh_mart(run, days)
    rejected = wh.read_rejects(PAYMENTS.name)
    touched = distinct_days(of_file(rejected, name), "load_day")
    if touched:
        left = rejected.where(F.col("load_day").isin(touched)).join(deliveries, "source_file", "left_anti")
        wh.replace_rejects(PAYMENTS.name, left.select(rejected.columns), touched)
    wh.note_withdrawn(deliveries)
    run.finish()
    return days
