"""Every version of a mart row, with the run that wrote it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from paymart.operators import validate as V
from paymart.operators.merge import classify_rate_changes
from paymart.operators.metrics import counts_toward_mart, mart_rows, with_base_rate
from paymart.plans.jobs import refresh_mart
from paymart.plans.runs import Run, distinct_days, upsert_step
from paymart.schemas import BASE_CURRENCY, FX_RATES, MART, PAYMENTS
from paymart.session import few_rows, materialize
from paymart.sources.tables import Warehouse
from paymart.sources.versions import VersionedTable

_RUN = [StructField("run", LongType()), StructField("cause", StringType()), StructField("received_at", TimestampNTZType())]


class MartHistory:
    """An append-only table beside the mart: what each numbered run changed in it.

    A run's rows are stored under its number, so a run that is repeated after a stop
    replaces its own rows and adds none twice.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.table = VersionedTable(wh.spark, wh.path("mart_history"), StructType([*_RUN, *MART.schema.fields]), "run")

    def read(self) -> DataFrame:
        return self.table.read()

    def record(self, run: int, cause: str, received_at: dt.datetime | None = None, days: Sequence[dt.date] | None = None) -> None:
        """Add the mart rows of ``days`` (all, if None) that differ from their latest version."""
        earlier = self.table.read([part for part in self.table.parts() if int(part) < run])
        latest = earlier.groupBy(*MART.merge_key).agg(F.max_by(F.struct(*MART.value_columns), "run").alias("of")).select(*MART.merge_key, "of.*")
        new = self.wh.read(MART, days=days).distinct().join(latest, MART.columns, "left_anti")
        about = [F.lit(run).cast("long").alias("run"), F.lit(cause).alias("cause"), F.lit(received_at).cast("timestamp_ntz").alias("received_at")]
        self.table.replace(new.select(*about, *MART.columns), [run])

    def record_all(self, metrics: DataFrame, cause: str, runs: DataFrame) -> None:
        """Add, for several ``runs`` (run, received_at) at once, the rows of ``metrics`` (run and
        the mart's columns) that differ from the mart as it is or from the run before."""
        measures = F.struct(*MART.value_columns)
        rows = self.wh.read(MART).distinct().withColumn("run", F.lit(0).cast("long")).unionByName(metrics)
        earlier = F.lag(measures).over(Window.partitionBy(*MART.merge_key).orderBy("run", *MART.value_columns))
        new = rows.withColumn("earlier", earlier).where((F.col("run") > 0) & ~F.col("earlier").eqNullSafe(measures))
        new = new.join(F.broadcast(runs), "run").withColumn("cause", F.lit(cause))
        self.table.replace(new, [r["run"] for r in runs.select("run").collect()])


def metrics_by_run(stored: DataFrame, lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Mart rows of the days that each run touches, as they are once its lines are upserted.

    ``stored`` has the payments before the first run. ``lines`` are valid ones with the
    ``run`` that loads them; of a run's lines for one payment, the last delivered counts.
    Returns run and the mart's columns.

    Each state of a payment adds to the totals of its day from one run on and is taken
    off again by the run that replaces it, so all runs cost one pass over the payments.
    """
    used = [*PAYMENTS.merge_key, "account_number_from", "account_number_to", "currency_code", "status", "amount"]
    rows = stored.select(*used, F.lit(0).cast("long").alias("run")).unionByName(lines.select(*used, "run", *V.LATEST), allowMissingColumns=True)
    key = Window.partitionBy(*PAYMENTS.merge_key)
    in_order = key.orderBy("run", *V.LATEST)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_stored = F.col("run") == 0
    states = rows.select(
        "*",
        F.lead("run").over(in_order).alias("next"),
        F.min(F.when(~is_stored, F.col("run"))).over(whole).alias("first"),
        F.count(F.when(is_stored, 1)).over(whole).alias("n_stored"),
    )
    states = states.where(is_stored | F.col("next").isNull() | (F.col("next") > F.col("run"))).where(counts_toward_mart())
    n = F.when(is_stored, F.lit(1)).otherwise(F.greatest("n_stored", F.lit(1))).cast("long")
    until = F.when(is_stored, F.col("first")).otherwise(F.col("next"))
    change = lambda run, n: F.struct(run.alias("run"), n.alias("n"))
    changes = states.select(
        F.col("transaction_dt").cast("date").alias("date_update"), F.col("currency_code").alias("currency_from"), "account_number_from", "amount",
        F.inline(F.array(change(F.col("run"), n), change(until, -n))),
    ).where("run is not null")

    of = ["date_update", "currency_from"]
    by_sender = changes.groupBy(*of, "account_number_from", "run").agg(
        F.sum("n").alias("n"), F.sum(F.col("amount").cast("decimal(38,0)") * F.col("n")).cast("decimal(38,0)").alias("amount")
    )
    so_far = F.sum("n").over(Window.partitionBy(*of, "account_number_from").orderBy("run"))
    by_sender = by_sender.withColumn("so_far", so_far)
    came_or_went = (F.col("so_far") > 0).cast("long") - (F.col("so_far") - F.col("n") > 0).cast("long")
    by_run = by_sender.groupBy(*of, "run").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"), F.sum(came_or_went).alias("senders"))
    by_run = materialize(by_run, label="changes-by-run")

    # A touched day is refreshed as a whole, also for currencies without a change.
    touched = lines.select("run", F.col("business_day").alias("date_update")).distinct()
    refreshed = by_run.select(*of).distinct().join(touched, "date_update").withColumn("refreshed", F.lit(True))
    steps = by_run.unionByName(refreshed, allowMissingColumns=True).groupBy(*of, "run").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("amount", "n", "senders")], F.max("refreshed").alias("refreshed")
    )
    total = lambda c: F.sum(c).over(Window.partitionBy(*of).orderBy("run"))
    totals = steps.select(
        *of, "run", "refreshed", total("amount").cast("decimal(38,0)").alias("amount_local"), total("n").alias("cnt_transactions"),
        total("senders").alias("cnt_accounts_make_transactions"),
    )
    return mart_rows(with_base_rate(totals.where("refreshed and cnt_transactions > 0"), rates), "run")


def replay_deliveries(wh: Warehouse, feed: DataFrame, rate_feed: DataFrame) -> MartHistory:
    """Load each delivery of payments in turn, then the rates, and keep what each did to the mart.

    Deliveries are told apart by their time of arrival. Days that a delivery touches are
    refreshed; rates refresh the days whose rate against the base currency they change.
    All deliveries of payments are loaded in one job, ending as if each had its own.
    """
    history = MartHistory(wh)
    history.record(0, "given")
    run = Run(wh, "deliveries")
    lines = materialize(V.valid_lines(V.conform_payment_feed(feed)), run.stage_path("lines"))
    arrivals = sorted(r[0] for r in lines.select("received_at").distinct().collect())
    if arrivals:
        numbers = few_rows(wh.spark, [{"run": i, "at": at} for i, at in enumerate(arrivals, 1)], "run long, at string")
        numbers = numbers.select("run", F.col("at").cast("timestamp_ntz").alias("received_at"))
        numbered = lines.join(F.broadcast(numbers), "received_at")
        days = distinct_days(lines, "business_day")
        metrics = materialize(metrics_by_run(wh.read_days(PAYMENTS, days), numbered, wh.read(FX_RATES)), run.stage_path("metrics"))
        upsert_step(run, PAYMENTS, lines, days, V.LATEST)
        history.record_all(metrics, "payments", numbers)
        upsert_step(run, MART, metrics, distinct_days(metrics, "date_update"), ["run"])
    run.finish()
    run = Run(wh, "delivery:rates")
    valid = V.conform_rate_feed(rate_feed).where(F.size("reasons") == 0)
    increment = materialize(V.latest_per_key(valid, FX_RATES, ["line_no"]), run.stage_path("increment"))
    changed = classify_rate_changes(increment.where(F.col("currency_code") == BASE_CURRENCY), wh.read(FX_RATES), FX_RATES)
    restated = distinct_days(changed.where("change <> 'unchanged'"), "date_update")
    upsert_step(run, FX_RATES, increment, distinct_days(increment, "date_update"))
    if restated:
        refresh_mart(run, restated)
    history.record(len(arrivals) + 1, "rates", None, restated)
    run.finish()
    return history
