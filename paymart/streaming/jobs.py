"""Continuous loading of delivered feeds with Structured Streaming.

Delivered files are landed as line files (one Parquet file per delivered
file: text fields plus lineage) in a landing folder.  A file stream reads
them oldest first, in micro-batches of bounded size, and each file's effect
becomes visible all at once.  Each micro-batch goes through ``foreachBatch``:

* conform every line; quarantine the bad ones into a table partitioned by
  micro-batch id, replaced on a replay, so a line is never stored twice;
* keep, per merge key, the line of the latest file then the highest line
  number;
* upsert it, in the same shuffle, through the same staged, restartable path as the batch import,
  under a run named after the batch id; a micro-batch replayed after a
  crash repeats its upsert, which changes nothing the second time.

The stream's checkpoint records which files each batch consumed: a restarted
query skips committed files and replays at most the last, uncommitted batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from paymart.operators import validate as V
from paymart.operators.metrics import daily_metrics, eligible_payments, global_metrics
from paymart.plans.runs import Run, distinct_days, upsert_step
from paymart.schemas import FEED_SCHEMA, FX_RATES, MART_SCHEMA, PAYMENTS, RATE_FEED_SCHEMA, TableSpec
from paymart.session import materialize, read_if_there
from paymart.sources.tables import Warehouse
from paymart.sources.versions import VersionedTable

STREAM_REJECT_COLUMNS = ["source_file", "line_no", "received_at", "business_day", "reasons", "raw_record"]


#: A micro-batch takes as many landed files as fit in this, so a backlog costs few batches.
BATCH_BYTES = 1 << 30

#: Reject counts are a row for each day and reason, however long the feed. Every part of a
#: stream's state is saved with every micro-batch, so a few parts do.
COUNT_PARTS = 4


def landed_stream(spark: SparkSession, landing_dir: str, schema, one_by_one: bool = False) -> DataFrame:
    """Landed line files as a stream, oldest file first, in micro-batches of
    bounded size at any backlog, or ``one_by_one``.  Files of one batch become
    visible together.  No file is too old to be loaded: the age limit, which
    the source insists on, is a thousand years.  Lines that the CSV reader
    found malformed stay marked."""
    limit = ("maxFilesPerTrigger", "1") if one_by_one else ("maxBytesPerTrigger", str(BATCH_BYTES))
    schema = StructType([*schema.fields, StructField("malformed_record", StringType())])
    return (
        spark.readStream.schema(schema)
        .option(*limit)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "365000d")
        .parquet(landing_dir)
    )


class FeedBatchLoader:
    """``foreachBatch`` handler: quarantine, pick latest lines, upsert."""

    def __init__(
        self,
        wh: Warehouse,
        spec: TableSpec,
        name: str,
        order: list[str],
        upsert: bool = True,
        after_upsert=None,
    ):
        self.wh = wh
        self.spec = spec
        self.name = name
        self.order = order
        self.upsert = upsert
        self.after_upsert = after_upsert
        #: Tells apart the batches of streams with different checkpoints.
        self.stream = "0"

    def rejects_path(self) -> str:
        return self.wh.path(f"{self.name}_stream_rej/stream={self.stream}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        conform = V.conform_payment_feed if self.spec is PAYMENTS else V.conform_rate_feed
        run = Run(self.wh, f"stream:{self.name}:{self.stream}:{batch_id}")
        lines = conform(batch)
        if self.upsert:
            lines = materialize(lines, run.stage_path("lines"))
        rejected = V.rejected_lines(lines, [c for c in STREAM_REJECT_COLUMNS if c in lines.columns])
        rejected.write.mode("overwrite").parquet(f"{self.rejects_path()}/batch_id={batch_id}")
        touched = []
        if self.upsert:
            valid = lines.filter(F.size("reasons") == 0)
            touched = distinct_days(valid, "business_day")
            upsert_step(run, self.spec, valid, touched, self.order)
        if self.after_upsert is not None and touched:
            self.after_upsert(touched)
        run.finish()


def start_feed_stream(
    spark: SparkSession,
    loader: FeedBatchLoader,
    landing_dir: str,
    checkpoint_dir: str,
    schema,
    available_now: bool = True,
) -> StreamingQuery:
    loader.stream = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]
    writer = (
        landed_stream(spark, landing_dir, schema, one_by_one="received_at" not in loader.order)
        .writeStream.foreachBatch(loader)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def payment_loader(wh: Warehouse, upsert: bool = True, after_upsert=None) -> FeedBatchLoader:
    """Transactions: the latest file wins, then the highest line number."""
    return FeedBatchLoader(wh, PAYMENTS, "payments", V.LATEST, upsert, after_upsert)


def rate_loader(wh: Warehouse) -> FeedBatchLoader:
    """Rates: the highest line number wins.  Lines don't tell when they arrived, so files are loaded one by one."""
    return FeedBatchLoader(wh, FX_RATES, "fx_rates", ["line_no"])


def start_payment_stream(
    spark, wh, landing_dir, checkpoint_dir, upsert=True, after_upsert=None, available_now=True
) -> StreamingQuery:
    """Load landed transaction files; ``available_now`` processes what has
    landed and stops, otherwise the query keeps polling for new files."""
    return start_feed_stream(
        spark, payment_loader(wh, upsert, after_upsert), landing_dir, checkpoint_dir, FEED_SCHEMA, available_now
    )


def start_rate_stream(spark, wh, landing_dir, checkpoint_dir, available_now=True) -> StreamingQuery:
    return start_feed_stream(spark, rate_loader(wh), landing_dir, checkpoint_dir, RATE_FEED_SCHEMA, available_now)


def read_stream_rejects(wh: Warehouse, name: str = "payments") -> DataFrame:
    path = wh.path(f"{name}_stream_rej")
    spark = wh.spark
    schema = "source_file string, line_no bigint, received_at timestamp_ntz, business_day date, reasons array<string>, raw_record string"
    schema += ", stream string, batch_id bigint"
    stored = read_if_there(lambda: spark.read.schema(schema).option("basePath", path).parquet(path))
    return stored if stored is not None else spark.createDataFrame([], schema)


# -------------------------------------------------------------- reject counts


def reject_counts(wh: Warehouse) -> VersionedTable:
    """The table that :func:`start_reject_counts` keeps: rejected lines per business day and reason."""
    schema = "business_day date, reason string, lines long, last_received_at timestamp_ntz, batch long"
    return VersionedTable(wh.spark, wh.path("rejects_by_day"), wh.spark.createDataFrame([], schema).schema, "batch")


def start_reject_counts(spark, wh: Warehouse, landing_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Count rejected transaction lines per business day and reason as files land.

    The counts are the stream's state, kept in its checkpoint for as long as it lives, so
    a line counts toward its day however late it lands, and once even if the stream is
    stopped.  After each micro-batch, the stored table is replaced by the new counts.
    """
    lines = V.conform_payment_feed(landed_stream(spark, landing_dir, FEED_SCHEMA))
    lines = V.rejected_lines(lines, ["business_day", "reasons", "received_at"])
    counts = lines.select("business_day", F.explode("reasons").alias("reason"), "received_at").groupBy("business_day", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("last_received_at")
    )
    table = reject_counts(wh)
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda found, batch: table.replace(found.withColumn("batch", F.lit(batch).cast("long"))))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", COUNT_PARTS)
    try:
        return writer.start()  # takes the settings as they are now, and keeps them
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)


# ------------------------------------------------------------------ live mart


class LiveMart:
    """Per-day, per-currency metrics kept current as payments change.

    Starts from the metrics of every stored day; after each micro-batch the
    days it touched are recomputed from payments and replace those days'
    rows entirely, so a day-currency without eligible rows left disappears.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.table = VersionedTable(wh.spark, wh.path("mart_live"), MART_SCHEMA, "date_update")

    def initialize(self) -> None:
        self.table.replace(global_metrics(self.wh.read(PAYMENTS, with_day=True), self.wh.read(FX_RATES)))

    def refresh(self, days) -> None:
        days = sorted(set(days))
        eligible = eligible_payments(self.wh.read_days(PAYMENTS, days))
        self.table.replace(daily_metrics(eligible, self.wh.read(FX_RATES, days=days), days[0], days[-1]), days)

    def read(self) -> DataFrame:
        return self.table.read()


# ------------------------------------------------------- watermarked metrics


class WatermarkedMetrics:
    """Per-day metrics from streamed lines, closing each day at its end plus
    ``allowed_lateness`` measured on the files' arrival times.

    A line counts only if its file arrived by the end of its business day
    plus the lateness; later lines are dropped.  On-time valid lines are kept
    in a pending table partitioned by business day.  The arrival clock is the
    latest ``received_at`` seen; when it passes a day's close, the day is
    computed once (latest line per key, then the mart rules) and emitted.
    ``flush`` emits the remaining days at the end of the input.
    """

    def __init__(self, wh: Warehouse, rates: DataFrame, allowed_lateness: dt.timedelta = dt.timedelta(days=4)):
        self.wh = wh
        self.rates = rates
        self.lateness = allowed_lateness
        self.pending = wh.path("watermark_pending")
        self.clock_path = wh.path("watermark_clock")
        self.out = VersionedTable(wh.spark, wh.path("watermark_metrics"), MART_SCHEMA, "date_update")
        self.emitted_path = wh.path("watermark_emitted")

    def _close_at(self) -> F.Column:
        seconds = int(self.lateness.total_seconds())
        return (F.date_add(F.col("business_day"), 1).cast("timestamp_ntz")
                + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.wh.spark
        lines = V.valid_lines(V.conform_payment_feed(batch))
        on_time = lines.filter(F.col("received_at") <= self._close_at())
        (
            on_time.select(*PAYMENTS.columns, "business_day", "received_at", "source_file", "line_no")
            .write.mode("overwrite")
            .partitionBy("business_day")
            .parquet(f"{self.pending}/batch_id={batch_id}")
        )
        batch.agg(F.max("received_at").alias("clock")).write.mode("overwrite").parquet(
            f"{self.clock_path}/batch_id={batch_id}"
        )
        clock = spark.read.parquet(self.clock_path).agg(F.max("clock")).first()[0]
        if clock is not None:
            self._emit(clock)

    def _pending(self) -> DataFrame | None:
        """On-time lines of all batches; None before the first."""
        schema = "business_day date, batch_id long, received_at timestamp_ntz, source_file string, line_no long, "
        schema += ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENTS.schema)
        return read_if_there(lambda: self.wh.spark.read.schema(schema).option("basePath", self.pending).parquet(self.pending))

    def _emitted(self) -> set[dt.date]:
        stored = read_if_there(lambda: self.wh.spark.read.schema("day date").parquet(self.emitted_path))
        return {r[0] for r in stored.collect()} if stored is not None else set()

    def _emit(self, clock: dt.datetime | None) -> None:
        pending = self._pending()
        if pending is None:
            return
        present = set(distinct_days(pending, "business_day"))  # from the folders' names
        if clock is not None:
            present = {d for d in present if dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) + self.lateness < clock}
        ready = sorted(present - self._emitted())
        if not ready:
            return
        lines = pending.filter(F.col("business_day").isin(ready))
        kept = V.latest_per_key(lines, PAYMENTS, V.LATEST)
        self.out.replace(global_metrics(kept, self.rates, ready[0], ready[-1]).filter(F.col("date_update").isin(ready)), ready)
        self.wh.spark.createDataFrame([(d,) for d in ready], "day date").write.mode("append").parquet(
            self.emitted_path
        )

    def flush(self) -> None:
        """End of input: emit every day not emitted yet."""
        self._emit(None)

    def read(self) -> DataFrame:
        return self.out.read()


def start_watermarked_metrics(spark, handler: WatermarkedMetrics, landing_dir, checkpoint_dir) -> StreamingQuery:
    return (
        landed_stream(spark, landing_dir, FEED_SCHEMA)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
