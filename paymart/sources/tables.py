"""The stored tables of one deployment.

Every merge key contains the row's day, so tables are split by day and an upsert
rewrites only the days it touches. Within a day rows are spread over files by a hash of
the table's hash columns and sorted by its sort columns. Replaced days take effect all
at once (see :mod:`paymart.sources.versions`); a run that stopped before that has
changed nothing, and is simply run again on the feeds given then.

``<table>_inc`` is an increment twin with its table's columns and layout: the last
increment, replaced on every run, also when empty. ``<table>_rej`` holds quarantined
lines by load day; a load day is replaced, so a rerun does not repeat its lines.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from paymart.schemas import REJECTS_SCHEMA, TABLES, TableSpec
from paymart.session import few_rows, read_if_there
from paymart.sources.versions import VersionedTable

RUN_LOG_SCHEMA = StructType(
    [
        StructField("job", StringType()),
        StructField("attempt", StringType()),
        StructField("step", StringType()),
        StructField("state", StringType()),
        StructField("detail", StringType()),
        StructField("at", TimestampNTZType()),
    ]
)


class StopRequested(RuntimeError):
    """Raised by a job asked to stop at a given step (used to exercise restarts)."""


#: Groups that the rows of a day are spread over.
BUCKETS_PER_DAY = 64


def hash_bucket(spec: TableSpec, buckets: int) -> Column:
    """The group that a row belongs to within its day, by the table's hash columns."""
    return F.pmod(F.xxhash64(*spec.hash_columns), F.lit(max(1, buckets)))


def in_place(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with their day column, sorted within each task as the table prescribes, but not moved."""
    if spec.day_source is not None:
        df = df.withColumn(spec.day_column, spec.day_of())
    return df.sortWithinPartitions(spec.day_column, *spec.sort_columns)


def clustered(df: DataFrame, spec: TableSpec, buckets_per_day: int) -> DataFrame:
    """Rows with their day column, spread by a hash of the table's hash
    columns into ``buckets_per_day`` groups per day, sorted by day then the
    sort columns within each task.

    The shuffle is a ``rebalance``: adaptive execution coalesces small
    (day, bucket) groups into one task and splits large ones, so the number of
    files per day follows the data volume (``advisoryPartitionSizeInBytes``)
    rather than a fixed count, and a hot day cannot stall one task.
    """
    if spec.day_source is not None:
        df = df.withColumn(spec.day_column, spec.day_of())
    return (
        df.withColumn("_bucket", hash_bucket(spec, buckets_per_day))
        .hint("rebalance", spec.day_column, "_bucket")
        .drop("_bucket")
        .sortWithinPartitions(spec.day_column, *spec.sort_columns)
    )


class Warehouse:
    """Stored tables of one deployment, under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets_per_day: int | None = None,
        read_only: dict[str, DataFrame] | None = None,
        base: dict[str, DataFrame] | None = None,
        versions: dict[str, int] | None = None,
    ):
        """``read_only`` maps table names to DataFrames read in place of a
        stored table, for tables a job only reads (no copy is made).
        ``base`` maps table names to DataFrames that hold the days not stored
        here yet; a job that changes some days writes only those.
        ``versions`` maps table names to the versions that are read, for a
        view of the tables as they stood together."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets_per_day = buckets_per_day or BUCKETS_PER_DAY
        self.read_only = dict(read_only or {})
        self.base = dict(base or {})
        self.versions = dict(versions or {})

    # ------------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def spec(self, name: str) -> TableSpec:
        return TABLES[name]

    def table(self, name: str) -> VersionedTable:
        """A stored table, an increment twin (``_inc``) or a table of rejected lines (``_rej``)."""
        if name.endswith("_rej"):
            return VersionedTable(self.spark, self.path(name), REJECTS_SCHEMA, "load_day")
        spec = self.spec(name.removesuffix("_inc"))
        return VersionedTable(self.spark, self.path(name), spec.stored_schema, spec.day_column)

    # ------------------------------------------------------------ lifecycle
    def exists(self, name: str) -> bool:
        """Whether the table was created; a table that can't be read is an error."""
        return self.table(name).exists()

    def init_tables(self, reset: bool = False) -> None:
        """Create every missing table and its increment twin empty; with
        ``reset``, empty them all (existing data is lost only when asked)."""
        names = [n for spec in TABLES.values() if spec.name not in self.read_only for n in (spec.name, f"{spec.name}_inc")]
        for name in [n for n in names if reset or not self.exists(n)]:
            self.table(name).create()

    def describe(self) -> DataFrame:
        """One row for each column of each table and twin: table_name, position, column_name, data_type, row_count."""
        found = []
        for name in [n for spec in TABLES.values() for n in (spec.name, f"{spec.name}_inc")]:
            spec = self.spec(name.removesuffix("_inc"))
            rows = self.read_increment(spec) if name.endswith("_inc") else self.read(spec)
            columns = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                       for i, f in enumerate(spec.schema.fields, 1)]
            counted = rows.agg(F.count(F.lit(1)).alias("row_count"))
            found.append(counted.select(F.lit(name).alias("table_name"), F.explode(F.array(*columns)).alias("of"), "row_count"))
        return reduce(DataFrame.unionByName, found).select("table_name", "of.*", "row_count")

    def load(self, spec: TableSpec, rows: DataFrame) -> None:
        """Replace a whole table with ``rows`` in the clustered layout."""
        self.table(spec.name).replace(clustered(rows.select(*spec.columns), spec, self.buckets_per_day))

    # ---------------------------------------------------------------- reads
    def read(self, spec: TableSpec, with_day: bool = False, days: Sequence[dt.date] | None = None) -> DataFrame:
        """A table, or some days of it only."""
        day = F.col(spec.day_column)
        if spec.name in self.read_only:
            rows = self.read_only[spec.name].select(*spec.columns).withColumn(spec.day_column, spec.day_of())
            rows = rows if days is None else rows.filter(day.isin(list(days)))
        else:
            table = self.table(spec.name)
            held = table.parts(self.versions.get(spec.name))
            rows = table.read(days, held=held)
            if spec.name in self.base:
                rest = self.base[spec.name].select(*spec.columns).withColumn(spec.day_column, spec.day_of())
                stored = [dt.date.fromisoformat(part) for part in held]
                rest = rest if days is None else rest.filter(day.isin(list(days)))
                rest = rest.filter(~day.isin(stored)) if stored else rest
                rows = rest.unionByName(rows) if stored else rest
        return rows if with_day else rows.select(*spec.columns)

    def read_days(self, spec: TableSpec, days: Sequence[dt.date]) -> DataFrame:
        """Rows of some days only, with their day."""
        return self.read(spec, with_day=True, days=days)

    def read_increment(self, spec: TableSpec) -> DataFrame:
        return self.table(f"{spec.name}_inc").read().select(*spec.columns)

    def read_rejects(self, name: str) -> DataFrame:
        return self.table(f"{name}_rej").read(version=self.versions.get(f"{name}_rej"))

    # --------------------------------------------------------------- writes
    def replace_increment(self, spec: TableSpec, rows: DataFrame) -> None:
        """Replace the whole twin: an empty increment empties it."""
        self.table(f"{spec.name}_inc").replace(clustered(rows.select(*spec.columns), spec, self.buckets_per_day))

    def write_days(self, spec: TableSpec, rows: DataFrame) -> str:
        """Store the new content of some days without showing it yet; returns the name of the write.

        ``rows`` lie as :func:`paymart.operators.merge.upsert_rows` leaves them."""
        return self.table(spec.name).write(in_place(rows.select(*spec.columns), spec))

    def publish(self, spec: TableSpec, write: str, days: Iterable[dt.date]) -> None:
        """Make the table's ``days`` hold exactly what a write stored."""
        self.table(spec.name).publish(write, days)

    def replace_rejects(self, name: str, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Replace the quarantined lines of each load day in ``days``."""
        lines = rows.hint("rebalance", "load_day").sortWithinPartitions("load_day", "source_file", "line_no")
        self.table(f"{name}_rej").replace(lines, days)

    # ------------------------------------------------------ withdrawn files
    def _withdrawn(self) -> VersionedTable:
        schema = StructType([StructField("withdrawal", StringType()), StructField("source_file", StringType()), StructField("received_at", TimestampNTZType())])
        return VersionedTable(self.spark, self.path("withdrawn_files"), schema, "withdrawal")

    def note_withdrawn(self, deliveries: DataFrame) -> None:
        """Keep deliveries (source_file, received_at) out of later imports."""
        label = str(self._withdrawn().version() + 1)
        self._withdrawn().replace(deliveries.withColumn("withdrawal", F.lit(label)), [label])

    def without_withdrawn(self, feed: DataFrame) -> DataFrame:
        """A feed's lines but for those of withdrawn deliveries; a file delivered again counts again."""
        if "received_at" not in feed.columns or not self._withdrawn().exists():
            return feed
        return feed.join(self._withdrawn().read().select("source_file", "received_at"), ["source_file", "received_at"], "left_anti").select(feed.columns)

    # -------------------------------------------------------------- run log
    def log_path(self) -> str:
        return self.path("_run_log")

    def _job_log(self, job: str) -> str:
        slug = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in job)
        return f"{self.log_path()}/{slug}"

    def run_log(self, job: str) -> DataFrame:
        """Marks of one job (each job has its own folder, read on its own)."""
        df = read_if_there(lambda: self.spark.read.schema(RUN_LOG_SCHEMA).json(self._job_log(job)))
        if df is None:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return df.filter(F.col("job") == F.lit(job))

    def mark(self, job: str, attempt: str, step: str, state: str, detail: dict | None = None) -> None:
        row = {"job": job, "attempt": attempt, "step": step, "state": state, "detail": json.dumps(detail or {}, default=str), "at": dt.datetime.now()}
        marks = few_rows(self.spark, [row], "job string, attempt string, step string, state string, detail string, at string")
        marks.withColumn("at", F.col("at").cast("timestamp_ntz")).write.mode("append").json(self._job_log(job))
