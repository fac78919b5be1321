"""Readers for the delivered feeds.

Two forms of a feed are supported:

* delivered CSV files (``read_batch_csv``, ``read_rates_csv``), bound to the
  target columns by their header names, with each record's file and line;
* a landed line table, one row per delivered line with its text fields and
  lineage (``read_feed_table``, ``read_rate_feed_table``), which is what the
  CSV readers produce once landed as Parquet.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paymart.schemas import FEED_SCHEMA, PAYMENT_FIELDS, RATE_FEED_SCHEMA, RATE_FIELDS
from paymart.session import materialize, read_if_there
from paymart.sources.records import read_records


class HeaderMismatchError(ValueError):
    """A delivered file's header is not a permutation of the expected columns."""


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed transaction lines (text fields, source_file, line_no, received_at)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_rate_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed rate history lines (text fields, source_file, line_no)."""
    return spark.read.schema(RATE_FEED_SCHEMA).parquet(path)


def _file_name(root: str, path: str) -> str:
    root = root.rstrip("/") + "/"
    return path[len(root):] if path.startswith(root) else path


def read_delimited(
    spark: SparkSession,
    root: str,
    files: Sequence[str],
    fields: Sequence[str],
    landing_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with a header as text, binding fields by header name.

    ``files`` are names relative to ``root``; ``source_file`` reports them as
    given.  Every record keeps its file and ``line_no`` (the header is line 1,
    then one per record, so a quoted line break does not shift numbering),
    and ``received_at``, when its file was last written.
    Every file's header must be a permutation of ``fields``; the data is then
    re-bound per file by name.  A missing file fails the read.

    Records are numbered per file split: within a split they are read in
    order, so a record's number is the count of records in the file's earlier
    splits plus its position in its split.  The per-split counts are one row
    per split (a small table), summed with a window per file.  With
    ``multiline``, quoted fields may hold line breaks, and records are told
    apart by ``read_records``.  Large files are read by many tasks either way.

    The parsed records are landed once as Parquet (``landing_dir``, by
    default a new folder under the shared folder), so the text is parsed a
    single time and record ids cannot change if a task is retried.
    """
    fields = list(fields)
    n = len(fields)
    root = root.rstrip("/")
    paths = [f"{root}/{f}" for f in files]
    positional = ", ".join(f"_c{i} string" for i in range(n))
    schema = f"{positional}, _corrupt_record string"
    options = {
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
    }
    if multiline:
        raw = read_records(spark, paths).select(
            F.from_csv("value", schema, options).alias("_record"),
            F.col("path").alias("_path"),
            F.lit(0).cast("long").alias("_split"),
            "received_at",
            F.col("number").alias("_rid"),
        )
        raw = raw.select("_record.*", "_path", "_split", "received_at", "_rid")
    else:
        raw = spark.read.schema(schema).options(header="false", **options).csv(paths).select(
            "*",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    raw = materialize(raw, landing_dir, label="landed-csv")
    cols = [f"_c{i}" for i in range(n)]
    splits = raw.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("_rid", *cols, "_corrupt_record")).alias("h"),
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path",
        "_split",
        F.col("h._rid").alias("_first"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.array(*[F.col(f"h.{c}") for c in cols]).alias("_head"),
        F.col("h._corrupt_record").alias("_bad_head"),
        F.row_number().over(Window.partitionBy("_path").orderBy("_split")).alias("_k"),
    )
    splits = materialize(splits, label="csv-splits")
    headers = splits.filter(F.col("_k") == 1).select(
        "_path", F.col("_head").alias("_header"), F.col("_bad_head").alias("_bad_header")
    )
    expected = F.array_sort(F.array(*[F.lit(c) for c in fields]))
    bad = headers.filter(
        F.col("_bad_header").isNotNull()
        | ~F.coalesce(F.array_sort(F.array_compact("_header")) == expected, F.lit(False))
        | (F.size(F.array_compact("_header")) != n)
    )
    wrong = bad.select("_path", "_header").collect()  # at most one row per file asked for
    if wrong:
        raise HeaderMismatchError(
            "header must name exactly the columns " + ",".join(fields) + "; got "
            + "; ".join(f"{r['_path']}: {r['_header']}" for r in wrong)
        )
    orders = headers.select("_header").distinct().limit(2).collect()
    if len(orders) == 1:  # as usual: no need to look up each field of each line
        place = {name: F.col(c) for name, c in zip(orders[0]["_header"], cols)}
    else:
        values = F.array(*[F.col(c) for c in cols])
        place = {c: F.element_at(values, F.array_position(F.col("_header"), c).cast("int")) for c in fields}
    decoded = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))  # "+" stands for itself in a path
    file_name = F.regexp_replace(decoded, "^" + _regex_quote(_uri_prefix(root)), "")
    bound = (
        raw.join(splits.select("_path", "_split", "_first", "_before"), ["_path", "_split"])
        .join(headers.select("_path", "_header", file_name.alias("source_file")), "_path")
        .select(
            *[place[c].alias(c) for c in fields],
            "source_file",
            (F.col("_before") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
            "received_at",
            F.col("_corrupt_record").alias("malformed_record"),
        )
        .filter(F.col("line_no") > 1)
    )
    return bound.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in fields],
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        "received_at",
        "malformed_record",
    )


def _uri_prefix(root: str) -> str:
    """``_metadata.file_path`` is a URI; local roots gain a ``file:`` scheme."""
    prefix = root if "://" in root or root.startswith("file:") else f"file:{root}"
    return prefix.rstrip("/") + "/"


def _regex_quote(s: str) -> str:
    import re

    return re.escape(s)


def read_batch_csv(spark: SparkSession, root: str, files: Sequence[str], multiline: bool = True) -> DataFrame:
    """Transaction batch files as one text feed under the nine-column layout."""
    return read_delimited(spark, root, files, PAYMENT_FIELDS, multiline=multiline)


def read_rates_csv(spark: SparkSession, root: str, files: Sequence[str], multiline: bool = True) -> DataFrame:
    """Rate history file(s) as text under the four-column layout."""
    return read_delimited(spark, root, files, RATE_FIELDS, multiline=multiline)


def _landed(name: str) -> str:
    """Folder of a landed file: any text can name a file, so a digest stands for it."""
    return f"landed={hashlib.sha256(name.encode()).hexdigest()[:32]}"


def land_csv(
    spark: SparkSession,
    root: str,
    files: Sequence[str],
    landing_dir: str,
    fields: Sequence[str] = PAYMENT_FIELDS,
    multiline: bool = True,
    arrivals: Mapping[str, dt.datetime] | None = None,
) -> list[str]:
    """Add newly delivered CSV files to the landing folder that imports and streams read.

    Each file becomes one Parquet file, in the order given, so its lines appear all at
    once.  A file's folder is the note that it has landed: a further run leaves it out,
    and one that follows a stopped run goes on with the next file.  If the header of any
    new file is wrong, all such files are named and none is landed.  ``arrivals`` tells
    when files arrived where their time stamps don't.  Returns the names of new files.
    """
    stored = read_if_there(lambda: spark.read.schema("_ string").option("recursiveFileLookup", "true").parquet(landing_dir))
    there = {part for file in (stored.inputFiles() if stored else []) for part in file.split("/") if part.startswith("landed=")}
    new = [name for name in dict.fromkeys(files) if _landed(name) not in there]
    if not new:
        return []
    lines = read_delimited(spark, root, new, fields, multiline=multiline)
    if arrivals is not None:
        known = spark.createDataFrame([(name, arrivals[name]) for name in new], "source_file string, received_at timestamp_ntz")
        lines = lines.drop("received_at").join(known, "source_file").select(lines.columns)
    lines = materialize(lines, label="new-lines")
    for name in new:
        one = lines.where(F.col("source_file") == F.lit(name)).coalesce(1).sortWithinPartitions("line_no")
        one.write.mode("append").parquet(f"{landing_dir.rstrip('/')}/{_landed(name)}")
    return new


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All landed transaction lines, with the text of those that the CSV reader found malformed."""
    schema = StructType([*FEED_SCHEMA.fields, StructField("malformed_record", StringType())])
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(landing_dir)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Feeds read from differently laid-out sources as one feed, aligned by
    column name (a column one source lacks is NULL there); repeats are kept."""
    out = feeds[0]
    for other in feeds[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
