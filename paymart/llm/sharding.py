"""Reproducible shuffle of a corpus into shards, by a keyed permutation of row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.rows import text_or_empty
from paymart.session import materialize

#: Rows are numbered bucket by bucket; this bounds both the window groups and the offset table.
BUCKETS = 4096
ROUNDS = 6
#: Steps of a cycle walk. The domain exceeds the rows by under 2 * sqrt(rows), so two are rare.
WALKS = 64


def permuted(x: Column, n: Column, seed: int) -> Column:
    """The place of row ``x`` in a pseudo-random order of the rows 0 to n - 1.

    A Feistel network over a grid of width x height >= n cells is a bijection;
    a result outside 0 to n - 1 is fed in again until it falls inside.
    """
    width = F.ceil(F.sqrt(n)).cast("long")
    height = F.ceil(n / width).cast("long")

    def mixed(half: Column, turn: Column, size: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), turn, half), size)

    def halves(left: Column, right: Column) -> Column:
        return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def turn(cell: Column, k: Column) -> Column:
        left, right = cell["left"], cell["right"]
        return F.when(k % 2 == 0, halves((left + mixed(right, k, width)) % width, right)).otherwise(
            halves(left, (right + mixed(left, k, height)) % height)
        )

    def once(value: Column) -> Column:
        column = value % width
        start = halves(column, (value - column) / width)
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn,
            lambda cell: cell["right"] * width + cell["left"],
        )

    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)), x.cast("long"),
        lambda value, k: F.when((k == 1) | (value >= n), once(value)).otherwise(value),
    )
    return F.when(walk < n, walk).otherwise(F.raise_error(F.lit("cycle walk did not end; use another seed")))


def number_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``row_number`` (0 to n - 1) and ``n_rows``, fixed by the values of ``key`` alone.

    Keys are hashed to buckets, rows are ranked within their bucket, and the
    buckets' running counts are added, so no task sees more than its buckets.
    Equal keys get neighbouring numbers.
    """
    rows = rows.withColumn("__bucket", F.pmod(F.xxhash64(*key), F.lit(BUCKETS)))
    so_far = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("__bucket").count().select(  # at most BUCKETS rows
        "__bucket",
        F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("__offset"),
        F.sum("count").over(Window.partitionBy()).alias("n_rows"),
    )
    rank = F.row_number().over(Window.partitionBy("__bucket").orderBy(*key))
    return (
        rows.withColumn("__rank", rank)
        .join(F.broadcast(offsets), "__bucket")
        .withColumn("row_number", F.col("__offset") + F.col("__rank") - 1)
        .drop("__bucket", "__rank", "__offset")
    )


def assign_shards(docs: DataFrame, n_shards: int = 8, seed: int = 17) -> DataFrame:
    """Give every document a shard and a slot within it, in shuffled order.

    Shards differ by at most one row and their slots run from 0 without gaps.
    The result depends on the rows, ``n_shards`` and ``seed`` only, not on how
    the table is stored. A null text has no bytes; repeated rows and rows
    without id each get a slot of their own; an empty table gives no rows.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, shard, slot.
    """
    text = text_or_empty()
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        label="shard-rows",
    )
    place = permuted(F.col("row_number"), F.col("n_rows"), seed)
    return (
        number_rows(rows, ["doc_id", "text_crc32", "size"])
        .withColumn("place", place)
        .select(
            "doc_id", "size", "text_crc32",
            (F.col("place") % n_shards).cast("int").alias("shard"),
            F.floor(F.col("place") / n_shards).cast("long").alias("slot"),
        )
    )
