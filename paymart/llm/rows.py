"""Helpers shared by the corpus operators: text columns and joining decisions back to documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as the word patterns of this package use it.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows up to which a table of decisions is sent to every executor (some 50 bytes each).
SMALL_ROWS = 200_000
#: Bits of the map that tells which rows may have a partner in a larger table (16 MB).
SLOTS = 1 << 27


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_key(name: str = "text") -> Column:
    """Tells apart rows that share a document id."""
    return F.xxhash64(F.col(name))


def small_or_shuffled(table: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Broadcast ``table`` if its counted rows are few, else leave the join to shuffle.

    ``table`` should be a stored one, so that counting it reads only file footers.
    """
    return F.broadcast(table) if table.count() <= max_rows else table


def mark_possible(rows: DataFrame, key: Column, held: DataFrame, held_key: Column) -> DataFrame:
    """``rows`` with ``__possible``: false only where no row of ``held`` has the same key.

    Keys (numbers) are marked in a bitmap of fixed size that every executor gets, so
    wide rows need no shuffle to learn that they have no partner. Some are marked by chance.
    """
    slot = lambda key: F.pmod(F.xxhash64(key), F.lit(SLOTS)) + 1
    marks = held.select(slot(held_key).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("__bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("__bits"))
    placed = rows.withColumn("__slot", slot(key)).withColumn("__of", F.bitmap_bucket_number("__slot"))
    found = placed.join(F.broadcast(marks), F.col("__of") == F.col("__bucket"), "left")
    at = F.bitmap_bit_position("__slot")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, possible.alias("__possible"))


def join_wide(rows: DataFrame, right: DataFrame, same: Column, key: Column, right_key: Column, how: str) -> DataFrame:
    """Join wide ``rows`` to narrow stored ones; only rows that may have a partner are shuffled, if any.

    ``same`` is the condition; rows that meet it have equal ``key`` and ``right_key``.
    """
    if right.count() <= SMALL_ROWS:
        return rows.join(F.broadcast(right), same, how)
    marked = mark_possible(rows, key, right, right_key)
    met = marked.where("__possible").drop("__possible").join(right, same, how)
    if how in ("inner", "left_semi"):
        return met
    return met.unionByName(marked.where("not __possible").drop("__possible"), allowMissingColumns=True)


def join_decision(docs: DataFrame, decided: DataFrame, how: str) -> DataFrame:
    """Join documents to stored rows of (doc_id, text_key, ...), null ids included.

    ``decided`` holds each pair of doc_id and text_key once; its other columns
    must not clash with those of ``docs``. ``how`` is inner, left, left_semi or left_anti.
    """
    right = decided.withColumnsRenamed({"doc_id": "__decided_id", "text_key": "__decided_text"})
    same = F.col("doc_id").eqNullSafe(F.col("__decided_id")) & (text_key() == F.col("__decided_text"))
    pair = lambda doc_id, key: F.xxhash64(F.col(doc_id).cast("string"), key)
    joined = join_wide(docs, right, same, pair("doc_id", text_key()), pair("__decided_id", F.col("__decided_text")), how)
    return joined.drop("__decided_id", "__decided_text")
