"""Upsert and change detection against a keyed table.

Every upsert here has the same meaning: a stored row whose merge key equals
an increment row's takes the increment's values (a key stored twice stays
twice), increment rows with new keys are added, nothing is deleted.  As every
merge key holds the row's day, this is computed over the touched days only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.schemas import TableSpec
from paymart.sources.tables import BUCKETS_PER_DAY, hash_bucket


def upsert_rows(
    target: DataFrame, increment: DataFrame, spec: TableSpec, order: Sequence[str] = (), buckets: int = BUCKETS_PER_DAY
) -> DataFrame:
    """New content of the target's rows after upserting ``increment``.

    ``target`` should be limited to the days the increment touches.  The
    increment has one row per key, or with ``order``, any number of them, of
    which the one that sorts last by these columns counts.

    Both sides are shuffled once, by day and by a hash of the table's hash
    columns, which are part of the merge key.  That is also how the table is
    stored, so the result can be written as it lies
    (see :func:`paymart.sources.tables.in_place`).  The rows of one key are
    neighbours there: new ones first, the last by ``order`` leading.  They are
    kept on disk if they are many.
    """
    key, values = list(spec.merge_key), spec.value_columns
    old = target.select(*spec.columns, F.lit(False).alias("_new"))
    new = increment.select(*spec.columns, *order, F.lit(True).alias("_new"))
    rows = old.unionByName(new, allowMissingColumns=True)
    rows = rows.select("*", spec.day_of().alias("_day"), hash_bucket(spec, buckets).alias("_bucket")).repartition("_day", "_bucket")
    group = Window.partitionBy("_day", "_bucket", *key).orderBy(F.desc("_new"), *map(F.desc, order))
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select(
        *spec.columns,
        "_new",
        F.row_number().over(group).alias("_at"),
        F.first(F.struct("_new", *values)).over(whole).alias("_first"),
        F.last("_new").over(whole).alias("_not_stored"),
    )
    # As in a join, a key with a null equals no other.
    known = reduce(and_, [F.col(c).isNotNull() for c in key])
    kept = rows.where(~F.col("_new") | ~known | (F.col("_not_stored") & (F.col("_at") == 1)))
    updated = {c: F.when(known & F.col("_first._new"), F.col(f"_first.{c}")).otherwise(F.col(c)).alias(c) for c in values}
    return kept.select(*[updated.get(c, c) for c in spec.columns])


def classify_changes(increment: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Label each increment row ``insert``, ``update`` or ``unchanged``.

    ``changed_columns`` lists, sorted, the value columns where some stored row
    with the key differs (exact comparison).  The stored side is first
    reduced to one row per key (smallest and largest value of each column,
    combined map-side), so a key stored many times costs one row in the join:
    a stored column differs from the new value unless its smallest and
    largest values both equal it.
    """
    key = list(spec.merge_key)
    values = sorted(spec.value_columns)
    stored = target.groupBy(*key).agg(
        *[F.min(c).alias(f"_lo_{c}") for c in values],
        *[F.max(c).alias(f"_hi_{c}") for c in values],
        F.lit(1).alias("_stored"),
    )
    joined = increment.select(*key, *values).join(stored, key, "left")
    differs = {
        c: F.col("_stored").isNotNull()
        & ~(F.col(c).eqNullSafe(F.col(f"_lo_{c}")) & F.col(c).eqNullSafe(F.col(f"_hi_{c}")))
        for c in values
    }
    changed = F.array_except(
        F.array(*[F.when(differs[c], F.lit(c)) for c in values]), F.array(F.lit(None).cast("string"))
    )
    return joined.select(
        *key,
        F.when(F.col("_stored").isNull(), F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
        F.sort_array(changed).alias("changed_columns"),
    )


def classify_rate_changes(increment: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Rate increment rows with the stored rate (smallest if several) and change."""
    key = list(spec.merge_key)
    old = target.select(*key, F.col("currency_with_div").alias("_old"))
    joined = increment.select(*key, F.col("currency_with_div").alias("new_rate")).join(old, key, "left")
    per_key = joined.groupBy(*key, "new_rate").agg(
        F.min("_old").alias("old_rate"),
        F.count("_old").alias("_n"),
        F.max(F.when(F.col("_old") != F.col("new_rate"), 1).otherwise(0)).alias("_diff"),
    )
    return per_key.select(
        "date_update",
        "currency_code",
        "currency_code_with",
        "new_rate",
        "old_rate",
        F.when(F.col("_n") == 0, F.lit("insert"))
        .when(F.col("_diff") == 1, F.lit("update"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
    )
