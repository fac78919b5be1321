"""Active accounts of any period, from small daily summaries.

Daily counts can't be added up, as an account may pay on several days. A summary
(a HyperLogLog sketch of fixed size for each day and currency) can be merged with
others, so a period is answered without reading payments again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.metrics import eligible_payments
from paymart.schemas import PAYMENTS
from paymart.sources.tables import Warehouse
from paymart.sources.versions import VersionedTable

#: Base-2 logarithm of a sketch's size in bytes; estimates are off by some 0.8 percent.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "date_update date, currency_from long, accounts binary"


def summarise(payments: DataFrame) -> DataFrame:
    """One sketch of the sending accounts for each day and currency with completed payments."""
    accounts = F.hll_sketch_agg("account_number_from", SKETCH_SIZE).alias("accounts")
    return eligible_payments(payments).groupBy("date_update", "currency_from").agg(accounts)


def summary_table(wh: Warehouse) -> VersionedTable:
    schema = wh.spark.createDataFrame([], SUMMARY_SCHEMA).schema
    return VersionedTable(wh.spark, wh.path("active_accounts"), schema, "date_update")


def refresh_summaries(wh: Warehouse, days: Sequence[dt.date] | None = None) -> None:
    """Renew the stored summaries of the days that an import changed, or of all days."""
    summary_table(wh).replace(summarise(wh.read(PAYMENTS, with_day=True, days=days)), days)


def rolling_active_accounts(summaries: DataFrame, periods: Sequence[int] = (7, 28)) -> DataFrame:
    """For every calendar day, active accounts in the periods that end with it.

    One row per currency active in the longest period, and one with a null currency for
    all together. Days without payments have rows, too.
    """
    longest = max(periods)
    last = summaries.agg(F.max("date_update").alias("last_day"))
    currency = F.explode(F.array("currency_from", F.lit(None).cast("long"))).alias("currency_from")
    reach = summaries.select("date_update", currency, "accounts").withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))))
    reach = reach.withColumn("date_update", F.date_add("date_update", F.col("ago"))).join(F.broadcast(last), F.col("date_update") <= F.col("last_day"))
    # A sketch of nothing is null, which stands for no accounts.
    merged = [F.expr(f"hll_union_agg(accounts) filter (where ago < {days})").alias(f"active_{days}_days") for days in periods]
    counted = reach.groupBy("date_update", "currency_from").agg(*merged)
    estimates = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("double").alias(c) for c in (f"active_{days}_days" for days in periods)]
    return counted.select("date_update", "currency_from", *estimates)


def accounts_in_range(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Active accounts per currency from ``start`` to ``end``."""
    within = summaries.where(F.col("date_update").between(F.lit(start), F.lit(end)))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("accounts_estimate")
    return within.groupBy("currency_from").agg(estimate)
