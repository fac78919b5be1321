"""The mart: converted turnover, transaction counts and active senders.

Plan shape (per day and currency, over completed transactions between two
positive accounts):

1. ``eligible_payments``: filter + projection; the day filter is a range on
   ``transaction_dt`` (pushed to the Parquet scan) and, on stored tables, also
   on the ``transaction_date`` partition column (partition pruning).
2. ``sender_day_rollup``: sum and count per day, currency and sender.  Partial
   aggregation runs map-side, so a sender holding a large share of all rows
   reaches the shuffle as one row per map task.
3. ``currency_totals``: second level per day and currency; the number of
   senders is the number of level-1 rows, the transaction count the sum of
   level-1 counts (no window over raw rows).
4. ``with_base_rate``: left join to the day's rate against the base currency.
   The rate side is one row per day and currency; the join strategy is left
   to Spark, which broadcasts it when its measured size is under the
   broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.numeric import ratio_half_away, round_half_away, wall_clock_literal
from paymart.schemas import BASE_CURRENCY, DONE_STATUS, MART_SCHEMA, RATE_TYPE
from paymart.session import materialize

METRIC_COLUMNS = [f.name for f in MART_SCHEMA.fields]
#: Counted rows up to which a small stored table is sent to every executor.
BROADCAST_ROWS = 100_000


def _day_bounds(df: DataFrame, ts_col: str, start: dt.date | None, end: dt.date | None, day_col: str | None):
    conds = []
    if start is not None:
        conds.append(F.col(ts_col) >= wall_clock_literal(dt.datetime.combine(start, dt.time())))
        if day_col and day_col in df.columns:
            conds.append(F.col(day_col) >= F.lit(start))
    if end is not None:
        nxt = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        conds.append(F.col(ts_col) < wall_clock_literal(nxt))
        if day_col and day_col in df.columns:
            conds.append(F.col(day_col) <= F.lit(end))
    return conds


def counts_toward_mart(status: str = DONE_STATUS) -> Column:
    """Whether a stored transaction counts: completed, between two positive accounts."""
    return (F.col("status") == F.lit(status)) & (F.col("account_number_from") > 0) & (F.col("account_number_to") > 0)


def eligible_payments(
    payments: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    status: str = DONE_STATUS,
) -> DataFrame:
    """Stored transactions that count toward the mart, narrowed to day,
    currency, sender and amount.  ``start``/``end`` bound the days
    (inclusive); both None means every day.  Status matches exactly."""
    cond = counts_toward_mart(status)
    for c in _day_bounds(payments, "transaction_dt", start, end, "transaction_date"):
        cond = cond & c
    return payments.filter(cond).select(
        F.col("transaction_dt").cast("date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        "account_number_from",
        "amount",
    )


def sender_day_rollup(eligible: DataFrame) -> DataFrame:
    """Amount and count per day, currency and sending account."""
    return eligible.groupBy("date_update", "currency_from", "account_number_from").agg(
        F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("cnt_transactions")
    )


def currency_totals(rollup: DataFrame) -> DataFrame:
    """Local turnover, transactions and distinct senders per day and currency."""
    return rollup.groupBy("date_update", "currency_from").agg(
        F.sum(F.col("amount_sum").cast("decimal(38,0)")).alias("amount_local"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
        F.count(F.lit(1)).alias("cnt_accounts_make_transactions"),
    )


def base_rates(
    rates: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    base: int = BASE_CURRENCY,
) -> DataFrame:
    """Distinct rates quoted against ``base``: date_update, currency_code_with,
    currency_with_div.  Reverse and cross pairs are excluded."""
    cond = F.col("currency_code") == F.lit(base)
    if start is not None:
        cond = cond & (F.col("date_update") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date_update") <= F.lit(end))
    return rates.filter(cond).select("date_update", "currency_code_with", "currency_with_div").distinct()


def rate_per_key(rates: DataFrame, start=None, end=None, base: int = BASE_CURRENCY) -> DataFrame:
    """One base rate per day and currency (the smallest if a key has several)."""
    return (
        rates.filter(F.col("currency_code") == F.lit(base))
        .transform(lambda r: r if start is None else r.filter(F.col("date_update") >= F.lit(start)))
        .transform(lambda r: r if end is None else r.filter(F.col("date_update") <= F.lit(end)))
        .groupBy("date_update", F.col("currency_code_with").alias("currency_from"))
        .agg(F.min("currency_with_div").alias("rate"))
    )


def with_base_rate(totals: DataFrame, rates: DataFrame, start=None, end=None) -> DataFrame:
    """Totals joined to the same day's base rate (NULL when there is none),
    with the converted, rounded ``amount_total``."""
    joined = totals.join(rate_per_key(rates, start, end), ["date_update", "currency_from"], "left")
    converted = F.coalesce(F.col("amount_local") * F.col("rate"), F.col("amount_local"))
    return joined.withColumn("amount_total", round_half_away(converted))


def daily_metrics(eligible: DataFrame, rates: DataFrame, start=None, end=None) -> DataFrame:
    """Mart rows for every day present in ``eligible``."""
    return mart_rows(with_base_rate(currency_totals(sender_day_rollup(eligible)), rates, start, end))


def mart_rows(converted: DataFrame, *more: str) -> DataFrame:
    """The mart's columns, and ``more``, from totals with their converted turnover."""
    return converted.select(
        *more,
        "date_update",
        "currency_from",
        "amount_total",
        "cnt_transactions",
        ratio_half_away(F.col("cnt_transactions"), F.col("cnt_accounts_make_transactions")).alias(
            "avg_transactions_per_account"
        ),
        "cnt_accounts_make_transactions",
    )


def global_metrics(payments: DataFrame, rates: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Mart rows for the days from ``start`` to ``end`` (all days if None)."""
    return daily_metrics(eligible_payments(payments, start, end), rates, start, end)


def converted_turnover(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Local turnover, applied base rate and converted total per day and currency."""
    totals = currency_totals(sender_day_rollup(eligible_payments(payments)))
    return with_base_rate(totals, rates).select(
        "date_update",
        "currency_from",
        F.col("amount_local").cast("bigint").alias("amount_local"),
        F.col("rate").cast(RATE_TYPE).alias("rate"),
        "amount_total",
    )


def tag_currency_counts(payments: DataFrame, day: dt.date) -> DataFrame:
    """Each eligible row of ``day`` with its currency's number of eligible rows.

    The counts, one row per currency, are stored first and sent to the rows
    if they are as few as expected, so raw rows are not shuffled by currency.
    """
    rows = payments.filter(
        (F.col("status") == F.lit(DONE_STATUS))
        & (F.col("account_number_from") > 0)
        & (F.col("account_number_to") > 0)
    )
    for c in _day_bounds(rows, "transaction_dt", day, day, "transaction_date"):
        rows = rows.filter(c)
    rows = rows.select(
        "operation_id",
        "transaction_dt",
        F.col("transaction_dt").cast("date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        "account_number_from",
        "amount",
    )
    counts = rows.groupBy("date_update", "currency_from").agg(
        F.count(F.lit(1)).alias("total_currency_transactions")
    )
    counts = materialize(counts, label="currency-counts")
    if counts.count() <= BROADCAST_ROWS:
        counts = F.broadcast(counts)
    return rows.join(counts, ["date_update", "currency_from"]).select(
        "operation_id",
        "transaction_dt",
        "date_update",
        "currency_from",
        "account_number_from",
        "amount",
        "total_currency_transactions",
    )


def currency_range_summary(payments: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per currency over [start, end]: active days, transactions, distinct
    senders over the whole range and the sum of each day's rounded total."""
    eligible = eligible_payments(payments, start, end)
    rollup = sender_day_rollup(eligible)
    daily = with_base_rate(currency_totals(rollup), rates, start, end)
    per_currency = daily.groupBy("currency_from").agg(
        F.count(F.lit(1)).alias("days_active"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
        F.sum("amount_total").alias("amount_total"),
    )
    senders = (
        rollup.groupBy("currency_from", "account_number_from")
        .agg(F.count(F.lit(1)).alias("_days"))
        .groupBy("currency_from")
        .agg(F.count(F.lit(1)).alias("cnt_accounts_make_transactions"))
    )
    return per_currency.join(senders, "currency_from").select(
        "currency_from",
        F.col("days_active").cast("bigint"),
        F.col("cnt_transactions").cast("bigint"),
        F.col("cnt_accounts_make_transactions").cast("bigint"),
        F.col("amount_total").cast("bigint"),
    )


def approx_active_accounts(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per day and currency.

    One aggregation with fixed-size sketches merged map-side: memory per group
    does not grow with the number of senders."""
    return (
        eligible_payments(payments)
        .groupBy("date_update", "currency_from")
        .agg(F.approx_count_distinct("account_number_from", rsd).cast("double").alias("accounts_estimate"))
    )
