"""Reporting views on the mart, as the dashboards chart them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_currency_dashboard(mart: DataFrame) -> DataFrame:
    """Per day and currency: turnover, transactions and active accounts, with
    each currency's share of the day's converted turnover and its running
    turnover and transaction count since the first day.  The share is NULL on
    a day whose turnover nets to zero.  Of a key stored twice, one whole row
    counts: that with the larger turnover.

    The mart holds one row per day and currency, so the per-day and
    per-currency windows run over a table whose size is bounded by days
    times currencies, never over raw transactions.
    """
    measures = ["amount_total", "cnt_transactions", "cnt_accounts_make_transactions", "avg_transactions_per_account"]
    per_key = mart.groupBy("date_update", "currency_from").agg(F.max(F.struct(*measures)).alias("_row"))
    per_key = per_key.select("date_update", "currency_from", "_row.*")
    day = Window.partitionBy("date_update")
    running = Window.partitionBy("currency_from").orderBy("date_update").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_key.select(
        "date_update",
        "currency_from",
        "amount_total",
        "cnt_transactions",
        "cnt_accounts_make_transactions",
        "avg_transactions_per_account",
        F.round(F.try_divide("amount_total", F.sum("amount_total").over(day)), 6).alias("turnover_share"),
        F.sum("amount_total").over(running).alias("amount_total_running"),
        F.sum("cnt_transactions").over(running).alias("cnt_transactions_running"),
    )
