"""Accounts over time: whether they stay active, and where their money goes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.numeric import wall_clock_literal
from paymart.operators.metrics import counts_toward_mart, eligible_payments
from paymart.session import materialize


def account_retention(payments: DataFrame) -> DataFrame:
    """How many accounts that first paid in one week pay again in each later week.

    Weeks begin on Monday. A cohort has a row for every week up to the last one with
    payments, also where none of its accounts paid.
    """
    week = F.date_trunc("week", "date_update").cast("date")
    accounts = eligible_payments(payments).groupBy("account_number_from").agg(F.collect_set(week).alias("weeks"))
    active = (
        accounts.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(F.count(F.lit(1)).alias("active_accounts"))
    )
    active = materialize(active, label="retention")  # a row per pair of weeks
    last = active.agg(F.max("week").alias("last_week"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("active_accounts").alias("cohort_accounts"))
    weeks = F.explode(F.sequence("cohort_week", "last_week", F.expr("interval 7 days"))).alias("week")
    every = cohorts.join(F.broadcast(last), F.col("cohort_week") <= F.col("last_week")).select("cohort_week", "cohort_accounts", weeks)
    return every.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_accounts",
        F.coalesce("active_accounts", F.lit(0).cast("long")).alias("active_accounts"),
    )


def busiest_sender(payments: DataFrame) -> int | None:
    """The account with the most payments that count; the lowest number if several have as many."""
    counted = eligible_payments(payments).groupBy("account_number_from").agg(F.count(F.lit(1)).alias("n"))
    found = counted.orderBy(F.desc("n"), "account_number_from").first()
    return found["account_number_from"] if found else None


def trace_funds(payments: DataFrame, account: int, since: dt.datetime) -> DataFrame:
    """Every account that money sent by ``account`` from ``since`` on may have reached.

    Each payment of a chain is made by the receiver of the one before, at a later time.
    Returns account_number, reached_at (the earliest arrival) and hops (the fewest
    payments, even if a longer chain arrives earlier).

    Each round follows the payments of accounts that were reached, or reached earlier
    than known, in the round before. So there are as many rounds as the longest chain
    needs that brings an arrival forward.
    """
    origin = F.lit(account)
    steps = (
        payments.where(counts_toward_mart() & (F.col("transaction_dt") >= wall_clock_literal(since)))
        .where((F.col("account_number_to") != origin) & (F.col("account_number_from") != F.col("account_number_to")))
        .select(F.col("account_number_from").alias("sender"), F.col("account_number_to").alias("account_number"), "transaction_dt")
        .distinct()
    )
    steps, hops = materialize(steps, label="steps"), 1
    arrival = F.min("transaction_dt").alias("reached_at")
    reached = steps.where(F.col("sender") == origin).groupBy("account_number").agg(arrival)
    reached = materialize(reached.select("*", F.lit(1).alias("hops"), F.lit(True).alias("earlier")), label="reached")
    while not reached.where("earlier").isEmpty():
        hops += 1
        ahead = reached.where("earlier").select(F.col("account_number").alias("sender"), "reached_at")
        onward = steps.join(ahead, "sender").where("transaction_dt > reached_at").groupBy("account_number").agg(arrival)
        both = reached.withColumn("earlier", F.lit(False)).union(onward.select("*", F.lit(hops), F.lit(True)))
        known = F.expr("min(reached_at) filter (where not earlier)").alias("known")
        merged = both.groupBy("account_number").agg(F.min("reached_at").alias("reached_at"), F.min("hops").alias("hops"), known)
        earlier = F.col("known").isNull() | (F.col("reached_at") < F.col("known"))
        reached = materialize(merged.select("account_number", "reached_at", "hops", earlier.alias("earlier")), label="reached")
    return reached.drop("earlier")
