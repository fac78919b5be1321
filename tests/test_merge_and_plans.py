"""Upsert semantics, change detection, metric laws and plan shapes.

Rows below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from paymart.operators import metrics as M
from paymart.operators.merge import classify_changes, upsert_rows
from paymart.plans import queries as q
from paymart.schemas import PAYMENTS
from paymart.sources.tables import Warehouse

T = dt.datetime(2022, 10, 1, 9, 0)


def _p(op, amount, status="done", ts=T, src=1):
    return (op, src, 2, 430, "north", status, "transfer", amount, ts)


def test_upsert_keeps_multiplicity_and_adds_new_keys(spark):
    target = spark.createDataFrame([_p("a", 1), _p("a", 1), _p("b", 2), _p("c", 3)], PAYMENTS.schema)
    inc = spark.createDataFrame([_p("a", 10), _p("d", 4), _p("c", 3)], PAYMENTS.schema)
    out = sorted((r["operation_id"], r["amount"]) for r in upsert_rows(target, inc, PAYMENTS).collect())
    assert out == [("a", 10), ("a", 10), ("b", 2), ("c", 3), ("d", 4)]
    again = upsert_rows(upsert_rows(target, inc, PAYMENTS), inc, PAYMENTS)
    assert sorted((r["operation_id"], r["amount"]) for r in again.collect()) == out


def test_upsert_takes_the_last_line_and_moves_each_row_once(spark, scratch):
    target = spark.createDataFrame([_p("a", 1), _p("a", 2), _p(None, 3)], PAYMENTS.schema)
    lines = spark.createDataFrame([(*_p("a", 10), 1), (*_p("a", 11), 2), (*_p("b", 5), 4), (*_p("b", 4), 3), (*_p("b", 5), 4)], "struct<" + ",".join(
        f"{f.name}:{f.dataType.simpleString()}" for f in PAYMENTS.schema) + ",line_no:int>")
    merged = upsert_rows(target, lines, PAYMENTS, ["line_no"])
    assert sorted((r["operation_id"] or "", r["amount"]) for r in merged.collect()) == [("", 3), ("a", 11), ("a", 11), ("b", 5)]
    wh = Warehouse(spark, scratch)
    wh.publish(PAYMENTS, wh.write_days(PAYMENTS, merged), [T.date()])
    assert wh.read(PAYMENTS).count() == 4
    assert _plan(upsert_rows(target, lines, PAYMENTS, ["line_no"])).count(") Exchange\n") == 1


def test_classify_changes_names_columns(spark):
    target = spark.createDataFrame([_p("a", 1), _p("a", 1, status="queued"), _p("c", 3)], PAYMENTS.schema)
    inc = spark.createDataFrame([_p("a", 10), _p("c", 3), _p("d", 4)], PAYMENTS.schema)
    got = {r["operation_id"]: (r["change"], r["changed_columns"]) for r in classify_changes(inc, target, PAYMENTS).collect()}
    assert got == {"a": ("update", ["amount", "status"]), "c": ("unchanged", []), "d": ("insert", [])}


def test_metric_laws(spark, sf001):
    payments, rates = q.payments(spark, sf001), q.fx_rates(spark, sf001)
    day = dt.date(2022, 10, 20)
    tagged = M.tag_currency_counts(payments, day)
    per_currency = {r[0]: r[1] for r in tagged.groupBy("currency_from").agg(F.max("total_currency_transactions")).collect()}
    metrics = {r["currency_from"]: r for r in M.global_metrics(payments, rates, day, day).collect()}
    rollup = M.sender_day_rollup(M.eligible_payments(payments, day, day))
    summed = {r[0]: r[1] for r in rollup.groupBy("currency_from").agg(F.sum("cnt_transactions")).collect()}
    assert per_currency == summed == {c: r["cnt_transactions"] for c, r in metrics.items()}
    # One day of the all-days metrics equals the single-day metrics.
    all_days = {r["currency_from"]: tuple(r) for r in M.global_metrics(payments, rates).filter(F.col("date_update") == day).collect()}
    assert all_days == {c: tuple(r) for c, r in metrics.items()}
    # converted_turnover's total equals the mart's.
    turnover = {(r[0], r[1]): r["amount_total"] for r in M.converted_turnover(payments, rates).collect()}
    mart = {(r[0], r[1]): r["amount_total"] for r in M.global_metrics(payments, rates).collect()}
    assert turnover == mart


def _plan(df):
    import contextlib
    import io

    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_mart_plan_pushes_filters_and_has_no_window_or_python(spark, sf001):
    df = q.global_metrics(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status)" in plan or "EqualTo(status,done)" in plan
    assert "GreaterThanOrEqual(transaction_dt" in plan
    assert "Window" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    # The scan reads only the columns the mart needs.
    assert "country" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "transaction_type" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_conformance_is_code_generated(spark, sf001):
    df = q.conform_payment_feed(spark, sf001)
    plan = _plan(df)
    assert "Python" not in plan
    # Every projection is inside a whole-stage-codegen span (marked with *).
    tree = plan.split("\n\n")[0]
    for line in tree.splitlines():
        if "Project (" in line:
            assert "* Project" in line, line


def test_clustered_layout_keeps_every_row_in_its_day(spark, sf001):
    import os

    out = q.cluster_payments_by_day(spark, sf001)
    base = sorted(tuple(r) for r in q.payments(spark, sf001).collect())
    assert sorted(tuple(r)[:-1] for r in out.collect()) == base
    wrong_day = out.filter(F.col("transaction_dt").cast("date") != F.col("transaction_date")).count()
    assert wrong_day == 0
    # Files of one day hold that day only, sorted by time.
    files = out.inputFiles()
    assert all("transaction_date=" in f for f in files)
    one = [f for f in files if f.endswith(".parquet")][0]
    path = one[len("file:"):] if one.startswith("file:") else one
    day = os.path.basename(os.path.dirname(path)).split("=", 1)[1]
    rows = spark.read.parquet(one).select("transaction_dt").collect()
    times = [r[0] for r in rows]
    assert times == sorted(times) and {t.date().isoformat() for t in times} == {day}
