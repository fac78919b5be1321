"""Hand-computed cases: first load, redelivery, restart and range equivalence.

All rows here are made up for the test (invented operations and rates).
"""

import datetime as dt
import os

import pytest

from paymart.plans import jobs
from paymart.schemas import FX_RATES, MART, PAYMENTS
from paymart.sources.feeds import read_batch_csv, read_rates_csv
from paymart.sources.tables import StopRequested, Warehouse

D1, D2 = dt.date(2022, 10, 1), dt.date(2022, 10, 2)

RATES = """currency_code,currency_code_with,date_update,currency_with_div
420,430,2022-10-01,0.950
420,410,2022-10-01,1.250
420,460,2022-10-01,0.500
450,420,2022-10-01,2.000
420,430,2022-10-02,0.900
"""

FIRST = """operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt
00000000-0000-0000-0000-000000000001,1,2,430,north,done,transfer,100,2022-10-01 00:00:00.000
00000000-0000-0000-0000-000000000002,1,3,430,north,done,transfer,200,2022-10-01 10:00:00.000
00000000-0000-0000-0000-000000000003,1,2,430,north,done,refund,-50,2022-10-01 11:00:00.000
00000000-0000-0000-0000-000000000004,2,1,430,south,done,transfer,10,2022-10-01 12:00:00.000
00000000-0000-0000-0000-000000000005,2,3,430,south,done,transfer,10,2022-10-01 23:59:59.999
00000000-0000-0000-0000-000000000006,3,1,420,west,queued,transfer,500,2022-10-01 08:00:00.000
00000000-0000-0000-0000-000000000006,3,1,420,west,done,transfer,500,2022-10-01 08:00:05.000
00000000-0000-0000-0000-000000000007,4,1,410,east,done,refund,-10,2022-10-01 09:00:00.000
00000000-0000-0000-0000-000000000008,5,1,450,east,done,transfer,70,2022-10-01 09:30:00.000
00000000-0000-0000-0000-000000000009,-1,1,430,north,done,transfer,999,2022-10-01 13:00:00.000
00000000-0000-0000-0000-000000000010,1,0,430,north,done,transfer,999,2022-10-01 14:00:00.000
00000000-0000-0000-0000-000000000011,1,2,430,north,done,transfer,1000,2022-10-02 00:00:00.000
"""

REDELIVERY = """operation_id,account_number_from,account_number_to,currency_code,country,status,transaction_type,amount,transaction_dt
00000000-0000-0000-0000-000000000001,1,2,430,north,done,transfer,100,2022-10-01 00:00:00.000
00000000-0000-0000-0000-000000000002,1,3,430,north,done,transfer,300,2022-10-01 10:00:00.000
00000000-0000-0000-0000-000000000008,5,1,450,east,blocked,transfer,70,2022-10-01 09:30:00.000
00000000-0000-0000-0000-000000000012,6,1,430,north,done,transfer,30,2022-10-01 15:00:00.000
"""

MART_AFTER_FIRST = {
    (D1, 410, -13, 1, 1, 1),
    (D1, 420, 500, 1, 1, 1),
    (D1, 430, 257, 5, 3, 2),
    (D1, 450, 70, 1, 1, 1),
    (D2, 430, 900, 1, 1, 1),
}

MART_AFTER_REDELIVERY = {
    (D1, 410, -13, 1, 1, 1),
    (D1, 420, 500, 1, 1, 1),
    (D1, 430, 380, 6, 2, 3),
    (D1, 450, 70, 1, 1, 1),
    (D2, 430, 900, 1, 1, 1),
}


def _write(root, name, text):
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, name), "w") as fh:
        fh.write(text)


@pytest.fixture()
def delivered(spark, scratch):
    _write(scratch, "transactions_batch_1.csv", FIRST)
    _write(scratch, "redelivery.csv", REDELIVERY)
    _write(scratch, "currencies_history.csv", RATES)
    return scratch


def _empty_warehouse(spark, scratch, name="wh"):
    wh = Warehouse(spark, f"{scratch}/{name}")
    wh.init_tables()
    return wh


def _mart(wh):
    return {tuple(r) for r in wh.read(MART).collect()}


def test_first_load_then_redelivery(spark, delivered, scratch):
    feed = read_batch_csv(spark, delivered, ["transactions_batch_1.csv"])
    rates = read_rates_csv(spark, delivered, ["currencies_history.csv"])
    wh = _empty_warehouse(spark, scratch)
    jobs.daily_run(wh, feed, rates, D1)
    jobs.daily_run(wh, feed, rates, D2)
    assert _mart(wh) == MART_AFTER_FIRST
    assert wh.read(PAYMENTS).count() == 12

    again = read_batch_csv(spark, delivered, ["redelivery.csv"])
    jobs.daily_run(wh, again, rates, D1)
    assert wh.read(PAYMENTS).count() == 13
    assert _mart(wh) == MART_AFTER_REDELIVERY
    # A repeated run changes nothing.
    jobs.daily_run(wh, again, rates, D1)
    assert wh.read(PAYMENTS).count() == 13
    assert _mart(wh) == MART_AFTER_REDELIVERY


def test_backfill_equals_daily_runs(spark, delivered, scratch):
    feed = read_batch_csv(spark, delivered, ["transactions_batch_1.csv"])
    rates = read_rates_csv(spark, delivered, ["currencies_history.csv"])
    daily = _empty_warehouse(spark, scratch, "daily")
    for day in (D1, D2):
        jobs.daily_run(daily, feed, rates, day)
    ranged = _empty_warehouse(spark, scratch, "ranged")
    jobs.backfill(ranged, feed, rates, D1, D2)
    assert _mart(ranged) == _mart(daily) == MART_AFTER_FIRST
    for spec in (PAYMENTS, FX_RATES):
        assert sorted(map(tuple, ranged.read(spec).collect())) == sorted(map(tuple, daily.read(spec).collect()))
    assert sorted(map(tuple, ranged.read_rejects("payments").collect())) == sorted(
        map(tuple, daily.read_rejects("payments").collect())
    )


@pytest.mark.parametrize("stop_at", ["payments:staged", "payments:published", "fx_rates:increment", "mart_metrics:staged"])
def test_backfill_resumes_after_stop(spark, delivered, scratch, stop_at):
    feed = read_batch_csv(spark, delivered, ["transactions_batch_1.csv"])
    rates = read_rates_csv(spark, delivered, ["currencies_history.csv"])
    wh = _empty_warehouse(spark, scratch)
    with pytest.raises(StopRequested):
        jobs.backfill(wh, feed, rates, D1, D2, stop_at=stop_at)
    jobs.backfill(wh, feed, rates, D1, D2)
    assert _mart(wh) == MART_AFTER_FIRST
    assert wh.read(PAYMENTS).count() == 12


def test_conflicting_rows_fail_before_any_write(spark, delivered, scratch):
    # Made-up batch: the same operation and time delivered with two amounts.
    _write(scratch, "conflict.csv", FIRST + FIRST.splitlines()[2].replace(",200,", ",201,") + "\n")
    feed = read_batch_csv(spark, delivered, ["conflict.csv"])
    wh = _empty_warehouse(spark, scratch)
    with pytest.raises(ValueError, match="conflicting"):
        jobs.import_transactions_day(wh, feed, D1)
    assert wh.read(PAYMENTS).count() == 0
    # In a range, the conflicting day fails alone and the other day loads.
    rates = read_rates_csv(spark, delivered, ["currencies_history.csv"])
    reports = jobs.backfill_import(wh, feed, rates, D1, D2)
    assert reports[0].failed_days == (D1,)
    assert {r["transaction_dt"].date() for r in wh.read(PAYMENTS).collect()} == {D2}


def test_strict_import_writes_nothing_when_lines_are_rejected(spark, delivered, scratch):
    # Made-up batch with one unreadable amount.
    _write(scratch, "bad.csv", FIRST + "00000000-0000-0000-0000-000000000099,1,2,430,north,done,transfer,x,2022-10-01 01:00:00\n")
    feed = read_batch_csv(spark, delivered, ["bad.csv"])
    wh = _empty_warehouse(spark, scratch)
    with pytest.raises(ValueError, match="1 line"):
        jobs.import_transactions_day(wh, feed, D1, strict=True)
    assert wh.read(PAYMENTS).count() == 0
    assert wh.read_rejects("payments").count() == 0
    jobs.import_transactions_day(wh, feed, D1)
    rej = wh.read_rejects("payments").collect()
    assert [(r["line_no"], r["reasons"]) for r in rej] == [(14, ["amount:bad_integer"])]


def test_rejects_of_a_load_day_are_replaced_on_rerun(spark, delivered, scratch):
    # Made-up line with no readable date: in scope on every load day.
    _write(scratch, "undated.csv", FIRST + "00000000-0000-0000-0000-000000000098,1,2,430,north,done,transfer,5,junk\n")
    feed = read_batch_csv(spark, delivered, ["undated.csv"])
    rates = read_rates_csv(spark, delivered, ["currencies_history.csv"])
    wh = _empty_warehouse(spark, scratch)
    jobs.backfill_import(wh, feed, rates, D1, D2)
    jobs.import_day(wh, feed, rates, D1)
    rej = [(r["load_day"], r["line_no"], tuple(r["reasons"])) for r in wh.read_rejects("payments").collect()]
    assert sorted(rej) == [(D1, 14, ("transaction_dt:bad_timestamp",)), (D2, 14, ("transaction_dt:bad_timestamp",))]


def test_import_day_report(spark, delivered, scratch):
    feed = read_batch_csv(spark, delivered, ["transactions_batch_1.csv"])
    rates = read_rates_csv(spark, delivered, ["currencies_history.csv"])
    wh = _empty_warehouse(spark, scratch)
    jobs.daily_run(wh, feed, rates, D1)
    again = read_batch_csv(spark, delivered, ["redelivery.csv"])
    pay, fx = jobs.import_day(wh, again, rates, D1)
    assert (pay.lines_in_scope, pay.rejected, pay.increment_rows) == (4, 0, 4)
    assert (pay.inserted, pay.updated, pay.unchanged) == (1, 2, 1)
    assert (fx.increment_rows, fx.inserted, fx.updated, fx.unchanged) == (4, 0, 0, 4)
