"""Stopped runs, refused feeds and read errors never lose or revert stored data.

All lines are made up for the test.
"""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from paymart.functions.numeric import ratio_half_away
from paymart.operators import validate as V
from paymart.plans import jobs
from paymart.plans.dashboards import daily_currency_dashboard
from paymart.schemas import FEED_SCHEMA, FX_RATES, MART, PAYMENTS, RATE_FEED_SCHEMA
from paymart.sources import versions
from paymart.sources.feeds import read_batch_csv
from paymart.sources.tables import StopRequested, Warehouse
from paymart.streaming import jobs as S
from tests.test_streaming import _land, _line, _run

DAY = dt.date(2022, 10, 1)
OP = "00000000-0000-0000-0000-00000000000"


def feed(spark, *lines):
    rows = [_line(OP + str(op), amount, f"{day} 09:00:00.000", line_no=i + 2) for i, (op, amount, day) in enumerate(lines)]
    return spark.createDataFrame([[r[f.name] for f in FEED_SCHEMA] for r in rows], FEED_SCHEMA)


def rates(spark, *lines):
    names = [f.name for f in RATE_FEED_SCHEMA]
    rows = [dict(zip(("currency_code", "currency_code_with", "date_update", "currency_with_div"), x)) for x in lines]
    rows = [r | {"source_file": "rates.csv", "line_no": i + 2} for i, r in enumerate(rows)]
    return spark.createDataFrame([[r[n] for n in names] for r in rows], RATE_FEED_SCHEMA)


@pytest.fixture()
def wh(spark, scratch):
    made = Warehouse(spark, f"{scratch}/wh", buckets_per_day=2)
    made.init_tables()
    return made


def amounts(wh):
    return sorted(r["amount"] for r in wh.read(PAYMENTS).collect())


def test_read_error_does_not_empty_tables(spark, wh, monkeypatch):
    jobs.import_transactions_day(wh, feed(spark, (1, "100", DAY)), DAY)

    def broken(read):
        raise OSError("storage does not answer")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "read_if_there", broken)
        with pytest.raises(OSError):
            wh.init_tables()
    wh.init_tables()
    assert amounts(wh) == [100]


def test_refused_run_does_not_bring_old_rows_back(spark, wh):
    clash = rates(spark, ("420", "430", "2022-10-01", "2"), ("420", "430", "2022-10-01", "3"))
    with pytest.raises(V.ConflictingRowsError):
        jobs.import_day(wh, feed(spark, (1, "100", DAY)), clash, DAY)
    jobs.import_transactions_day(wh, feed(spark, (1, "200", DAY)), DAY)
    good = rates(spark, ("420", "430", "2022-10-01", "2"))
    loaded = jobs.import_day(wh, feed(spark, (1, "200", DAY)), good, DAY)
    assert amounts(wh) == [200]
    assert [(r.lines_in_scope, r.unchanged, r.inserted) for r in loaded] == [(1, 1, 0), (1, 0, 1)]


def test_latest_line_counts_in_a_daily_import(spark, wh):
    lines = feed(spark, (1, "1", DAY), (1, "3", DAY), (1, "2", DAY))
    loaded = jobs.import_day(wh, lines, rates(spark, ("420", "430", "2022-10-01", "2")), DAY)
    assert wh.read(FX_RATES).count() == 1 and amounts(wh) == [2]
    assert [(r.lines_in_scope, r.increment_rows) for r in loaded] == [(3, 1), (1, 1)]


def test_rates_conflict_does_not_stop_payments(spark, wh):
    clash = rates(spark, ("420", "430", "2022-10-01", "2"), ("420", "430", "2022-10-01", "3"))
    with pytest.raises(V.ConflictingRowsError):
        jobs.import_day(wh, feed(spark, (1, "1", DAY)), clash, DAY)
    assert wh.read(FX_RATES).count() == 0 and amounts(wh) == [1]


def test_strict_import_reports_rejects_before_conflicts(spark, wh):
    with pytest.raises(V.RejectedLinesError, match="1 line"):
        jobs.import_transactions_day(wh, feed(spark, (1, "1", DAY), (1, "2", DAY), (2, "x", DAY)), DAY, strict=True)


def test_stopped_run_changes_nothing_whatever_the_clock_says(spark, wh, monkeypatch):
    with pytest.raises(StopRequested):
        jobs.import_transactions_day(wh, feed(spark, (1, "100", DAY)), DAY, stop_at="payments:staged")
    assert amounts(wh) == []

    clock = SimpleNamespace(now=lambda: dt.datetime.now() - dt.timedelta(hours=1))  # put back by an hour
    for module in ("paymart.plans.runs", "paymart.sources.tables"):
        monkeypatch.setattr(f"{module}.dt", SimpleNamespace(**vars(dt) | {"datetime": clock}))
    jobs.import_transactions_day(wh, feed(spark, (1, "200", DAY)), DAY)
    jobs.import_transactions_day(wh, feed(spark, (2, "5", DAY + dt.timedelta(days=1))), DAY + dt.timedelta(days=1))
    assert amounts(wh) == [5, 200]


def test_reader_sees_a_whole_version_during_a_replacement(spark, wh):
    other = DAY + dt.timedelta(days=1)
    jobs.merge_whole_feed(wh, PAYMENTS, feed(spark, (1, "1", DAY), (2, "2", other)))
    before, version = wh.read(PAYMENTS), wh.table("payments").version()
    write = wh.write_days(PAYMENTS, feed(spark, (1, "7", DAY), (2, "8", other)).transform(V.conform_payment_feed))
    assert amounts(wh) == [1, 2]
    wh.publish(PAYMENTS, write, [DAY, other])
    assert amounts(wh) == [7, 8] and sorted(r["amount"] for r in before.collect()) == [1, 2]
    wh.publish(PAYMENTS, wh.write_days(PAYMENTS, wh.read(PAYMENTS).limit(0)), [DAY])
    assert amounts(wh) == [8]
    assert sorted(r["amount"] for r in wh.table("payments").read(version=version).collect()) == [1, 2]


def test_stopped_restatement_still_reaches_the_mart(spark, wh):
    jobs.daily_run(wh, feed(spark, (1, "100", DAY)), rates(spark, ("420", "430", "2022-10-01", "1")), DAY)
    corrected = rates(spark, ("420", "430", "2022-10-01", "2"))
    with pytest.raises(StopRequested):
        jobs.restate_rate_corrections(wh, corrected, stop_at="mart_metrics:staged")
    assert jobs.restate_rate_corrections(wh, corrected) == [DAY]
    assert [r["amount_total"] for r in wh.read(MART).collect()] == [200]


def test_range_job_names_days_it_left_out(spark, wh):
    other = DAY + dt.timedelta(days=1)
    lines = feed(spark, (1, "1", DAY), (1, "2", DAY), (2, "7", other))
    since = dt.datetime(2022, 1, 1)
    assert jobs.refresh_touched_days(wh, lines, rates(spark, ("420", "430", "2022-10-01", "2")), since) == [other]
    failed = jobs.failed_days(wh, f"refresh_touched:{since.isoformat()}").collect()
    assert [(r["table_name"], r["day"]) for r in failed] == [("payments", DAY)]


def test_whole_feed_keeps_rejects_of_days_without_valid_lines(spark, wh):
    other = DAY + dt.timedelta(days=1)
    jobs.merge_whole_feed(wh, PAYMENTS, feed(spark, (1, "1", DAY), (2, "x", other), (3, "9", "no day")))
    rejected = sorted((r["load_day"], r["line_no"]) for r in wh.read_rejects("payments").collect())
    assert rejected == [(DAY, 4), (other, 3)]


def test_import_writes_only_its_day(spark, scratch):
    other = DAY + dt.timedelta(days=1)
    full = Warehouse(spark, f"{scratch}/full")
    full.init_tables()
    jobs.merge_whole_feed(full, PAYMENTS, feed(spark, (1, "1", DAY), (2, "2", other)))
    over = Warehouse(spark, f"{scratch}/over", base={"payments": full.read(PAYMENTS)})
    jobs.import_transactions_day(over, feed(spark, (3, "3", DAY)), DAY)
    assert set(over.table("payments").parts()) == {str(DAY)}
    assert amounts(over) == [1, 2, 3] and amounts(full) == [1, 2]


@pytest.mark.parametrize("column,value", [
    ("operation_id", OP + "1\n"), ("amount", "12\n"), ("transaction_dt", "2022-10-01\n"),
])
def test_trailing_line_break_is_rejected(spark, column, value):
    line = _line(OP + "1", "1", "2022-10-01") | {column: value}
    rows = spark.createDataFrame([[line[f.name] for f in FEED_SCHEMA]], FEED_SCHEMA)
    (row,) = V.conform_payment_feed(rows).collect()
    assert row[column] is None and row["reasons"][0].startswith(column)


def test_surplus_field_is_rejected_and_file_name_is_plain(spark, scratch):
    local = scratch.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    header = ",".join(V.PAYMENT_FIELDS)
    good = f"{OP}1,1,2,430,north,done,transfer,5,2022-10-01 00:00:00"
    with open(f"{local}/b+ 1.csv", "w") as out:
        out.write(f"{header}\n{good}\n{good.replace(OP + '1', OP + '2')},more\n")
    rows = V.conform_payment_feed(read_batch_csv(spark, scratch, ["b+ 1.csv"])).orderBy("line_no").collect()
    assert [r["source_file"] for r in rows] == ["b+ 1.csv"] * 2
    assert [r["reasons"] for r in rows] == [[], ["line:field_count"]]


def test_mean_is_rounded_once(spark):
    rows = spark.createDataFrame([(2_500_002, 1_000_001), (5, 2), (7, 5)], "n long, d long")
    assert [r[0] for r in rows.select(ratio_half_away(rows.n, rows.d)).collect()] == [2, 3, 1]


def test_dashboard_with_zero_turnover_and_repeated_key(spark):
    rows = [(DAY, 1, 10, 2, 1, 2), (DAY, 2, -10, 1, 1, 1), (DAY, 1, 9, 8, 1, 8)]
    mart = spark.createDataFrame(rows, "date_update date, currency_from long, amount_total long, cnt_transactions long, "
                                 "avg_transactions_per_account long, cnt_accounts_make_transactions long")
    got = daily_currency_dashboard(mart).orderBy("currency_from").collect()
    assert [(r["amount_total"], r["cnt_transactions"], r["turnover_share"]) for r in got] == [(10, 2, None), (-10, 1, None)]


def test_streams_load_old_files_and_keep_their_rejects_apart(spark, scratch, wh):
    for name, stamp in (("new", 1_600_000_000), ("old", 0)):
        _land(f"{scratch}/in", f"{name}.parquet", [_line(OP + "1", "x", f"{DAY}", source=name)], stamp)
    for checkpoint in ("a", "b"):
        _run(lambda: S.start_payment_stream(spark, wh, f"{scratch}/in", f"{scratch}/{checkpoint}"))
    assert sorted(r["source_file"] for r in S.read_stream_rejects(wh).collect()) == ["new", "new", "old", "old"]


def test_day_stays_open_until_its_last_instant_has_passed(spark, scratch, wh):
    closes = dt.datetime(2022, 10, 3)
    for i in (1, 2):
        _land(f"{scratch}/in", f"{i}.parquet", [_line(OP + str(i), "5", f"{DAY}", received=closes)], 1_600_000_000 + i)
    handler = S.WatermarkedMetrics(wh, wh.read(FX_RATES), dt.timedelta(days=1))
    _run(lambda: S.start_watermarked_metrics(spark, handler, f"{scratch}/in", f"{scratch}/ckpt"))
    handler.flush()
    assert [r["cnt_transactions"] for r in handler.read().collect()] == [2]
