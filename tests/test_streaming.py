"""Streaming loads over small landed files built by the test.

All lines are made up for the test.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from paymart.operators.metrics import global_metrics
from paymart.schemas import FEED_SCHEMA, FX_RATES, PAYMENTS
from paymart.sources.feeds import land_csv
from paymart.sources.tables import Warehouse
from paymart.streaming import jobs as S

OP1 = "00000000-0000-0000-0000-000000000001"
OP2 = "00000000-0000-0000-0000-000000000002"
CSV_HEADER = [
    "operation_id", "account_number_from", "account_number_to", "currency_code", "country",
    "status", "transaction_type", "amount", "transaction_dt",
]


def _line(op, amount, ts, status="done", source="b1.csv", line_no=2, received=dt.datetime(2022, 10, 2, 12)):
    return {
        "operation_id": op, "account_number_from": "1", "account_number_to": "2", "currency_code": "430",
        "country": "north", "status": status, "transaction_type": "transfer", "amount": amount,
        "transaction_dt": ts, "source_file": source, "line_no": line_no, "received_at": received,
    }


def _land(landing, name, lines, mtime):
    local = landing[len("file:"):] if landing.startswith("file:") else landing
    os.makedirs(local, exist_ok=True)
    path = os.path.join(local, name)
    cols = [f.name for f in FEED_SCHEMA.fields]
    table = pa.table({c: [line[c] for line in lines] for c in cols})
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
    os.utime(path, (mtime, mtime))


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def test_stream_upserts_latest_file_and_stores_rejects_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.init_tables()
    live = S.LiveMart(wh)
    live.initialize()
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    now = dt.datetime.now().timestamp() - 3600
    d1 = dt.datetime(2022, 10, 1, 9)
    _land(landing, "f1.parquet", [
        _line(OP1, "100", "2022-10-01 09:00:00.000", line_no=2),
        _line(OP2, "x", "2022-10-01 09:05:00.000", line_no=3),
    ], now)

    def start():
        return S.start_payment_stream(spark, wh, landing, ckpt, after_upsert=live.refresh)

    _run(start)
    _land(landing, "f2.parquet", [
        _line(OP1, "150", "2022-10-01 09:00:00.000", source="b2.csv", line_no=2, received=dt.datetime(2022, 10, 3)),
        _line(OP1, "175", "2022-10-01 09:00:00.000", source="b2.csv", line_no=3, received=dt.datetime(2022, 10, 3)),
        _line(OP2, "5", "2022-10-01 09:05:00.000", status="blocked", source="b2.csv", line_no=4, received=dt.datetime(2022, 10, 3)),
    ], now + 60)
    _run(start)
    _run(start)  # nothing new: a third start changes nothing

    rows = sorted((r["operation_id"], r["amount"], r["status"], r["transaction_dt"]) for r in wh.read(PAYMENTS).collect())
    assert rows == [(OP1, 175, "done", d1), (OP2, 5, "blocked", dt.datetime(2022, 10, 1, 9, 5))]
    rejects = S.read_stream_rejects(wh).collect()
    assert [(r["source_file"], r["line_no"], r["reasons"]) for r in rejects] == [("b1.csv", 3, ["amount:bad_integer"])]
    fresh = {tuple(r) for r in global_metrics(wh.read(PAYMENTS), wh.read(FX_RATES)).collect()}
    assert {tuple(r) for r in live.read().collect()} == fresh == {(d1.date(), 430, 175, 1, 1, 1)}


def test_watermark_drops_lines_landing_after_the_day_closes(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wm")
    rates = spark.createDataFrame([], FX_RATES.schema)
    handler = S.WatermarkedMetrics(wh, rates, dt.timedelta(hours=12))
    landing, ckpt = f"{scratch}/landing-wm", f"{scratch}/ckpt-wm"
    now = dt.datetime.now().timestamp() - 3600
    _land(landing, "a.parquet", [_line(OP1, "10", "2022-10-01 09:00:00", received=dt.datetime(2022, 10, 1, 23))], now)
    _land(landing, "b.parquet", [
        _line(OP2, "20", "2022-10-01 10:00:00", source="late.csv", received=dt.datetime(2022, 10, 2, 12, 1)),
        _line(OP2, "7", "2022-10-02 10:00:00", source="late.csv", line_no=3, received=dt.datetime(2022, 10, 2, 12, 1)),
    ], now + 60)
    _run(lambda: S.start_watermarked_metrics(spark, handler, landing, ckpt))
    # Day 1 closed at 2022-10-02 12:00, before the second file arrived.
    assert {tuple(r) for r in handler.read().collect()} == {(dt.date(2022, 10, 1), 430, 10, 1, 1, 1)}
    handler.flush()
    assert {tuple(r) for r in handler.read().collect()} == {
        (dt.date(2022, 10, 1), 430, 10, 1, 1, 1),
        (dt.date(2022, 10, 2), 430, 7, 1, 1, 1),
    }


def test_landed_csv_files_are_streamed_with_their_malformed_lines_rejected(spark, scratch):
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(f"{local}/inbox")
    line = "{},1,2,430,north,done,transfer,{},2022-10-01 09:00:00.000"
    for name, lines in {
        "b 1.csv": [line.format(OP1, 100), line.format(OP2, 7) + ",surplus"],
        "b2.csv": [line.format(OP1, 200)],
    }.items():
        with open(f"{local}/inbox/{name}", "w") as out:
            out.write("\n".join([",".join(CSV_HEADER), *lines]) + "\n")
        os.utime(f"{local}/inbox/{name}", (1664700000 + len(lines) * -60,) * 2)
    land_csv(spark, f"{scratch}/inbox", ["b 1.csv", "b2.csv"], f"{scratch}/landing")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.init_tables()
    _run(lambda: S.start_payment_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ckpt"))

    assert [(r["operation_id"], r["amount"]) for r in wh.read(PAYMENTS).collect()] == [(OP1, 200)]
    rejects = S.read_stream_rejects(wh).collect()
    assert [(r["source_file"], r["line_no"]) for r in rejects] == [("b 1.csv", 3)]
    assert rejects[0]["received_at"].year == 2022


def _backlog(scratch, files=3):
    """Files that all landed before the stream starts: each changes one payment and has one bad line."""
    now = dt.datetime.now().timestamp() - 3600
    for i in range(files):
        received = dt.datetime(2022, 10, 2 + i)
        lines = [_line(OP1, str(i), "2022-10-01 09:00:00", source=f"b{i}.csv", line_no=9 - i, received=received),
                 _line(OP2, "x", "2022-10-01 09:00:00", source=f"b{i}.csv", line_no=20, received=received)]
        _land(f"{scratch}/landing", f"{i}.parquet", lines, now + i)
    return f"{scratch}/landing", f"{scratch}/ckpt"


def test_metrics_of_a_backlog_are_refreshed_once(spark, scratch):
    wh, folders, refreshed = Warehouse(spark, f"{scratch}/wh"), _backlog(scratch), []
    wh.init_tables()
    _run(lambda: S.start_payment_stream(spark, wh, *folders, after_upsert=refreshed.append))
    assert refreshed == [[dt.date(2022, 10, 1)]]


def test_payments_of_a_backlog_are_written_once_and_the_latest_file_counts(spark, scratch):
    wh, folders = Warehouse(spark, f"{scratch}/wh"), _backlog(scratch)
    wh.init_tables()
    before = wh.table(PAYMENTS.name).version()
    _run(lambda: S.start_payment_stream(spark, wh, *folders))
    assert [r["amount"] for r in wh.read(PAYMENTS).collect()] == [2]
    assert wh.table(PAYMENTS.name).version() == before + 1


def test_rejects_of_a_backlog_are_counted_in_one_batch(spark, scratch):
    wh, folders = Warehouse(spark, f"{scratch}/wh"), _backlog(scratch)
    _run(lambda: S.start_reject_counts(spark, wh, *folders))
    assert [tuple(r) for r in S.reject_counts(wh).read().collect()] == [(dt.date(2022, 10, 1), "amount:bad_integer", 3, dt.datetime(2022, 10, 4), 0)]


def test_state_of_reject_counts_has_few_parts_whatever_the_session_shuffles(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    landing, checkpoint = _backlog(scratch)
    _run(lambda: S.start_reject_counts(spark, Warehouse(spark, f"{scratch}/wh"), landing, checkpoint))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before != str(S.COUNT_PARTS)
    state = f"{checkpoint.removeprefix('file:')}/state/0"
    assert len([part for part in os.listdir(state) if part.isdigit()]) == S.COUNT_PARTS


def test_days_of_a_backlog_close_in_one_batch(spark, scratch):
    folders = _backlog(scratch)
    handler = S.WatermarkedMetrics(Warehouse(spark, f"{scratch}/wh"), spark.createDataFrame([], FX_RATES.schema), dt.timedelta(hours=30))
    _run(lambda: S.start_watermarked_metrics(spark, handler, *folders))
    # The second file came in time, the third after the day had closed.
    assert [tuple(r) for r in handler.read().collect()] == [(dt.date(2022, 10, 1), 430, 1, 1, 1, 1)]
    assert spark.read.parquet(handler.clock_path).count() == 1


def test_rejects_of_a_backlog_are_stored_in_one_batch(spark, scratch):
    wh, folders = Warehouse(spark, f"{scratch}/wh"), _backlog(scratch)
    _run(lambda: S.start_payment_stream(spark, wh, *folders, upsert=False))
    found = S.read_stream_rejects(wh).orderBy("source_file").collect()
    assert [(r["source_file"], r["line_no"], r["batch_id"]) for r in found] == [(f"b{i}.csv", 20, 0) for i in range(3)]
