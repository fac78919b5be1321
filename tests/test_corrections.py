"""Landing, withdrawing and previewing files, the mart's history, and the reports built on them, on hand-computed rows.

All lines are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paymart.operators import active_accounts
from paymart.plans import corrections, history, jobs
from paymart.schemas import FEED_SCHEMA, FX_RATES, MART, PAYMENT_FIELDS, PAYMENTS
from paymart.sources import feeds
from paymart.sources.tables import Warehouse
from paymart.streaming import jobs as S
from tests.test_safe_storage import DAY, OP, rates
from tests.test_streaming import _land, _line, _run

NEXT = DAY + dt.timedelta(days=1)
EARLY, LATE = dt.datetime(2022, 10, 3), dt.datetime(2022, 10, 4)


def feed(spark, *lines):
    """Lines (operation, amount, day, file, arrival)."""
    rows = [_line(OP + str(op), amount, f"{day} 09:00:00", source=name, line_no=i + 2, received=at) for i, (op, amount, day, name, at) in enumerate(lines)]
    return spark.createDataFrame([[r[f.name] for f in FEED_SCHEMA] for r in rows], FEED_SCHEMA)


@pytest.fixture()
def wh(spark, scratch):
    made = Warehouse(spark, f"{scratch}/wh", buckets_per_day=2)
    made.init_tables()
    return made


def stored(wh):
    return sorted((r["operation_id"][-1], r["amount"]) for r in wh.read(PAYMENTS).collect())


def test_withdrawn_file_leaves_no_trace_until_delivered_again(spark, wh):
    jobs.merge_whole_feed(wh, PAYMENTS, feed(spark, (1, "10", DAY, "old.csv", EARLY)))
    before = wh.table("payments").version()
    lines = feed(
        spark, (1, "99", DAY, "in/bad.csv", LATE), (2, "5", DAY, "in/bad.csv", LATE), (3, "7", DAY, "good.csv", EARLY),
        (3, "8", DAY, "in/bad.csv", LATE), (4, "4", NEXT, "good.csv", EARLY), (5, "x", DAY, "in/bad.csv", LATE), (6, "x", DAY, "good.csv", EARLY),
    )
    preview = corrections.preview_file(lines, wh.read(PAYMENTS), wh.read(FX_RATES), "bad.csv").collect()
    assert [(r["date_update"], r["old_amount_total"], r["new_amount_total"]) for r in preview] == [(DAY, 10, 112)]
    jobs.merge_whole_feed(wh, PAYMENTS, lines, latest=True)
    assert stored(wh) == [("1", 99), ("2", 5), ("3", 8), ("4", 4)]
    assert corrections.withdraw_file(wh, lines, "bad.csv", before) == [DAY]
    assert stored(wh) == [("1", 10), ("3", 7), ("4", 4)]
    assert [(r["date_update"], r["amount_total"]) for r in wh.read(MART).collect()] == [(DAY, 17)]
    assert [r["source_file"] for r in wh.read_rejects("payments").collect()] == ["good.csv"]
    version = wh.table("payments").version()
    assert corrections.withdraw_file(wh, lines, "bad.csv", before) == corrections.withdraw_file(wh, lines, "none.csv", before) == []
    assert wh.table("payments").version() == version
    again = feed(spark, (2, "6", DAY, "in/bad.csv", LATE + dt.timedelta(days=1)))
    jobs.merge_whole_feed(wh, PAYMENTS, lines.union(again), latest=True)
    assert stored(wh) == [("1", 10), ("2", 6), ("3", 7), ("4", 4)]


def test_history_keeps_each_version_once(spark, wh):
    lines = feed(spark, (1, "10", DAY, "a.csv", EARLY), (2, "1", NEXT, "a.csv", EARLY), (1, "12", DAY, "b.csv", LATE), (2, "1", NEXT, "b.csv", LATE))
    kept = history.replay_deliveries(wh, lines, rates(spark, ("420", "430", str(NEXT), "3"), ("430", "420", str(DAY), "9")))
    wanted = [(1, "payments", EARLY, DAY, 10), (1, "payments", EARLY, NEXT, 1), (2, "payments", LATE, DAY, 12), (3, "rates", None, NEXT, 3)]
    versions = lambda: sorted((r["run"], r["cause"], r["received_at"], r["date_update"], r["amount_total"]) for r in kept.read().collect())
    assert versions() == wanted
    kept.record(3, "rates", None, [NEXT])  # as a run that is repeated after a stop
    assert versions() == wanted


def test_history_of_many_deliveries_writes_payments_once(spark, wh):
    jobs.merge_whole_feed(wh, PAYMENTS, feed(spark, (1, "10", DAY, "old.csv", EARLY), (2, "5", DAY, "old.csv", EARLY)))
    version, at = wh.table("payments").version(), [LATE + dt.timedelta(days=i) for i in range(3)]
    # The second delivery comes back to an earlier amount, the third repeats it and adds a line.
    lines = feed(spark, (1, "12", DAY, "a.csv", at[0]), (1, "11", DAY, "b.csv", at[1]), (1, "10", DAY, "b.csv", at[1]), (1, "10", DAY, "c.csv", at[2]), (3, "1", NEXT, "c.csv", at[2]))
    kept = history.replay_deliveries(wh, lines, rates(spark))
    found = sorted((r["run"], r["date_update"], r["amount_total"], r["cnt_transactions"], r["cnt_accounts_make_transactions"]) for r in kept.read().collect())
    assert found == [(1, DAY, 17, 2, 1), (2, DAY, 15, 2, 1), (3, NEXT, 1, 1, 1)]
    assert sorted((r["date_update"], r["amount_total"]) for r in wh.read(MART).collect()) == [(DAY, 15), (NEXT, 1)]
    assert stored(wh) == [("1", 10), ("2", 5), ("3", 1)] and wh.table("payments").version() == version + 1


def test_files_land_once_and_wrong_headers_are_all_named(spark, scratch):
    local = scratch.removeprefix("file:")
    os.makedirs(f"{local}/in")
    line = f"{OP}1,1,2,430,\"north\nsouth\",done,transfer,5,2022-10-01 00:00:00\n"
    good, short = ",".join(PAYMENT_FIELDS), ",".join(PAYMENT_FIELDS[:-1])
    for name, header in {"a 1%.csv": good, "b.csv": good, "short.csv": short, "other.csv": good.replace("status", "state")}.items():
        with open(f"{local}/in/{name}", "w") as out:
            out.write(f"{header}\n{line}{line}")
    arrivals = {"a 1%.csv": EARLY, "b.csv": LATE}
    land = lambda *names: feeds.land_csv(spark, f"{scratch}/in", names, f"{scratch}/landed", arrivals=arrivals)
    assert land("a 1%.csv") == ["a 1%.csv"] and land("a 1%.csv", "b.csv") == ["b.csv"] and land("b.csv", "a 1%.csv") == []
    with pytest.raises(feeds.HeaderMismatchError, match="(?s)short.csv.*other.csv|other.csv.*short.csv"):
        land("short.csv", "b.csv", "other.csv")
    found = sorted((r["source_file"], r["line_no"], r["received_at"], r["country"]) for r in feeds.read_landed(spark, f"{scratch}/landed").collect())
    assert found == [(name, n, at, "north\nsouth") for name, at in arrivals.items() for n in (2, 3)]


def test_reject_counts_go_on_after_a_stop(spark, scratch, wh):
    for i, (amount, at) in enumerate([("x", EARLY), ("y", LATE)]):
        _land(f"{scratch}/in", f"{i}.parquet", [_line(OP + "1", amount, f"{DAY}", received=at), _line("bad", amount, "never", received=at)], 1_600_000_000 + i)
        _run(lambda: S.start_reject_counts(spark, wh, f"{scratch}/in", f"{scratch}/counts"))
        found = {(r["business_day"], r["reason"]): (r["lines"], r["last_received_at"]) for r in S.reject_counts(wh).read().collect()}
        assert found == {
            (DAY, "amount:bad_integer"): (i + 1, at), (None, "amount:bad_integer"): (i + 1, at),
            (None, "operation_id:bad_uuid"): (i + 1, at), (None, "transaction_dt:bad_timestamp"): (i + 1, at),
        }


def test_active_accounts_of_periods_from_daily_summaries(spark, wh):
    line = lambda i, day, sender: _line(OP + str(i), "1", f"{day} 09:00:00", line_no=i) | {"account_number_from": str(sender)}
    rows = [line(1, DAY, 1), line(2, DAY, 2), line(3, DAY + dt.timedelta(days=8), 1)]
    jobs.merge_whole_feed(wh, PAYMENTS, spark.createDataFrame([[r[f.name] for f in FEED_SCHEMA] for r in rows], FEED_SCHEMA))
    active_accounts.refresh_summaries(wh)
    found = active_accounts.rolling_active_accounts(active_accounts.summary_table(wh).read())
    by_day = {(r["date_update"] - DAY).days: (r["active_7_days"], r["active_28_days"]) for r in found.where(F.col("currency_from").isNull()).collect()}
    assert by_day == {**{i: (2, 2) for i in range(7)}, 7: (0, 2), 8: (1, 2)} and found.count() == 18
    held = active_accounts.summary_table(wh).parts()
    active_accounts.refresh_summaries(wh, [DAY])
    assert [day for day, write in active_accounts.summary_table(wh).parts().items() if held[day] != write] == [str(DAY)]


def test_tables_and_twins_are_described_and_laid_out_alike(spark, wh):
    jobs.merge_whole_feed(wh, PAYMENTS, feed(spark, (1, "1", DAY, "a", EARLY), (2, "2", NEXT, "a", EARLY)))
    assert set(wh.table("payments_inc").parts()) == set(wh.table("payments").parts()) == {str(DAY), str(NEXT)}
    wh.init_tables()
    sizes = {(r["table_name"], r["row_count"]) for r in wh.describe().collect()}
    assert sizes == {("payments", 2), ("payments_inc", 2), *((n + t, 0) for n in ("fx_rates", "mart_metrics") for t in ("", "_inc"))}
    wh.init_tables(reset=True)
    assert {r["row_count"] for r in wh.describe().collect()} == {0}
