"""Undoing runs, account retention and traced funds, on rows made up for the test."""

import datetime as dt
import random

import pytest

from paymart.operators import accounts
from paymart.plans import jobs
from paymart.plans.ledger import RunLedger
from paymart.schemas import MART, PAYMENTS
from paymart.sources.tables import StopRequested, Warehouse
from tests.test_corrections import EARLY, NEXT, feed, stored
from tests.test_safe_storage import DAY, rates


@pytest.fixture()
def wh(spark, scratch):
    made = Warehouse(spark, f"{scratch}/wh", buckets_per_day=2)
    made.init_tables()
    return made


def test_undone_runs_leave_no_trace(spark, wh):
    lines = feed(spark, (1, "10", DAY, "a", EARLY), (2, "5", NEXT, "a", EARLY), (3, "x", NEXT, "a", EARLY))
    fx, ledger = rates(spark, ("420", "430", str(NEXT), "3")), RunLedger(wh)

    def state(of):
        mart = sorted((r["date_update"], r["amount_total"]) for r in of.read(MART).collect())
        return stored(of), mart, of.read_rejects("payments").count()

    daily = lambda day, **stop: lambda: jobs.daily_run(wh, lines, fx, day, **stop)
    empty, first = ([], [], 0), ([("1", 10)], [(DAY, 10)], 0)
    both = ([("1", 10), ("2", 5)], [(DAY, 10), (NEXT, 15)], 1)
    ledger.run("first", daily(DAY))
    with pytest.raises(StopRequested):
        ledger.run("second", daily(NEXT, stop_at="payments:published"))
    assert state(wh)[0] == both[0] and state(ledger.published()) == first  # readers see nothing of half a run
    ledger.roll_back(0)
    assert state(wh) == state(ledger.published()) == first
    ledger.run("second", daily(NEXT))
    assert state(wh) == state(ledger.published()) == both
    with pytest.raises(ValueError, match="only 2"):
        ledger.roll_back(3)
    assert state(ledger.published()) == both
    ledger.roll_back(1)
    assert state(wh) == state(ledger.published()) == first
    ledger.roll_back(1)
    assert state(wh) == state(RunLedger(wh).published()) == empty
    ledger.run("both", lambda: [daily(day)() for day in (DAY, NEXT)])
    assert state(ledger.published()) == both


def payments(spark, *rows):
    """Payments (sender, receiver, time), completed unless a status is given."""
    full = [(str(i), a, b, 430, "north", *(status or ["done"]), "transfer", 1, at) for i, (a, b, at, *status) in enumerate(rows)]
    return spark.createDataFrame(full, PAYMENTS.schema)


def test_retention_by_week_of_first_payment(spark):
    monday = dt.datetime(2022, 10, 3)
    at = lambda week, day=0: monday + dt.timedelta(days=7 * week + day)
    rows = [(1, 9, at(0)), (1, 9, at(0, 6)), (2, 9, at(0, 3)), (1, 9, at(3)), (3, 9, at(1)), (4, 9, at(2), "queued"), (-5, 9, at(2))]
    found = sorted(map(tuple, accounts.account_retention(payments(spark, *rows)).collect()))
    first, second = at(0).date(), at(1).date()
    assert found == [(first, 0, 2, 2), (first, 1, 2, 0), (first, 2, 2, 0), (first, 3, 2, 1), (second, 0, 1, 1), (second, 1, 1, 0), (second, 2, 1, 0)]
    assert accounts.account_retention(payments(spark)).collect() == []


def reachable(rows, account, since):
    """Earliest arrival and fewest payments per account, by going through all payments in time order."""
    arrivals = {}
    for a, b, at in sorted(rows, key=lambda r: r[2]):
        before = [hops for t, hops in arrivals.get(a, []) if t < at] + [0] * (a == account)
        if at >= since and before:
            arrivals.setdefault(b, []).append((at, min(before) + 1))
    return {b: (min(t for t, _ in found), min(h for _, h in found)) for b, found in arrivals.items() if b != account}


@pytest.mark.parametrize("seed", [1, 2])
def test_traced_funds_against_all_chains(spark, seed):
    pick, start = random.Random(seed), dt.datetime(2022, 10, 1)
    rows = [(pick.randint(1, 25), pick.randint(1, 25), start + dt.timedelta(minutes=pick.randint(0, 60))) for _ in range(90)]
    since = start + dt.timedelta(minutes=5)
    table = payments(spark, *rows, *rows[:9], (1, 99, since, "queued"))
    found = {r["account_number"]: (r["reached_at"], r["hops"]) for r in accounts.trace_funds(table, 1, since).collect()}
    assert found == reachable(rows, 1, since) and max(hops for _, hops in found.values()) > 2
    assert accounts.trace_funds(table, 1000, since).collect() == []
