"""Runs of jobs: their log, and the replacement of table days.

A run that stopped, for whatever reason, is followed by a complete new one on
the feeds given then.  That is safe because every write replaces its target,
all at once.  The log tells which days each step staged and published, and
which days failed.  Plans that can only
be made before the first write are kept in it until a run finishes.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from paymart.operators.merge import upsert_rows
from paymart.session import shared_dir
from paymart.sources.tables import StopRequested, Warehouse


class Run:
    def __init__(self, wh: Warehouse, job: str, stop_at: str | None = None):
        self.wh = wh
        self.job = job
        self.stop_at = stop_at
        # A job's log holds a handful of marks: collect, then order locally.
        rows = sorted(
            wh.run_log(job).select("attempt", "step", "state", "detail", "at").collect(),
            key=lambda r: r["at"],
        )
        attempts: dict[str, list] = {}
        for r in rows:
            attempts.setdefault(r["attempt"], []).append(r)
        last = rows[-1]["attempt"] if rows else None
        finished = any(r["step"] == "job" for r in attempts.get(last, []))
        #: Details that the last run left, if it did not finish.
        self.left = {} if finished else {r["step"]: json.loads(r["detail"] or "{}") for r in attempts.get(last, [])}
        self.attempt = f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self.details: dict[str, dict] = {}
        slug = "".join(ch if ch.isalnum() else "_" for ch in job)
        self.stage_root = f"{shared_dir(wh.spark)}/paymart-staging/{slug}/{self.attempt}"

    def plan_days(self, days) -> list[dt.date]:
        """Record the days a job is about to change, with those an unfinished run left over."""
        left = [dt.date.fromisoformat(d) for d in self.left.get("plan", {}).get("days", [])]
        days = sorted({*days, *left})
        self.mark("plan", "made", {"days": [d.isoformat() for d in days]})
        return days

    def mark(self, step: str, state: str, detail: dict | None = None) -> None:
        self.wh.mark(self.job, self.attempt, step, state, detail)
        self.details[step] = detail or {}

    def stage_path(self, step: str) -> str:
        return f"{self.stage_root}/{step}"

    def checkpoint_stop(self, label: str) -> None:
        if self.stop_at == label:
            raise StopRequested(f"stopped at {label}")

    def finish(self) -> None:
        self.mark("job", "finished")


def upsert_step(run: Run, spec, increment, touched_days, order=()) -> None:
    """Write the new content of the touched days, then put it in place."""
    if touched_days:
        stored = run.wh.read_days(spec, touched_days)
        replace_step(run, spec, upsert_rows(stored, increment, spec, order, run.wh.buckets_per_day), touched_days)


def replace_step(run: Run, spec, rows, touched_days) -> None:
    """Write ``rows``, the result of an upsert, as the new content of the touched days, then put it in place."""
    step, days = spec.name, {"days": [d.isoformat() for d in touched_days]}
    write = run.wh.write_days(spec, rows)
    run.mark(step, "staged", days)
    run.checkpoint_stop(f"{step}:staged")
    run.wh.publish(spec, write, touched_days)
    run.mark(step, "published", days)
    run.checkpoint_stop(f"{step}:published")


def distinct_days(df, column: str = "day") -> list[dt.date]:
    """Distinct day values of a small (per-day) column, sorted."""
    return sorted(r[0] for r in df.select(F.col(column)).distinct().collect() if r[0] is not None)
