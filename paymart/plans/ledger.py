"""Finished runs of a warehouse as whole steps: show their tables together, and undo the latest ones."""

from __future__ import annotations

from collections.abc import Callable


from paymart.schemas import FX_RATES, MART, PAYMENTS
from paymart.session import few_rows
from paymart.sources.tables import Warehouse
from paymart.sources.versions import VersionedTable

#: Tables that a run changes and that go back together.
TABLES = (PAYMENTS.name, FX_RATES.name, MART.name, f"{PAYMENTS.name}_rej", f"{FX_RATES.name}_rej")
ENTRY = "entry long, label string, before long, table_name string, version long"


class RunLedger:
    """A list of entries, each with the versions of all tables after a run or a rollback.

    An entry is added in one step, so readers of :meth:`published` see all of a run or
    rollback, or nothing of it. Tables that differ from the latest entry belong to work
    that stopped part way; they are set back to it before anything else starts.
    No delivered file is needed to undo runs.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.entries = VersionedTable(wh.spark, wh.path("_ledger"), wh.spark.createDataFrame([], ENTRY).schema, "entry")
        if not self.entries.exists():
            self._add(0, "start", None, {name: wh.table(name).version() for name in TABLES})

    def _add(self, entry: int, label: str, before: int | None, versions: dict[str, int]) -> None:
        rows = [{"entry": entry, "label": label, "before": before, "table_name": name, "version": v} for name, v in versions.items()]
        self.entries.replace(few_rows(self.wh.spark, rows, ENTRY), [entry])

    def _latest(self) -> int:
        return max(map(int, self.entries.parts()))

    def _entry(self, number: int) -> tuple[str, int | None, dict[str, int]]:
        """An entry's label, the entry that its run started from, and the tables' versions."""
        rows = self.entries.read([number]).collect()
        return rows[0]["label"], rows[0]["before"], {r["table_name"]: r["version"] for r in rows}

    def published(self) -> Warehouse:
        """The warehouse as the latest finished run or rollback left it, for reading."""
        versions = self._entry(self._latest())[2]
        return Warehouse(self.wh.spark, self.wh.root, self.wh.buckets_per_day, self.wh.read_only, self.wh.base, versions)

    def settle(self) -> None:
        """Set all tables back to the latest entry; changes nothing where they agree with it."""
        for name, version in self._entry(self._latest())[2].items():
            self.wh.table(name).restore(version)

    def run(self, label: str, job: Callable[[], object]) -> None:
        """Do a job on the warehouse and add it as one step. If it stops, it leaves no step and is run again."""
        self.settle()
        job()
        latest = self._latest()
        self._add(latest + 1, label, latest, {name: self.wh.table(name).version() for name in TABLES})

    def roll_back(self, runs: int) -> None:
        """Undo the latest ``runs`` runs that still count; fails, and changes nothing, if there are fewer.

        If it stops after the new entry was added, :meth:`settle` completes it, as does the next run.
        """
        latest = self._latest()
        label, before, versions = self._entry(latest)
        for done in range(runs):
            if before is None:
                raise ValueError(f"{runs} runs can't be undone: there are only {done}")
            label, before, versions = self._entry(before)
        if runs > 0:
            self._add(latest + 1, label, before, versions)
        self.settle()
