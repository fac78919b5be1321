"""Parquet tables whose content changes all at once.

A table is a folder of writes, ``write=<name>/<part column>=<value>/...``, and a list
of its versions. A version is one small file that names, for each part (a day, or the
number of a run), the write that holds it. Replacing parts means writing them anew and
then adding a version, so a reader sees all of a change or nothing of it, and a write
that was cut short is never seen. Versions are numbered, whatever the clocks say. One
job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.session import few_rows, read_if_there


class VersionedTable:
    """One table under ``path``; ``schema`` includes the column ``part`` that it is split by."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: str):
        self.spark, self.path, self.schema, self.part = spark, path.rstrip("/"), schema, part

    # ------------------------------------------------------------- versions
    def _listed(self) -> list[str]:
        """Files of all versions, oldest first, from their names alone."""
        path = f"{self.path}/_versions"
        found = read_if_there(lambda: self.spark.read.schema("part string").option("recursiveFileLookup", "true").json(path))
        return sorted(found.inputFiles(), key=lambda file: file.split("/")[-2]) if found else []

    def exists(self) -> bool:
        return bool(self._listed())

    def version(self) -> int:
        """Number of the current version; 0 before the first."""
        files = self._listed()
        return int(files[-1].split("/")[-2].split("-")[0]) if files else 0

    def parts(self, version: int | None = None) -> dict[str, str | None]:
        """The write that holds each part, now or in an earlier version; None for a part that was emptied."""
        files = self._listed()
        if version is not None:
            files = [file for file in files if int(file.split("/")[-2].split("-")[0]) <= version]
        if not files:
            return {}
        rows = self.spark.read.schema("part string, write string").json(files[-1]).where("part is not null").collect()
        return {r["part"]: r["write"] for r in rows}

    def _commit(self, parts: dict[str, str | None]) -> None:
        # A row without part makes the file of an empty table, too.
        rows = few_rows(self.spark, [{"part": p, "write": w} for p, w in [(None, None), *sorted(parts.items())]], "part string, write string")
        name = f"{self.version() + 1:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.json(f"{self.path}/_versions/{name}")

    # ---------------------------------------------------------------- reads
    def read(self, parts: Iterable | None = None, version: int | None = None, held: dict[str, str | None] | None = None) -> DataFrame:
        """The table, or some parts of it only; other parts are not even listed.

        ``held`` is what :meth:`parts` gave, if it was asked before."""
        held = self.parts(version) if held is None else held
        if parts is not None:
            wanted = set(map(str, parts))
            held = {part: write for part, write in held.items() if part in wanted}
        paths = [f"{self.path}/write={write}/{self.part}={part}" for part, write in sorted(held.items()) if write]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return stored.select(self.schema.fieldNames())

    # --------------------------------------------------------------- writes
    def write(self, rows: DataFrame) -> str:
        """Store rows without making them part of the table yet; returns the name of the write."""
        name = uuid.uuid4().hex[:16]
        rows.select(self.schema.fieldNames()).write.partitionBy(self.part).parquet(f"{self.path}/write={name}")
        return name

    def publish(self, write: str, parts: Iterable | None = None) -> None:
        """Make the given parts (all, if None) hold exactly what a write stored for them."""
        folder = f"{self.path}/write={write}"
        stored = self.spark.read.schema(self.schema).option("basePath", folder).parquet(folder)
        filled = {str(r[0]) for r in stored.select(F.col(self.part)).distinct().collect()}
        kept = {} if parts is None else self.parts()
        self._commit(kept | dict.fromkeys(map(str, parts or ()), None) | dict.fromkeys(filled, write))

    def replace(self, rows: DataFrame, parts: Iterable | None = None) -> None:
        """Make the given parts (all, if None) hold exactly ``rows``, which may have been read from them."""
        self.publish(self.write(rows), parts)

    def restore(self, version: int) -> None:
        """Make the table hold what it held in an earlier version; adds none if it does already."""
        wanted = self.parts(version)
        if self.parts() != wanted:
            self._commit(wanted)

    def create(self) -> None:
        """Make the table, or what it holds now, empty."""
        self._commit({})
