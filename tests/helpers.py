"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("payment_feed", "payments", "rate_feed", "fx_rates", "mart_metrics")


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_bag(got, expected, label=""):
    g, e = bag(got), bag(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
