"""Reading delivered CSV files: binding by header name, lineage, failures.

File contents are made up for the test.
"""

import csv
import io
import os

import pytest
from pyspark.errors import AnalysisException

from paymart.sources.feeds import HeaderMismatchError, read_delimited

FIELDS = ["a", "b", "c"]


def _write(root, name, text):
    local = root[len("file:"):] if root.startswith("file:") else root
    path = os.path.join(local, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_binds_by_header_name_and_numbers_lines(spark, scratch):
    _write(scratch, "in/one.csv", 'a,b,c\n1,2,3\n"x ""y"", z",,"multi\nline"\n4,5,6\n')
    _write(scratch, "in/two.csv", "c,b,a\n9,8,7\n")
    rows = read_delimited(spark, scratch, ["in/one.csv", "in/two.csv"], FIELDS).collect()
    got = sorted((r["source_file"], r["line_no"], r["a"], r["b"], r["c"], r["malformed_record"]) for r in rows)
    assert got == [
        ("in/one.csv", 2, "1", "2", "3", None),
        ("in/one.csv", 3, 'x "y", z', None, "multi\nline", None),
        ("in/one.csv", 4, "4", "5", "6", None),
        ("in/two.csv", 2, "7", "8", "9", None),
    ]


def test_fields_are_looked_up_for_each_line_only_if_headers_differ(spark, scratch):
    for name, text in {"1.csv": "c,a,b\n3,1,2\n", "2.csv": "c,a,b\n6,4,5\n", "3.csv": "a,b,c\n7,8,9\n"}.items():
        _write(scratch, name, text)
    for files, looked_up in ((["1.csv", "2.csv"], False), (["1.csv", "2.csv", "3.csv"], True)):
        lines = read_delimited(spark, scratch, files, FIELDS)
        found = sorted((r["source_file"], r["a"], r["b"], r["c"]) for r in lines.collect())
        assert found == [("1.csv", "1", "2", "3"), ("2.csv", "4", "5", "6"), ("3.csv", "7", "8", "9")][: len(files)]
        assert ("array_position" in lines._jdf.queryExecution().optimizedPlan().toString()) == looked_up


def test_wrong_field_count_is_flagged(spark, scratch):
    _write(scratch, "f.csv", "a,b,c\n1,2\n1,2,3,4\n")
    rows = read_delimited(spark, scratch, ["f.csv"], FIELDS).orderBy("line_no").collect()
    assert [r["malformed_record"] is not None for r in rows] == [True, True]


@pytest.mark.parametrize("header", ["a,b\n", "a,b,c,d\n", "a,b,x\n", "a,a,b\n"])
def test_header_must_name_every_column_once(spark, scratch, header):
    _write(scratch, "bad.csv", header + "1,2,3\n")
    with pytest.raises(HeaderMismatchError):
        read_delimited(spark, scratch, ["bad.csv"], FIELDS).collect()


def test_missing_file_is_an_error(spark, scratch):
    _write(scratch, "here.csv", "a,b,c\n1,2,3\n")
    with pytest.raises(AnalysisException):
        read_delimited(spark, scratch, ["here.csv", "absent.csv"], FIELDS).collect()


def test_split_files_are_numbered_across_splits(spark, scratch):
    lines = "".join(f"{i},{i * 2},{i * 3}\n" for i in range(2, 20002))
    _write(scratch, "big.csv", "c,a,b\n" + lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        df = read_delimited(spark, scratch, ["big.csv"], FIELDS, multiline=False)
        rows = df.select("line_no", "a", "b", "c").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["c"] == str(r["line_no"]) and r["a"] == str(2 * r["line_no"]) for r in rows)


def _read_in_splits(spark, root, name, size):
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        rows = read_delimited(spark, root, [name], FIELDS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    return sorted((r["line_no"], r["a"], r["b"], r["c"], r["malformed_record"]) for r in rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_line_breaks_in_fields_across_splits(spark, scratch, end):
    """Splits of a few dozen bytes begin in, before and after quoted fields of all kinds."""
    odd = ["plain", "two\nlines", '"', 'a "b"\n\n,c', "\n", '"\n"', "x,y", "five\n\n\n\nlines, and more text to fill a split\n"]
    rows = [(str(i), odd[i % len(odd)], odd[i * i % 7]) for i in range(300)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([FIELDS, *rows])
    _write(scratch, "breaks.csv", text.getvalue().replace("\n", end))
    assert _read_in_splits(spark, scratch, "breaks.csv", "700b") == [(i + 2, *row, None) for i, row in enumerate(rows)]


def test_stray_quotes_do_not_open_fields(spark, scratch):
    lines = ['5" pipe,1,2', "", 'x,"y" z,3', '"p\nq",7" and 8",4', "k,l,m"] * 20
    _write(scratch, "stray.csv", "a,b,c\n" + "\n".join(lines) + "\n")
    got = _read_in_splits(spark, scratch, "stray.csv", "100b")
    assert [row[0] for row in got] == list(range(2, 82))
    assert [row[1] for row in got] == ['5" pipe', "x", "p\nq", "k"] * 20
    assert got[2][2:] == ('7" and 8"', "4", None)


def test_union_feeds_aligns_by_name(spark):
    from paymart.sources.feeds import union_feeds

    one = spark.createDataFrame([("1", "2", "3")], "a string, b string, c string")
    two = spark.createDataFrame([("6", "4")], "c string, a string")
    rows = sorted(tuple(r) for r in union_feeds(one, two, one).collect())
    assert rows == [("1", "2", "3"), ("1", "2", "3"), ("4", None, "6")]


def test_init_tables_creates_empty_tables_and_twins(spark, scratch):
    from paymart.schemas import MART, PAYMENTS
    from paymart.sources.tables import Warehouse

    wh = Warehouse(spark, f"{scratch}/fresh")
    wh.init_tables()
    assert wh.read(PAYMENTS).count() == 0
    assert wh.read_increment(MART).columns == MART.columns
    wh.init_tables()  # creating again keeps what exists
    assert wh.exists("payments_inc") and wh.exists("fx_rates_inc")
