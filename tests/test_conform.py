"""Conformance of delivered text: one case per rule, odd inputs included.

Values below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paymart.functions.conform import integer_sql, uuid_sql
from paymart.operators import validate as V
from paymart.schemas import FEED_SCHEMA, RATE_FEED_SCHEMA

GOOD = {
    "operation_id": "00000000-0000-0000-0000-00000000000a",
    "account_number_from": "1",
    "account_number_to": "2",
    "currency_code": "430",
    "country": "north",
    "status": "done",
    "transaction_type": "transfer",
    "amount": "100",
    "transaction_dt": "2022-10-01 10:00:00.000",
}


def _line(**changes):
    row = dict(GOOD, **changes)
    return tuple(row[c] for c in GOOD) + ("f.csv", 2, dt.datetime(2022, 10, 2, 12))


def conform_one(spark, **changes):
    df = spark.createDataFrame([_line(**changes)], FEED_SCHEMA)
    return V.conform_payment_feed(df).first()


@pytest.mark.parametrize(
    "field,text,value,reasons",
    [
        ("operation_id", "not-a-uuid", None, ["operation_id:bad_uuid"]),
        ("operation_id", "00000000-0000-0000-0000-00000000000A", "00000000-0000-0000-0000-00000000000a", []),
        ("amount", "", None, ["amount:null"]),
        ("amount", "NA", None, ["amount:null"]),
        ("amount", "1.0", 1, []),
        ("amount", "-7.000", -7, []),
        ("amount", "1.5", None, ["amount:bad_integer"]),
        ("amount", "1,200", None, ["amount:bad_integer"]),
        ("amount", "x", None, ["amount:bad_integer"]),
        ("amount", " 12", None, ["amount:bad_integer"]),
        ("amount", "99999999999999999999", None, ["amount:bad_integer"]),
        ("country", "NA", None, ["country:null"]),
        ("country", " NA", " NA", []),
        ("country", "na", "na", []),
        ("country", 'x "y", z', 'x "y", z', []),
        ("country", "é" * 26, None, ["country:too_long"]),
        ("country", "é" * 25, "é" * 25, []),
        ("status", "done_but_longer1", None, ["status:too_long"]),
        ("status", "Done ", "Done ", []),
    ],
)
def test_payment_fields(spark, field, text, value, reasons):
    row = conform_one(spark, **{field: text})
    assert row[field] == value
    assert row["reasons"] == reasons


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-10-01 23:59:59.9996", dt.datetime(2022, 10, 1, 23, 59, 59, 999000)),
        ("2022-10-01T23:30:00-05:00", dt.datetime(2022, 10, 1, 23, 30)),
        ("2022-10-01T23:30:00Z", dt.datetime(2022, 10, 1, 23, 30)),
        ("2022-10-01 12:00:00.123456", dt.datetime(2022, 10, 1, 12, 0, 0, 123000)),
        ("2022-10-01 12:00:00", dt.datetime(2022, 10, 1, 12)),
        ("2022-10-01", dt.datetime(2022, 10, 1)),
        ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29)),
        ("junk", None),
        ("2022-02-30 00:00:00", None),
        ("2022-10-01 24:00:00", None),
        ("2022-10-01 23:59:60", None),
        (" 2022-10-01", None),
        ("2022-10-01 ", None),
        ("20221001", None),
        ("2022", None),
        ("2022-10-01 10:00", None),
        ("2022-10-01 10:00:00.1234567890", None),
    ],
)
def test_transaction_timestamp(spark, text, expected):
    row = conform_one(spark, transaction_dt=text)
    assert row["transaction_dt"] == expected
    assert row["business_day"] == (expected.date() if expected else None)
    assert row["reasons"] == ([] if expected else ["transaction_dt:bad_timestamp"])


def test_several_reasons_sorted(spark):
    row = conform_one(spark, status=None, amount="x", operation_id="bad")
    assert row["reasons"] == ["amount:bad_integer", "operation_id:bad_uuid", "status:null"]


@pytest.mark.parametrize(
    "rate,value,reasons",
    [
        ("1.2345", Decimal("1.235"), []),
        ("-1.2345", Decimal("-1.235"), []),
        ("0.0655", Decimal("0.066"), []),
        ("3", Decimal("3.000"), []),
        ("99.999", Decimal("99.999"), []),
        ("99.9996", None, ["currency_with_div:overflow"]),
        ("100", None, ["currency_with_div:overflow"]),
        ("1,25", None, ["currency_with_div:bad_decimal"]),
        ("1e2", None, ["currency_with_div:bad_decimal"]),
        ("null", None, ["currency_with_div:null"]),
    ],
)
def test_rate_values(spark, rate, value, reasons):
    df = spark.createDataFrame([("420", "430", "2022-10-01", rate, "r.csv", 2)], RATE_FEED_SCHEMA)
    row = V.conform_rate_feed(df).first()
    assert row["currency_with_div"] == value
    assert row["reasons"] == reasons


@pytest.mark.parametrize(
    "code,day,value,day_value,reasons",
    [
        ("420.0", "2022-10-14T00:00:00Z", 420, dt.date(2022, 10, 14), []),
        ("420", "2022-10-23 00:00:00", 420, dt.date(2022, 10, 23), []),
        ("4x", "2022-10-01", None, dt.date(2022, 10, 1), ["currency_code:bad_integer"]),
        ("420", "2022-13-01", 420, None, ["date_update:bad_date"]),
    ],
)
def test_rate_keys(spark, code, day, value, day_value, reasons):
    df = spark.createDataFrame([(code, "430", day, "1.0", "r.csv", 2)], RATE_FEED_SCHEMA)
    row = V.conform_rate_feed(df).first()
    assert (row["currency_code"], row["date_update"], row["reasons"]) == (value, day_value, reasons)


def test_valid_plus_rejected_equals_scope(spark):
    rows = [_line(), _line(amount="x"), _line(transaction_dt="junk"), _line(transaction_dt="2022-10-02 01:00:00")]
    conformed = V.conform_payment_feed(spark.createDataFrame(rows, FEED_SCHEMA))
    day = dt.date(2022, 10, 1)
    scope = V.in_scope(conformed, [day])
    rejected = V.rejects(conformed, [day])
    valid = scope.filter(F.size("reasons") == 0)
    assert scope.count() == 3
    assert valid.count() + rejected.count() == scope.count()
    assert sorted(r["reasons"][0] for r in rejected.collect()) == ["amount:bad_integer", "transaction_dt:bad_timestamp"]


def test_increment_dedupes_and_flags_conflicts(spark):
    same = _line()
    upper = _line(operation_id=GOOD["operation_id"].upper())
    other = _line(operation_id="00000000-0000-0000-0000-00000000000b")
    changed = _line(operation_id="00000000-0000-0000-0000-00000000000b", amount="5")
    conformed = V.conform_payment_feed(spark.createDataFrame([same, upper, other, changed], FEED_SCHEMA))
    checked = {r["operation_id"]: r["conflict"] for r in V.payments_increment(conformed).collect()}
    assert checked == {GOOD["operation_id"]: False, "00000000-0000-0000-0000-00000000000b": True}


@pytest.mark.parametrize(
    "text,micros",
    [
        ("2022-10-01 10:00:00.123", 123000),
        ("2022-10-01T10:00:00.123", 123000),
        ("2022-10-01 10:00:00.12Z", 120000),  # as long as the usual form
        ("2022-10-01 10:00:00.1239", 123000),
        ("2022-10-01 10:00:00.5+03:00", 500000),
    ],
)
def test_usual_and_other_forms_of_a_timestamp_give_the_written_digits(spark, text, micros):
    row = conform_one(spark, transaction_dt=text)
    assert (row["transaction_dt"], row["reasons"]) == (dt.datetime(2022, 10, 1, 10, 0, 0, micros), [])


def test_a_usual_line_is_matched_once_for_each_integer_and_uuid():
    assert "regexp_extract" not in integer_sql("amount")
    assert uuid_sql("operation_id").index("THEN `operation_id`") < uuid_sql("operation_id").index("lower(")


def test_choosing_lines_does_not_conform_them_again(spark):
    text = {f.name: F.col("id").cast(f.dataType).alias(f.name) for f in FEED_SCHEMA if f.name != "received_at"}
    conformed = V.conform_payment_feed(spark.range(1).select(*text.values()))
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    checks = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("octet_length")
    try:
        assert checks(V.valid_lines(conformed)) == checks(V.rejected_lines(conformed, ["reasons"])) == checks(conformed) == 3
        assert checks(conformed.where(F.size("reasons") == 0)) > 3
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
