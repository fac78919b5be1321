"""Conformance agrees with its SQL statement on generated odd texts.

The field texts are generated for the test (random mixes of digits, signs,
separators, tokens and timestamp pieces), not real payments.
"""

import datetime as dt
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paymart.functions.nulls import NULL_TOKENS
from paymart.operators import validate as V
from paymart.plans import oracle
from paymart.schemas import FEED_SCHEMA, PAYMENT_FIELDS
from tests.helpers import assert_same_bag

PIECES = ["0", "1", "9", "12", "-", "+", ".", ",", " ", "T", "Z", ":", "e", "x", "00", "2022", "-10", "-01",
          "2022-10-01", "23:59:59", "24:00:00", ".9996", ".0", "+03:00", "a", "F", "é", '"']

texts = st.one_of(
    st.sampled_from(NULL_TOKENS),
    st.lists(st.sampled_from(PIECES), max_size=6).map("".join),
    st.sampled_from(["2022-10-01 10:00:00.123", "2022-02-30", "2022-10-01T23:30:00-05:00", "150.0", "1.5",
                     "99999999999999999999", "00000000-0000-0000-0000-00000000000A"]),
)

line = st.fixed_dictionaries({c: st.one_of(st.none(), texts) for c in PAYMENT_FIELDS})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=20, max_size=60))
def test_conformance_matches_statement(spark, scratch, lines):
    local = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(local, exist_ok=True)
    path = os.path.join(local, f"feed-{len(os.listdir(local))}.parquet")
    cols = {c: [ln[c] for ln in lines] for c in PAYMENT_FIELDS}
    cols["source_file"] = ["gen.csv"] * len(lines)
    cols["line_no"] = list(range(2, len(lines) + 2))
    cols["received_at"] = [dt.datetime(2022, 10, 5)] * len(lines)
    schema = pa.schema(
        [(c, pa.string()) for c in PAYMENT_FIELDS]
        + [("source_file", pa.string()), ("line_no", pa.int64()), ("received_at", pa.timestamp("us"))]
    )
    pq.write_table(pa.table(cols, schema=schema), path)
    got = V.conform_payment_feed(spark.read.schema(FEED_SCHEMA).parquet(path)).select(
        "source_file", "line_no", *PAYMENT_FIELDS, "reasons"
    )
    con = duckdb.connect()
    con.execute(f"CREATE VIEW payment_feed AS SELECT * FROM read_parquet('{path}')")
    expected = con.execute(oracle.statement("conform_payment_feed")).fetchall()
    assert_same_bag([tuple(r) for r in got.collect()], expected, "generated lines")
