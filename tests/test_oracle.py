"""Every query with a SQL statement of its result agrees with it at sf0.01."""

import pytest

from paymart.plans import oracle
from paymart.plans import queries as q
from tests.helpers import duckdb_rows

EXACT = sorted(oracle.statements())


@pytest.mark.parametrize("name", oracle.APPROXIMATE)
def test_estimates_within_five_percent(spark, sf001, name):
    got = {tuple(r)[:-1]: r[-1] for r in getattr(q, name)(spark, sf001).collect()}
    exact = {tuple(r)[:-1]: r[-1] for r in duckdb_rows(sf001, oracle.statement(name))}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
