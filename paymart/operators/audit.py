"""Reports of keys stored more than once.

Parquet does not enforce primary keys, so they are audited.  The table is read
once: equal rows are counted first, which shrinks copies before the shuffle and
spreads a key that is stored very often over many tasks; the counts are then
summed up to the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: Sequence[str], distinct: dict[str, Sequence[str]]) -> DataFrame:
    """One row per key held by more than one row: ``rows`` plus distinct counts.

    ``distinct`` maps a count's name to the columns it counts the different
    values of, finest first: each entry's columns include the next one's.  A
    single column's NULL is no value; rows are counted with their NULLs.
    """
    grouped, counts = df, {"rows": F.count(F.lit(1))}
    for name, columns in distinct.items():
        columns = [c for c in columns if c not in key]
        grouped = grouped.groupBy(*key, *columns).agg(*[total.alias(n) for n, total in counts.items()])
        counts = {n: F.sum(n) for n in counts}
        counts[name] = F.count(columns[0]) if len(columns) == 1 else F.count(F.lit(1))
    totals = grouped.groupBy(*key).agg(*[total.alias(n) for n, total in counts.items()])
    return totals.filter(F.col("rows") > 1).select(*key, "rows", *distinct)


def audit_payment_keys(payments: DataFrame) -> DataFrame:
    cols = [c for c in payments.columns if c != "transaction_date"]
    return repeated_keys(
        payments, ["operation_id"], {"distinct_rows": cols, "distinct_timestamps": ["transaction_dt"]}
    ).select("operation_id", "rows", "distinct_timestamps", "distinct_rows")


def audit_rate_keys(rates: DataFrame) -> DataFrame:
    return repeated_keys(
        rates, ["date_update", "currency_code", "currency_code_with"], {"distinct_rates": ["currency_with_div"]}
    )


def audit_mart_keys(mart: DataFrame) -> DataFrame:
    return repeated_keys(mart, ["date_update", "currency_from"], {"distinct_rows": mart.columns})
