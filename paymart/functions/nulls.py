"""Missing-value tokens of the delivered CSV files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole, case-sensitive field values that the loader reads as missing: the
# default missing-value list of the pandas CSV reader the feeds were designed
# for (pandas 2.x), the empty field included.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def sql_string(value: str) -> str:
    """A Spark SQL string literal (no backslashes expected in ``value``)."""
    return "'" + value.replace("'", "''") + "'"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_if_token_sql(column: str, tokens: Iterable[str] = NULL_TOKENS) -> str:
    listed = ", ".join(sql_string(t) for t in tokens)
    c = quote(column)
    return f"CASE WHEN {c} IN ({listed}) THEN NULL ELSE {c} END"


def null_if_token(column: str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the field is NULL or exactly one of ``tokens``; else unchanged.

    No trimming and no case folding: `` NA`` and ``na`` stay text.
    """
    return F.expr(null_if_token_sql(column, tokens))
