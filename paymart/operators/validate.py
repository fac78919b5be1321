"""Line-level validation of the delivered feeds.

A delivered line is kept as text until it is conformed here.  Conforming is a
single projection of built-in expressions (no UDF), so it runs as one
whole-stage-codegen span right after the scan.  A field that fails becomes
NULL and adds ``<column>:<kind>`` to the line's ``reasons``; a line with no
reasons is valid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions import null_if_token, parse_wall_clock
from paymart.functions.conform import DECIMAL_PATTERN, integer_sql, rate_sql, text_sql, uuid_sql, wall_clock_sql
from paymart.functions.nulls import quote
from paymart.schemas import PAYMENT_FIELDS, PAYMENTS, RATE_FIELDS, FX_RATES, TableSpec

# Byte limits of the staging text columns.
TEXT_LIMITS = {"country": 50, "status": 15, "transaction_type": 50}
INTEGER_FIELDS = ("account_number_from", "account_number_to", "currency_code", "amount")


class ConflictingRowsError(ValueError):
    """An increment holds two different rows for one merge key."""


class RejectedLinesError(ValueError):
    """Strict mode found lines that cannot be loaded."""


def _reason_sql(name: str, text: str, value: str, kind_sql: str) -> str:
    return (
        f"CASE WHEN {quote(text)} IS NULL THEN '{name}:null' "
        f"WHEN {quote(value)} IS NULL THEN concat('{name}:', {kind_sql}) END"
    )


def _reasons(parts: Sequence[str]) -> Column:
    """Sorted, distinct, non-null reasons.  Built from ``array_except`` and
    ``sort_array`` rather than lambda-based array functions, which would take
    the whole projection out of generated code."""
    return F.expr(f"sort_array(array_except(array({', '.join(parts)}), array(CAST(NULL AS STRING))))")


def normalize_feed_nulls(feed: DataFrame, fields: Sequence[str] = PAYMENT_FIELDS) -> DataFrame:
    """Replace missing-value tokens with NULL in ``fields``; other columns pass."""
    return feed.select(
        *[null_if_token(c).alias(c) if c in fields else F.col(c) for c in feed.columns]
    )


def parse_feed_dates(feed: DataFrame) -> DataFrame:
    """Wall-clock timestamp and business day of every feed line."""
    text = feed.select("source_file", "line_no", null_if_token("transaction_dt").alias("_t"))
    parsed = text.select("source_file", "line_no", parse_wall_clock("_t").alias("transaction_dt"))
    return parsed.select("source_file", "line_no", "transaction_dt", F.col("transaction_dt").cast("date").alias("business_day"))


def raw_record_sql(fields: Sequence[str]) -> str:
    """The line's fields as one comma-separated text, as delivered: a NULL
    field is empty, a field holding a comma, quote or line break is quoted
    with inner quotes doubled.  One small expression over the array of
    fields, so it adds little to the generated code of the projection."""
    cells = ", ".join(quote(c) for c in fields)
    special = "instr(x, ',') > 0 OR instr(x, '\"') > 0 OR instr(x, chr(10)) > 0 OR instr(x, chr(13)) > 0"
    cell = (
        f"CASE WHEN x IS NULL THEN '' WHEN {special} "
        f"THEN concat('\"', replace(x, '\"', '\"\"'), '\"') ELSE x END"
    )
    return f"array_join(transform(array({cells}), x -> {cell}), ',')"


def raw_record(fields: Sequence[str]) -> Column:
    return F.expr(raw_record_sql(fields))


def _lineage(feed: DataFrame) -> list[str]:
    return [c for c in ("source_file", "line_no", "received_at") if c in feed.columns]


def _staged_conform(
    feed: DataFrame,
    fields: Sequence[str],
    typed: dict[str, str],
    kinds: dict[str, str],
    day: str,
) -> DataFrame:
    """Projections in stages: text with null tokens removed, typed values,
    reasons derived from both, and the delivered text of rejected lines.
    Each value is computed once (the optimizer keeps projections apart when
    merging them would repeat costly expressions), every expression is
    code-generated, and the raw text is rendered only for lines with reasons.
    """
    lineage = _lineage(feed)
    malformed = [c for c in ("malformed_record",) if c in feed.columns]
    raw = [f"_r_{c}" for c in fields]
    text = feed.select(
        *lineage,
        *malformed,
        *[F.col(c).alias(f"_r_{c}") for c in fields],
        *[null_if_token(c).alias(f"_t_{c}") for c in fields],
    )
    values = text.select(
        *lineage,
        *malformed,
        *raw,
        *[f"_t_{c}" for c in fields],
        *[F.expr(typed[c]).alias(c) for c in fields],
    )
    reasons = _reasons([_reason_sql(c, f"_t_{c}", c, kinds[c]) for c in fields])
    rendered = F.expr(raw_record_sql(raw))
    if malformed:
        surplus = F.col(malformed[0]).isNotNull() & (F.size(reasons) == 0)
        reasons = F.when(surplus, F.array(F.lit("line:field_count"))).otherwise(reasons)
        rendered = F.coalesce(malformed[0], rendered)
    checked = values.select(
        *lineage,
        *malformed,
        *raw,
        *fields,
        F.col(day).cast("date").alias("business_day"),
        reasons.alias("reasons"),
    )
    return checked.select(
        *lineage,
        *fields,
        "business_day",
        "reasons",
        F.when(F.size("reasons") > 0, rendered).alias("raw_record"),
    )


def conform_payment_feed(feed: DataFrame) -> DataFrame:
    """Typed transaction values, business day and reasons for every feed line.

    Lineage columns (``source_file``, ``line_no`` and ``received_at`` when
    present) are kept; ``raw_record`` is the delivered text of a line with
    reasons (NULL for valid lines).  Columns a caller does not select are
    pruned by the optimizer.
    """
    typed = {"operation_id": uuid_sql("_t_operation_id"), "transaction_dt": wall_clock_sql("_t_transaction_dt")}
    typed.update({c: integer_sql(f"_t_{c}") for c in INTEGER_FIELDS})
    typed.update({c: text_sql(f"_t_{c}", limit) for c, limit in TEXT_LIMITS.items()})
    kinds = {"operation_id": "'bad_uuid'", "transaction_dt": "'bad_timestamp'"}
    kinds.update({c: "'bad_integer'" for c in INTEGER_FIELDS})
    kinds.update({c: "'too_long'" for c in TEXT_LIMITS})
    return _staged_conform(feed, PAYMENT_FIELDS, typed, kinds, "transaction_dt")


def conform_rate_feed(feed: DataFrame) -> DataFrame:
    """Typed rate values and reasons for every rate history line."""
    typed = {
        "currency_code": integer_sql("_t_currency_code"),
        "currency_code_with": integer_sql("_t_currency_code_with"),
        "date_update": f"CAST({wall_clock_sql('_t_date_update')} AS DATE)",
        "currency_with_div": rate_sql("_t_currency_with_div"),
    }
    kinds = {
        "currency_code": "'bad_integer'",
        "currency_code_with": "'bad_integer'",
        "date_update": "'bad_date'",
        "currency_with_div": (
            f"CASE WHEN `_t_currency_with_div` RLIKE '{DECIMAL_PATTERN}' THEN 'overflow' ELSE 'bad_decimal' END"
        ),
    }
    return _staged_conform(feed, RATE_FIELDS, typed, kinds, "date_update")


def in_scope(conformed: DataFrame, days: Sequence[dt.date], undated_once: bool = False) -> DataFrame:
    """Lines loaded by the given load days: lines of those business days, plus
    lines with no readable day, which are in scope on every load day (one row
    per line and load day), or on the first only with ``undated_once``.  Adds
    ``load_day``."""
    days = sorted(days)
    undated = F.array(*[F.lit(d) for d in (days[:1] if undated_once else days)])
    load_days = F.when(F.col("business_day").isNull(), undated).when(
        F.col("business_day").isin(days), F.array("business_day")
    )
    return conformed.select("*", F.explode(load_days).alias("load_day"))


def rejects(conformed: DataFrame, days: Sequence[dt.date], undated_once: bool = False) -> DataFrame:
    """Quarantine rows for the given load days: one per line in scope with reasons."""
    return (
        in_scope(conformed, days, undated_once)
        .filter(F.size("reasons") > 0)
        .select("load_day", "source_file", "line_no", "raw_record", "reasons")
    )


def _lines_where(condition: Column, conformed: DataFrame, columns: Sequence[str]) -> DataFrame:
    # A plain filter on the reasons would move below the projections and conform each line once more.
    return conformed.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def valid_lines(conformed: DataFrame) -> DataFrame:
    """Lines just conformed that have no reasons, without the columns that tell of them."""
    return _lines_where(F.size("reasons") == 0, conformed, [c for c in conformed.columns if c not in ("reasons", "raw_record")])


def rejected_lines(conformed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of the lines just conformed that have reasons."""
    return _lines_where(F.size("reasons") > 0, conformed, columns)


def valid_rows(conformed: DataFrame, spec: TableSpec, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Valid lines (no reasons), optionally of some business days, as table rows."""
    ok = conformed.filter(F.size("reasons") == 0)
    if days is not None:
        ok = ok.filter(F.col("business_day").isin(list(days)))
    return ok.select(*spec.columns)


def dedupe_by_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per merge key, flagging keys whose rows differ.

    A single aggregation does both jobs: identical rows collapse (map-side,
    before the shuffle) and a key is in conflict when the smallest and largest
    of its value tuples differ.  Returns the table columns plus ``conflict``.
    """
    key = list(spec.merge_key)
    values = spec.value_columns
    grouped = rows.groupBy(*key).agg(
        F.min(F.struct(*values)).alias("_lo"), F.max(F.struct(*values)).alias("_hi")
    )
    return grouped.select(
        *key,
        *[F.col(f"_lo.{c}").alias(c) for c in values],
        (F.col("_lo") != F.col("_hi")).alias("conflict"),
    ).select(*spec.columns, "conflict")


#: Of two lines for one payment, that of the latest file counts, then the one further down.
LATEST = ("received_at", "source_file", "line_no")


def latest_per_key(valid: DataFrame, spec: TableSpec, order: Sequence[str] = LATEST) -> DataFrame:
    """One row per merge key: the values of the line that sorts last by ``order``."""
    key, values = list(spec.merge_key), spec.value_columns
    picked = valid.groupBy(*key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return picked.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*spec.columns)


def increment_of(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a :func:`dedupe_by_key` result, once its conflicts are handled."""
    return checked.filter(~F.col("conflict")).select(*spec.columns)


def payments_increment(conformed: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    return dedupe_by_key(valid_rows(conformed, PAYMENTS, days), PAYMENTS)


def rates_increment(conformed: DataFrame, days: Sequence[dt.date] | None = None) -> DataFrame:
    return dedupe_by_key(valid_rows(conformed, FX_RATES, days), FX_RATES)
