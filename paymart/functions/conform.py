"""Conformance of delivered text to the staging column types.

Each ``conform_*`` function takes the name of a text column (already passed
through :func:`paymart.functions.nulls.null_if_token`) and returns the typed
value, NULL when the text does not conform.  Each is one SQL expression of
built-in functions, so it is code-generated and costs one call to build.
Reasons are derived by comparing input and output, see
:mod:`paymart.operators.validate`.  Patterns avoid backslashes so they read
the same in SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.functions.nulls import quote

# No character follows, not even the line break that "$" would allow.
END = "(?![^x]|x)"

UUID_PATTERN = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}" + END
LOWER_UUID_PATTERN = UUID_PATTERN.replace("A-F", "")

# An optional minus sign and digits, optionally followed by '.' and zeros.
INTEGER_PATTERN = "^(-?[0-9]+)([.]0+)?" + END

# An optional minus sign, digits, optionally '.' and digits.
DECIMAL_PATTERN = "^-?[0-9]+([.][0-9]+)?" + END

# YYYY-MM-DD, optionally a space or 'T' and HH:MM:SS, optionally '.' and 1 to
# 9 fraction digits, optionally an offset 'Z', '+HH:MM' or '-HH:MM'.
TIMESTAMP_PATTERN = (
    "^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    "(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:[.]([0-9]{1,9}))?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?" + END
)


def uuid_sql(column: str) -> str:
    c = quote(column)
    # Most are lower-case already, and testing for that is cheaper than lower().
    return f"CASE WHEN {c} RLIKE '{LOWER_UUID_PATTERN}' THEN {c} WHEN {c} RLIKE '{UUID_PATTERN}' THEN lower({c}) END"


def integer_sql(column: str) -> str:
    c = quote(column)
    return f"CASE WHEN {c} RLIKE '{INTEGER_PATTERN}' THEN try_cast(substring_index({c}, '.', 1) AS BIGINT) END"


def text_sql(column: str, max_bytes: int) -> str:
    c = quote(column)
    return f"CASE WHEN octet_length({c}) <= {int(max_bytes)} THEN {c} END"


def wall_clock_sql(column: str) -> str:
    c = quote(column)
    p = TIMESTAMP_PATTERN
    time_part = f"regexp_extract({c}, '{p}', 2)"
    canonical = (
        f"concat(regexp_extract({c}, '{p}', 1), ' ', "
        f"CASE WHEN {time_part} = '' THEN '00:00:00' ELSE {time_part} END, '.', "
        f"rpad(substring(regexp_extract({c}, '{p}', 3), 1, 3), 3, '0'))"
    )
    # Text with three fraction digits and no offset, the usual form, is canonical as it is.
    usual = f"length({c}) = 23 AND NOT endswith({c}, 'Z')"
    return f"CASE WHEN {c} RLIKE '{p}' THEN try_cast(CASE WHEN {usual} THEN {c} ELSE {canonical} END AS TIMESTAMP_NTZ) END"


def rate_sql(column: str) -> str:
    c = quote(column)
    return f"CASE WHEN {c} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({c} AS DECIMAL(5,3)) END"


def conform_uuid(column: str) -> Column:
    """8-4-4-4-12 hexadecimal digits in any case, returned lower-case."""
    return F.expr(uuid_sql(column))


def conform_integer(column: str) -> Column:
    """Signed 64-bit integer; ``150.0`` is 150, ``1.5``, ``1,200`` and values
    beyond 64 bits are not integers."""
    return F.expr(integer_sql(column))


def conform_text(column: str, max_bytes: int) -> Column:
    """Text kept exactly, if its UTF-8 encoding has at most ``max_bytes``."""
    return F.expr(text_sql(column, max_bytes))


def parse_wall_clock(column: str) -> Column:
    """Timestamp text to a zone-less wall-clock ``timestamp_ntz``.

    An offset is ignored (the written digits are kept), the fraction is
    truncated to milliseconds and a bare date is midnight.  The date and time
    must be real; anything else is NULL.  Independent of the session zone.
    """
    return F.expr(wall_clock_sql(column))


def parse_calendar_date(column: str) -> Column:
    """Date text, written as for :func:`parse_wall_clock`; a time is dropped."""
    return F.expr(f"CAST({wall_clock_sql(column)} AS DATE)")


def conform_rate(column: str) -> Column:
    """Rate text to ``decimal(5,3)``, rounded half away from zero; NULL when
    it is not a number or does not fit after rounding."""
    return F.expr(rate_sql(column))
