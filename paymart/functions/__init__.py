"""Column expressions used by validation and metrics.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from paymart.functions.conform import (
    conform_integer,
    conform_rate,
    conform_text,
    conform_uuid,
    parse_calendar_date,
    parse_wall_clock,
)
from paymart.functions.nulls import NULL_TOKENS, null_if_token
from paymart.functions.numeric import round_half_away

__all__ = [
    "NULL_TOKENS",
    "conform_integer",
    "conform_rate",
    "conform_text",
    "conform_uuid",
    "null_if_token",
    "parse_calendar_date",
    "parse_wall_clock",
    "round_half_away",
]
