"""Table specifications shared by every job.

Each stored table is described once: its columns, its declared key, the key
its upsert matches on, the day column it is partitioned by, and the columns
its files are hashed and sorted on.  Ingest, upsert and layout code is written
against these specs, so the same code serves every keyed daily table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Fixed domain values of the payment model.
BASE_CURRENCY = 420
DONE_STATUS = "done"

RATE_TYPE = DecimalType(5, 3)

# Field order of a delivered transaction batch file.
PAYMENT_FIELDS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
)

# Field order of the delivered rate history file.
RATE_FIELDS = ("currency_code", "currency_code_with", "date_update", "currency_with_div")

PAYMENTS_SCHEMA = StructType(
    [
        StructField("operation_id", StringType()),
        StructField("account_number_from", LongType()),
        StructField("account_number_to", LongType()),
        StructField("currency_code", LongType()),
        StructField("country", StringType()),
        StructField("status", StringType()),
        StructField("transaction_type", StringType()),
        StructField("amount", LongType()),
        StructField("transaction_dt", TimestampNTZType()),
    ]
)

RATES_SCHEMA = StructType(
    [
        StructField("currency_code", LongType()),
        StructField("currency_code_with", LongType()),
        StructField("date_update", DateType()),
        StructField("currency_with_div", RATE_TYPE),
    ]
)

MART_SCHEMA = StructType(
    [
        StructField("date_update", DateType()),
        StructField("currency_from", LongType()),
        StructField("amount_total", LongType()),
        StructField("cnt_transactions", LongType()),
        StructField("avg_transactions_per_account", LongType()),
        StructField("cnt_accounts_make_transactions", LongType()),
    ]
)

FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PAYMENT_FIELDS]
    + [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

RATE_FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RATE_FIELDS]
    + [StructField("source_file", StringType()), StructField("line_no", LongType())]
)

REJECTS_SCHEMA = StructType(
    [
        StructField("load_day", DateType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("raw_record", StringType()),
        StructField("reasons", ArrayType(StringType())),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """How one keyed daily table is stored and merged."""

    name: str
    schema: StructType
    declared_key: tuple[str, ...]
    merge_key: tuple[str, ...]
    day_column: str
    hash_columns: tuple[str, ...]
    sort_columns: tuple[str, ...]
    day_source: str | None = None  # column the day is derived from, if not stored

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.merge_key]

    @property
    def stored_schema(self) -> StructType:
        """Schema on disk: the columns plus a derived day partition column."""
        if self.day_source is None:
            return self.schema
        return StructType(self.schema.fields + [StructField(self.day_column, DateType())])

    def day_of(self) -> Column:
        """Expression giving a row's partition day."""
        if self.day_source is None:
            return F.col(self.day_column)
        return F.col(self.day_source).cast("date")


PAYMENTS = TableSpec(
    name="payments",
    schema=PAYMENTS_SCHEMA,
    declared_key=("operation_id",),
    merge_key=("operation_id", "transaction_dt"),
    day_column="transaction_date",
    hash_columns=("transaction_dt", "operation_id"),
    sort_columns=("transaction_dt",),
    day_source="transaction_dt",
)

FX_RATES = TableSpec(
    name="fx_rates",
    schema=RATES_SCHEMA,
    declared_key=("date_update", "currency_code", "currency_code_with"),
    merge_key=("date_update", "currency_code", "currency_code_with"),
    day_column="date_update",
    hash_columns=("date_update",),
    sort_columns=("date_update",),
)

MART = TableSpec(
    name="mart_metrics",
    schema=MART_SCHEMA,
    declared_key=("date_update", "currency_from"),
    merge_key=("date_update", "currency_from"),
    day_column="date_update",
    hash_columns=("date_update", "currency_from"),
    sort_columns=("date_update", "currency_from"),
)

TABLES = {spec.name: spec for spec in (PAYMENTS, FX_RATES, MART)}
