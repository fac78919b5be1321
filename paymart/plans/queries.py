"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the Parquet tables ``payment_feed``, ``payments``,
``rate_feed``, ``fx_rates`` and ``mart_metrics``.  Queries that write (imports,
mart refreshes, backfills) first copy the staged tables into a fresh
warehouse under the session's shared folder (``spark.checkpoint.dir``), run
the job there and return the resulting table, so the given tables are never
modified.  Day parameters default to the dates the queries are documented
with; every function also accepts them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.numeric import wall_clock_literal

from paymart.operators import accounts, audit, metrics
from paymart.operators import validate as V
from paymart.operators.merge import classify_changes, classify_rate_changes
from paymart.operators.active_accounts import accounts_in_range, refresh_summaries, rolling_active_accounts as rolling_accounts, summary_table
from paymart.plans import corrections, jobs
from paymart.plans.history import replay_deliveries
from paymart.plans.ledger import RunLedger
from paymart.schemas import FX_RATES, MART, PAYMENTS, PAYMENT_FIELDS, RATE_FIELDS
from paymart.session import materialize, new_run_dir
from paymart.sources.feeds import read_feed_table, read_rate_feed_table
from paymart.sources.tables import StopRequested, Warehouse

DAY = dt.date(2022, 10, 20)
RATE_DAY = dt.date(2022, 10, 28)
RANGE_START = dt.date(2022, 10, 1)
RANGE_END = dt.date(2022, 10, 31)
SINCE = dt.datetime(2022, 10, 25)
TRACE_SINCE = dt.datetime(2022, 10, 10)
RUN_DAYS = (dt.date(2022, 10, 23), dt.date(2022, 10, 24), dt.date(2022, 10, 25))


# ----------------------------------------------------------------- table access


def _t(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PAYMENTS.schema).parquet(_t(tables_dir, "payments"))


def fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(FX_RATES.schema).parquet(_t(tables_dir, "fx_rates"))


def mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(MART.schema).parquet(_t(tables_dir, "mart_metrics"))


def payment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, _t(tables_dir, "payment_feed"))


def rate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rate_feed_table(spark, _t(tables_dir, "rate_feed"))


def warehouse_from(spark: SparkSession, tables_dir: str, label: str, writes=("payments", "fx_rates", "mart_metrics")) -> Warehouse:
    """A fresh warehouse over the given tables: they are read in place, and
    only the days that a job changes are written."""
    readers = {"payments": payments, "fx_rates": fx_rates, "mart_metrics": mart}
    read_only = {n: f(spark, tables_dir) for n, f in readers.items() if n not in writes}
    base = {n: readers[n](spark, tables_dir) for n in writes}
    return Warehouse(spark, new_run_dir(spark, label), read_only=read_only, base=base)


# ------------------------------------------------------------------ feed lines


def normalize_feed_nulls(spark, tables_dir) -> DataFrame:
    feed = payment_feed(spark, tables_dir)
    return V.normalize_feed_nulls(feed).select(*PAYMENT_FIELDS, "source_file", "line_no")


def parse_feed_dates(spark, tables_dir) -> DataFrame:
    return V.parse_feed_dates(payment_feed(spark, tables_dir))


def conform_payment_feed(spark, tables_dir) -> DataFrame:
    c = V.conform_payment_feed(payment_feed(spark, tables_dir))
    return c.select("source_file", "line_no", *PAYMENT_FIELDS, "reasons")


def conform_rate_feed(spark, tables_dir) -> DataFrame:
    c = V.conform_rate_feed(rate_feed(spark, tables_dir))
    return c.select("source_file", "line_no", *RATE_FIELDS, "reasons")


def feed_rejects(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    return V.rejects(V.conform_payment_feed(payment_feed(spark, tables_dir)), [day])


def rate_rejects(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    return V.rejects(V.conform_rate_feed(rate_feed(spark, tables_dir)), [day])


def _increment(spark, tables_dir, spec, conformed, day, label) -> DataFrame:
    checked = materialize(V.dedupe_by_key(V.valid_rows(conformed, spec, [day]), spec), label=label)
    bad = checked.filter("conflict").limit(5).collect()
    if bad:
        raise V.ConflictingRowsError(f"{spec.name}: conflicting rows for one key on {day}")
    wh = Warehouse(spark, new_run_dir(spark, label))
    wh.replace_increment(spec, V.increment_of(checked, spec))
    return wh.read_increment(spec)


def transactions_increment(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    conformed = V.conform_payment_feed(payment_feed(spark, tables_dir))
    return _increment(spark, tables_dir, PAYMENTS, conformed, day, "transactions-increment")


def rates_increment(spark, tables_dir, day: dt.date = RATE_DAY) -> DataFrame:
    conformed = V.conform_rate_feed(rate_feed(spark, tables_dir))
    return _increment(spark, tables_dir, FX_RATES, conformed, day, "rates-increment")


# -------------------------------------------------------------- change reports


def diff_feed_against_payments(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    inc = transactions_increment(spark, tables_dir, day)
    target = metrics_source(payments(spark, tables_dir), day)
    return classify_changes(inc, target, PAYMENTS).select(
        "operation_id", "transaction_dt", "change", "changed_columns"
    )


def metrics_source(p: DataFrame, day: dt.date) -> DataFrame:
    """Stored payments of one day (a pushed-down range on transaction_dt)."""
    lo = dt.datetime.combine(day, dt.time())
    hi = lo + dt.timedelta(days=1)
    return p.filter(
        (F.col("transaction_dt") >= wall_clock_literal(lo))
        & (F.col("transaction_dt") < wall_clock_literal(hi))
    )


def diff_rates_against_staging(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    inc = rates_increment(spark, tables_dir, day)
    target = fx_rates(spark, tables_dir).filter(F.col("date_update") == F.lit(day))
    return classify_rate_changes(inc, target, FX_RATES)


# ----------------------------------------------------------------- key audits


def audit_payment_keys(spark, tables_dir) -> DataFrame:
    return audit.audit_payment_keys(payments(spark, tables_dir))


def audit_rate_keys(spark, tables_dir) -> DataFrame:
    return audit.audit_rate_keys(fx_rates(spark, tables_dir))


def audit_mart_keys(spark, tables_dir) -> DataFrame:
    return audit.audit_mart_keys(mart(spark, tables_dir))


# --------------------------------------------------------------------- metrics


def global_metrics(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    return metrics.global_metrics(payments(spark, tables_dir), fx_rates(spark, tables_dir), day, day)


def global_metrics_all_days(spark, tables_dir) -> DataFrame:
    return metrics.global_metrics(payments(spark, tables_dir), fx_rates(spark, tables_dir))


def mart_eligible_payments(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    return metrics.eligible_payments(payments(spark, tables_dir), day, day)


def base_rates_day(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    return metrics.base_rates(fx_rates(spark, tables_dir), day, day)


def sender_day_rollup(spark, tables_dir) -> DataFrame:
    return metrics.sender_day_rollup(metrics.eligible_payments(payments(spark, tables_dir)))


def tag_currency_counts(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    return metrics.tag_currency_counts(payments(spark, tables_dir), day)


def converted_turnover(spark, tables_dir) -> DataFrame:
    return metrics.converted_turnover(payments(spark, tables_dir), fx_rates(spark, tables_dir))


def currency_range_summary(spark, tables_dir, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    return metrics.currency_range_summary(payments(spark, tables_dir), fx_rates(spark, tables_dir), start, end)


def approx_active_accounts(spark, tables_dir) -> DataFrame:
    return metrics.approx_active_accounts(payments(spark, tables_dir))


def approx_range_active_accounts(spark, tables_dir, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    """Active accounts of a range, answered from stored daily summaries."""
    wh = warehouse_from(spark, tables_dir, "active-accounts", writes=())
    refresh_summaries(wh)
    return accounts_in_range(summary_table(wh).read(), start, end)


def metrics_from_feed(spark, tables_dir, day: dt.date = RATE_DAY) -> DataFrame:
    """One day's mart preview straight from the delivered lines (nothing staged)."""
    conformed = V.conform_payment_feed(payment_feed(spark, tables_dir))
    inc = transactions_increment_rows(conformed, day)
    return metrics.global_metrics(inc, fx_rates(spark, tables_dir), day, day)


def transactions_increment_rows(conformed: DataFrame, day: dt.date) -> DataFrame:
    checked = materialize(V.payments_increment(conformed, [day]), label="feed-increment")
    if checked.filter("conflict").limit(1).count():
        raise V.ConflictingRowsError(f"payments: conflicting rows for one key on {day}")
    return V.increment_of(checked, PAYMENTS)


def dashboard_views(spark, tables_dir) -> DataFrame:
    from paymart.plans.dashboards import daily_currency_dashboard

    return daily_currency_dashboard(mart(spark, tables_dir))


# ------------------------------------------------------------------------ jobs


def import_transactions_day(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "import-transactions", writes=("payments",))
    jobs.import_transactions_day(wh, payment_feed(spark, tables_dir), day)
    return wh.read(PAYMENTS)


def import_rates_day(spark, tables_dir, day: dt.date = RATE_DAY) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "import-rates", writes=("fx_rates",))
    jobs.import_rates_day(wh, rate_feed(spark, tables_dir), day)
    return wh.read(FX_RATES)


def import_day(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "import-day", writes=("payments", "fx_rates"))
    reps = jobs.import_day(wh, payment_feed(spark, tables_dir), rate_feed(spark, tables_dir), day)
    return jobs.report_frame(spark, reps)


def strict_import_day(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    """Strict import; when lines are rejected the job fails and writes nothing,
    and the returned table is the unchanged payments."""
    wh = warehouse_from(spark, tables_dir, "strict-import", writes=("payments",))
    try:
        jobs.import_transactions_day(wh, payment_feed(spark, tables_dir), day, strict=True)
    except V.RejectedLinesError:
        pass
    return wh.read(PAYMENTS)


def refresh_mart_day(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "refresh-mart", writes=("mart_metrics",))
    jobs.refresh_mart_day(wh, day)
    return wh.read(MART)


def daily_run(spark, tables_dir, day: dt.date = DAY) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "daily-run")
    jobs.daily_run(wh, payment_feed(spark, tables_dir), rate_feed(spark, tables_dir), day)
    return wh.read(MART)


def rerun_day(spark, tables_dir, day: dt.date = DAY, stop_at: str = "payments:staged") -> DataFrame:
    """A daily run stopped part way (by default before new payments take effect),
    then run again to completion."""
    wh = warehouse_from(spark, tables_dir, "rerun-day")
    feed, rates = payment_feed(spark, tables_dir), rate_feed(spark, tables_dir)
    try:
        jobs.daily_run(wh, feed, rates, day, stop_at=stop_at)
    except StopRequested:
        pass
    jobs.daily_run(wh, feed, rates, day)
    return wh.read(MART)


def backfill_import(spark, tables_dir, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "backfill-import", writes=("payments", "fx_rates"))
    jobs.backfill_import(wh, payment_feed(spark, tables_dir), rate_feed(spark, tables_dir), start, end)
    return wh.read(PAYMENTS)


def backfill_mart(spark, tables_dir, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "backfill-mart", writes=("mart_metrics",))
    jobs.backfill_mart(wh, start, end)
    return wh.read(MART)


def backfill(spark, tables_dir, start: dt.date = RANGE_START, end: dt.date = RANGE_END) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "backfill")
    jobs.backfill(wh, payment_feed(spark, tables_dir), rate_feed(spark, tables_dir), start, end)
    return wh.read(MART)


def backfill_resume(
    spark, tables_dir, start: dt.date = RANGE_START, end: dt.date = RANGE_END, stop_at: str = "payments:staged"
) -> DataFrame:
    """A backfill stopped part way (by default before new payments take effect), then
    started again over the same range."""
    wh = warehouse_from(spark, tables_dir, "backfill-resume")
    feed, rates = payment_feed(spark, tables_dir), rate_feed(spark, tables_dir)
    try:
        jobs.backfill(wh, feed, rates, start, end, stop_at=stop_at)
    except StopRequested:
        pass
    jobs.backfill(wh, feed, rates, start, end)
    return wh.read(MART)


def refresh_touched_days(spark, tables_dir, since: dt.datetime = SINCE) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "refresh-touched")
    jobs.refresh_touched_days(wh, payment_feed(spark, tables_dir), rate_feed(spark, tables_dir), since)
    return wh.read(MART)


def restate_rate_corrections(spark, tables_dir) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "restate-rates", writes=("fx_rates", "mart_metrics"))
    jobs.restate_rate_corrections(wh, rate_feed(spark, tables_dir))
    return wh.read(MART)


def merge_feed_into_payments(spark, tables_dir) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "merge-feed", writes=("payments",))
    jobs.merge_whole_feed(wh, PAYMENTS, payment_feed(spark, tables_dir))
    return wh.read(PAYMENTS)


def merge_rate_history(spark, tables_dir) -> DataFrame:
    wh = warehouse_from(spark, tables_dir, "merge-rates", writes=("fx_rates",))
    jobs.merge_whole_feed(wh, FX_RATES, rate_feed(spark, tables_dir))
    return wh.read(FX_RATES)


def cluster_payments_by_day(spark, tables_dir) -> DataFrame:
    """Payments stored in the clustered day layout and read back."""
    wh = Warehouse(spark, new_run_dir(spark, "cluster-payments"))
    wh.load(PAYMENTS, payments(spark, tables_dir))
    return wh.read(PAYMENTS, with_day=True)


def init_tables(spark, tables_dir, reset: bool = False) -> DataFrame:
    """Create what a warehouse with only payments and a mart lacks; returns all tables' columns and sizes."""
    wh = Warehouse(spark, new_run_dir(spark, "init-tables"))
    wh.load(PAYMENTS, payments(spark, tables_dir))
    wh.load(MART, mart(spark, tables_dir))
    wh.init_tables(reset)
    return wh.describe()


def mart_history(spark, tables_dir) -> DataFrame:
    """Every version of each mart row while the deliveries are loaded one after another."""
    wh = warehouse_from(spark, tables_dir, "mart-history")
    return replay_deliveries(wh, payment_feed(spark, tables_dir), rate_feed(spark, tables_dir)).read()


def withdraw_batch_file(spark, tables_dir, name: str = "transactions_batch_5.csv") -> DataFrame:
    """Payments after all files were loaded and one of them was withdrawn."""
    wh = warehouse_from(spark, tables_dir, "withdraw-file")
    feed, before = payment_feed(spark, tables_dir), wh.table(PAYMENTS.name).version()
    jobs.merge_whole_feed(wh, PAYMENTS, feed, latest=True)
    corrections.withdraw_file(wh, feed, name, before)
    return wh.read(PAYMENTS)


def preview_batch_file(spark, tables_dir, name: str = "transactions_batch_9.csv") -> DataFrame:
    """Metrics of the days that a file touches, before and after it would be loaded."""
    return corrections.preview_file(payment_feed(spark, tables_dir), payments(spark, tables_dir), fx_rates(spark, tables_dir), name)


def rolling_active_accounts(spark, tables_dir) -> DataFrame:
    """Weekly and monthly active accounts, answered from stored daily summaries."""
    wh = warehouse_from(spark, tables_dir, "active-accounts", writes=())
    refresh_summaries(wh)
    return rolling_accounts(summary_table(wh).read())


def account_retention(spark, tables_dir) -> DataFrame:
    return accounts.account_retention(payments(spark, tables_dir))


def trace_funds(spark, tables_dir, account: int | None = None, since: dt.datetime = TRACE_SINCE) -> DataFrame:
    """Accounts that money of one account (by default the busiest sender) may have reached."""
    stored = payments(spark, tables_dir)
    account = accounts.busiest_sender(stored) if account is None else account
    return accounts.trace_funds(stored, account, since)


def roll_back_runs(spark, tables_dir, runs: int = 2) -> DataFrame:
    """The mart after three daily runs, of which the latest ones were undone."""
    wh = warehouse_from(spark, tables_dir, "roll-back")
    feed, rates, ledger = payment_feed(spark, tables_dir), rate_feed(spark, tables_dir), RunLedger(wh)
    for day in RUN_DAYS:
        ledger.run(f"daily run {day}", lambda: jobs.daily_run(wh, feed, rates, day))
    ledger.roll_back(runs)
    return ledger.published().read(MART)
