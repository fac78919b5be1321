"""paymart: daily payment analytics on Spark.

Loads delivered transaction and exchange-rate feeds, validates them line by
line, quarantines what cannot be loaded, upserts the rest into day-partitioned
staging tables and maintains a mart of converted turnover, transaction counts
and active sending accounts per day and currency.

Subpackages:

* ``functions``  column expressions: null tokens, type conformance, rounding.
* ``sources``    readers for delivered CSV files and the stored tables.
* ``operators``  DataFrame -> DataFrame transforms: validation, metrics,
                 change detection, audits and reports.
* ``plans``      end-to-end jobs (daily import, mart refresh, backfills) and
                 the named queries built on them.
* ``streaming``  Structured Streaming versions of the import and the mart.
"""

__all__ = ["schemas"]
