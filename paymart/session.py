"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import json
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged writes.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a machine-local
    folder, because on a cluster every executor must see the same files.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: configure a shared folder (HDFS, S3A, ...) "
            "for checkpoints and staged writes, or call sparkContext.setCheckpointDir"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's intermediate data."""
    return f"{shared_dir(spark)}/paymart-{label}-{uuid.uuid4().hex[:12]}"


def read_if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def few_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of some rows known here, in one partition, made without Python workers."""
    text = F.lit(json.dumps(rows, default=str))
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(text, f"array<struct<{schema}>>")))


def materialize(df, path: str | None = None, label: str = "materialized"):
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage (a lost executor recomputes from these files, not from
    the feed) and computes ``df`` exactly once, unlike an RDD checkpoint of an
    uncached plan.  Used before decisions that must not be recomputed
    differently (conflict checks) and before writes that depend on them.
    """
    spark = df.sparkSession
    path = path or new_run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
