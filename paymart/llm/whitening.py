"""Whiten embeddings: turn them so that their components are uncorrelated and vary alike.

The covariance comes from variances alone: that of two dimensions is half of what the
variance of their sum has over their own two. Vectors are whole numbers of steps of
1/256, so every sum is exact and does not depend on how the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.session import materialize

#: Steps in one unit of an embedding's entries.
STEPS = 256
_ROWS = 1024
#: Entries up to this size can be squared and summed over _ROWS rows in 64 bits.
_SMALL = 1 << 25


def _blocks(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with their vectors as a matrix, shorter ones filled up with zeros; entries beyond _SMALL make it one of Python's integers."""
    for batch in batches:
        for first in range(0, len(batch), _ROWS):
            rows = batch.iloc[first : first + _ROWS]
            whole = np.zeros((len(rows), width), np.int64)
            for line, vector in zip(whole, rows["x"]):
                line[: len(vector)] = vector
            yield rows, whole if ((whole > -_SMALL) & (whole < _SMALL)).all() else whole.astype(object)


def _total(vectors: DataFrame, width: int, measure: callable) -> list[int]:
    """Sum over all vectors of the whole numbers that ``measure`` gives for each block of them, in Spark and exactly."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for _, x in _blocks(batches, width):
            total = total + measure(x).astype(object)
        if not isinstance(total, int):
            # Two halves, as one number may pass the 38 digits of a decimal.
            yield pd.DataFrame({"at": range(len(total)), "high": [str(v >> 60) for v in total], "low": [int(v) & (1 << 60) - 1 for v in total]})

    parts = vectors.select("x").mapInPandas(add, "at int, high string, low long").groupBy("at")
    found = parts.agg(F.sum(F.col("high").cast("decimal(38,0)")).alias("high"), F.sum(F.col("low").cast("decimal(38,0)")).alias("low"))
    return [(int(r["high"]) << 60) + int(r["low"]) for r in sorted(found.collect())]


def covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and covariance matrix (divisor n) of the rows' whole-number vectors ``x``."""
    n, *sums = _total(vectors, width, lambda x: np.concatenate([[len(x)], x.sum(0)]))
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]  # sums of the centred values
    pairs = [(i, j) for i in range(width) for j in range(i, width)]

    def squares(x: np.ndarray) -> np.ndarray:
        x = x - np.array(centre, x.dtype if max(map(abs, centre)) < _SMALL else object)
        return np.concatenate([[(x[:, i] ** 2).sum(), *((x[:, i, None] + x[:, i + 1 :]) ** 2).sum(0)] for i in range(width)])

    # n^2 times the variance of each dimension, and of each sum of two.
    spread = {
        (i, j): n * total - (rest[i] + (rest[j] if i != j else 0)) ** 2
        for (i, j), total in zip(pairs, _total(vectors, width, squares))
    }
    matrix = np.empty((width, width))
    for i, j in pairs:
        both = spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = both / (n * n if i == j else 2 * n * n)
    return n, sums, matrix


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 4) -> DataFrame:
    """Project each vector on the directions in which all differ most, scaled to unit variance.

    Entries are rounded down to steps of 1/256. Each different vector counts once for
    the directions, however often it is repeated; repeated rows are all returned. Rows
    whose vector is null or has an entry that is null, infinite or no number are left
    out. Shorter vectors count as filled up with zeros. A direction in which the vectors
    do not differ has no scale, so its values are null. An empty table gives no rows.

    Returns the key, n (different vectors), deviation (sum of the squares of n times
    each entry less the entries' sum; null beyond 64 bits) and arrays with one value for
    each component, largest variance first: whitened, explained (its share of all
    variance); and identity_error, by how much the covariance of the whitened vectors
    differs from the identity at most.
    """
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    whole = F.transform(entries, lambda c: F.floor(c * STEPS)).alias("x")
    rows = materialize(rows.where(usable).select(F.col(key), whole), label="vectors")
    fit = materialize(rows.select("x").distinct(), label="different-vectors")
    width = fit.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        none = F.array().cast("array<double>")
        return rows.select(key, *(F.lit(0).cast("long").alias(c) for c in ("n", "deviation")), none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))
    n, sums, matrix = covariance(fit, width)
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    values, trace = values[order], float(np.trace(matrix))
    flat = values <= trace * width * np.finfo(float).eps
    directions = directions[:, order] / np.sqrt(np.where(flat, np.nan, values))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, x in _blocks(batches, width):
            exact = max(map(abs, sums)) + n * _SMALL < 2**62 and x.dtype != object
            off = x * n - np.array(sums, np.int64 if exact else object)
            # Squares may wrap around at 64 bits; where the true sum is below, that does not change it.
            about, deviation = (off.astype(float) ** 2).sum(1), (off**2).sum(1)
            deviation = [int(d) if 0 <= d < 2**63 and a < 1.5 * 2**63 else None for a, d in zip(about, deviation)]
            on = (off / n).astype(float) @ directions
            yield block.drop(columns="x").assign(
                deviation=pd.array(deviation, "Int64"), whitened=[[None if np.isnan(v) else v for v in line] for line in on]
            )

    names = [F.get("whitened", k) for k in range(len(order)) if not flat[k]]
    checks = [F.abs(F.covar_pop(a, b) - float(i == j)) for i, a in enumerate(names) for j, b in enumerate(names)]
    error = max(fit.mapInPandas(project, "deviation long, whitened array<double>").agg(*checks).first()) if names else 0.0
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    share = [float(v) / trace if trace else 0.0 for v in values]
    return rows.mapInPandas(project, schema).withColumns(
        {"n": F.lit(n).cast("long"), "explained": F.lit(share), "identity_error": F.lit(error)}
    )
