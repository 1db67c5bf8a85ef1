"""Whitening of embeddings along their principal components, with exact covariances.

Entries are rounded down to multiples of ``1 / scale`` and handled as whole numbers.
Covariances come from variances alone: the squares of every dimension and of every sum
of two dimensions are added up, and
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``.
The sums are exact, so the covariance matrix does not depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm import textbytes as tb
from railpulse.session import work_root

# A component with less than this share of the variance is rounding noise.
LEAST_SHARE = 1e-12
_LIMB = 1 << 60


@dataclass
class Whitening:
    """Principal components of ``n`` distinct vectors, by falling eigenvalue.

    The mean of dimension ``i`` is ``centre[i] + rest[i] / n``, with whole numbers.
    """

    n: int
    centre: list[int]
    rest: list[int]
    variances: np.ndarray
    explained: np.ndarray
    axes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.centre)

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows from which ``centre`` has been taken; NaN without spread."""
        offset = np.array([r / self.n for r in self.rest])
        spread = np.where(self.explained > LEAST_SHARE, self.variances, np.nan)
        return (centred.astype(float) - offset) @ self.axes / np.sqrt(spread)


def whole_vectors(embeddings: DataFrame, id_col: str, vector: str, scale: int) -> DataFrame:
    """``(id, x)``: the vectors as whole numbers, without those that are null or not finite."""
    infinite = F.lit(float("inf"))
    entry = F.col(vector)
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == infinite))
    whole = F.transform(entry, lambda c: F.floor(c.cast("double") * scale))
    return (embeddings.where(entry.isNotNull() & (F.size(entry) > 0)).where(~bad)
            .select(F.col(id_col).alias("id"), whole.alias("x")))


def _matrix(column: pa.Array, centre: list[int], most: int) -> np.ndarray:
    """The rows of a batch less ``centre``.

    Python's unbounded integers take over where ``most`` squares of a sum of two entries could
    exceed 64 bits.
    """
    x = pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, len(centre))
    largest = max(int(x.max()), -int(x.min())) + max(map(abs, centre)) if x.size else 0
    if 4 * largest * largest * most >= 1 << 63:
        return x.astype(object) - np.array(centre, object)
    return x - np.array(centre, np.int64)


def _exact_sums(vectors: DataFrame, centre: list[int], squares: bool) -> list[int]:
    """Sums over all rows: of each dimension, or of the squares of each dimension and pair sum.

    One number per dimension or pair reaches the driver, however many rows there are.  Sums
    travel in two parts so that none exceeds a decimal.
    """
    size = len(centre)

    def add(batch: pa.RecordBatch) -> Iterator[dict]:
        y = _matrix(batch.column(0), centre, len(batch))
        if squares:
            found = [v for k in range(size)
                     for v in [(y[:, k] ** 2).sum(), *((y[:, k:k + 1] + y[:, k + 1:]) ** 2).sum(axis=0)]]
        else:
            found = list(y.sum(axis=0))
        parts = [divmod(int(v), _LIMB) for v in found]
        yield {"k": range(len(parts)), "high": [str(p[0]) for p in parts], "low": [p[1] for p in parts]}

    sums = tb.map_batches(vectors.select("x"), "k long, high string, low long", add)
    whole = "decimal(38,0)"
    total = sums.groupBy("k").agg(F.sum(F.col("high").cast(whole)), F.sum(F.col("low").cast(whole)))
    found = {k: int(high) * _LIMB + int(low) for k, high, low in total.collect()}
    return [found[k] for k in range(len(found))]


def _covariances(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from exact squares about a whole centre that misses the mean by rest / n."""
    size = len(rest)
    places = [(a, b) for a in range(size) for b in range(a, size)]
    # n * n times the variance of each dimension (a == b) or sum of two dimensions.
    spread = {(a, b): n * s - (rest[a] if a == b else rest[a] + rest[b]) ** 2
              for (a, b), s in zip(places, squares, strict=True)}
    found = np.empty((size, size))
    for a, b in places:
        twice = 2 * spread[a, a] if a == b else spread[a, b] - spread[a, a] - spread[b, b]
        found[a, b] = found[b, a] = twice / (2 * n * n)
    return found


def fit_whitening(distinct: DataFrame, dimensions: int, components: int = 4) -> Whitening:
    """Principal components of distinct whole vectors ``x``, all of the given length."""
    n = distinct.count()
    sums = _exact_sums(distinct, [0] * dimensions, squares=False)
    centre = [s // n for s in sums]
    rest = [s % n for s in sums]
    covariance = _covariances(n, rest, _exact_sums(distinct, centre, squares=True))
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    trace = float(np.trace(covariance))
    explained = values[order] / trace if trace > 0 else np.zeros(len(order))
    return Whitening(n, centre, rest, values[order], explained, axes[:, order])


def identity_error(distinct: DataFrame, fitted: Whitening) -> float | None:
    """Largest entry by which the covariance of the whitened vectors misses the identity.

    Components without spread are left out; null if there is no other.
    """
    kept = np.flatnonzero(fitted.explained > LEAST_SHARE)
    if not len(kept):
        return None

    def add(batch: pa.RecordBatch) -> Iterator[dict]:
        white = fitted.project(_matrix(batch.column(0), fitted.centre, len(batch)))[:, kept]
        found = (white.T @ white).ravel()
        yield {"k": range(len(found)), "total": found}

    sums = tb.map_batches(distinct.select("x"), "k long, total double", add)
    found = dict(sums.groupBy("k").agg(F.sum("total")).collect())
    measured = np.array([found[k] for k in range(len(kept) ** 2)]).reshape(len(kept), -1) / fitted.n
    return float(np.abs(measured - np.eye(len(kept))).max())


def _deviation(n: int, rest: list[int]) -> Column:
    """Sum of ``(n * x - S) ** 2`` over the dimensions, from its parts; null beyond 38 digits."""

    def whole(value: int) -> Column:
        return F.lit(Decimal(value)).cast("decimal(38,0)")

    squares, mixed = (F.col(c).cast("decimal(38,0)") for c in ("squares", "mixed"))
    return F.try_add(F.try_subtract(F.try_multiply(squares, whole(n * n)),
                                    F.try_multiply(mixed, whole(2 * n))),
                     whole(sum(r * r for r in rest)))


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    Columns: the id, ``component`` from 1, ``n`` distinct vectors, ``deviation`` (squared distance
    from the mean times ``n * n``, a decimal), ``whitened``, ``explained`` share of the variance and
    ``identity_error``.  The fit takes each distinct vector once, so copies carry no weight.

    Null vectors, vectors with null or non-finite entries and empty vectors are left out, and so
    are vectors whose length is not the most frequent one (of several, the longest).  Null and
    repeated ids are kept as they are.  ``whitened`` is null for components without spread, as
    when there is one distinct vector.  Without vectors the result is empty.
    """
    spark = embeddings.sparkSession
    work_root(spark)
    points = whole_vectors(embeddings, id_col, vector, scale)
    distinct = points.select("x").distinct().checkpoint()
    kind = embeddings.schema[id_col].dataType.simpleString()
    schema = (f"id {kind}, component int, squares long, mixed long, whitened double")
    lengths = distinct.groupBy(F.size("x").alias("d")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return spark.createDataFrame([], f"{id_col} {kind}, component int, n long, deviation "
                                     "decimal(38,0), whitened double, explained double, "
                                     "identity_error double")
    size = usual["d"]
    distinct = distinct.where(F.size("x") == size)
    fitted = fit_whitening(distinct, size, components)
    error = identity_error(distinct, fitted)
    count = len(fitted.variances)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        y = _matrix(batch.column(1), fitted.centre, fitted.dimensions * fitted.n)
        white = fitted.project(y).ravel()
        parts = {"squares": (y * y).sum(axis=1), "mixed": (y * np.array(fitted.rest, y.dtype)).sum(axis=1)}
        longs = {name: pa.array([int(v) if abs(v) < 1 << 63 else None for v in found.tolist()],
                                pa.int64()).take(np.repeat(np.arange(len(y)), count))
                 for name, found in parts.items()}
        yield {"id": batch.column(0).take(np.repeat(np.arange(len(y)), count)),
               "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(y)),
               **longs, "whitened": pa.array(white, mask=np.isnan(white))}

    share = F.element_at(F.array(*[F.lit(float(v)) for v in fitted.explained]), F.col("component"))
    return tb.map_batches(points.where(F.size("x") == size), schema, run).select(
        F.col("id").alias(id_col), "component", F.lit(fitted.n).cast("long").alias("n"),
        _deviation(fitted.n, fitted.rest).alias("deviation"), "whitened",
        share.alias("explained"), F.lit(error).cast("double").alias("identity_error"))
