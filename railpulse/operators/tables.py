"""Table helpers: projections, filters, grouping, pivots, top values, set
operations, date series and reproducible ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# -- projections and filters -------------------------------------------------


def select_columns(df: DataFrame, cols: Sequence[Column | str]) -> DataFrame:
    """Picks and orders columns; nested fields may be named as ``a.b``."""
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames old to new in order, in any letter case; names not present are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drops rows that are null in any of the named columns; NaN is a value and stays."""
    return df.where(reduce(and_, [F.col(c).isNotNull() for c in subset], F.lit(True)))


def case_column(df: DataFrame, name: str, branches: Sequence[tuple[Column, Column]],
                default: Column) -> DataFrame:
    """A conditional column; a null condition falls through to the next branch."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return df.withColumn(name, default if expr is None else expr.otherwise(default))


# -- ids and random values ---------------------------------------------------

_UNIT_BITS = 53


def keyed_uniform(key_cols: Sequence[Column | str], seed: int = 42) -> Column:
    """A uniform value in [0, 1) computed from a hash of the key columns.

    Unlike ``rand``, it is the same for the same key on every run and under
    every partitioning.
    """
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in key_cols], F.lit(seed))
    return h.bitwiseAND(F.lit((1 << _UNIT_BITS) - 1)).cast("double") / F.lit(float(1 << _UNIT_BITS))


def random_column(df: DataFrame, name: str, seed: int = 42,
                  key: Sequence[str] | None = None) -> DataFrame:
    """Seeded uniform values; with ``key`` they are reproducible per key."""
    value = keyed_uniform(key, seed) if key else F.rand(seed)
    return df.withColumn(name, value)


def row_ids(df: DataFrame, name: str) -> DataFrame:
    """Unique, increasing, non-consecutive ids that depend on the partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


# -- date series -------------------------------------------------------------


def date_spine(df: DataFrame, start: str, end: str, out: str = "day") -> DataFrame:
    """Expands each row to one row per day from ``start`` to ``end``, both included."""
    return df.select(F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias(out))


# -- grouping ----------------------------------------------------------------


def dedup_rows(df: DataFrame) -> DataFrame:
    """Removes rows equal in every column."""
    return df.dropDuplicates()


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregates, partial per task and final after the shuffle."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def sum_once(df: DataFrame, keys: Sequence[str], once: str, additive: str,
             once_out: str | None = None, additive_out: str | None = None) -> DataFrame:
    """Counts ``once`` a single time per group (its lowest value) and sums ``additive``."""
    return df.groupBy(*keys).agg(
        F.min(once).alias(once_out or once),
        F.sum(additive).alias(additive_out or additive))


def distinct_count(df: DataFrame, keys: Sequence[str], col: str, out: str = "cnt") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(out))


def distinct_count_by_class(df: DataFrame, keys: Sequence[str], col: str, class_col: str,
                            classes: Sequence[str]) -> DataFrame:
    """One exact distinct count of ``col`` per class; a value can count in several."""
    return df.groupBy(*keys).agg(*[
        F.count_distinct(F.when(F.col(class_col) == F.lit(c), F.col(col))).alias(f"{c.lower()}_cnt")
        for c in classes])


def pivot_sum(df: DataFrame, keys: Sequence[str], on: str, value: str,
              values: Sequence | None = None) -> DataFrame:
    """Long to wide with a sum per cell; cells with nothing to sum are null.

    Passing ``values`` fixes the columns and saves the job that discovers them.
    """
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(on, list(values)) if values is not None else grouped.pivot(on)
    return pivoted.agg(F.sum(value))


def pivot_metrics(df: DataFrame, keys: Sequence[str], on: str, cell: Column,
                  values: Sequence | None = None) -> DataFrame:
    """Pivot whose cells are structs of several figures (``cell`` is an aggregate)."""
    grouped = df.groupBy(*keys)
    pivoted = grouped.pivot(on, list(values)) if values is not None else grouped.pivot(on)
    return pivoted.agg(cell)


# -- top values --------------------------------------------------------------


def top_values(df: DataFrame, col: str, n: int, out: str = "cnt") -> DataFrame:
    """The ``n`` most frequent values with their counts; ties by value ascending.

    Null is a value with count 0.  Spark computes this as a per-task top-n
    merged once (no full sort).
    """
    counts = df.groupBy(col).agg(F.count(col).alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(col).asc_nulls_first()).limit(n)


def lump_rare_values(df: DataFrame, col: str, n: int, other: str = "Other") -> DataFrame:
    """Keeps every row and replaces values outside the top ``n`` (and null) by ``other``.

    The top list has at most ``n`` rows, so broadcasting it is safe.
    """
    top = top_values(df, col, n).where(F.col(col).isNotNull()).select(
        F.col(col).alias("_top"))
    joined = df.join(F.broadcast(top), F.col(col) == F.col("_top"), "left")
    lumped = F.when(F.col("_top").isNotNull(), F.col(col)).otherwise(F.lit(other))
    return joined.select(*[lumped.alias(c) if c == col else F.col(c) for c in df.columns])


# -- set operations ----------------------------------------------------------


def _null_safe_on(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        eq = a[c].eqNullSafe(b[c])
        cond = eq if cond is None else cond & eq
    return cond


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b``; repeats in ``a`` stay.

    Nulls compare equal.  Every value found in ``b`` goes entirely, unlike
    ``subtract`` (which also deduplicates) and ``exceptAll`` (which removes
    one copy per match).  ``b`` is deduplicated first, combining map-side.
    """
    cols = a.columns
    b_keys = b.select(*cols).distinct()
    return a.join(b_keys, _null_safe_on(a, b_keys, cols), "left_anti")


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenation by column name without deduplication."""
    return a.unionByName(b)


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows found on exactly one side, repeats kept: ``a - b`` followed by ``b - a``."""
    return union_all(difference(a, b), difference(b, a))


# -- joins -------------------------------------------------------------------


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys; Spark picks a hash or sort-merge join."""
    return left.join(right, list(keys), how)
