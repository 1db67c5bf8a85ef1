"""Global ordering without a single-partition window.

A window ordered over a whole table moves every row into one task.  Instead,
rows are range-partitioned and sorted by Spark, each row is tagged with its
partition and position, the tagged table is checkpointed, and per-partition
totals (one row per partition) give each partition's offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.session import work_root

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position",
                     weight: Column | None = None) -> DataFrame:
    """Adds ``out``: the total ``weight`` of all rows before each row in ``order``.

    Without a weight every row weighs 1, so ``out`` is the 0-based position.
    ``order`` must be total (no ties) for the result to be deterministic.
    """
    work_root(df.sparkSession)
    w = weight if weight is not None else F.lit(1)
    tagged = (df.orderBy(*order)
              .withColumn("_w", w.cast("long"))
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT)))
    totals = tagged.groupBy("_pid").agg(F.sum("_w").alias("_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_total").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    if weight is None:
        local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
        within = tagged.withColumn("_local", local)
    else:
        running = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(
            Window.unboundedPreceding, -1)
        within = tagged.withColumn("_local", F.coalesce(F.sum("_w").over(running), F.lit(0)))
    # One offsets row per partition of the sorted table: a bounded broadcast.
    return (within.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_mid", "_w", "_local", "_offset"))


def frequency_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Numbers the distinct non-null values of ``col`` 0, 1, ... as doubles.

    The most frequent value gets 0; ties go by value ascending in binary
    order.  Same numbering as a frequency-ordered string indexer, but the
    labels never pass through the driver.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_positions(counts, [F.col("_n").desc(), F.col(col).asc()], out)
    return ranked.select(col, F.col(out).cast("double").alias(out))


def exact_quantiles(df: DataFrame, col: str, probabilities: Sequence[float],
                    prob_col: str = "probability") -> DataFrame:
    """Exact quantiles ``x_k`` with ``k = max(1, ceil(p * n))`` over non-null values.

    Values are grouped with their counts (repeats collapse map-side), ordered
    globally, and each probability picks the value whose cumulative count
    range holds ``k``.
    """
    spark = df.sparkSession
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    placed = global_positions(counts, [F.col(col).asc()], "_before", weight=F.col("_n"))
    total = placed.agg(F.sum("_n")).first()[0] or 0
    ranks = [(float(p), max(1, math.ceil(p * total))) for p in probabilities]
    # One row per requested probability: a broadcast of fixed size.
    wanted = spark.createDataFrame(ranks, f"{prob_col} double, _k long")
    hit = (F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_n"))
    return (placed.join(F.broadcast(wanted), hit)
            .select(prob_col, F.col(col).cast("double").alias(col)))
