"""Event-time operators: keyword matching, anchored buckets, throttling,
rank cut-offs and runs of consecutive days.

Grouped work is written as aggregations rather than windows wherever a group
can be large, so Spark combines rows map-side before any shuffle and a hot key
never has to be held by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.text import count_substring
from railpulse.functions.time import SECONDS_PER_DAY
from railpulse.operators.sizing import MAX_BROADCAST_ROWS, require_small

# Stands for the day of a null time in joins.
NO_DAY = -(1 << 40)


def match_keywords(df: DataFrame, text: str, catalog: DataFrame, keyword: str,
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per (row of ``df``, catalog row) whose keyword occurs in the text.

    Matching is literal and case-sensitive.  The catalog is broadcast, so the text
    table is never shuffled for the match; one of more than ``max_rows`` rows is
    refused, since every text is tested against every keyword.
    """
    catalog = catalog.where(F.length(keyword) > 0)
    require_small(catalog, max_rows)
    return df.join(F.broadcast(catalog), F.col(text).contains(F.col(keyword)))


def match_issues(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Log rows paired with every catalog issue they name, with signature counts.

    ``num_occurrence`` counts non-overlapping occurrences of the issue's full
    signature (``issue_affiliate``) and can be 0 when only the name appears.
    """
    matched = match_keywords(logs, "logs", catalog, "issue_name")
    return matched.select(
        "user_id", "logs", "dt", "issue_name",
        count_substring("logs", "issue_affiliate").alias("num_occurrence"),
    )


def group_min(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Earliest ``col`` per group of ``keys``, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.min(col).alias(out))


def attach_group_min(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Joins each row to its group's earliest time ``col``; rows with a null key drop out.

    Every group is split by day: minima are taken per key and day, which combines
    rows map-side, and each key's minimum over its few days is joined back by key
    and day.  So no task holds more of a hot key than one day of it.
    """
    kept = (df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
            .withColumn("_day", F.coalesce(F.floor(F.unix_seconds(col) / SECONDS_PER_DAY),
                                           F.lit(NO_DAY))))
    daily = kept.groupBy(*keys, "_day").agg(F.min(col).alias("_first"))
    minima = (daily.groupBy(*keys).agg(F.min("_first").alias(out), F.collect_list("_day").alias("_d"))
              .select(*keys, out, F.explode("_d").alias("_day")))
    return kept.join(minima, [*keys, "_day"]).drop("_day")


def anchored_buckets(df: DataFrame, keys: Sequence[str], ts: str, seconds: int = 300,
                     out: str = "group_no") -> DataFrame:
    """Whole ``seconds`` intervals since the key's first event, as ``out``.

    Intervals are ``[t0 + s*k, t0 + s*(k+1))`` in whole epoch seconds, where
    ``t0`` is the key's earliest time over the whole input; they do not
    restart at midnight or after a gap.  A null time gives a null bucket.
    """
    with_t0 = attach_group_min(df, keys, ts, "_t0")
    bucket = F.floor((F.unix_seconds(ts) - F.unix_seconds("_t0")) / F.lit(seconds)).cast("int")
    return with_t0.withColumn(out, bucket).drop("_t0")


def keep_first_per_bucket(df: DataFrame, keys: Sequence[str], bucket: str,
                          order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Keeps one row per ``keys`` + ``bucket``: the smallest by ``order``.

    Written as a ``min`` over a struct, this is an aggregation with a
    map-side partial step, so a burst of repeats is collapsed before the
    shuffle; null fields sort first, as in an ascending sort.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*keys, bucket).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]))


def throttle_events(df: DataFrame, keys: Sequence[str], ts: str, seconds: int = 300,
                    tie: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """At most one event per key and anchored interval: the earliest, then ``tie``."""
    bucketed = anchored_buckets(df, keys, ts, seconds, "_bucket")
    return keep_first_per_bucket(bucketed, keys, "_bucket", [ts, *tie], carry)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                out: str = "rn") -> DataFrame:
    """Position of each row within its group, from 1."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The smallest row of each group by ``order`` (nulls first), via an aggregation."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def top_ranks(df: DataFrame, keys: Sequence[str], measure: str, k: int = 3,
              out: str = "dr") -> DataFrame:
    """Rows whose ``measure`` is among the ``k`` highest distinct values of the group.

    Ties share a rank (dense rank), so a group can keep more than ``k`` rows.
    Spark turns the rank filter into a group limit before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn(out, F.dense_rank().over(w)).where(F.col(out) <= k)


def day_streaks(df: DataFrame, keys: Sequence[str], day: str, min_days: int = 5) -> DataFrame:
    """Runs of consecutive calendar days per key with at least ``min_days`` days.

    Expects at most one row per key and day (gaps and islands: days minus
    their position are constant along a run).  Returns ``keys``,
    ``start_day``, ``end_day`` and ``days``; a missing day ends a run.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(day))
    grouped = df.where(F.col(day).isNotNull()).withColumn(
        "_run", F.date_sub(F.col(day), F.row_number().over(w)))
    return (grouped.groupBy(*keys, "_run")
            .agg(F.min(day).alias("start_day"), F.max(day).alias("end_day"),
                 F.count(F.lit(1)).alias("days"))
            .where(F.col("days") >= min_days)
            .drop("_run"))
