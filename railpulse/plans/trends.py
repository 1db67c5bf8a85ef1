"""Developments over days: levels, orders and spells of issues, accounts affected, train delays."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.time import minutes_between, utc_day
from railpulse.session import work_root

PENALTY = 3.0
# 2 ** 14 registers: a standard error of 0.8%.
SKETCH_BITS = 14
# Ranks are off by well under 1% of the calls.
DELAY_ACCURACY = 1000


def best_runs(levels: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First places of the runs that divide a series at the lowest cost.

    A division costs the squared distances from the mean of each run, plus for each run
    ``penalty * v * ln(n)``, where ``v`` is half the mean squared step.  Of equal costs the fewest
    runs win, then the earliest start of the first run that differs.
    """
    y = np.asarray(levels, float)
    n = len(y)
    per_run = penalty * float(np.mean(np.diff(y) ** 2)) / 2 * math.log(n) if n > 1 else 0.0
    # Centred, so that the sums of squares lose no digits.
    centred = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    least = 1e-9 * (squares[-1] + per_run)
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for first in range(n - 1, -1, -1):
        ends = np.arange(first + 1, n + 1)
        spread = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        total = spread + per_run + cost[ends]
        equal = np.flatnonzero(total <= total.min() + least)
        chosen = equal[np.argmin(runs[ends[equal]])]
        cost[first], following[first] = total[chosen], ends[chosen]
        runs[first] = runs[ends[chosen]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def issue_change_points(daily: DataFrame) -> DataFrame:
    """Runs of days with a steady level for each issue, one row per run.

    The days are those from the first to the last day of any issue, and an issue without a row
    for a day counts 0 there.  A task holds one number per day of an issue.
    """
    dated = daily.where("dt_trunc IS NOT NULL")
    span = dated.agg(F.min("dt_trunc").alias("_first"), F.max("dt_trunc").alias("_last"))
    days = (dated.select("issue_name").distinct().crossJoin(F.broadcast(span))
            .select("issue_name", F.explode(F.sequence("_first", "_last")).alias("dt_trunc")))
    series = days.join(dated, ["issue_name", "dt_trunc"], "left").select(
        "issue_name", "dt_trunc", F.coalesce("sum", F.lit(0)).alias("level"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("dt_trunc")
        starts = best_runs(rows.level.to_numpy())
        ends = [*starts[1:], len(rows)]
        days = rows.dt_trunc.to_numpy()
        return pd.DataFrame({
            "issue_name": rows.issue_name.iloc[0], "start_day": days[starts],
            "end_day": days[[e - 1 for e in ends]],
            "level": [rows.level.iloc[a:b].mean() for a, b in zip(starts, ends, strict=True)]})

    return series.groupBy("issue_name").applyInPandas(
        divide, "issue_name string, start_day date, end_day date, level double")


def issue_sequences(incidents: DataFrame, least_share: float = 0.1) -> DataFrame:
    """Orders of two or more issues that at least ``least_share`` of all accounts show.

    An account shows an order if it has later and later incidents with its issues; others may
    lie between.  Orders grow by one issue at a time.  Each account keeps the earliest incident
    at which it completes an order, so it has one row per order however busy it is, and only
    orders that are frequent enough grow on.
    """
    work_root(incidents.sparkSession)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("start_dt"))
    when = (incidents.withColumn("_at", place).select("user_id", "_at", F.explode("issues").alias("_next"))
            .groupBy("user_id", "_next").agg(F.array_sort(F.collect_set("_at")).alias("_places"))
            .checkpoint())
    least = math.ceil(when.select("user_id").distinct().count() * least_share - 1e-9)
    reached = when.select("user_id", F.array("_next").alias("issues"),
                          F.element_at("_places", 1).alias("_end"))
    found = None
    while True:
        frequent = (reached.groupBy("issues").agg(F.count("*").alias("accounts"))
                    .where(F.col("accounts") >= max(least, 1)).checkpoint())
        if frequent.isEmpty():
            break
        found = frequent if found is None else found.unionAll(frequent)
        later = F.element_at(F.filter("_places", lambda at: at > F.col("_end")), 1)
        reached = (reached.join(frequent.select("issues"), "issues").join(when, "user_id")
                   .where(F.element_at("_places", -1) > F.col("_end"))
                   .select("user_id", F.concat("issues", F.array("_next")).alias("issues"),
                           later.alias("_end")).checkpoint())
    if found is None:
        found = reached.groupBy("issues").agg(F.count("*").alias("accounts"))
    return found.where(F.size("issues") > 1)


def _days_before(daily: DataFrame, width: int) -> DataFrame:
    """Every daily row for its own and the next ``width - 1`` days, ``_ago`` days after it."""
    ago = F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_ago")
    return daily.select("*", ago).withColumn("day", F.date_add("day", F.col("_ago")))


def _all_days(daily: DataFrame, key: str) -> DataFrame:
    """``(key, day)`` for each calendar day from the key's first to its last."""
    return daily.groupBy(key).agg(F.sequence(F.min("day"), F.max("day")).alias("_days")).select(
        key, F.explode("_days").alias("day"))


def daily_account_sketches(matches: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(issue_name, day, accounts)``: a mergeable sketch of the accounts affected each UTC day."""
    return (matches.where("user_id IS NOT NULL AND dt IS NOT NULL")
            .groupBy("issue_name", utc_day("dt").alias("day"))
            .agg(F.hll_sketch_agg("user_id", F.lit(bits)).alias("accounts")))


def accounts_in_ranges(sketches: DataFrame, widths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Accounts affected in the last days before and on each day, from stored sketches alone.

    One row per issue and day from its first to its last, with a column ``accounts_<width>`` for
    each width.  An account counts once however many days it was affected on.
    """
    merged = _days_before(sketches, max(widths)).groupBy("issue_name", "day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_ago") < w, F.col("accounts"))))
        .alias(f"accounts_{w}") for w in widths])
    return _all_days(sketches, "issue_name").join(merged, ["issue_name", "day"], "left").select(
        "issue_name", "day", *[F.coalesce(f"accounts_{w}", F.lit(0).cast("long")).alias(f"accounts_{w}")
                               for w in widths])


def daily_delay_sketches(calls: DataFrame, accuracy: int = DELAY_ACCURACY) -> DataFrame:
    """``(station, day, calls, delays)``: a mergeable sketch of each day's arrival delays.

    Calls without a station, a date or a known delay are left out; repeated calls all count.
    """
    delay = minutes_between("act_arr_time", "sked_arr_time")
    return (calls.select("station", F.col("date").alias("day"), delay.alias("_delay"))
            .dropna().groupBy("station", "day")
            .agg(F.count("*").alias("calls"),
                 F.kll_sketch_agg_double("_delay", accuracy).alias("delays")))


def delays_in_range(sketches: DataFrame, width: int = 28) -> DataFrame:
    """Median and 90th percentile of the arrival delay over the last ``width`` days, per station.

    One row per station and day from its first to its last, from stored sketches alone.  The
    quantiles are null where the range has no call.
    """
    merged = (_days_before(sketches, width).groupBy("station", "day")
              .agg(F.sum("calls").alias("calls"), F.kll_merge_agg_double("delays").alias("_all")))
    quantiles = [F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(name)
                 for p, name in ((0.5, "median_min"), (0.9, "p90_min"))]
    return _all_days(sketches, "station").join(
        merged.select("station", "day", "calls", *quantiles), ["station", "day"], "left").select(
        "station", "day", F.coalesce("calls", F.lit(0)).alias("calls"), "median_min", "p90_min")


def issue_return_times(matches: DataFrame, logs: DataFrame, days: tuple[int, ...] = (1, 7, 28),
                       quiet_seconds: int = 300) -> DataFrame:
    """Share of accounts still free of an issue some days after it stopped.

    A spell lies between two neighbouring times of an account and issue that are at least
    ``quiet_seconds`` apart, or is still open from the last one to the latest log line.  The share
    follows the product-limit estimate, so open spells count as long as they have been watched.

    Times are first gathered in cells of ``quiet_seconds``, which hold no spell, so a busy account has
    one row per cell.
    """
    at = F.unix_seconds("dt")
    cells = (matches.where("user_id IS NOT NULL AND dt IS NOT NULL")
             .groupBy("user_id", "issue_name", F.floor(at / quiet_seconds).alias("_cell"))
             .agg(F.min(at).alias("_from"), F.max(at).alias("_to")))
    in_order = Window.partitionBy("user_id", "issue_name").orderBy("_cell")
    latest = F.broadcast(logs.agg(F.max(at).alias("_latest")))
    spells = (cells.withColumn("_next", F.lead("_from").over(in_order)).crossJoin(latest)
              .select("issue_name", F.col("_next").isNotNull().cast("long").alias("_returned"),
                      (F.coalesce("_next", "_latest") - F.col("_to")).alias("_length"))
              .where((F.col("_returned") == 0) | (F.col("_length") >= quiet_seconds)))
    lengths = spells.groupBy("issue_name", "_length").agg(
        F.count("*").alias("_spells"), F.sum("_returned").alias("_returned"))
    longest_first = Window.partitionBy("issue_name").orderBy(F.desc("_length"))
    kept = lengths.withColumn(
        "_share", 1 - F.col("_returned") / F.sum("_spells").over(longest_first))
    shares = kept.groupBy("issue_name").agg(
        F.sum("_spells").alias("spells"), F.sum("_returned").alias("returned"),
        F.array(*[F.struct(F.lit(d).alias("days"), F.coalesce(F.product(
            F.when(F.col("_length") <= d * 86400, F.col("_share"))), F.lit(1.0)).alias("free_share"))
            for d in days]).alias("_after"))
    return shares.select("issue_name", F.explode("_after").alias("_after"), "spells", "returned").select(
        "issue_name", "_after.days", "spells", "returned", "_after.free_share")
