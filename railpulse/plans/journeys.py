"""Checks of passengers' journeys against each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.time import utc_day
from railpulse.plans.refunds import PRICED_PAIRS_SQL, TRIP_RECORDS_SQL
from railpulse.session import work_root


def _count_overlaps(spans: DataFrame, keys: Sequence[str], start: str, end: str,
                    name: str) -> DataFrame:
    """Adds how many spans with the same keys share an instant with each, itself included.

    These are all that start by its end, less those that end before its start.  Spans are counted
    per instant first, so the running totals go over instants and not over the spans of a busy
    key, and no pair of spans is ever formed.
    """
    one, none = F.lit(1), F.lit(0)
    marks = spans.select(*keys, F.col(start).alias("_at"), one.alias("_in"), none.alias("_out"))
    marks = marks.unionAll(spans.select(*keys, F.col(end).alias("_at"), none, one))
    instants = marks.groupBy(*keys, "_at").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
    so_far = Window.partitionBy(*keys).orderBy("_at")
    totals = instants.select(
        *[F.col(k).alias(f"_{k}") for k in keys], "_at", F.sum("_in").over(so_far).alias("_begun"),
        (F.sum("_out").over(so_far) - F.col("_out")).alias("_over"))

    def look_up(df: DataFrame, at: str, total: str) -> DataFrame:
        same = F.col(at) == F.col("_at")
        for key in keys:
            same &= F.col(key) == F.col(f"_{key}")
        return (df.join(totals.select(*[f"_{k}" for k in keys], "_at", total), same)
                .select(*df.columns, total))

    found = look_up(look_up(spans, end, "_begun"), start, "_over")
    return found.select(*spans.columns, (F.col("_begun") - F.col("_over")).alias(name))


def overlapping_journeys(pairs: DataFrame) -> DataFrame:
    """Refunded trips of a passenger whose trains stood at different stations at the same time.

    ``pairs`` are priced pairs that carry the scheduled arrival.  A trip lasts from its scheduled
    arrival to its departure, both included.  ``clashes`` counts the passenger's other trips that
    share an instant with it at another station.  Trips without a clash, a passenger or a time, or
    that arrive after they depart, are left out.
    """
    trips = pairs.where("user_id IS NOT NULL").groupBy(
        "user_id", "trip_id", "station", "sked_arr_time", "sked_dep_time").agg(
        F.sum("reimbursement_for_delay").alias("reimbursement_for_delay_total"))
    trips = trips.where("sked_arr_time <= sked_dep_time")
    times = "sked_arr_time", "sked_dep_time"
    counted = _count_overlaps(trips, ["user_id"], *times, "_anywhere")
    counted = _count_overlaps(counted, ["user_id", "station"], *times, "_here")
    clashes = (F.col("_anywhere") - F.col("_here")).alias("clashes")
    return counted.select(*trips.columns, clashes).where("clashes > 0").select(
        "user_id", "trip_id", "station", *times, "reimbursement_for_delay_total", "clashes")


def station_moves(pairs: DataFrame) -> DataFrame:
    """``(station, next_station, moves)``: how often passengers boarded at one, then at the other.

    A passenger's boardings are the distinct stations and departures of their matched tickets, in
    order of departure, then station.  ``next_station`` is null for each passenger's last boarding
    and equals ``station`` where they stayed.  Boardings are put in order day by day, and days are
    then chained by their first station, so a busy passenger is spread over as many tasks as days.
    """
    boardings = (pairs.where("user_id IS NOT NULL").select("user_id", "station", "sked_dep_time")
                 .distinct().withColumn("_day", utc_day("sked_dep_time")))
    in_day = Window.partitionBy("user_id", "_day").orderBy("sked_dep_time", "station")
    ordered = boardings.select("user_id", "_day", "station", F.lead("station").over(in_day).alias("_next"))
    days = boardings.groupBy("user_id", "_day").agg(
        F.min(F.struct("sked_dep_time", "station")).alias("_first"))
    next_day = F.lead("_first.station").over(Window.partitionBy("user_id").orderBy("_day"))
    # A day's last boarding is the only one without a successor in the day.
    within = ordered.where("_next IS NOT NULL").groupBy("station", F.col("_next").alias("next_station"))
    across = (ordered.where("_next IS NULL").join(
        days.select("user_id", "_day", next_day.alias("next_station")), ["user_id", "_day"])
        .groupBy("station", "next_station"))
    moves = within.agg(F.count("*").alias("moves")).unionAll(across.agg(F.count("*").alias("moves")))
    return moves.groupBy("station", "next_station").agg(F.sum("moves").alias("moves"))


def station_importance(pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """How much the network depends on each station, by the moves of passengers between stations.

    Importance is the long-run share of visits of someone who follows the moves from each station
    in proportion to their number, but with chance ``1 - damping``, or where no move leaves the
    station, goes on from any station alike.  It adds up to 1.  The shares are improved until all
    of them together are within ``tolerance`` of the solution.  Only the table of stations and
    moves, whose size follows the network and not its passengers, is read again each time.
    """
    work_root(pairs.sparkSession)
    moves = station_moves(pairs).checkpoint()
    left = F.coalesce(F.col("next_station") != F.col("station"), F.lit(False))
    leaving = moves.where(left)
    # Every boarding has a row, so each station appears as the start of one.
    stations = moves.groupBy("station").agg(
        F.coalesce(F.sum(F.when(left, F.col("moves"))), F.lit(0)).alias("moves_out"))
    entered = leaving.groupBy(F.col("next_station").alias("station")).agg(F.sum("moves").alias("moves_in"))
    stations = stations.join(entered, "station", "left").fillna(0, ["moves_in"]).checkpoint()
    edges = leaving.join(stations, "station").select(
        "station", "next_station", (F.col("moves") / F.col("moves_out")).alias("_share")).checkpoint()

    n, stranded = stations.agg(F.count("*"), F.count(F.when(F.col("moves_out") == 0, 1))).first()
    ranks = stations.withColumn("importance", F.lit(1.0 / max(n, 1)))
    stranded, change = stranded / max(n, 1), float(n)
    # Each step shrinks the distance to the solution at least by the damping.
    while change * damping > tolerance * (1 - damping):
        received = (edges.join(ranks.select("station", "importance"), "station")
                    .groupBy(F.col("next_station").alias("station"))
                    .agg(F.sum(F.col("importance") * F.col("_share")).alias("_received")))
        better = (F.lit((1 - damping + damping * stranded) / n)
                  + damping * F.coalesce("_received", F.lit(0.0)))
        ranks = ranks.join(received, "station", "left").select(
            "station", "moves_in", "moves_out", better.alias("importance"),
            F.abs(better - F.col("importance")).alias("_change")).checkpoint(eager=False)
        stranded, change = ranks.agg(
            F.coalesce(F.sum(F.when(F.col("moves_out") == 0, F.col("importance"))), F.lit(0.0)),
            F.sum("_change")).first()
    return ranks.select("station", "moves_in", "moves_out", "importance")


OVERLAPPING_JOURNEYS_SQL = """
WITH pairs AS MATERIALIZED (""" + PRICED_PAIRS_SQL + """),
report AS (
  SELECT user_id, trip_id, sum(reimbursement_for_delay) AS reimbursement_for_delay_total
  FROM pairs WHERE user_id IS NOT NULL GROUP BY ALL
), r AS MATERIALIZED (
  SELECT report.*, t.station, t.sked_arr_time, t.sked_dep_time
  FROM report JOIN (""" + TRIP_RECORDS_SQL + """) t USING (trip_id) WHERE t.sked_arr_time <= t.sked_dep_time
)
SELECT a.user_id, a.trip_id, a.station, a.sked_arr_time, a.sked_dep_time,
       any_value(a.reimbursement_for_delay_total) AS reimbursement_for_delay_total,
       count(*) AS clashes
FROM r a JOIN r b ON a.user_id = b.user_id AND a.station <> b.station
  AND a.sked_arr_time <= b.sked_dep_time AND b.sked_arr_time <= a.sked_dep_time
GROUP BY ALL
"""
