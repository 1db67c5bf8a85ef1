"""Station texts on tickets that no train call has, matched to the stations meant."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.plans.refunds import (
    DEFAULT_POLICY,
    SERVICE_END,
    SERVICE_START,
    TICKET_RECORDS_SQL,
    TRIP_DELAYS_SQL,
    TRIP_RECORDS_SQL,
    RefundPolicy,
    price_pairs,
    with_delays,
)
from railpulse.session import work_root
from railpulse.sources.feeds import filter_date_range
from railpulse.sources.readers import scan_json_lines
from railpulse.sources.sinks import write_json


def _parts(size: Column, edits: int) -> list[tuple[Column, Column]]:
    """Start from 0 and length of each of ``edits + 1`` parts of a text of the given size."""
    bounds = [F.floor(size * k / (edits + 1)).cast("int") for k in range(edits + 2)]
    return [(low, high - low) for low, high in zip(bounds, bounds[1:], strict=False)]


def near_texts(texts: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``(text, known, distance)``: all pairs at most ``edits`` characters apart.

    Both tables have one column, ``text`` and ``known``.  A character is a code point, and case
    and spaces at either end don't count.  Known texts are cut into one part more than
    there may be edits.  At least one part then stands unchanged in a near text, moved by at most
    ``edits`` places.  So the texts are joined on parts, and the distance is then verified.
    """
    plain = F.lower(F.trim(F.col("text")))
    size = F.length("_plain")
    cut = known.withColumn("_known_plain", F.lower(F.trim(F.col("known")))).withColumn(
        "_size", F.length("_known_plain"))
    wanted = F.array(*[F.struct(F.lit(k).alias("part"), F.col("_known_plain").substr(low + 1, n).alias("piece"))
                       for k, (low, n) in enumerate(_parts(F.col("_size"), edits))])
    index = cut.select("known", "_known_plain", "_size", F.explode(wanted).alias("_piece"))

    sized = texts.withColumn("_plain", plain).withColumn("_size", F.explode(F.sequence(
        F.greatest(F.lit(0), size - edits), size + edits)))
    offered = F.array_distinct(F.array(*[
        F.struct(F.lit(k).alias("part"), F.when(low + move >= 0, F.col("_plain").substr(
            F.greatest(low + move, F.lit(0)) + 1, n)).alias("piece"))
        for k, (low, n) in enumerate(_parts(F.col("_size"), edits))
        for move in range(-edits, edits + 1)]))
    pieces = sized.select("text", "_plain", "_size", F.explode(offered).alias("_piece"))
    met = pieces.join(index, ["_size", "_piece"]).select(
        "text", "known", F.levenshtein("_plain", "_known_plain", edits).alias("distance"))
    return met.where("distance >= 0").distinct()


def station_spellings(calls: DataFrame, tickets: DataFrame, start: _dt.date = SERVICE_START,
                      end: _dt.date = SERVICE_END, edits: int = 2) -> DataFrame:
    """Misspelt station texts of tickets, each with every known station it is near to.

    Only records dated in ``[start, end]`` count.  ``tickets`` is the number of tickets with the
    spelling.  A spelling near several stations gives several rows, one near none gives none.
    """
    known = (filter_date_range(calls, "date", start, end)
             .select(F.col("station").alias("known")).dropna().distinct())
    spelt = (filter_date_range(tickets, "date", start, end).where(F.col("station").isNotNull())
             .groupBy(F.col("station").alias("text")).agg(F.count("*").alias("tickets")))
    unknown = spelt.join(known, F.col("text") == F.col("known"), "left_anti")
    return near_texts(unknown.select("text"), known, edits).join(unknown, "text").select(
        F.col("text").alias("spelling"), F.col("known").alias("station"), "distance", "tickets")


RECOVERED_SCHEMA = ("trip_id string, station string, ticket_station string, sked_dep_time timestamp, "
                    "user_id string, class string, price double, reimbursement_for_delay double")


def recover_tickets(trips: DataFrame, tickets: DataFrame, start: _dt.date = SERVICE_START,
                    end: _dt.date = SERVICE_END, edits: int = 2) -> DataFrame:
    """Tickets that meet no train call, with ``call``: the call meant, or null if that is not clear.

    A call is meant if it has the ticket's platform and departure and its station is the nearest to
    the misspelt text, at most ``edits`` characters away.  Where two stations are equally near, the
    ticket stays open.  Of several calls of the station, the one with the smallest id counts.
    Calls are searched once for each station text, platform and departure, however many tickets
    share them.
    """
    key = ["station", "platform", "sked_dep_time"]
    calls = with_delays(filter_date_range(trips, "date", start, end))
    missed = filter_date_range(tickets, "date", start, end).join(
        calls.select(*key), key, "left_anti")
    spellings = station_spellings(trips, tickets, start, end, edits).select(
        F.col("spelling"), F.col("station"), "distance")
    wanted = missed.select(F.col("station").alias("spelling"), *key[1:]).dropna().distinct()
    call = F.struct("trip_id", "station", "date", "delta_dep_min", "delta_arr_min")
    by_distance = (wanted.join(spellings, "spelling").join(calls, key)
                   .groupBy("spelling", *key[1:], "distance")
                   .agg(F.min(call).alias("call"), F.min("station").alias("_first"),
                        F.max("station").alias("_last")))
    nearest = by_distance.groupBy("spelling", *key[1:]).agg(
        F.min_by(F.struct("call", "_first", "_last"), "distance").alias("_near"))
    meant = nearest.where("_near._first = _near._last").select(
        F.col("spelling").alias("station"), *key[1:], F.col("_near.call").alias("call"))
    return missed.join(meant, key, "left").select(*tickets.columns, "call")


def run_recovered_refund_job(trips: DataFrame, tickets: DataFrame, recovered_out: str, open_out: str,
                             start: _dt.date = SERVICE_START, end: _dt.date = SERVICE_END,
                             policy: RefundPolicy = DEFAULT_POLICY) -> DataFrame:
    """Writes the refunds of tickets with a misspelt station, and the tickets that stay open.

    Both are JSON lines that replace earlier output.  A recovered ticket is priced like any other.
    Returns the refunds as written.
    """
    spark = trips.sparkSession
    work_root(spark)
    found = recover_tickets(trips, tickets, start, end).checkpoint()
    pairs = found.where("call IS NOT NULL").select(
        F.col("station").alias("ticket_station"), "sked_dep_time", "user_id", "class", "price", "call.*")
    fields = [field.split()[0] for field in RECOVERED_SCHEMA.split(", ")]
    write_json(price_pairs(pairs, policy).select(*fields), recovered_out)
    write_json(found.where("call IS NULL").drop("call"), open_out)
    return scan_json_lines(spark, recovered_out, RECOVERED_SCHEMA)


STATION_SPELLINGS_SQL = """
WITH known AS (
  SELECT DISTINCT station FROM (""" + TRIP_RECORDS_SQL + """)
  WHERE station IS NOT NULL AND date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31'
), spelt AS (
  SELECT station AS spelling, count(*) AS tickets FROM (""" + TICKET_RECORDS_SQL + """)
  WHERE station IS NOT NULL AND date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31' GROUP BY 1
), near AS (
  SELECT spelling, station, tickets,
         levenshtein(lower(trim(spelling, ' ')), lower(trim(station, ' '))) AS distance
  FROM spelt, known WHERE spelling NOT IN (SELECT station FROM known)
)
SELECT spelling, station, CAST(distance AS INTEGER) AS distance, tickets FROM near WHERE distance <= 2
"""

RECOVERED_REFUNDS_SQL = """
WITH t AS MATERIALIZED (
  SELECT trip_id, station, platform, sked_dep_time, delta_dep_min, delta_arr_min
  FROM (""" + TRIP_RECORDS_SQL + """) JOIN (
    SELECT trip_id, delta_dep_min, delta_arr_min FROM (""" + TRIP_DELAYS_SQL + """)) USING (trip_id)
  WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31'
), u AS MATERIALIZED (
  SELECT row_number() OVER () AS ticket, * FROM (""" + TICKET_RECORDS_SQL + """)
  WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31'
), near AS (
  SELECT u.ticket, u.station AS ticket_station, u.user_id, u.class, u.price, s.distance, t.*
  FROM u JOIN (""" + STATION_SPELLINGS_SQL + """) s ON s.spelling = u.station
  JOIN t ON t.station = s.station AND t.platform = u.platform AND t.sked_dep_time = u.sked_dep_time
), nearest AS (
  SELECT *, min(station) OVER w AS first_station, max(station) OVER w AS last_station,
         row_number() OVER (PARTITION BY ticket ORDER BY trip_id) AS place
  FROM (SELECT *, min(distance) OVER (PARTITION BY ticket) AS least FROM near) WHERE distance = least
  WINDOW w AS (PARTITION BY ticket)
)
SELECT trip_id, station, ticket_station, sked_dep_time, user_id, class, price,
  CASE WHEN class = 'VIP' AND delta_dep_min >= 60 THEN 100 ELSE 0 END
    + CASE WHEN delta_arr_min < 60 THEN price * delta_arr_min / 100 ELSE price END
    AS reimbursement_for_delay
FROM nearest WHERE first_station = last_station AND place = 1
"""
