"""Delay refunds: match tickets to the train calls they were sold for, price
the refund each ticket is owed, and report per passenger and per station and
weekday.

Refund per ticket, with delays in minutes (actual minus scheduled):

* departure bonus: a flat amount when the class is eligible and the
  departure delay reaches the threshold, otherwise 0 (also for a null delay);
* arrival refund: ``price * delay / 100`` when the arrival delay is under
  the threshold (negative for early arrivals), otherwise the full price,
  also when the delay is unknown.

The refund is the sum of both parts and may exceed the price.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.money import pack_struct, prorate
from railpulse.functions.time import minutes_between, utc_day, weekday_name
from railpulse.session import work_root
from railpulse.sources.feeds import (
    documents_between,
    filter_date_range,
    read_ticket_feeds,
    read_trip_feeds,
    ticket_records,
    trip_records,
)
from railpulse.sources.readers import scan_json_lines
from railpulse.sources.sinks import write_json

SERVICE_START = _dt.date(2024, 3, 1)
SERVICE_END = _dt.date(2024, 7, 31)
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Travel class labels, matched exactly (case and spaces matter).
CLASSES = ["VIP", "STANDART", "ECONOM"]
PASSENGER_REPORT_SCHEMA = (
    "user_id string, trip_id string, price double, reimbursement_for_delay_total double")
CELL_FIELDS = ["trips_cnt", "user_cnt", "vip_cnt", "standart_cnt", "econom_cnt",
               "total_price", "total_income"]


@dataclass(frozen=True)
class RefundPolicy:
    """Thresholds and amounts of the delay refund."""

    departure_threshold_min: float = 60.0
    departure_bonus: int = 100
    arrival_threshold_min: float = 60.0
    eligible_classes: tuple[str, ...] = ("VIP",)


DEFAULT_POLICY = RefundPolicy()


def trip_delays(trips: DataFrame) -> DataFrame:
    """Departure and arrival delay of every trip call in fractional minutes."""
    return trips.select(
        "trip_id", "station", "platform",
        minutes_between("act_dep_time", "sked_dep_time").alias("delta_dep_min"),
        minutes_between("act_arr_time", "sked_arr_time").alias("delta_arr_min"))


def ticket_trip_matches(trips: DataFrame, tickets: DataFrame,
                        start: _dt.date = SERVICE_START,
                        end: _dt.date = SERVICE_END,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Every ticket paired with the trip call it was sold for.

    Only documents dated in ``[start, end]`` take part.  Station text,
    platform and scheduled-departure instant must be equal (nulls never
    match); the document day is not compared.  A ticket matching two copies
    of a call gives two rows.  Both sides are large, so Spark shuffles both
    on the three keys; the station alone would be skewed, the full key is not.
    """
    t = filter_date_range(trips, "date", start, end).alias("t")
    u = filter_date_range(tickets, "date", start, end).alias("u")
    on = ((F.col("t.station") == F.col("u.station"))
          & (F.col("t.platform") == F.col("u.platform"))
          & (F.col("t.sked_dep_time") == F.col("u.sked_dep_time")))
    return t.join(u, on).select(
        F.col("t.date").alias("date"), "t.trip_id", "t.station", "t.platform",
        "t.sked_dep_time", "u.user_id", "u.class", "u.price",
        F.col("u.date").alias("ticket_date"), *[F.col(f"t.{c}") for c in extra])


def _nearest_call_gap(calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """``tickets`` with ``gap_min``: minutes to the nearest call of their station and platform.

    The nearest call of a ticket is one of the same UTC day, the last one before
    that day or the first one after it.  So calls are gathered per station,
    platform and day, and only days are put in order, never calls or tickets.
    """
    place = ["station", "platform"]
    by_day = calls.groupBy(*place, utc_day("sked_dep_time").alias("_day")).agg(
        F.collect_set(F.unix_seconds("sked_dep_time")).alias("_times"))
    wanted = tickets.select(*place, utc_day("sked_dep_time").alias("_day")).dropna().distinct()
    days = by_day.join(wanted, [*place, "_day"], "full")
    in_order = Window.partitionBy(*place).orderBy("_day")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    after = in_order.rowsBetween(1, Window.unboundedFollowing)
    near = days.select(
        *[F.col(c).alias(f"_{c}") for c in place], "_day", "_times",
        F.last(F.array_max("_times"), ignorenulls=True).over(before).alias("_before"),
        F.first(F.array_min("_times"), ignorenulls=True).over(after).alias("_after"))
    at = F.unix_seconds("sked_dep_time")
    gap = F.least(F.array_min(F.transform("_times", lambda t: F.abs(t - at))),
                  at - F.col("_before"), F.col("_after") - at)
    same_day = ((F.col("station") == F.col("_station")) & (F.col("platform") == F.col("_platform"))
                & (utc_day("sked_dep_time") == F.col("_day")))
    return tickets.join(near, same_day, "left").select(
        *tickets.columns, (gap / F.lit(60.0)).alias("gap_min"))


def unmatched_ticket_audit(calls: DataFrame, tickets: DataFrame, start: _dt.date = SERVICE_START,
                           end: _dt.date = SERVICE_END) -> DataFrame:
    """Tickets that meet no train call, so earn no refund, each with the likely reason.

    ``reason`` is the first that applies: ``out of period``, ``incomplete`` (no
    station, platform or departure), ``station text`` (a call differs only in the
    case of its station or in spaces around it), ``platform`` (a call differs only
    in its platform) and ``no call``.  ``gap_min`` is the distance in minutes to
    the nearest call of the same station and platform, if the ticket is complete
    and in the period.  Repeated tickets all stay; repeated calls change nothing.
    """
    def plain(station: str) -> Column:
        return F.lower(F.trim(F.col(station)))

    key = ["station", "platform", "sked_dep_time"]
    known = filter_date_range(calls, "date", start, end).select(*key).dropna().distinct()
    named = known.select(*[F.col(c).alias(f"_{c}") for c in key])
    in_period = F.coalesce(F.col("date").between(F.lit(start), F.lit(end)), F.lit(False))
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in key))
    same_time = F.col("sked_dep_time") == F.col("_sked_dep_time")
    same_platform = F.col("platform") == F.col("_platform")
    same_station = F.col("station") == F.col("_station")

    missed = tickets.join(named, same_station & same_platform & same_time & in_period, "left_anti")
    other_text = named.select(plain("_station").alias("_plain"), "_platform", "_sked_dep_time",
                              F.lit(True).alias("_text")).distinct()
    other_platform = named.select("_station", "_sked_dep_time", F.lit(True).alias("_moved")).distinct()
    reason = (F.when(~in_period, "out of period").when(~complete, "incomplete")
              .when(F.col("_text"), "station text").when(F.col("_moved"), "platform")
              .otherwise("no call"))
    explained = (
        missed.join(other_text, (plain("station") == F.col("_plain")) & same_platform & same_time, "left")
        .select(*tickets.columns, "_text")
        .join(other_platform, same_station & same_time, "left")
        .select(*tickets.columns, reason.alias("reason")))
    return _nearest_call_gap(known, explained).withColumn(
        "gap_min", F.when(~F.col("reason").isin("out of period", "incomplete"), F.col("gap_min")))


def refund_columns(policy: RefundPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """The refund parts as expressions over ``class``, ``price`` and the delays."""
    dep = F.when(
        F.col("class").isin(list(policy.eligible_classes))
        & (F.col("delta_dep_min") >= F.lit(policy.departure_threshold_min)),
        F.lit(policy.departure_bonus)).otherwise(F.lit(0)).cast("int")
    arr = F.when(F.col("delta_arr_min") < F.lit(policy.arrival_threshold_min),
                 prorate(F.col("price"), F.col("delta_arr_min"))).otherwise(F.col("price"))
    return {"reimbursement_dep_delay": dep, "reimbursement_arr_delay": arr}


REFUND_COLUMNS = ["date", "trip_id", "user_id", "class", "price", "delta_dep_min",
                  "delta_arr_min", "reimbursement_dep_delay", "reimbursement_arr_delay",
                  "reimbursement_for_delay", "dayweek_name"]


def with_delays(trips: DataFrame) -> DataFrame:
    """Trip records with their departure and arrival delays in minutes."""
    return trips.select(
        "*",
        minutes_between("act_dep_time", "sked_dep_time").alias("delta_dep_min"),
        minutes_between("act_arr_time", "sked_arr_time").alias("delta_arr_min"))


def price_pairs(pairs: DataFrame, policy: RefundPolicy = DEFAULT_POLICY) -> DataFrame:
    """Adds the refund parts, their sum and the weekday name of the trip date."""
    parts = refund_columns(policy)
    return pairs.select(
        "*",
        parts["reimbursement_dep_delay"].alias("reimbursement_dep_delay"),
        parts["reimbursement_arr_delay"].alias("reimbursement_arr_delay"),
        (parts["reimbursement_dep_delay"] + parts["reimbursement_arr_delay"])
        .alias("reimbursement_for_delay"),
        weekday_name("date").alias("dayweek_name"))


def priced_pairs(trips: DataFrame, tickets: DataFrame, start: _dt.date = SERVICE_START,
                 end: _dt.date = SERVICE_END, policy: RefundPolicy = DEFAULT_POLICY,
                 trip_columns: Sequence[str] = ()) -> DataFrame:
    """Matched pairs with delays, refund parts and the station of the call.

    Delays are computed on the trip side before the join, so the join carries
    two numbers per call instead of four timestamps.  ``trip_columns`` names
    further trip fields to carry along.
    """
    pairs = ticket_trip_matches(with_delays(trips), tickets, start, end,
                                extra=["delta_dep_min", "delta_arr_min", *trip_columns])
    return price_pairs(pairs, policy)


def ticket_refunds(trips: DataFrame, tickets: DataFrame, start: _dt.date = SERVICE_START,
                   end: _dt.date = SERVICE_END,
                   policy: RefundPolicy = DEFAULT_POLICY) -> DataFrame:
    """Delay refund owed on each ticket matched to a trip call."""
    return priced_pairs(trips, tickets, start, end, policy).select(*REFUND_COLUMNS)


def passenger_refund_report(refunds: DataFrame) -> DataFrame:
    """Total refund per passenger and trip, the ticket price counted once (lowest).

    Repeated tickets add their refunds every time but their price only once.
    """
    return refunds.groupBy("user_id", "trip_id").agg(
        F.min("price").alias("price"),
        F.sum("reimbursement_for_delay").alias("reimbursement_for_delay_total"))


def station_weekday_metrics(pairs: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Over priced pairs (which carry the station of the call): pairs, distinct
    passengers (overall and per class), revenue and income per station and
    weekday.

    Distinct counts are taken in two aggregation steps instead of one
    ``count(DISTINCT)`` per figure: first one row per station, weekday and
    passenger (with per-class flags), then plain counts.  Both steps combine
    map-side, so no row is multiplied and a busy passenger never holds a task.
    """
    flags = [F.max(F.col("class") == F.lit(c)).alias(f"_is_{c}") for c in classes]
    per_passenger = pairs.groupBy("station", "dayweek_name", "user_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.sum("price").alias("_price"),
        F.sum("reimbursement_for_delay").alias("_refund"),
        *flags)
    class_counts = [F.count(F.when(F.col(f"_is_{c}"), F.col("user_id"))).alias(f"{c.lower()}_cnt")
                    for c in classes]
    return per_passenger.groupBy("station", "dayweek_name").agg(
        F.sum("_pairs").cast("bigint").alias("trips_cnt"),
        F.count("user_id").alias("user_cnt"),
        *class_counts,
        F.sum("_price").alias("total_price"),
        (F.sum("_price") - F.sum("_refund")).alias("total_income"))


def distinct_calls(trips: DataFrame) -> DataFrame:
    """One row for each train call, however often its record was sent."""
    fields = [c for c in trips.columns if c != "trip_id"]
    return trips.groupBy(*fields).agg(F.min("trip_id").alias("trip_id")).select(*trips.columns)


def station_punctuality(trips: DataFrame) -> DataFrame:
    """Arrival punctuality per station and weekday over all dated trip calls.

    Shares are taken over calls whose arrival delay is known (null when
    none is): arriving at most 5 or 15 minutes late, and under the 60-minute
    refund threshold.
    """
    delays = with_delays(trips).where(F.col("date").isNotNull())
    known = F.count("delta_arr_min")

    def share(limit: float, strict: bool = False) -> Column:
        hit = (F.col("delta_arr_min") < limit) if strict else (F.col("delta_arr_min") <= limit)
        return F.sum(F.when(hit, 1).otherwise(0)) / F.when(known > 0, known)

    return delays.groupBy("station", weekday_name("date").alias("dayweek_name")).agg(
        F.count(F.lit(1)).alias("calls"),
        known.alias("known_arrivals"),
        share(5).alias("within_5_min"),
        share(15).alias("within_15_min"),
        share(60, strict=True).alias("under_60_min"),
        F.avg("delta_arr_min").alias("avg_arr_delay_min"))


def refund_by_train(pairs: DataFrame) -> DataFrame:
    """Tickets, passengers, revenue and refunds per train number and month.

    Expects priced pairs carrying ``train_no``; ``refund_share`` is refunds
    over revenue (null without revenue).
    """
    month = F.trunc("date", "month").alias("month")
    return pairs.groupBy("train_no", month).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("user_id").alias("passengers"),
        F.sum("price").alias("total_price"),
        F.sum("reimbursement_for_delay").alias("total_refund"),
        (F.sum("reimbursement_for_delay") / F.when(F.sum("price") != 0, F.sum("price")))
        .alias("refund_share"))


def _empty_cell() -> Column:
    zero = F.lit(0).cast("bigint")
    none = F.lit(None).cast("double")
    return pack_struct(trips_cnt=zero, user_cnt=zero, vip_cnt=zero, standart_cnt=zero,
                       econom_cnt=zero, total_price=none, total_income=none)


def station_weekday_report(metrics: DataFrame, days: Sequence[str] | None = WEEKDAYS) -> DataFrame:
    """Cross-tab of station against weekday; each cell a struct of the figures.

    With ``days`` the columns are fixed (Monday to Sunday by default) and no
    job is spent discovering them; ``None`` keeps only the weekdays present,
    in alphabetical order.  A cell without pairs is a struct of zero counts
    and null sums.  The input has one row per station and weekday, so the
    pivot works on a small table.
    """
    if days is None:
        present = [r[0] for r in metrics.select("dayweek_name").distinct().collect()]
        days = sorted(d for d in present if d is not None)
    cell = F.first(F.struct(*[F.col(c) for c in CELL_FIELDS]))
    wide = metrics.groupBy("station").pivot("dayweek_name", list(days)).agg(cell)
    return wide.select("station", *[F.coalesce(F.col(d), _empty_cell()).alias(d) for d in days])


# -- the refund job ------------------------------------------------------------


def read_passenger_report(spark: SparkSession, path: str) -> DataFrame:
    """A written passenger refund report (JSON lines) under its declared schema."""
    return scan_json_lines(spark, path, PASSENGER_REPORT_SCHEMA)


def run_refund_report_job(spark: SparkSession, trip_feeds_path: str, ticket_feeds_path: str,
                          passenger_out: str, station_out: str,
                          start: _dt.date = SERVICE_START, end: _dt.date = SERVICE_END,
                          policy: RefundPolicy = DEFAULT_POLICY,
                          feeds_format: str = "parquet") -> DataFrame:
    """The refund job for the service days ``[start, end]``.

    Writes the passenger refund report and the station weekday cross-tab as
    JSON lines, both from the same matched pairs, which are checkpointed so the
    feeds are read and joined once.  Documents of other days are skipped before
    they are flattened.  A re-run replaces both reports.  ``feeds_format`` is
    ``parquet`` or ``json``.  Returns the passenger report as written.
    """
    work_root(spark)
    trip_docs = read_trip_feeds(spark, trip_feeds_path, feeds_format)
    ticket_docs = read_ticket_feeds(spark, ticket_feeds_path, feeds_format)
    trips = trip_records(documents_between(trip_docs, start, end))
    tickets = ticket_records(documents_between(ticket_docs, start, end))
    pairs = priced_pairs(trips, tickets, start, end, policy).checkpoint(eager=True)
    write_json(passenger_refund_report(pairs), passenger_out)
    write_json(station_weekday_report(station_weekday_metrics(pairs)), station_out)
    return read_passenger_report(spark, passenger_out)


# -- DuckDB statements of the same results, used as test oracles ---------------

TRIP_RECORDS_SQL = r"""
WITH flat AS (
  SELECT f.date AS date_text, unnest(f.trips) AS t FROM trip_feeds f
), typed AS (
  SELECT date_text,
    CAST(try_strptime(regexp_replace(date_text, '^\S+\s+', ''), '%b %d %Y') AS DATE) AS date,
    t.station AS station, t.platform AS platform, t.train_no AS train_no,
    try_strptime(regexp_replace(t.sked_dep_time, '^\S+\s+', '') || ' +0300', '%b %d %H:%M:%S %Y %z') AS sked_dep_time,
    try_strptime(regexp_replace(t.sked_arr_time, '^\S+\s+', '') || ' +0300', '%b %d %H:%M:%S %Y %z') AS sked_arr_time,
    try_strptime(regexp_replace(t.act_dep_time, '^\S+\s+', '') || ' +0300', '%b %d %H:%M:%S %Y %z') AS act_dep_time,
    try_strptime(regexp_replace(t.act_arr_time, '^\S+\s+', '') || ' +0300', '%b %d %H:%M:%S %Y %z') AS act_arr_time,
    t.sked_dep_time AS sd_text, t.sked_arr_time AS sa_text,
    t.act_dep_time AS ad_text, t.act_arr_time AS aa_text
  FROM flat
), keyed AS (
  SELECT *, strftime(timezone('UTC', sked_dep_time), '%Y-%m-%d %H:%M:%S') AS dep_utc FROM typed
)
SELECT date,
  concat_ws('|', coalesce(train_no, ''), coalesce(station, ''),
            coalesce(CAST(platform AS VARCHAR), ''), coalesce(dep_utc, ''),
            CAST(row_number() OVER (
              PARTITION BY coalesce(train_no, ''), station, platform, dep_utc
              ORDER BY date_text NULLS FIRST, station NULLS FIRST,
                       CAST(platform AS VARCHAR) NULLS FIRST, train_no NULLS FIRST,
                       sd_text NULLS FIRST, sa_text NULLS FIRST, ad_text NULLS FIRST,
                       aa_text NULLS FIRST) AS VARCHAR)) AS trip_id,
  station, platform, train_no, sked_dep_time, sked_arr_time, act_dep_time, act_arr_time
FROM keyed
"""

TICKET_RECORDS_SQL = r"""
SELECT CAST(try_strptime(regexp_replace(f.date, '^\S+\s+', ''), '%b %d %Y') AS DATE) AS date,
       u.user_id AS user_id, u.full_name AS full_name, u.station AS station,
       u.platform AS platform,
       timezone('UTC', try_strptime(u.sked_dep_time, '%Y-%m-%d %H:%M:%S UTC')) AS sked_dep_time,
       u.class AS class, u.price AS price
FROM (SELECT date, unnest(users) AS u FROM ticket_feeds) f
"""

TRIP_DELAYS_SQL = """
SELECT trip_id, station, platform,
       (epoch(act_dep_time) - epoch(sked_dep_time)) / 60.0 AS delta_dep_min,
       (epoch(act_arr_time) - epoch(sked_arr_time)) / 60.0 AS delta_arr_min
FROM (""" + TRIP_RECORDS_SQL + """)
"""

TICKET_TRIP_MATCHES_SQL = """
WITH t AS (SELECT * FROM (""" + TRIP_RECORDS_SQL + """)
           WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31'),
     u AS (SELECT * FROM (""" + TICKET_RECORDS_SQL + """)
           WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31')
SELECT t.date, t.trip_id, t.station, t.platform, t.sked_dep_time,
       u.user_id, u.class, u.price, u.date AS ticket_date
FROM t JOIN u ON t.station = u.station AND t.platform = u.platform
             AND t.sked_dep_time = u.sked_dep_time
"""

PRICED_PAIRS_SQL = """
WITH m AS (SELECT * FROM (""" + TICKET_TRIP_MATCHES_SQL + """)),
     d AS (SELECT * FROM (""" + TRIP_DELAYS_SQL + """)),
     j AS (SELECT m.*, d.delta_dep_min, d.delta_arr_min FROM m JOIN d USING (trip_id))
SELECT *,
  CAST(CASE WHEN class IN ('VIP') AND delta_dep_min >= 60 THEN 100 ELSE 0 END AS INTEGER)
    AS reimbursement_dep_delay,
  CASE WHEN delta_arr_min < 60 THEN price * delta_arr_min / 100 ELSE price END
    AS reimbursement_arr_delay,
  CAST(CASE WHEN class IN ('VIP') AND delta_dep_min >= 60 THEN 100 ELSE 0 END AS INTEGER)
    + CASE WHEN delta_arr_min < 60 THEN price * delta_arr_min / 100 ELSE price END
    AS reimbursement_for_delay,
  strftime(date, '%A') AS dayweek_name
FROM j
"""

TICKET_REFUNDS_SQL = """
SELECT date, trip_id, user_id, class, price, delta_dep_min, delta_arr_min,
       reimbursement_dep_delay, reimbursement_arr_delay, reimbursement_for_delay, dayweek_name
FROM (""" + PRICED_PAIRS_SQL + """)
"""

PASSENGER_REFUND_REPORT_SQL = """
SELECT user_id, trip_id, min(price) AS price,
       sum(reimbursement_for_delay) AS reimbursement_for_delay_total
FROM (""" + PRICED_PAIRS_SQL + """) GROUP BY user_id, trip_id
"""

STATION_WEEKDAY_METRICS_SQL = """
SELECT station, dayweek_name, count(*) AS trips_cnt, count(DISTINCT user_id) AS user_cnt,
  count(DISTINCT CASE WHEN class = 'VIP' THEN user_id END) AS vip_cnt,
  count(DISTINCT CASE WHEN class = 'STANDART' THEN user_id END) AS standart_cnt,
  count(DISTINCT CASE WHEN class = 'ECONOM' THEN user_id END) AS econom_cnt,
  sum(price) AS total_price, sum(price) - sum(reimbursement_for_delay) AS total_income
FROM (""" + PRICED_PAIRS_SQL + """) GROUP BY station, dayweek_name
"""

REFUND_REPORT_RANGE_SQL = PASSENGER_REFUND_REPORT_SQL.replace(
    "DATE '2024-03-01' AND DATE '2024-07-31'", "DATE '2024-04-01' AND DATE '2024-04-14'")

DISTINCT_CALLS_SQL = ("SELECT min(trip_id) AS trip_id, * EXCLUDE (trip_id) FROM ("
                      + TRIP_RECORDS_SQL + ") GROUP BY ALL")

STATION_PUNCTUALITY_SQL = """
SELECT station, strftime(date, '%A') AS dayweek_name, count(*) AS calls,
       count(delta_arr_min) AS known_arrivals,
       sum(CASE WHEN delta_arr_min <= 5 THEN 1 ELSE 0 END) / nullif(count(delta_arr_min), 0) AS within_5_min,
       sum(CASE WHEN delta_arr_min <= 15 THEN 1 ELSE 0 END) / nullif(count(delta_arr_min), 0) AS within_15_min,
       sum(CASE WHEN delta_arr_min < 60 THEN 1 ELSE 0 END) / nullif(count(delta_arr_min), 0) AS under_60_min,
       avg(delta_arr_min) AS avg_arr_delay_min
FROM (SELECT r.date, r.station, d.delta_arr_min
      FROM (""" + DISTINCT_CALLS_SQL + """) r JOIN (""" + TRIP_DELAYS_SQL + """) d USING (trip_id)
      WHERE r.date IS NOT NULL)
GROUP BY ALL
"""

REFUND_BY_TRAIN_SQL = """
SELECT r.train_no, CAST(date_trunc('month', p.date) AS DATE) AS month, count(*) AS tickets,
       count(DISTINCT p.user_id) AS passengers, sum(p.price) AS total_price,
       sum(p.reimbursement_for_delay) AS total_refund,
       sum(p.reimbursement_for_delay) / nullif(sum(p.price), 0) AS refund_share
FROM (""" + PRICED_PAIRS_SQL + """) p JOIN (""" + DISTINCT_CALLS_SQL + """) r USING (trip_id)
GROUP BY ALL
"""


def _report_cell_sql(day: str) -> str:
    fields = ", ".join(f"{c} := {c}" for c in CELL_FIELDS)
    empty = ", ".join([f"{c} := CAST(0 AS BIGINT)" for c in CELL_FIELDS[:5]]
                      + [f"{c} := CAST(NULL AS DOUBLE)" for c in CELL_FIELDS[5:]])
    return (f"coalesce(first(struct_pack({fields})) FILTER (WHERE dayweek_name = '{day}'), "
            f"struct_pack({empty})) AS {day}")


STATION_WEEKDAY_REPORT_SQL = (
    "SELECT station, " + ", ".join(_report_cell_sql(d) for d in WEEKDAYS)
    + " FROM (" + STATION_WEEKDAY_METRICS_SQL + ") GROUP BY station")

UNMATCHED_TICKET_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT station, platform, sked_dep_time FROM (""" + TRIP_RECORDS_SQL + """)
           WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31'),
     u AS (SELECT *, coalesce(date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31', false) AS due,
                  station IS NULL OR platform IS NULL OR sked_dep_time IS NULL AS partial
           FROM (""" + TICKET_RECORDS_SQL + """))
SELECT date, user_id, full_name, station, platform, sked_dep_time, class, price,
  CASE WHEN NOT due THEN 'out of period' WHEN partial THEN 'incomplete'
       WHEN EXISTS (SELECT 1 FROM c WHERE lower(trim(c.station, ' ')) = lower(trim(u.station, ' '))
                    AND c.platform = u.platform AND c.sked_dep_time = u.sked_dep_time)
       THEN 'station text'
       WHEN EXISTS (SELECT 1 FROM c WHERE c.station = u.station
                    AND c.sked_dep_time = u.sked_dep_time) THEN 'platform'
       ELSE 'no call' END AS reason,
  CASE WHEN due AND NOT partial THEN
    (SELECT min(abs(epoch(c.sked_dep_time) - epoch(u.sked_dep_time))) / 60.0 FROM c
     WHERE c.station = u.station AND c.platform = u.platform) END AS gap_min
FROM u
WHERE NOT (due AND NOT partial AND EXISTS (
  SELECT 1 FROM c WHERE c.station = u.station AND c.platform = u.platform
  AND c.sked_dep_time = u.sked_dep_time))
"""
