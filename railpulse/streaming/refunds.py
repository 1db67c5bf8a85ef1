"""Delay refunds and station figures over a stream of ticket feed documents.

Trip calls are static: they are typed, numbered and given their delays once,
written as a table, and every micro-batch of tickets joins that table
(a stream-static join, so no streaming state is needed).  Where trip documents
arrive as a stream too, both sides wait for each other in the stream's state.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from railpulse.plans.refunds import (
    CLASSES,
    DEFAULT_POLICY,
    REFUND_COLUMNS,
    SERVICE_END,
    SERVICE_START,
    TICKET_RECORDS_SQL,
    TRIP_RECORDS_SQL,
    RefundPolicy,
    price_pairs,
    ticket_trip_matches,
    with_delays,
)
from railpulse.sources.feeds import (
    TICKET_FEED_SCHEMA,
    TRIP_FEED_SCHEMA,
    documents_between,
    ticket_records,
    trip_calls,
)
from railpulse.sources.readers import scan_parquet
from railpulse.sources.sinks import write_parquet


def _read_feed_stream(spark: SparkSession, source_dir: str, schema: StructType,
                      files_per_batch: int, names: str) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch).option("pathGlobFilter", names)
            .parquet(source_dir))


def read_ticket_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                       names: str = "*") -> DataFrame:
    """Ticket feed documents as a stream under the declared nested schema.

    Only files whose name fits the glob ``names`` are taken.
    """
    return _read_feed_stream(spark, source_dir, TICKET_FEED_SCHEMA, files_per_batch, names)


def read_trip_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                     names: str = "*") -> DataFrame:
    """Trip feed documents as a stream, like ``read_ticket_stream``."""
    return _read_feed_stream(spark, source_dir, TRIP_FEED_SCHEMA, files_per_batch, names)


CALL_KEYS = ["station", "platform", "sked_dep_time"]
CALL_BUCKETS = 64


def stage_trip_calls(spark: SparkSession, trips: DataFrame, path: str,
                     buckets: int = CALL_BUCKETS) -> DataFrame:
    """Writes the trip calls with their delays once and returns the written table.

    With the session's in-memory catalog the calls are bucketed by the ticket
    join keys, so a micro-batch join shuffles only the batch's tickets and
    never the static calls.  A Hive-backed catalog would need its metastore
    database, so there the calls stay a plain Parquet table.
    """
    calls = with_delays(trips)
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "in-memory":
        write_parquet(calls, path)
        return scan_parquet(spark, path)
    name = "trip_calls_" + uuid.uuid4().hex
    (calls.write.mode("overwrite").option("path", path)
     .bucketBy(buckets, *CALL_KEYS).sortBy(*CALL_KEYS).saveAsTable(name))
    return spark.table(name)


def streamed_pairs(ticket_docs: DataFrame, trip_calls: DataFrame,
                   start: _dt.date = SERVICE_START, end: _dt.date = SERVICE_END,
                   policy: RefundPolicy = DEFAULT_POLICY) -> DataFrame:
    """Priced pairs of the streamed tickets against the static trip calls."""
    pairs = ticket_trip_matches(trip_calls, ticket_records(ticket_docs), start, end,
                                extra=["delta_dep_min", "delta_arr_min"])
    return price_pairs(pairs, policy)


def start_refund_stream(ticket_docs: DataFrame, trip_calls: DataFrame, out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Appends the refund of every streamed ticket to a Parquet table.

    The file sink commits each micro-batch through its own log in the
    checkpoint, so readers see every pair exactly once.
    """
    refunds = streamed_pairs(ticket_docs, trip_calls).select(*REFUND_COLUMNS)
    writer = (refunds.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streamed_refunds(spark: SparkSession, out_dir: str) -> DataFrame:
    """The refunds committed so far by the refund stream."""
    return spark.read.parquet(out_dir).select(*REFUND_COLUMNS)


def passenger_partials(pairs: DataFrame, classes=CLASSES) -> DataFrame:
    """Per station, weekday and passenger: pairs, sums and class flags.

    These partials merge exactly, so distinct passenger counts stay exact
    however the stream is cut into batches.
    """
    return pairs.groupBy("station", "dayweek_name", "user_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("price").alias("price"),
        F.sum("reimbursement_for_delay").alias("refund"),
        *[F.max(F.col("class") == F.lit(c)).alias(f"is_{c}") for c in classes])


def metrics_from_partials(partials: DataFrame, classes=CLASSES) -> DataFrame:
    """Station and weekday figures from stored per-passenger partials."""
    per_passenger = partials.groupBy("station", "dayweek_name", "user_id").agg(
        F.sum("pairs").alias("pairs"), F.sum("price").alias("price"),
        F.sum("refund").alias("refund"),
        *[F.max(f"is_{c}").alias(f"is_{c}") for c in classes])
    return per_passenger.groupBy("station", "dayweek_name").agg(
        F.sum("pairs").cast("bigint").alias("trips_cnt"),
        F.count("user_id").alias("user_cnt"),
        *[F.count(F.when(F.col(f"is_{c}"), F.col("user_id"))).alias(f"{c.lower()}_cnt")
          for c in classes],
        F.sum("price").alias("total_price"),
        (F.sum("price") - F.sum("refund")).alias("total_income"))


def partials_writer(partials_dir: str):
    """A micro-batch function writing the batch's partials under ``batch_id=<n>``.

    A replayed batch overwrites its own folder, so it is never counted twice.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        passenger_partials(batch).write.mode("overwrite").parquet(
            f"{partials_dir}/batch_id={batch_id}")

    return store


def start_station_stream(ticket_docs: DataFrame, trip_calls: DataFrame, partials_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Stores per-passenger partials of every micro-batch under ``batch_id=<n>``."""
    pairs = streamed_pairs(ticket_docs, trip_calls)
    writer = (pairs.writeStream.foreachBatch(partials_writer(partials_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_station_metrics(spark: SparkSession, partials_dir: str) -> DataFrame:
    return metrics_from_partials(spark.read.parquet(partials_dir).drop("batch_id"))


# -- both feeds as streams -------------------------------------------------------

TICKET_OUTCOMES = ("date date, user_id string, station string, platform int, sked_dep_time timestamp, "
                   "class string, price double, matched boolean, reimbursement_for_delay double")
TICKET_SLOTS = 8


def _first_arrivals(docs: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Documents of the period, each only once; the state keeps a digest of each, not its text."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*docs.columns)), 256))
    return (documents_between(docs, start, end).withColumn("_digest", digest)
            .dropDuplicates(["_digest"]).drop("_digest"))


def start_two_feed_stream(trip_docs: DataFrame, ticket_docs: DataFrame, out_dir: str,
                          checkpoint_dir: str, start: _dt.date = SERVICE_START,
                          end: _dt.date = SERVICE_END, policy: RefundPolicy = DEFAULT_POLICY,
                          slots: int = TICKET_SLOTS, available_now: bool = True) -> StreamingQuery:
    """Refunds while trip and ticket documents both arrive, in any order.

    Calls and tickets wait for each other in the stream's state.  There is no watermark, because a
    document may come however late, so the state grows with the feeds; the recommended session
    settings keep it on disk.  The tickets of a busy call are spread over ``slots`` tasks, each
    with its own copy of the calls.  Every ticket is also written once as it arrives, in the same
    batch, so that ``ticket_outcomes`` can tell which ones have met no call.
    """
    tickets = ticket_records(_first_arrivals(ticket_docs, start, end)).drop("full_name")
    calls = with_delays(trip_calls(_first_arrivals(trip_docs, start, end))).select(
        *[F.col(c).alias(f"_{c}") for c in CALL_KEYS], "delta_dep_min", "delta_arr_min",
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("_call_slot"))
    slot = F.pmod(F.xxhash64(*tickets.columns), F.lit(slots)).cast("int")
    same_call = F.col("_slot") == F.col("_call_slot")
    for key in CALL_KEYS:
        same_call &= F.col(key) == F.col(f"_{key}")
    pairs = price_pairs(tickets.withColumn("_slot", slot).join(calls, same_call), policy)
    columns = [*tickets.columns, "matched", "reimbursement_for_delay"]
    found = pairs.withColumn("matched", F.lit(True)).select(*columns)
    arrived = tickets.select("*", F.lit(False).alias("matched"),
                             F.lit(None).cast("double").alias("reimbursement_for_delay"))
    writer = (found.unionByName(arrived).writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).partitionBy("matched")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ticket_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each ticket and call that met so far, and one for each ticket without a call."""
    fields = [field.split()[0] for field in TICKET_OUTCOMES.split(", ")]
    written = spark.read.schema(TICKET_OUTCOMES).parquet(out_dir).select(*fields)
    found = written.where("matched")
    # Tickets with equal keys meet the same calls, so all of them have met one or none has.
    waiting = written.where("NOT matched").join(found.select(*CALL_KEYS).distinct(), CALL_KEYS, "left_anti")
    return found.unionByName(waiting)


TICKET_OUTCOMES_SQL = """
WITH t AS MATERIALIZED (
  SELECT station, platform, sked_dep_time, true AS met,
         (epoch(act_dep_time) - epoch(sked_dep_time)) / 60.0 AS late_departure,
         (epoch(act_arr_time) - epoch(sked_arr_time)) / 60.0 AS late_arrival
  FROM (""" + TRIP_RECORDS_SQL.replace("trip_feeds f", "(SELECT DISTINCT * FROM trip_feeds) f") + """)
  WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31')
SELECT u.date, u.user_id, u.station, u.platform, u.sked_dep_time, u.class, u.price,
  coalesce(met, false) AS matched,
  CASE WHEN met THEN CASE WHEN class = 'VIP' AND late_departure >= 60 THEN 100 ELSE 0 END
    + CASE WHEN late_arrival < 60 THEN price * late_arrival / 100 ELSE price END END
    AS reimbursement_for_delay
FROM (""" + TICKET_RECORDS_SQL.replace(
    "FROM ticket_feeds", "FROM (SELECT DISTINCT * FROM ticket_feeds)") + """) u
LEFT JOIN t ON t.station = u.station AND t.platform = u.platform AND t.sked_dep_time = u.sked_dep_time
WHERE u.date BETWEEN DATE '2024-03-01' AND DATE '2024-07-31'
"""
