"""Taking in the daily feeds: usable records by service day, the others set aside.

An intake folder holds, for each feed and delivery, ``stored`` (records by day), ``set_aside``
(records that can never be matched, with the reason) and ``documents`` (a digest of each document).
The digests are written last, so a stopped delivery counts only once it has run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.time import parse_weekday_date
from railpulse.plans.refunds import TICKET_RECORDS_SQL, TRIP_RECORDS_SQL
from railpulse.session import path_exists, work_root
from railpulse.sources.feeds import (
    TICKET_FEED_SCHEMA,
    TRIP_FEED_SCHEMA,
    ticket_records,
    trip_calls,
)

# What a record needs to be matched, in the order in which a lack is reported.
NEEDED = ("date", "station", "platform", "sked_dep_time")
READ: dict[str, Callable[[DataFrame], DataFrame]] = {"trips": trip_calls, "tickets": ticket_records}
SCHEMAS = {"trips": TRIP_FEED_SCHEMA, "tickets": TICKET_FEED_SCHEMA}
DOCUMENTS = "digest string, date date, copies bigint, new boolean, delivery int"


def _known_documents(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], DOCUMENTS)
    return spark.read.schema(DOCUMENTS).parquet(path)


def take_in(docs: DataFrame, feed: str, folder: str, delivery: int) -> None:
    """Stores what a delivery of feed documents adds to the intake folder.

    ``feed`` is ``trips`` or ``tickets``.  A document whose date text and records repeat those of
    another, of this or an earlier delivery, is a copy and adds nothing.  Identical records within a
    document all stay.  Running a delivery again replaces what it wrote before.
    """
    spark = docs.sparkSession
    work_root(spark)
    base = f"{folder}/{feed}"
    digest = F.sha2(F.to_json(F.struct(*docs.columns)), 256)
    earlier = _known_documents(spark, f"{base}/documents").where(
        F.col("new") & (F.col("delivery") != delivery)).select("digest", F.lit(True).alias("_known"))
    arrived = (docs.groupBy(digest.alias("digest")).agg(
        F.count("*").alias("copies"), F.first(F.struct(*docs.columns)).alias("document"))
        .join(earlier, "digest", "left").checkpoint())

    records = READ[feed](arrived.where("_known IS NULL").select("document.*"))
    lack = F.coalesce(*[F.when(F.col(name).isNull(), F.lit(name)) for name in NEEDED])
    judged = records.withColumn("reason", lack)
    # Rebalancing gathers each day in few files, but splits a day too large for one task.
    (judged.where("reason IS NULL").drop("reason").hint("rebalance", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("date")
     .parquet(f"{base}/stored/delivery={delivery}"))
    judged.where("reason IS NOT NULL").write.mode("overwrite").parquet(
        f"{base}/set_aside/delivery={delivery}")
    arrived.select("digest", parse_weekday_date("document.date").alias("date"), "copies",
                   F.col("_known").isNull().alias("new")).write.mode("overwrite").parquet(
        f"{base}/documents/delivery={delivery}")


def stored_records(spark: SparkSession, folder: str, feed: str, part: str = "stored") -> DataFrame:
    """Records of a feed taken in so far; with ``part="set_aside"`` those set aside, with ``reason``."""
    schema = READ[feed](spark.createDataFrame([], SCHEMAS[feed])).schema
    if part == "set_aside":
        schema = schema.add("reason", "string")
    return spark.read.schema(schema.add("delivery", "integer")).parquet(f"{folder}/{feed}/{part}")


def intake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, further copies, and records stored and set aside, per feed and service day."""
    figures = ("documents", "resent", "stored", "set_aside")

    def counts(df: DataFrame, feed: str, **known) -> DataFrame:
        return df.groupBy(F.lit(feed).alias("feed"), "date").agg(
            *[known.get(name, F.lit(0)).cast("bigint").alias(name) for name in figures])

    every = None
    for feed in READ:
        new = F.count(F.when(F.col("new"), 1))
        for part in (
                counts(_known_documents(spark, f"{folder}/{feed}/documents"), feed,
                       documents=new, resent=F.sum("copies") - new),
                counts(stored_records(spark, folder, feed), feed, stored=F.count("*")),
                counts(stored_records(spark, folder, feed, "set_aside"), feed, set_aside=F.count("*"))):
            every = part if every is None else every.unionByName(part)
    return every.groupBy("feed", "date").agg(*[F.sum(name).alias(name) for name in figures])


def _day_counts_sql(feed: str, records: str) -> str:
    table, column = {"trips": ("trip_feeds", "trips"), "tickets": ("ticket_feeds", "users")}[feed]
    day = r"CAST(try_strptime(regexp_replace(date, '^\S+\s+', ''), '%b %d %Y') AS DATE)"
    once = records.replace(f"FROM {table}", f"FROM (SELECT DISTINCT date, {column} FROM {table})")
    lacking = " OR ".join(f"{name} IS NULL" for name in NEEDED)
    return f"""
SELECT '{feed}' AS feed, d.date, documents, resent, coalesce(stored, 0) AS stored,
       coalesce(set_aside, 0) AS set_aside
FROM (SELECT {day} AS date, count(*) AS documents, CAST(sum(n) - count(*) AS BIGINT) AS resent
      FROM (SELECT date, {column}, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY 1) d
LEFT JOIN (SELECT date, count(*) FILTER (WHERE NOT ({lacking})) AS stored,
                  count(*) FILTER (WHERE {lacking}) AS set_aside
           FROM ({once}) GROUP BY 1) r ON r.date IS NOT DISTINCT FROM d.date"""


FEED_INTAKE_SQL = (_day_counts_sql("trips", TRIP_RECORDS_SQL) + "\nUNION ALL"
                   + _day_counts_sql("tickets", TICKET_RECORDS_SQL))
