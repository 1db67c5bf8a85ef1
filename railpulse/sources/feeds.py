"""Trip and ticket feed documents, flattened into typed records.

Each feed row is a day document holding an array of elements.  Times in trip
documents are zoneless wall-clock text at a fixed offset; ticket departure
times carry their zone.  Readers use declared nested schemas, so no pass is
spent on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from railpulse.functions.time import (
    parse_weekday_date,
    parse_weekday_time,
    parse_zoned_time,
    utc_text,
)
from railpulse.sources.readers import scan_json_nested, scan_parquet

TRIP_FIELDS = ["station", "platform", "train_no", "sked_dep_time", "sked_arr_time",
               "act_dep_time", "act_arr_time"]

TRIP_FEED_SCHEMA = StructType([
    StructField("date", StringType(), True),
    StructField("trips", ArrayType(StructType([
        StructField("station", StringType(), True),
        StructField("platform", LongType(), True),
        StructField("train_no", StringType(), True),
        StructField("sked_dep_time", StringType(), True),
        StructField("sked_arr_time", StringType(), True),
        StructField("act_dep_time", StringType(), True),
        StructField("act_arr_time", StringType(), True),
    ]), True), True),
])

TICKET_FEED_SCHEMA = StructType([
    StructField("date", StringType(), True),
    StructField("users", ArrayType(StructType([
        StructField("user_id", StringType(), True),
        StructField("full_name", StringType(), True),
        StructField("station", StringType(), True),
        StructField("platform", IntegerType(), True),
        StructField("sked_dep_time", StringType(), True),
        StructField("class", StringType(), True),
        StructField("price", DoubleType(), True),
    ]), True), True),
])

# Trip feed times are wall-clock times at this fixed offset.
TRIP_SOURCE_OFFSET = "+03:00"


def _read_feed(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    if fmt == "json":
        return scan_json_nested(spark, path, schema)
    return scan_parquet(spark, path, schema)


def read_trip_feeds(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Trip day documents; ``fmt`` is ``parquet`` or ``json`` (multi-line arrays)."""
    return _read_feed(spark, path, TRIP_FEED_SCHEMA, fmt)


def read_ticket_feeds(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ticket day documents; ``fmt`` is ``parquet`` or ``json`` (multi-line arrays)."""
    return _read_feed(spark, path, TICKET_FEED_SCHEMA, fmt)


def flatten_records(docs: DataFrame, array_col: str, keep: list[str]) -> DataFrame:
    """One row per array element, carrying the document columns in ``keep``.

    Null or empty arrays give no rows.
    """
    return docs.select(*keep, F.explode(array_col).alias("_el")).select(*keep, "_el.*")


def documents_between(docs: DataFrame, start, end) -> DataFrame:
    """Feed documents whose day lies in ``[start, end]``; unreadable days drop out."""
    return docs.where(parse_weekday_date("date").between(F.lit(start), F.lit(end)))


def service_dates(docs: DataFrame) -> DataFrame:
    """The ``date`` of every trip document that holds at least one call."""
    return docs.where(F.size("trips") > 0).select(parse_weekday_date("date").alias("date"))


def _typed_calls(docs: DataFrame, source_offset: str) -> DataFrame:
    """Trip calls with typed fields, beside the texts they were read from."""
    flat = flatten_records(docs, "trips", ["date"]).withColumnRenamed("date", "date_text")
    times = [c for c in TRIP_FIELDS if c.endswith("_time")]
    return flat.select(
        "date_text", *[F.col(c).alias(f"_{c}_text") for c in times],
        parse_weekday_date("date_text").alias("date"), "station", "platform", "train_no",
        *[parse_weekday_time(c, source_offset).alias(c) for c in times])


def trip_calls(docs: DataFrame, source_offset: str = TRIP_SOURCE_OFFSET) -> DataFrame:
    """One typed row per trip call without an id, which needs no shuffle."""
    return _typed_calls(docs, source_offset).select("date", *TRIP_FIELDS)


def trip_records(docs: DataFrame, source_offset: str = TRIP_SOURCE_OFFSET) -> DataFrame:
    """One typed row per trip call with a stable trip id.

    The id joins train number, station, platform, the scheduled departure as
    UTC text and a copy number ``n`` with ``|`` (nulls as empty text).  ``n``
    numbers from 1 the elements sharing the first four values, ordered by the
    document's date text and then the element's field texts, so identical
    calls get distinct ids that are the same on every run.
    """
    typed = _typed_calls(docs, source_offset).withColumn("_dep_utc", utc_text("sked_dep_time"))
    # Hash-partitioning by the ticket join keys serves both the copy numbering
    # (its group holds those keys) and a later join with tickets on them, so
    # the calls are shuffled once.  The departure text is a function of the
    # instant, so grouping by the instant groups by the text.
    typed = typed.repartition("station", "platform", "sked_dep_time")
    # A missing train number reads like an empty one in the id, so both are numbered together.
    call_key = ["station", "platform", "sked_dep_time", F.coalesce("train_no", F.lit(""))]
    order = [F.col("date_text").asc_nulls_first(), F.col("station").asc_nulls_first(),
             F.col("platform").cast("string").asc_nulls_first(),
             F.col("train_no").asc_nulls_first()] + [
        F.col(f"_{c}_text").asc_nulls_first() for c in TRIP_FIELDS if c.endswith("_time")]
    copy_no = F.row_number().over(Window.partitionBy(*call_key).orderBy(*order))
    trip_id = F.concat_ws(
        "|",
        F.coalesce(F.col("train_no"), F.lit("")),
        F.coalesce(F.col("station"), F.lit("")),
        F.coalesce(F.col("platform").cast("string"), F.lit("")),
        F.coalesce(F.col("_dep_utc"), F.lit("")),
        copy_no.cast("string"),
    )
    return typed.select(
        "date", trip_id.alias("trip_id"), "station", "platform", "train_no",
        "sked_dep_time", "sked_arr_time", "act_dep_time", "act_arr_time",
    )


def ticket_records(docs: DataFrame) -> DataFrame:
    """One typed row per ticket; text fields pass through without trimming."""
    flat = flatten_records(docs, "users", ["date"]).withColumnRenamed("date", "date_text")
    return flat.select(
        parse_weekday_date("date_text").alias("date"),
        "user_id", "full_name", "station", "platform",
        parse_zoned_time("sked_dep_time").alias("sked_dep_time"),
        "class", "price",
    )


def filter_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keeps rows whose ``col`` lies in ``[start, end]``; nulls drop out."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))
