"""Application log lines and the known-issue catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from railpulse.functions.time import parse_iso_instant
from railpulse.sources.readers import scan_csv, scan_parquet

# Raw log lines as received: the event time is still ISO-8601 text.
RAW_LOG_SCHEMA = StructType([
    StructField("user_id", LongType(), True),
    StructField("logs", StringType(), True),
    StructField("dt", StringType(), True),
])

CATALOG_SCHEMA = StructType([
    StructField("issue_name", StringType(), True),
    StructField("issue_affiliate", StringType(), True),
])


def parse_log_times(raw: DataFrame) -> DataFrame:
    """Turns the ISO-8601 ``dt`` text into an instant; bad or null text gives null.

    ``user_id`` and ``logs`` pass through untouched and no row is dropped.
    """
    return raw.select("user_id", "logs", parse_iso_instant("dt").alias("dt"))


def read_raw_logs(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines under the declared schema, without inference."""
    return scan_parquet(spark, path, RAW_LOG_SCHEMA)


def read_raw_logs_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Raw log lines from delimited text with a ``user_id;logs;dt`` header."""
    return scan_csv(spark, path, sep, RAW_LOG_SCHEMA)


def read_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Log lines with typed event times: ``(user_id bigint, logs string, dt timestamp)``.

    ``fmt`` is ``parquet`` or ``csv`` (semicolon-delimited with a header).
    """
    raw = read_raw_logs_csv(spark, path) if fmt == "csv" else read_raw_logs(spark, path)
    return parse_log_times(raw)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The known-issue catalog ``(issue_name, issue_affiliate)``."""
    return scan_parquet(spark, path, CATALOG_SCHEMA)


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Removes exact repeats of typed log rows; nulls compare equal to nulls."""
    return logs.dropDuplicates(["user_id", "logs", "dt"])


def logs_on_days(logs: DataFrame, start, end) -> DataFrame:
    """Log rows whose event time falls on UTC days ``start`` to ``end``, both included."""
    from railpulse.functions.time import utc_day

    return logs.where(utc_day("dt").between(F.lit(start), F.lit(end)))
