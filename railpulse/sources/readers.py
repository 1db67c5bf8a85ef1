"""Generic scans: delimited text, JSON, Parquet, JDBC and small literal tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, sep: str = ";",
             schema: StructType | str | None = None) -> DataFrame:
    """Delimited text with a header; a declared schema avoids an inference pass."""
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_json_nested(spark: SparkSession, path: str, schema: StructType | str,
                     multiline: bool = True) -> DataFrame:
    """JSON day documents under a fixed nested schema (no inference).

    A multi-line file cannot be split, so parallelism comes from many files.
    """
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def scan_json_lines(spark: SparkSession, path: str,
                    schema: StructType | str | None = None) -> DataFrame:
    """A folder of JSON lines; pass a schema to skip the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str,
                 schema: StructType | str | None = None) -> DataFrame:
    """Parquet, partition columns recovered from folder names, no schema merging."""
    reader = spark.read.option("mergeSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def date_range_predicates(column: str, start: _dt.date, end: _dt.date,
                          parts: int) -> list[str]:
    """SQL predicates splitting ``[start, end]`` into ``parts`` contiguous day ranges.

    The first range also takes rows before ``start`` and nulls, the last rows
    after ``end``, so together they cover every row exactly once.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    total_days = (end - start).days + 1
    parts = max(1, min(parts, total_days))
    bounds = [start + _dt.timedelta(days=(total_days * i) // parts) for i in range(parts + 1)]
    predicates = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        conds = []
        if i > 0:
            conds.append(f"{column} >= DATE '{lo.isoformat()}'")
        if i < parts - 1:
            conds.append(f"{column} < DATE '{hi.isoformat()}'")
        where = " AND ".join(conds) if conds else "1 = 1"
        if i == 0:
            where = f"({where}) OR {column} IS NULL"
        predicates.append(where)
    return predicates


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: _dt.date | None = None,
              upper: _dt.date | None = None, num_partitions: int = 1) -> DataFrame:
    """A database table as a DataFrame, optionally read in parallel date ranges.

    With a date ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that together return each row once.
    """
    if partition_column and lower and upper and num_partitions > 1:
        predicates = date_range_predicates(partition_column, lower, upper, num_partitions)
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def lookup_table(spark: SparkSession, rows: Iterable[Sequence],
                 schema: StructType | str) -> DataFrame:
    """A small dimension table from literal tuples or Rows."""
    return spark.createDataFrame(list(rows), schema)


def range_table(spark: SparkSession, n: int) -> DataFrame:
    """Ids ``0..n-1`` in a column ``id``."""
    return spark.range(n)
