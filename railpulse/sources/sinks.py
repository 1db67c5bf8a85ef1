"""Report writers.  Every write goes through Spark's commit protocol, so a
stopped job leaves no partial output in the target, and a re-run replaces
what it writes instead of adding to it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(df: DataFrame, path: str) -> None:
    """Replaces a JSON-lines report, flat or nested; null fields are omitted."""
    df.write.mode("overwrite").json(path)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Replaces an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").option("compression", codec).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: str, files: int | None = None) -> None:
    """Writes one folder per value of ``by``, replacing the whole dataset.

    Rows are hash-partitioned by ``by`` first, so each value is written by one
    task and the write is spread over as many tasks as there are values.
    """
    out = df.repartition(files, by) if files else df.repartition(by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replaces only the partitions (values of ``by``) present in ``df``; other folders stay.

    Rows whose ``by`` is null go to Spark's default-partition folder, which is
    replaced in the same way when the new rows contain nulls.
    """
    (df.repartition(*by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))
