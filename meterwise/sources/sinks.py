"""Partitioned and clustered writes of fact-shaped tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwise import schemas


def write_by_month(facts: DataFrame, path: str) -> None:
    """Write rows into one folder per ``mo_key``.

    Rewriting a month replaces that month's folder only, and a month with no
    rows gets no folder.  Rows are brought together by month, so that each month
    has few files, and a large month is spread over several tasks.
    """
    facts.hint("rebalance", "mo_key").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("mo_key").parquet(path)


def write_clustered(facts: DataFrame, path: str, files_per_write: int | None = None) -> None:
    """Write facts per month with rows ordered by user_id, transaction_date, transaction_id.

    Rows are range-partitioned on the month and then that order, so each task
    holds a contiguous slice, one subscriber with many rows is spread over
    several tasks, and rows are then sorted within the task.  Every file covers a narrow user_id range, and
    Parquet's per-row-group min/max statistics let point and range reads on
    user_id skip the rest.
    """
    spark = facts.sparkSession
    n = files_per_write or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        facts.repartitionByRange(n, "mo_key", "user_id", "transaction_date", "transaction_id")
        .sortWithinPartitions("mo_key", "user_id", "transaction_date", "transaction_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("mo_key")
        .parquet(path)
    )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Facts stored by :func:`write_by_month` or :func:`write_clustered`."""
    return (
        spark.read.schema(schemas.FACTS)
        .option("basePath", path)
        .parquet(path)
        .select(*schemas.FACTS.fieldNames())
    )
