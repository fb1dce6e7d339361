"""A synthetic usage feed drawn uniformly from the dimensions, repeatable from a seed.

Every random field is a hash of (seed, field name, row id), so the rows do not
depend on how the work is split into tasks or on executor loss.  A dimension
key is drawn by indexing the dimension 0..m-1 in key order and joining on a
drawn index, which gives an independent uniform draw per row (sorting the
dimension randomly and taking its first row would draw only once).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace


def draw(seed: int, field: str, row_id: Column, modulus: int | Column) -> Column:
    """A uniform integer in [0, modulus) hashed from seed, field and row id."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), row_id), m.cast("long"))


def dense_index(keys: DataFrame, key: str) -> DataFrame:
    """Number the distinct values of ``key`` 0..m-1 in ascending order, without one-task windows.

    The keys are range-partitioned and sorted; each task numbers its rows
    locally, and a small table of per-task counts gives every task its offset.
    """
    ordered = keys.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key)
    local = ordered.withColumn("part", F.spark_partition_id()).withColumn(
        "mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the task number in the upper 31 bits.
    local = local.withColumn("pos", F.col("mid") - F.shiftleft(F.col("part").cast("long"), 33))
    # Written once so the counts and the rows come from the same partitioning.
    local = ScratchSpace(keys.sparkSession, "dense-index")(local.drop("mid"))
    counts = local.groupBy("part").agg(F.count("*").alias("n"))
    offsets = counts.select(
        "part",
        (F.sum("n").over(_running_by_part()) - F.col("n")).alias("offset"),
    )
    return local.join(offsets, "part").select(
        key, (F.col("offset") + F.col("pos")).alias("idx")
    )


def _running_by_part():
    from pyspark.sql import Window

    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sample_keys(rows: DataFrame, row_id: str, keys: DataFrame, key: str, seed: int, field: str, out: str) -> DataFrame:
    """Attach to each row a key drawn uniformly, with replacement, from ``keys``."""
    index = dense_index(keys, key)
    m = index.count()
    drawn = rows.withColumn("_draw", draw(seed, field, F.col(row_id), m))
    return drawn.join(index, drawn["_draw"] == index["idx"]).drop("_draw", "idx").withColumnRenamed(
        key, out
    )


def sample_dimension_keys(spark: SparkSession, subscribers: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """row_id 0..n-1, each with a subscriber id drawn uniformly and independently."""
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    return sample_keys(rows, "row_id", subscribers.where("id is not null"), "id", seed, "user", "user_id").select(
        "row_id", "user_id"
    )


def generate_transactions(
    spark: SparkSession,
    subscribers: DataFrame,
    services: DataFrame,
    n: int,
    start: dt.date = dt.date(2024, 1, 1),
    days: int = 365,
    seed: int = 0,
) -> DataFrame:
    """n usage rows with ids 1..n drawn uniformly from the dimensions.

    transaction_datetime is ``start`` plus a uniform day in [0, days) and a
    uniform second of that day; usage_amount is uniform over 10.00 to 500.00 in
    whole cents; currency is RIALS or USD with equal chance.
    """
    rows = spark.range(1, n + 1).withColumnRenamed("id", "transaction_id")
    tid = F.col("transaction_id")
    rows = sample_keys(rows, "transaction_id", subscribers.where("id is not null"), "id", seed, "user", "user_id")
    rows = sample_keys(rows, "transaction_id", services.where("id is not null"), "id", seed, "service", "service_id")
    offset_seconds = draw(seed, "day", tid, days) * 86400 + draw(seed, "second", tid, 86400)
    cents = draw(seed, "usage", tid, 49001) + 1000
    return rows.select(
        "transaction_id",
        "user_id",
        "service_id",
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=offset_seconds.cast("decimal(18,6)"))).alias(
            "transaction_datetime"
        ),
        (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("usage_amount"),
        F.when(draw(seed, "currency", tid, 2) == 0, F.lit("RIALS")).otherwise(F.lit("USD")).alias("currency"),
    )
