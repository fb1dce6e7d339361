"""Repeatable surrogate ids computed from the data instead of a sequence.

An id is ``yyyyMMdd * 10**8 + rank``: the rank of the row among the rows of its
day (and batch, for rejects) in a fixed order.  Ids are parallel to compute,
identical on every rerun over the same input, and below 2**53.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace
from meterwise.functions.columns import day_number

ID_SCALE = 10**8

REJECT_ORDER = [
    "transaction_id",
    "transaction_datetime",
    "user_id",
    "service_id",
    "usage_amount",
    "currency",
    "loaded_at",
]


def ranked_id(df: DataFrame, day: Column, partition: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name`` = day * 10**8 + row_number within ``partition`` + day.

    For groups bounded in size (a summary day holds at most one row per
    attribute combination).
    """
    df = df.withColumn("_id_day", day)
    window = Window.partitionBy(*partition, "_id_day").orderBy(
        *[F.col(c).asc_nulls_last() for c in order]
    )
    return df.withColumn(
        name, F.col("_id_day") * F.lit(ID_SCALE) + F.row_number().over(window)
    ).drop("_id_day")


def spread_ranked_id(
    df: DataFrame,
    day: Column,
    partition: list[str],
    order: list[str],
    name: str,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Like :func:`ranked_id`, but a huge group never lands in a single task.

    Rows are range-partitioned and sorted on (group, order), so a large group
    is cut into contiguous slices held by several tasks.  Each row's position
    inside its task is read off ``monotonically_increasing_id`` (task number
    in the upper bits, position in the lower 33), the numbered rows are
    written once to the shared folder so positions are fixed, and a small
    table of per-(task, group) slice sizes gives each slice its offset in the
    group.  The result equals ``row_number`` over the group.
    """
    group = [*partition, "_id_day"]
    keys = [F.col(c).asc_nulls_last() for c in group + order]
    ranged = (
        df.withColumn("_id_day", day)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
        .drop("_mid")
    )
    ranged = (scratch or ScratchSpace(df.sparkSession, "ranked-ids"))(ranged)
    slices = ranged.groupBy("_part", *group).agg(
        F.min("_pos").alias("_first"), F.count("*").alias("_n")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slices = slices.withColumn("_offset", F.sum("_n").over(earlier) - F.col("_n")).drop("_n")
    rank = F.col("_pos") - F.col("_first") + F.col("_offset") + 1
    return (
        ranged.join(slices, ["_part", *group])
        .withColumn(name, F.col("_id_day") * F.lit(ID_SCALE) + rank)
        .drop("_part", "_pos", "_first", "_offset", "_id_day")
    )


def assign_error_ids(rejected: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """error_id for each reject, unique together with batch_id.

    Rejects with no timestamp use day 0.  One batch-day of rejects is not
    bounded (a poisoned batch may reject everything), so the ranking is spread
    over tasks with :func:`spread_ranked_id`.
    """
    day = F.coalesce(day_number("transaction_datetime"), F.lit(0).cast("long"))
    return spread_ranked_id(rejected, day, ["batch_id"], REJECT_ORDER, "error_id", scratch)


def assign_report_ids(grouped: DataFrame, grain: list[str]) -> DataFrame:
    """report_id for summary rows: rank within the day over ``grain``, NULLs last.

    Text compares in code-point order, which is Spark's binary string order.
    """
    day = F.col("day_key").cast("long")
    return ranked_id(grouped, day, [], grain, "report_id")
