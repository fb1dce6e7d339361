"""Structured Streaming over delivered usage files.

Usage files are read as a file stream.  Every micro-batch is staged in a folder of
its own, which a replayed micro-batch overwrites, and loaded at once; tables
derived from the facts are then brought up to date for the months or days it
touched.  A delivery batch may be spread over files and micro-batches in any way:
the load gives the same warehouse as one load of all rows, repeated deliveries
count once, and staging is emptied of what was loaded.

The monitors keep what they need of earlier rows as keyed state in the stream's
checkpoint, so a run reads only new files, and store the groups that each
micro-batch changed.

No watermark is used: late usage is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meterwise import schemas
from meterwise.config import path_exists
from meterwise.operators import analytics
from meterwise.operators.lookup import lookup_dimensions, valid_transactions
from meterwise.plans import jobs
from meterwise.sources.tables import Dimensions, stage_columns, stage_transactions, stored_fields
from meterwise.sources.warehouse import Warehouse


def usage_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the usage files at ``path``, a folder or a pattern of folders and files.

    Columns are those that the files now present hold.  ``files_per_trigger`` limits a
    micro-batch; without it each run takes all new files at once.
    """
    reader = spark.readStream.schema(stored_fields(spark, path, schemas.USAGE_STAGED))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_stream(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append"
) -> None:
    """Give everything available now to ``handle``, with the number of each micro-batch, which a replay repeats."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def delivery_name(checkpoint: str, epoch: int) -> str:
    """Name of the delivery that a stream's micro-batch is staged as."""
    return f"{crc32(checkpoint.encode())}-{epoch}"


def stage_stream(stream: DataFrame, staging: str, checkpoint: str) -> None:
    """Append everything available now to ``staging``, one folder per micro-batch, then stop."""

    def handle(batch: DataFrame, epoch: int) -> None:
        path = f"{staging}/delivery={delivery_name(checkpoint, epoch)}"
        stage_transactions(batch).write.mode("overwrite").parquet(path)

    run_stream(stream, checkpoint, handle)


# ---------------------------------------------------------------- loading


def stream_load(
    stream: DataFrame, wh: Warehouse, checkpoint: str, update: Callable[[], object] = lambda: None
) -> DataFrame:
    """Load every micro-batch of the stream and call ``update`` after it; return the outcome of every batch so far.

    What an earlier, interrupted run staged or loaded without its update is taken up first.
    """

    def load() -> None:
        jobs.load_batch(wh)
        update()

    def handle(batch: DataFrame, epoch: int) -> None:
        name = delivery_name(checkpoint, epoch)
        stage_transactions(batch).write.mode("overwrite").parquet(wh.path("staging", f"delivery={name}"))
        wh.staged_deliveries.append(name)
        load()

    load()
    run_stream(stream, checkpoint, handle)
    return wh.batch_outcomes()


def stream_subscriber_spend(stream: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Load the stream, keeping subscribers' monthly bills current; return them."""
    update = lambda: jobs.refresh_months(wh, "subscriber_spend", analytics.subscriber_monthly_spend)
    stream_load(stream, wh, checkpoint, update)
    return update()


def stream_daily_summary(stream: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Load the stream, rebuilding the summary days that each micro-batch touches; return the summary."""
    stream_load(stream, wh, checkpoint, lambda: jobs.refresh_new_days(wh))
    return wh.summary()


def spend_limit_alerts(stream: DataFrame, wh: Warehouse, checkpoint: str, limit: Decimal) -> DataFrame:
    """Load the stream, storing an alert for each subscriber and month whose spend passes ``limit``; return them."""

    def compute(facts: DataFrame) -> DataFrame:
        return analytics.spend_limit_alerts(facts, wh.batch_outcomes().select("batch_id", "loaded_at"), limit)

    update = lambda: jobs.refresh_months(wh, "spend_alerts", compute)
    stream_load(stream, wh, checkpoint, update)
    return update()


# ---------------------------------------------------------------- monitors


def current_groups(groups: DataFrame, keys: list[str], results: str, checkpoint: str) -> DataFrame:
    """Bring a streaming aggregation up to date with everything available now; return all its groups.

    ``groups`` has the columns ``keys`` and the values computed for them.  The groups
    that a micro-batch changed go to a folder of its own under ``results``, which a
    replayed micro-batch overwrites; of each group the newest values count.
    """

    def handle(changed: DataFrame, epoch: int) -> None:
        changed.hint("rebalance").write.mode("overwrite").parquet(f"{results}/epoch={epoch}")

    run_stream(groups, checkpoint, handle, mode="update")
    spark = groups.sparkSession
    if not path_exists(spark, results):
        return spark.createDataFrame([], groups.schema)
    stored = StructType([*groups.schema.fields, StructField("epoch", LongType())])
    values = [name for name in groups.columns if name not in keys]
    newest = F.max_by(F.struct(*values), "epoch").alias("newest")
    return spark.read.schema(stored).parquet(results).groupBy(*keys).agg(newest).select(*keys, "newest.*")


def added_groups(
    rows: DataFrame, keys: list[Column | str], counts: list[Column], results: str, checkpoint: str
) -> DataFrame:
    """Group each micro-batch of a stream by ``keys`` and store its ``counts``; return those of all micro-batches.

    For counts and sums, which add up: only telling repeated rows apart then needs
    state.  A replayed micro-batch overwrites its folder under ``results``.
    """
    # Of the right columns on a feed that never had a file, too.
    stored = rows.sparkSession.createDataFrame([], rows.schema).groupBy(*keys).agg(*counts).schema

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.groupBy(*keys).agg(*counts).hint("rebalance").write.mode("overwrite").parquet(f"{results}/epoch={epoch}")

    run_stream(rows, checkpoint, handle)
    spark = rows.sparkSession
    return spark.read.schema(stored).parquet(results) if path_exists(spark, results) else spark.createDataFrame([], stored)


def stream_dedup(stream: DataFrame, results: str, checkpoint: str) -> DataFrame:
    """The first delivery of each (transaction_id, transaction_datetime), whatever order files arrive in."""
    keys = ["transaction_id", "transaction_datetime"]
    order = ["loaded_at", "batch_id", "user_id", "service_id", "usage_amount", "currency"]
    rows = stream.select(*stage_columns(stream))
    first = rows.groupBy(*keys).agg(F.min(F.struct(*order)).alias("first"))
    found = current_groups(first, keys, results, checkpoint).select(*keys, "first.*")
    return found.select(*schemas.USAGE_STAGED.fieldNames())


def stream_reject_monitor(stream: DataFrame, dims: Dimensions, results: str, checkpoint: str) -> DataFrame:
    """Rejects per delivery batch and reason, with their share of the batch's distinct rows.

    Rows are judged by the dimensions of the run that reads them.
    """
    keys = ["batch_id", "reason"]
    rows = lookup_dimensions(stage_transactions(stream), dims)
    counts = added_groups(rows, keys, [F.count("*").alias("n")], results, checkpoint).groupBy(*keys).agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("batch_id"))
    return (
        counts.withColumn("share", share.cast("double"))
        .where(F.col("reason").isNotNull())
        .select("batch_id", "reason", F.col("n").cast("long").alias("rejects"), "share")
    )


def hourly_usage_windows(stream: DataFrame, dims: Dimensions, results: str, checkpoint: str) -> DataFrame:
    """Valid usage in one-hour event-time windows, late rows included.

    Rows are judged by the dimensions of the run that reads them.
    """
    rows = stage_transactions(stream).where(F.col("transaction_datetime").isNotNull())
    valid = valid_transactions(lookup_dimensions(rows, dims))
    hour = F.date_trunc("hour", "transaction_datetime").cast("timestamp_ntz").alias("window_start")
    counts = [F.count("*").alias("rows"), F.sum("usage_amount").alias("usage")]
    per_user = added_groups(valid, [hour, "user_id"], counts, results, checkpoint)
    # A subscriber may be in an hour of several micro-batches.
    per_user = per_user.groupBy("window_start", "user_id").agg(F.sum("rows").alias("rows"), F.sum("usage").alias("usage"))
    return per_user.groupBy("window_start", (F.col("window_start") + F.expr("interval 1 hour")).alias("window_end")).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("usage").cast("decimal(20,2)").alias("usage_total"),
        F.count("*").alias("subscribers"),
    )
