"""The run ledger: per-run history, open runs, closing messages, retention, daily stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNNING = "Running"
COMPLETED = "Completed"
FAILED = "Failed"
SUMMARY_JOB = "summary_refresh"
LOAD_JOB = "usage_load"
RETENTION = dt.timedelta(days=30)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, microseconds included, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def run_history(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Each run with its duration, message count and latest message time."""
    per_run = logs.groupBy("job_id").agg(
        F.count("*").alias("messages"), F.max("log_timestamp").alias("last_message_at")
    )
    return runs.join(per_run, "job_id", "left").select(
        *runs.columns,
        seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        "last_message_at",
    )


def open_runs(runs: DataFrame, now: dt.datetime) -> DataFrame:
    """Runs still marked exactly 'Running', with their age in hours at ``now``."""
    return runs.where(F.col("status") == RUNNING).select(
        "job_id",
        "job_name",
        "start_time",
        (seconds_between(F.col("start_time"), _ts(now)) / F.lit(3600.0)).alias("age_hours"),
    )


def closing_message(job_name: Column, status: Column, processed: Column, errors: Column) -> Column:
    """The one log line a finished run gets; NULL values print as empty text."""

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return F.when(
        job_name == SUMMARY_JOB,
        F.concat(
            F.lit("Summary job finalized with status: "),
            text(status),
            F.lit(". Records processed: "),
            text(processed),
            F.lit("."),
        ),
    ).otherwise(
        F.concat(
            F.lit("Job "),
            text(status),
            F.lit(" completed. Processed: "),
            text(processed),
            F.lit(", Errors: "),
            text(errors),
        )
    )


def run_log_messages(runs: DataFrame, *carried: str) -> DataFrame:
    """Closing message of every run not marked exactly 'Running', with the columns ``carried``."""
    return runs.where(~F.col("status").eqNullSafe(F.lit(RUNNING))).select(
        "job_id",
        closing_message(
            F.col("job_name"), F.col("status"), F.col("records_processed"), F.col("errors_logged")
        ).alias("message"),
        *carried,
    )


def retained(runs: DataFrame, logs: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Runs and log messages not older than 30 days; a record exactly at the cutoff stays."""
    cutoff = _ts(now - RETENTION)
    return (
        runs.where(F.col("start_time") >= cutoff),
        logs.where(F.col("log_timestamp") >= cutoff),
    )


def job_daily_stats(runs: DataFrame) -> DataFrame:
    """Runs, outcomes, rows and mean duration per job name and start day."""
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    return runs.groupBy("job_name", F.to_date("start_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == COMPLETED).alias("completed"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == RUNNING).alias("running"),
        F.sum("records_processed").cast("long").alias("records"),
        F.avg(duration).alias("avg_duration_seconds"),
    )
