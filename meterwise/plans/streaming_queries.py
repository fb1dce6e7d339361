"""Entry functions ``f(spark, folder)`` for the streaming queries.

The usage table of ``folder`` (``usage_staged.parquet``) is read as a file
stream into a fresh warehouse and checkpoint under the session's shared
folder, processed until caught up, and the final result is returned.
"""

from __future__ import annotations

from decimal import Decimal

from meterwise.config import configure, new_run_folder
from meterwise.plans import jobs
from meterwise.sources.tables import read_dimensions
from meterwise.sources.warehouse import Warehouse
from meterwise.streaming import usage_stream as us

#: Matches the table as one file and as a folder of part files.
USAGE_FILES = "usage_staged.parquet*"


def _warehouse(spark, folder):
    configure(spark)
    wh = Warehouse(spark, new_run_folder(spark, "stream-warehouse"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    return wh


def _stream(spark, folder):
    """The usage files as a stream.

    Whatever is there when a run begins is one micro-batch: each of them reads stored
    months again, so a backlog cut every few files would cost its size squared.
    """
    return us.usage_stream(spark, f"{folder}/{USAGE_FILES}")


def stream_load(spark, folder):
    """Per-batch load outcome after streaming the usage file into a fresh warehouse."""
    wh = _warehouse(spark, folder)
    return us.stream_load(_stream(spark, folder), wh, wh.path("checkpoints", "load"))


def stream_subscriber_spend(spark, folder):
    """Subscriber monthly bills after the usage files have streamed in."""
    wh = _warehouse(spark, folder)
    return us.stream_subscriber_spend(_stream(spark, folder), wh, wh.path("checkpoints", "spend"))


def stream_daily_summary(spark, folder):
    """The daily summary over every date, rebuilt for the days the stream touched."""
    wh = _warehouse(spark, folder)
    return us.stream_daily_summary(_stream(spark, folder), wh, wh.path("checkpoints", "summary"))


SPEND_LIMIT = Decimal("10000000.00")


def spend_limit_alerts(spark, folder):
    """Subscribers whose spend of a month passed 10,000,000, and the batch that did it, from the stream."""
    wh = _warehouse(spark, folder)
    return us.spend_limit_alerts(_stream(spark, folder), wh, wh.path("checkpoints", "alerts"), SPEND_LIMIT)


def stream_dedup_transactions(spark, folder):
    """The first delivery of each (transaction_id, transaction_datetime) in the stream."""
    configure(spark)
    root = new_run_folder(spark, "stream-dedup")
    return us.stream_dedup(_stream(spark, folder), f"{root}/staging", f"{root}/checkpoint")


def stream_reject_monitor(spark, folder):
    """Rejects per delivery batch and reason, with their share of the batch, from the stream."""
    configure(spark)
    root = new_run_folder(spark, "stream-rejects")
    return us.stream_reject_monitor(
        _stream(spark, folder), read_dimensions(spark, folder), f"{root}/staging", f"{root}/checkpoint"
    )


def hourly_usage_windows(spark, folder):
    """Valid usage per one-hour event-time window, late rows included, from the stream."""
    configure(spark)
    root = new_run_folder(spark, "stream-hourly")
    return us.hourly_usage_windows(
        _stream(spark, folder), read_dimensions(spark, folder), f"{root}/staging", f"{root}/checkpoint"
    )
