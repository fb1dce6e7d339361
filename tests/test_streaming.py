"""Streaming loads equal the batch load, whatever the grouping, and survive a restart."""

import glob
import os
import shutil
import tempfile

import pytest
from frames import data_dir

from meterwise.config import list_dir, new_run_folder
from meterwise.plans import jobs, queries, streaming_queries
from meterwise.operators import summary
from meterwise.plans.loading import evaluate_load
from meterwise.sources.tables import read_dimensions, read_staged, read_table
from meterwise.sources.warehouse import Warehouse
from meterwise.streaming import usage_stream as us


@pytest.fixture(scope="module")
def split_feed(spark):
    """The smallest feed cut into four files by batch, plus its folder."""
    folder = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="feed-")
    raw = read_table(spark, folder, "usage_staged")
    bounds = raw.approxQuantile("batch_id", [0.25, 0.5, 0.75], 0.0)
    edges = [None] + bounds + [None]
    for i in range(4):
        part = raw
        if edges[i] is not None:
            part = part.where(raw.batch_id > edges[i])
        if edges[i + 1] is not None:
            part = part.where(raw.batch_id <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{feed}/part{i}")
    return folder, feed


def outcome_rows(df):
    return sorted(tuple(r) for r in df.select("batch_id", "status", "records_processed", "errors_logged").collect())


def test_stream_load_resumes_without_repeats(spark, split_feed):
    folder, feed = split_feed
    expected = outcome_rows(queries.load_batch(spark, folder))
    wh = Warehouse(spark, new_run_folder(spark, "stream-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    checkpoint = wh.path("checkpoint")
    # Each run goes on from the same checkpoint; the first one is stopped before it loads.
    first = us.usage_stream(spark, f"{feed}/part[01]", files_per_trigger=1)
    us.stage_stream(first, wh.path("staging"), checkpoint)
    second = us.usage_stream(spark, f"{feed}/part[0-3]", files_per_trigger=1)
    got = outcome_rows(us.stream_load(second, wh, checkpoint))
    assert got == expected
    assert wh.facts().count() == sum(r[2] for r in expected)


def test_batches_split_over_runs_lose_nothing(spark):
    folder = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="halves-")
    raw = read_table(spark, folder, "usage_staged")
    # Every batch arrives in two files, the second after the first was loaded.
    for name, part in (("a", 0), ("b", 1)):
        raw.where(f"transaction_id % 2 = {part}").coalesce(1).write.parquet(f"{feed}/{name}")
    wh = Warehouse(spark, new_run_folder(spark, "halves-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    for files in ("a", "[ab]"):
        got = us.stream_load(us.usage_stream(spark, f"{feed}/{files}"), wh, wh.path("checkpoint"))
    whole = evaluate_load(read_staged(spark, folder), read_dimensions(spark, folder))
    assert outcome_rows(got) == outcome_rows(whole.outcome)
    assert sorted(map(tuple, wh.facts().collect())) == sorted(map(tuple, whole.facts.collect()))


def test_stream_summary_equals_batch_summary(spark, split_feed):
    folder, feed = split_feed
    wh = Warehouse(spark, new_run_folder(spark, "stream-summary-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    stream = us.usage_stream(spark, f"{feed}/part[0-3]", files_per_trigger=2)
    streamed = us.stream_daily_summary(stream, wh, wh.path("checkpoint"))
    dims = read_dimensions(spark, folder)
    facts = evaluate_load(read_staged(spark, folder), dims).facts
    batch = summary.daily_summary(facts, dims, "1900-01-01", "2999-12-31")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_a_backlog_of_many_files_is_one_micro_batch(spark):
    folder = tempfile.mkdtemp(prefix="backlog-")
    raw = read_table(spark, data_dir("sf0.001"), "usage_staged")
    raw.repartition(40).write.parquet(f"{folder}/usage_staged.parquet")
    seen = []
    stream = streaming_queries._stream(spark, folder)
    us.run_stream(stream, f"{new_run_folder(spark, 'backlog-test')}/checkpoint", lambda batch, epoch: seen.append(batch.count()))
    assert seen == [raw.count()]


def test_counting_monitors_keep_state_for_repeated_rows_only(spark):
    folder = data_dir("sf0.001")
    root = new_run_folder(spark, "state-test")
    stream = us.usage_stream(spark, f"{folder}/usage_staged.parquet*")
    us.hourly_usage_windows(stream, read_dimensions(spark, folder), f"{root}/results", f"{root}/checkpoint")
    assert [name for name in list_dir(spark, f"{root}/checkpoint/state") if name.isdigit()] == ["0"]


def test_monitors_count_repeats_split_across_micro_batches_once(spark):
    from frames import duckdb_rows, multiset_diff, spark_rows
    from pyspark.sql import functions as F

    from meterwise.plans.oracle import HOURLY_USAGE_WINDOWS_SQL, STREAM_REJECT_MONITOR_SQL

    folder = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="split-feed-")
    raw = read_table(spark, folder, "usage_staged")
    early = raw.where(F.col("batch_id") <= raw.agg(F.min("batch_id")).first()[0] + 40)
    # Every batch is cut over two files, and early batches are delivered twice.
    raw.where(F.col("transaction_id") % 2 == 0).unionByName(early).coalesce(1).write.parquet(f"{feed}/a")
    raw.where(F.col("transaction_id") % 2 == 1).unionByName(early).coalesce(1).write.parquet(f"{feed}/b")
    dims = read_dimensions(spark, folder)
    root = new_run_folder(spark, "monitor-test")
    for fn, sql, name in [
        (us.stream_reject_monitor, STREAM_REJECT_MONITOR_SQL, "rejects"),
        (us.hourly_usage_windows, HOURLY_USAGE_WINDOWS_SQL, "hourly"),
    ]:
        stream = us.usage_stream(spark, f"{feed}/[ab]", files_per_trigger=1)
        got = fn(stream, dims, f"{root}/{name}", f"{root}/{name}-checkpoint")
        want = duckdb_rows(folder, sql, got.columns)
        assert multiset_diff(spark_rows(got), want) == ([], [])


def test_monitors_resume_from_their_state_without_old_files(spark):
    folder = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="growing-feed-")
    raw = read_table(spark, folder, "usage_staged")
    dims = read_dimensions(spark, folder)
    monitors = {
        "first": us.stream_dedup,
        "rejects": lambda stream, *where: us.stream_reject_monitor(stream, dims, *where),
        "hourly": lambda stream, *where: us.hourly_usage_windows(stream, dims, *where),
    }
    root = new_run_folder(spark, "resume-test")

    def run(files, label):
        found = {}
        for name, monitor in monitors.items():
            stream = us.usage_stream(spark, f"{feed}/{files}")
            rows = monitor(stream, f"{root}/{label}-{name}", f"{root}/{label}-{name}-checkpoint").collect()
            found[name] = sorted(map(str, rows))
        return found

    raw.coalesce(1).write.parquet(f"{feed}/whole")
    whole = run("whole", "whole")
    raw.where("transaction_id % 3 > 0").coalesce(1).write.parquet(f"{feed}/part-a")
    assert run("part-*", "parts") != whole
    # The second delivery repeats some rows of the first and completes its batches.
    raw.where("transaction_id % 3 < 2").coalesce(1).write.parquet(f"{feed}/part-b")
    # Consumed files are emptied for the test, checksums included: a run that read them again would miss their rows.
    raw.limit(0).coalesce(1).write.parquet(f"{feed}/none")
    empty, consumed = (glob.glob(f"{feed}/{name}/part-*.parquet")[0] for name in ("none", "part-a"))
    for pattern in ("{}", ".{}.crc"):
        source, target = (os.path.join(os.path.dirname(f), pattern.format(os.path.basename(f))) for f in (empty, consumed))
        shutil.copyfile(source, target)
    assert run("part-*", "parts") == whole
    assert run("part-*", "parts") == whole


def test_monitors_of_a_feed_without_rows_are_empty(spark):
    folder = data_dir("sf0.001")
    feed = tempfile.mkdtemp(prefix="empty-feed-")
    read_table(spark, folder, "usage_staged").limit(0).write.parquet(f"{feed}/a")
    root = new_run_folder(spark, "empty-test")
    stream = us.usage_stream(spark, f"{feed}/a")
    assert us.stream_dedup(stream, f"{root}/first", f"{root}/first-checkpoint").count() == 0
    hourly = us.hourly_usage_windows(stream, read_dimensions(spark, folder), f"{root}/hourly", f"{root}/hourly-checkpoint")
    assert hourly.count() == 0
