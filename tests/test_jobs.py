"""Summary refresh, range replacement, retention and ledger behaviour of the jobs."""

import datetime as dt

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace, list_dir, new_run_folder, shared_root
from meterwise.operators import audit
from meterwise.plans import jobs
from meterwise.sources.tables import read_dimensions, read_table
from meterwise.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def loaded(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "jobs-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    jobs.stage(wh, read_table(spark, folder, "usage_staged"))
    jobs.load_batch(wh)
    return wh


def test_rerun_adds_nothing_and_staging_is_drained(spark, loaded):
    before = loaded.facts().count()
    jobs.load_batch(loaded)
    assert loaded.facts().count() == before
    # Only rows of failed batches stay staged.
    left = {r["batch_id"] for r in loaded.staging().select("batch_id").distinct().collect()}
    failed = {r["batch_id"] for r in loaded.batch_runs().where("status = 'Failed'").collect()}
    assert left == failed and left


def test_late_rows_are_compared_with_stored_rows_of_their_ids_only(spark, loaded):
    late = loaded.delivered_rows().where("transaction_id % 50 = 0")
    with ScratchSpace(spark, "held-test") as scratch:
        assert rows(jobs.held_like(loaded, late, scratch)) == rows(late)


def test_finished_jobs_leave_only_the_batch_outcome_outside_the_warehouse(spark):
    folder, shared = data_dir("sf0.001"), f"{shared_root(spark)}/meterwise"
    wh = Warehouse(spark, new_run_folder(spark, "tidy-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    jobs.stage(wh, read_table(spark, folder, "usage_staged").where("batch_id % 40 = 0"))
    before = set(list_dir(spark, shared))
    result = jobs.load_batch(wh)
    jobs.refresh_summary(wh, "2024-03-01", "2024-04-30")
    jobs.refresh_days(wh, wh.facts().where("mo_key = 202406"))
    left = set(list_dir(spark, shared)) - before
    assert {name.rsplit("-", 1)[0] for name in left} <= {"outcome", "tidy-test"}
    assert result.outcome.count() == wh.batch_outcomes().count() > 0


def test_refresh_twice_and_adjacent_ranges(spark, loaded):
    whole = rows(jobs.refresh_summary(loaded, "2024-03-01", "2024-04-30"))
    assert rows(jobs.refresh_summary(loaded, "2024-03-01", "2024-04-30")) == whole
    jobs.refresh_summary(loaded, "2024-03-01", "2024-03-20")
    jobs.refresh_summary(loaded, "2024-03-21", "2024-04-30")
    got = loaded.summary().where(F.col("day_key").between("20240301", "20240430"))
    assert rows(got) == whole


def test_reversed_range_changes_nothing(spark, loaded):
    before = rows(loaded.summary())
    assert jobs.refresh_summary(loaded, "2024-05-02", "2024-05-01").count() == 0
    assert rows(loaded.summary()) == before


def test_mid_month_replacement_keeps_other_days(spark, loaded):
    jobs.refresh_summary(loaded, "2024-06-01", "2024-06-30")
    outside = rows(loaded.summary().where(~F.col("day_key").between("20240610", "20240620")))
    empty = loaded.spark.createDataFrame([], loaded.summary().schema)
    jobs.replace_date_range(loaded, empty, dt.date(2024, 6, 10), dt.date(2024, 6, 20))
    after = loaded.summary()
    assert after.where(F.col("day_key").between("20240610", "20240620")).count() == 0
    assert rows(after.where(~F.col("day_key").between("20240610", "20240620"))) == outside


def test_emptied_month_disappears(spark, loaded):
    jobs.refresh_summary(loaded, "2024-07-01", "2024-07-31")
    assert loaded.summary().where("mo_key = 202407").count() > 0
    empty = loaded.spark.createDataFrame([], loaded.summary().schema)
    jobs.replace_date_range(loaded, empty, dt.date(2024, 7, 1), dt.date(2024, 7, 31))
    assert loaded.summary().where("mo_key = 202407").count() == 0
    assert 202407 not in {r["mo_key"] for r in loaded.summary().select("mo_key").distinct().collect()}


def test_refresh_runs_are_in_the_ledger(spark, loaded):
    runs = loaded.runs().where(F.col("job_name") == audit.SUMMARY_JOB)
    assert runs.count() >= 5 and runs.where(F.col("status") != "Completed").count() == 0
    logs = loaded.run_logs().join(runs, "job_id", "left_semi")
    assert logs.count() == runs.count()


def test_retention_keeps_the_cutoff(spark):
    now = dt.datetime(2025, 7, 1)
    # Made-up ledger rows: one exactly at the 30-day cutoff, one a second older.
    runs = spark.createDataFrame(
        [(1, "usage_load", dt.datetime(2025, 6, 1), None, "Completed", 1, 0),
         (2, "usage_load", dt.datetime(2025, 5, 31, 23, 59, 59), None, "Completed", 1, 0)],
        "job_id bigint, job_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "status string, records_processed bigint, errors_logged bigint",
    )
    logs = spark.createDataFrame([], "log_id bigint, job_id bigint, log_timestamp timestamp_ntz, message string")
    kept, _ = audit.retained(runs, logs, now)
    assert [r["job_id"] for r in kept.collect()] == [1]


def test_failed_refresh_stays_in_the_ledger(spark, loaded, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(jobs, "daily_summary", broken)
    with pytest.raises(RuntimeError):
        jobs.refresh_summary(loaded, "2024-08-01", "2024-08-31")
    failed = loaded.runs().where((F.col("job_name") == audit.SUMMARY_JOB) & (F.col("status") == "Failed"))
    assert failed.count() == 1
    assert loaded.run_logs().join(failed, "job_id", "left_semi").count() == 1


def test_staging_the_same_feed_twice_loads_it_once(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "twice-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    raw = read_table(spark, folder, "usage_staged")
    jobs.stage(wh, raw)
    jobs.stage(wh, raw)
    jobs.load_batch(wh)
    single = Warehouse(spark, new_run_folder(spark, "once-test"))
    jobs.load_dimensions(single, read_dimensions(spark, folder))
    jobs.stage(single, raw)
    jobs.load_batch(single)
    assert wh.facts().count() == single.facts().count()
    assert wh.rejects().count() == single.rejects().count()


def test_a_load_killed_before_its_commit_is_repeated_whole(spark, monkeypatch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "killed-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    jobs.stage(wh, read_table(spark, folder, "usage_staged"))
    written = jobs._write_load

    def killed(*args):
        written(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "_write_load", killed)
    with pytest.raises(KeyboardInterrupt):
        jobs.load_batch(wh)
    assert wh.facts().count() == 0 and wh.runs().where("status = 'Running'").count() > 0
    monkeypatch.setattr(jobs, "_write_load", written)
    outcome = jobs.load_batch(wh).outcome
    assert wh.facts().count() == outcome.agg(F.sum("records_processed")).first()[0] > 0


def test_facts_follow_the_summary_rows_that_count_them(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "links-test"))
    raw = read_table(spark, folder, "usage_staged")
    first = jobs.build_warehouse(wh, read_dimensions(spark, folder), raw).first()
    counted = wh.linked_facts().groupBy("report_id").agg(F.count("*").alias("linked"))
    assert wh.summary().join(counted, "report_id", "left").where("not linked <=> total_transactions").count() == 0
    assert jobs.build_warehouse(wh, read_dimensions(spark, folder), raw).first() == first
