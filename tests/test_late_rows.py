"""A feed split over several loads gives the same warehouse as one load of all its rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from frames import data_dir
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.config import new_run_folder
from meterwise.plans import jobs, recovery
from meterwise.sources.tables import read_dimensions, read_table
from meterwise.sources.warehouse import Warehouse


def new_warehouse(spark, folder):
    wh = Warehouse(spark, new_run_folder(spark, "late-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    return wh


def state(wh):
    """Everything a load decides, as sorted rows."""
    tables = (wh.facts(), wh.rejects(), wh.batch_outcomes(), wh.staging())
    return [sorted(map(tuple, t.collect()), key=repr) for t in tables]


def made_up_feed(spark, folder, seed):
    """Few ids, days and batches, so that batches often share fact keys; some rows fail a lookup or lack a time."""
    rng = random.Random(seed)
    dims = read_dimensions(spark, folder)
    wh = new_warehouse(spark, folder)
    good = [r[0] for r in jobs.evaluate_load(read_table(spark, folder, "usage_staged").distinct(), dims).facts.select("user_id").distinct().limit(5).collect()]
    rows = []
    for _ in range(90):
        batch = rng.randint(1, 12)
        time = dt.datetime(2024, rng.choice([1, 1, 2]), rng.randint(1, 3)) if rng.random() > 0.01 else None
        user = rng.choice(good) if rng.random() > 0.15 else -1
        rows.append((rng.randint(1, 150), user, 1, time, Decimal(rng.randint(1, 3)), rng.choice(["USD", None]), batch, dt.datetime(2024, 3, 1 + batch % 7)))
    return wh, rows


@pytest.mark.parametrize("seed", range(2))
def test_split_feeds_end_like_one_load(spark, seed):
    folder = data_dir("sf0.001")
    wh, rows = made_up_feed(spark, folder, seed)
    whole = new_warehouse(spark, folder)
    jobs.stage(whole, spark.createDataFrame(rows, schemas.USAGE_STAGED))
    jobs.load_batch(whole)
    rng = random.Random(seed + 100)
    parts = [[r for r in rows if rng.random() < 0.3] or rows[:1], rows[:40], rows[30:], rows[::7]]
    for part in parts:
        # Another object stands for another process: it has staged nothing itself.
        jobs.stage(Warehouse(spark, wh.root), spark.createDataFrame(part, schemas.USAGE_STAGED))
        jobs.load_batch(Warehouse(spark, wh.root))
    assert state(wh) == state(whole)
    runs = wh.runs().count()
    jobs.stage(wh, spark.createDataFrame(rows, schemas.USAGE_STAGED))
    jobs.load_batch(wh)
    assert state(wh) == state(whole) and wh.runs().count() == runs


def test_summary_follows_withdrawn_batches(spark):
    folder = data_dir("sf0.001")
    wh = new_warehouse(spark, folder)
    raw = read_table(spark, folder, "usage_staged").where("batch_id % 30 = 0")
    jobs.stage(wh, raw)
    jobs.update_warehouse(wh)
    # A made-up late row repeats a fact's id within its month, so that its batch fails.
    fact = wh.facts().first()
    row = raw.where((F.col("transaction_id") == fact.transaction_id) & (F.col("batch_id") == fact.batch_id)).limit(1)
    jobs.stage(wh, row.withColumn("usage_amount", F.col("usage_amount") + 1))
    assert jobs.update_warehouse(wh).where(F.col("batch_id") == fact.batch_id).count() == 0
    assert wh.batch_outcomes().where(F.col("batch_id") == fact.batch_id).first().status == "Failed"
    assert wh.summary().agg(F.sum("total_transactions")).first()[0] == wh.facts().count()


def test_second_attempts_and_late_rows(spark):
    folder = data_dir("sf0.001")
    wh = new_warehouse(spark, folder)
    raw = read_table(spark, folder, "usage_staged")
    jobs.stage(wh, raw.where("transaction_id % 9 > 0"))
    jobs.load_batch(wh)
    recovery.retry_failed_batches(wh)
    recovery.reprocess_rejects(wh)
    jobs.stage(wh, raw)
    jobs.load_batch(wh)
    # Every delivered row is held once: as a fact, as a reject, in quarantine or waiting.
    columns = [c for c in schemas.USAGE_STAGED.fieldNames() if c != "loaded_at"]
    held = wh.delivered_rows().select(columns).unionByName(wh.staging().select(columns))
    assert held.exceptAll(raw.select(columns).distinct()).isEmpty() and raw.select(columns).distinct().exceptAll(held).isEmpty()
    assert wh.facts().groupBy("transaction_id", "mo_key").count().where("count > 1").isEmpty()


def test_backfill_takes_in_reprocessed_rejects(spark):
    folder = data_dir("sf0.001")
    wh = new_warehouse(spark, folder)
    jobs.stage(wh, read_table(spark, folder, "usage_staged"))
    jobs.load_batch(wh)
    jobs.backfill_summary(wh, "2025-03-01", "2025-04-30")
    before = wh.facts().where("mo_key in (202503, 202504)").count()
    recovery.reprocess_rejects(wh)
    counted = jobs.backfill_summary(wh, "2025-03-01", "2025-04-30").agg(F.sum("total_transactions")).first()[0]
    assert counted == wh.facts().where("mo_key in (202503, 202504)").count() > before
