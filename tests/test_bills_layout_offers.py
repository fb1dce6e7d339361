"""Bills stay as issued, rewritten facts stay the same, and offers hit about as often as the most popular services."""

import datetime as dt

import pytest
from frames import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwise.config import new_run_folder
from meterwise.plans import billing, jobs, layout, queries
from meterwise.sources.tables import read_dimensions, read_table
from meterwise.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def feed(spark):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, new_run_folder(spark, "bills-test"))
    jobs.load_dimensions(wh, read_dimensions(spark, folder))
    return wh, read_table(spark, folder, "usage_staged")


def test_issued_bills_never_change_and_every_fact_is_billed_once(spark, feed):
    wh, raw = feed
    early = F.col("loaded_at") < F.lit(dt.datetime(2024, 9, 20)).cast("timestamp_ntz")
    held_back = F.col("transaction_id") % 7 == 0
    jobs.stage(wh, raw.where(early & ~held_back))
    jobs.load_batch(wh)
    first = rows(billing.issue_bills(wh))
    issued = [row for row in first if row[1] <= 202408]
    assert issued and rows(billing.issue_bills(wh)) == first
    # The rest arrives, also rows of batches that were billed long ago.
    jobs.stage(wh, raw)
    before = wh.facts().count()
    jobs.load_batch(wh)
    bills = billing.issue_bills(wh)
    assert wh.facts().count() > before and rows(bills.where("bill_month <= 202408")) == issued
    sums = bills.agg(F.sum("transactions").alias("n"), F.sum("total").alias("total")).first()
    withdrawn = wh.facts_of(wh.loads().where("withdrawn")).count()
    assert sums.n == wh.facts().count() or withdrawn > 0
    assert bills.where("total <> current_amount + carried_amount").isEmpty()
    stored = rows(bills)
    assert rows(billing.issue_bills(wh)) == stored


def test_rewritten_facts_are_the_same_facts(spark, feed):
    wh, _ = feed
    before = rows(wh.facts())
    for _ in range(2):
        layout.optimize_facts(wh, months=[202403, 202404])
        assert rows(wh.facts()) == before
    assert layout.lookup_cost(wh).count() == 3


def test_curve_keeps_files_narrow(spark):
    facts = spark.range(20_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).alias("user_id"), (F.col("id") % 50).alias("service_id"))
    place = layout.curve_position(facts, ["user_id", "service_id"], 2)
    cells = facts.withColumn("place", place).groupBy("place").agg(
        (F.max("user_id") - F.min("user_id")).alias("users"), (F.max("service_id") - F.min("service_id")).alias("services")
    )
    assert cells.count() == 16 and cells.where("users > 300 or services > 15").isEmpty()


def test_offers_are_unused_and_hit_like_popular_services(spark):
    folder = data_dir("sf0.01")
    start = F.lit(dt.datetime(2025, 4, 1)).cast("timestamp_ntz")
    offers = queries.recommend_services(spark, folder).persist()
    wh = queries._loaded_warehouse(spark, folder)
    facts = wh.facts().join(wh.batch_outcomes().select("batch_id", "loaded_at"), "batch_id").persist()
    used = facts.where(F.col("loaded_at") < start).select("user_id", "service_id").distinct().persist()
    assert offers.join(used, ["user_id", "service_id"], "left_semi").isEmpty()
    per_user = offers.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.countDistinct("service_id").alias("services"))
    n_services = read_dimensions(spark, folder).services.count()
    left = used.groupBy("user_id").agg(F.least(F.lit(5), n_services - F.count("*")).alias("left"))
    assert per_user.join(left, "user_id").where("n <> left or last <> left or services <> left").isEmpty()
    assert per_user.count() == left.where("left > 0").count() > 1000
    later = facts.where("transaction_date between '2025-04-01' and '2025-06-30'").select("user_id", "service_id").distinct()
    popular = used.groupBy("service_id").agg(F.count("*").alias("n"))
    # Every user meets every service here, which a test of this size can afford.
    unused = used.select("user_id").distinct().crossJoin(popular).join(used, ["user_id", "service_id"], "left_anti")
    ranked = unused.withColumn("r", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("n"), "service_id")))
    hits = lambda chosen: chosen.join(later, ["user_id", "service_id"], "left_semi").select("user_id").distinct().count() / per_user.count()
    ours, simple = hits(offers), hits(ranked.where("r <= 5"))
    print(f"hits {ours:.3f}, most popular {simple:.3f}")
    assert ours > simple - 0.05
