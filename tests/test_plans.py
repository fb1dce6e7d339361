"""Physical plans: pruning reaches the scan, no Python in the hot path, no global single partition."""

import pytest
from frames import data_dir

from meterwise.operators import profiles, summary
from meterwise.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_refresh_reads_only_the_months_of_its_range(spark, folder):
    wh = queries._loaded_warehouse(spark, folder)
    df = summary.daily_summary(wh.facts(), wh.dimensions(), "2024-03-05", "2024-04-02")
    scan = [line for line in df._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line]
    assert any("202403" in line and "202404" in line for line in scan)


@pytest.mark.parametrize(
    "name",
    [
        "daily_summary",
        "subscriber_monthly_spend",
        "top_subscribers_by_month",
        "subscriber_running_spend",
        "link_facts_to_summary",
        "check_foreign_keys",
        "duplicate_transactions",
        "approx_distinct_subscribers",
        "amount_quantiles",
    ],
)
def test_no_python_and_no_global_single_partition(spark, folder, name):
    text = plan_text(getattr(queries, name)(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "SinglePartition" not in text


def test_summary_shuffles_facts_for_one_grouping(spark, folder):
    wh = queries._loaded_warehouse(spark, folder)
    text = plan_text(summary.summarize(wh.facts(), wh.dimensions()))
    groupings = [line for line in text.splitlines() if "Exchange hashpartitioning(transaction_date" in line]
    assert len(groupings) == 1 and "user_id" not in groupings[0]


def test_stored_facts_leave_out_their_time_of_day_and_give_it_on_reading(spark, folder):
    wh = queries._loaded_warehouse(spark, folder)
    assert "transaction_time" not in spark.read.parquet(wh.path("facts")).columns
    ev = queries.evaluate_load(queries.read_staged(spark, folder), queries.read_dimensions(spark, folder))
    assert sorted(map(tuple, wh.facts().collect())) == sorted(map(tuple, ev.facts.collect()))


def test_load_stores_no_column_it_can_derive(spark, folder):
    ev = queries.evaluate_load(queries.read_staged(spark, folder), queries.read_dimensions(spark, folder))
    stored = spark.read.parquet(f"{ev.scratch.folder}/classified0001")
    assert {"transaction_date", "transaction_time", "mo_key"}.isdisjoint(stored.columns)
    assert stored.schema["amount_exact"].dataType.simpleString() == "decimal(10,2)"
    assert ev.facts.where("transaction_time is null").isEmpty()


def test_a_hot_subscriber_is_split_though_two_joins_follow_each_other(spark):
    # Made-up usage: half of it belongs to one subscriber. Limits are scaled down to its size.
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    before = {key: spark.conf.get(key) for key in small}
    usage = spark.range(0, 80_000, 1, 8).selectExpr(
        "id as transaction_id", "id % 5 as batch_id", "if(id % 2 = 0, 7, id % 2000) as user_id",
        "timestamp_ntz'2024-05-01 00:00:00' as transaction_datetime",
    )
    people = spark.range(2000).selectExpr("id", "date'2024-06-01' as start_date", "cast(null as date) as end_date")
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        known = usage.join(people.select(people.id.alias("user_id")), "user_id")
        found = profiles.usage_outside_subscription(known, people)
        assert len(found.collect()) == 80_000
        assert "skew=true" in plan_text(found)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_anomaly_flags_look_up_usage_once(spark, folder):
    flags = queries.usage_anomaly_flags(spark, folder)
    assert not any("usage_staged" in path or "subscribers" in path for path in flags.inputFiles())
