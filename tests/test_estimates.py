"""Estimating queries against exact answers computed another way."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from frames import data_dir
from pyspark.sql import functions as F

from meterwise.operators import analytics, summary
from meterwise.plans import queries
from meterwise.plans.loading import evaluate_load
from meterwise.sources.tables import read_dimensions, read_staged, read_table

SCALE = "sf0.01"


def facts_and_dims(spark):
    folder = data_dir(SCALE)
    dims = read_dimensions(spark, folder)
    return evaluate_load(read_staged(spark, folder), dims).facts, dims


def test_distinct_subscribers_within_five_percent(spark):
    facts, dims = facts_and_dims(spark)
    exact = (
        facts.join(dims.subscribers.select(F.col("id").alias("user_id"), "account_type"), "user_id", "left")
        .groupBy("mo_key", "account_type")
        .agg(F.count("*").alias("facts"), F.countDistinct("user_id").alias("exact"))
    )
    got = analytics.approx_distinct_subscribers(facts, dims)
    joined = got.join(exact, [got.mo_key.eqNullSafe(exact.mo_key), got.account_type.eqNullSafe(exact.account_type)])
    rows = joined.select(got.facts.alias("f"), exact.facts.alias("ef"), "subscribers", "exact").collect()
    assert len(rows) == exact.count() == got.count()
    for r in rows:
        assert r["f"] == r["ef"]
        assert abs(r["subscribers"] - r["exact"]) <= round(0.05 * r["exact"])


def test_quantile_ranks_within_one_percent(spark):
    facts, dims = facts_and_dims(spark)
    got = analytics.amount_quantiles(facts, dims).toPandas()
    names = dims.services.select(F.col("id").alias("service_id"), "service_name")
    amounts = facts.where("amount is not null").join(names, "service_id").select(
        "mo_key", "service_name", "amount"
    ).toPandas()
    groups = {k: sorted(v["amount"]) for k, v in amounts.groupby(["mo_key", "service_name"])}
    assert len(groups) == len(got)
    for _, r in got.iterrows():
        values = groups[(r["mo_key"], r["service_name"])]
        n = len(values)
        assert r["rows"] == n
        slack = max(1, 0.01 * n)
        for q, col in [(0.5, "median_amount"), (0.95, "p95_amount")]:
            lo = sum(v < r[col] for v in values) + 1
            hi = sum(v <= r[col] for v in values)
            assert lo - slack <= q * n <= hi + slack


def test_heavy_subscribers_exact_share(spark):
    folder = data_dir(SCALE)
    staged = read_staged(spark, folder).where("user_id is not null").toPandas()
    shares = staged.groupby("user_id").size() / len(staged)
    got = {r["user_id"]: r["share"] for r in queries.heavy_subscribers(spark, folder).collect()}
    assert set(got) == set(shares[shares >= 0.01].index)
    for user, share in got.items():
        assert math.isclose(share, shares[user], abs_tol=1e-9)


def test_anomaly_flags_match_a_direct_computation(spark):
    folder = data_dir("sf0.001")
    got = queries.usage_anomaly_flags(spark, folder).toPandas()
    completed = queries.load_batch(spark, folder).where("status = 'Completed'").select("batch_id")
    valid = queries.valid_transactions(spark, folder).join(completed, "batch_id", "left_semi")
    valid = valid.where("transaction_datetime is not null").toPandas()
    valid["usage_date"] = valid["transaction_datetime"].dt.date
    valid["usage"] = valid["usage_amount"].fillna(0).astype(float)
    daily = valid.groupby(["user_id", "usage_date"])["usage"].sum().reset_index().sort_values(["user_id", "usage_date"])
    flagged = set()
    for user, g in daily.groupby("user_id"):
        values = g["usage"].to_numpy()
        for i in range(len(values)):
            past = values[max(0, i - 28):i]
            if len(past) >= 7:
                z = (values[i] - past.mean()) / max(np.std(past, ddof=1), abs(past.mean()) / 100, 0.01)
                if abs(z) > 4.0:
                    flagged.add((user, g["usage_date"].iloc[i]))
    assert set(zip(got["user_id"], got["usage_date"])) == flagged


def test_forecast_follows_a_linear_trend(spark):
    # Made-up summary: spend grows by 100 a month for one plan-city pair.
    rows = [(f"2024{m:02d}01", 202400 + m, "Basic", "NYC", 1000 + 100 * m) for m in range(1, 7)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["day_key", "mo_key", "account_type", "city_code", "total_spent"]))
    got = analytics.spend_forecast(df.withColumn("total_spent", F.col("total_spent").cast("decimal(15,2)")), dt.date(2024, 7, 1)).first()
    assert got["forecast_mo_key"] == 202407 and math.isclose(got["forecast_spend"], 1700.0)


def test_a_spike_after_constant_usage_is_flagged(spark):
    days = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 10.0 if i < 28 else 100_000.0) for i in range(29)]
    valid = spark.createDataFrame(days, "user_id long, transaction_datetime timestamp_ntz, usage_amount double")
    assert [r.usage_date for r in analytics.usage_anomaly_flags(valid).collect()] == [dt.date(2024, 1, 29)]


def test_forecast_counts_empty_months_and_ignores_the_open_one(spark):
    rows = [(202401, "A", 100), (202403, "A", 100), (202404, "A", 9999), (202601, "A", 5), (202403, "B", 50)]
    frame = spark.createDataFrame([(m, "Basic", c, float(s)) for m, c, s in rows], "mo_key int, account_type string, city_code string, total_spent double")
    got = {r.city_code: r for r in analytics.spend_forecast(frame, dt.date(2024, 4, 1)).collect()}
    assert {r.forecast_mo_key for r in got.values()} == {202404}
    assert (got["A"].months_used, got["A"].forecast_spend) == (3, 66.67) and got["B"].forecast_spend == 50


def test_absent_columns_take_defaults_and_nulls_stay(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "usage_staged")
    raw.drop("currency", "usage_amount").write.parquet(f"{tmp_path}/usage_staged.parquet")
    staged = read_staged(spark, str(tmp_path))
    assert staged.where("currency = 'RIALS' and usage_amount = 0").count() == staged.count() > 0
    assert read_staged(spark, data_dir("sf0.001")).where("currency is null").count() > 0


def test_summary_range_is_pruned_to_its_months(spark):
    facts, dims = facts_and_dims(spark)
    plan = summary.filter_date_range(facts, "2024-03-05", "2024-04-02")._jdf.queryExecution().optimizedPlan().toString()
    assert "202403" in plan and "202404" in plan
