"""The synthetic feed is uniform within tolerance and independent of task layout."""

import datetime as dt
import math
from collections import Counter

from frames import data_dir
from pyspark.sql import functions as F

from meterwise.sources import generator
from meterwise.sources.tables import read_dimensions

N = 30_000


def within(counts: Counter, expected: float) -> bool:
    return all(abs(c - expected) <= 5 * math.sqrt(expected) + 1 for c in counts.values())


def test_feed_is_uniform_and_repeatable(spark):
    dims = read_dimensions(spark, data_dir("sf0.001"))
    rows = generator.generate_transactions(spark, dims.subscribers, dims.services, N, seed=7).collect()
    assert sorted(r["transaction_id"] for r in rows) == list(range(1, N + 1))
    users = [r[0] for r in dims.subscribers.select("id").collect()]
    services = [r[0] for r in dims.services.select("id").collect()]
    by_user = Counter(r["user_id"] for r in rows)
    assert set(by_user) <= set(users) and within(Counter({u: by_user.get(u, 0) for u in users}), N / len(users))
    by_service = Counter(r["service_id"] for r in rows)
    assert within(Counter({s: by_service.get(s, 0) for s in services}), N / len(services))
    days = Counter(r["transaction_datetime"].date() for r in rows)
    assert max(days) == dt.date(2024, 12, 30) and min(days) == dt.date(2024, 1, 1)
    assert within(days, N / 365)
    buckets = Counter(int((r["usage_amount"] - 10) // 10) for r in rows)
    assert min(r["usage_amount"] for r in rows) >= 10 and max(r["usage_amount"] for r in rows) <= 500
    assert within(Counter({b: buckets.get(b, 0) for b in range(49)}), N * 1000 / 49001)
    assert within(Counter(r["currency"] for r in rows), N / 2)

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = generator.generate_transactions(
            spark, dims.subscribers.repartition(5), dims.services, N, seed=7
        ).orderBy("transaction_id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == sorted(rows, key=lambda r: r["transaction_id"])


def test_sampled_keys_cover_subscribers_uniformly(spark):
    dims = read_dimensions(spark, data_dir("sf0.001"))
    n = 60_000
    sample = generator.sample_dimension_keys(spark, dims.subscribers, n, seed=0)
    per_user = {
        r["user_id"]: r["n"] for r in sample.groupBy("user_id").agg(F.count("*").alias("n")).collect()
    }
    users = [r[0] for r in dims.subscribers.select("id").collect()]
    assert sample.count() == n and set(per_user) <= set(users)
    assert within(Counter({u: per_user.get(u, 0) for u in users}), n / len(users))
