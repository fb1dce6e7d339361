"""Spend analytics over the priced facts and the daily summary.

Hot subscribers are expected: one account may hold a large share of usage.
Every per-subscriber query therefore aggregates first (map-side combining
collapses the hot account to one partial row per task), and per-month
rankings pick candidates in salted sub-groups before the final ranking, so no
single task ever sorts a whole month.
"""

from __future__ import annotations

import datetime as dt

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from meterwise.sources.tables import Dimensions

MONEY20 = "decimal(20,2)"


def subscriber_monthly_spend(facts: DataFrame) -> DataFrame:
    """Each subscriber's spend, transactions and distinct services per month."""
    return facts.groupBy("user_id", "mo_key").agg(
        F.sum("amount").cast(MONEY20).alias("spend"),
        F.count("*").alias("transactions"),
        F.countDistinct("service_id").alias("services"),
    )


def spend_limit_alerts(facts: DataFrame, arrivals: DataFrame, limit: Decimal) -> DataFrame:
    """The batch after which a subscriber's spend of a month first passed ``limit``, one row per subscriber and month.

    Batches count in order of arrival (``arrivals``: batch_id, loaded_at), whenever
    they were loaded; spend that falls again takes no alert back.
    """
    # A subscriber has at most one row per batch and month here.
    spent = facts.groupBy("user_id", "mo_key", "batch_id").agg(F.sum("amount").alias("amount")).join(arrivals, "batch_id")
    order = Window.partitionBy("user_id", "mo_key").orderBy("loaded_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    after = F.struct("loaded_at", "batch_id", F.sum("amount").over(order).cast(MONEY20).alias("spend"))
    over = spent.withColumn("after", after).where(F.col("after.spend") > F.lit(limit))
    return over.groupBy("user_id", "mo_key").agg(F.min("after").alias("first")).select(
        "user_id", "mo_key", "first.batch_id", "first.loaded_at", "first.spend"
    )


def top_subscribers_by_month(monthly: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` highest-spending subscribers of each month (ties: smaller user_id).

    Candidates are ranked first within (month, hash bucket of user_id); any
    subscriber in a month's overall top k is in its bucket's top k, so the
    final per-month ranking sees at most k * salt_buckets rows per month.
    """
    ranked_by = [F.col("spend").desc(), F.col("user_id").asc()]
    rows = monthly.where(F.col("spend").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("user_id"), F.lit(salt_buckets))
    )
    local = Window.partitionBy("mo_key", "bucket").orderBy(*ranked_by)
    candidates = rows.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k)
    final = Window.partitionBy("mo_key").orderBy(*ranked_by)
    return (
        candidates.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .select("mo_key", "rank", "user_id", "spend")
    )


def subscriber_running_spend(facts: DataFrame) -> DataFrame:
    """Each subscriber's spend per day and cumulative spend up to that day."""
    daily = facts.groupBy("user_id", "transaction_date").agg(
        F.sum("amount").cast(MONEY20).alias("day_spend")
    )
    upto = (
        Window.partitionBy("user_id")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running_spend", F.sum("day_spend").over(upto).cast("decimal(38,2)"))


def approx_distinct_subscribers(facts: DataFrame, dims: Dimensions, rsd: float = 0.01) -> DataFrame:
    """Facts and estimated distinct subscribers per month and current plan.

    Facts are first counted per (month, subscriber), so the join to the
    subscriber dimension moves one row per active subscriber and month rather
    than every fact; distinct counts then use HyperLogLog++ sketches merged
    across tasks, so the final shuffle carries one sketch per group and task.
    """
    plans = dims.subscribers.select(F.col("id").alias("sub_id"), "account_type")
    active = facts.groupBy("mo_key", "user_id").agg(F.count("*").alias("n"))
    return (
        active.join(plans, F.col("user_id") == F.col("sub_id"), "left")
        .groupBy("mo_key", "account_type")
        .agg(
            F.sum("n").cast("long").alias("facts"),
            F.approx_count_distinct("user_id", rsd).cast("long").alias("subscribers"),
        )
    )


def amount_quantiles(facts: DataFrame, dims: Dimensions, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of amounts per month and service name."""
    names = dims.services.select(F.col("id").alias("svc_id"), "service_name")
    rows = facts.where(F.col("amount").isNotNull()).join(
        names, F.col("service_id") == F.col("svc_id")
    )
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return (
        rows.groupBy("mo_key", "service_name")
        .agg(F.count("*").alias("rows"), q.alias("q"))
        .select(
            "mo_key",
            "service_name",
            "rows",
            F.col("q")[0].cast("decimal(10,2)").alias("median_amount"),
            F.col("q")[1].cast("decimal(10,2)").alias("p95_amount"),
        )
    )


def usage_anomaly_flags(
    valid: DataFrame,
    history_days: int = 28,
    min_history: int = 7,
    threshold: float = 4.0,
) -> DataFrame:
    """Subscriber-days whose usage departs from the subscriber's recent normal.

    Usage is totalled per subscriber and day; each day is compared with the
    mean and standard deviation of that subscriber's previous
    ``history_days`` active days.  A day is flagged when it lies more than
    ``threshold`` deviations above (or below) that baseline, once at least
    ``min_history`` earlier days exist.  Flagged days are returned with their
    baseline and score.
    """
    daily = (
        valid.where(F.col("transaction_datetime").isNotNull())
        .groupBy("user_id", F.to_date("transaction_datetime").alias("usage_date"))
        .agg(
            F.count("*").alias("day_rows"),
            F.sum(F.coalesce(F.col("usage_amount"), F.lit(0))).cast("double").alias("day_usage"),
        )
    )
    past = Window.partitionBy("user_id").orderBy("usage_date").rowsBetween(-history_days, -1)
    scored = daily.select(
        "*",
        F.count("day_usage").over(past).alias("history_days"),
        F.avg("day_usage").over(past).alias("baseline_mean"),
        F.stddev_samp("day_usage").over(past).alias("baseline_std"),
    )
    # A subscriber with constant usage has no spread; a hundredth of the mean stands in for it.
    spread = F.greatest("baseline_std", F.abs("baseline_mean") / 100, F.lit(0.01))
    z = (F.col("day_usage") - F.col("baseline_mean")) / spread
    return (
        scored.where(F.col("history_days") >= min_history)
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > threshold)
        .withColumn("direction", F.when(F.col("z_score") > 0, "high").otherwise("low"))
    )


def spend_forecast(summary: DataFrame, target: dt.date, min_months: int = 3) -> DataFrame:
    """Spend per plan and city forecast for the month of ``target``, the first one not complete.

    A least-squares line is fitted to each group's monthly spend from its first
    month to the last complete one; months without spend count as zero and later
    ones are left out.  The forecast is the line's value at the target month,
    never below zero; groups with fewer than ``min_months`` months get their mean.
    """
    target_m = target.year * 12 + target.month
    month = (F.floor(F.col("mo_key") / 100) * 12 + F.col("mo_key") % 100).cast("int")
    monthly = (
        summary.withColumn("m", month)
        .where(F.col("m") < target_m)
        .groupBy("account_type", "city_code", "mo_key", "m")
        .agg(F.sum("total_spent").cast("double").alias("spend"))
    )
    groups = monthly.groupBy("account_type", "city_code").agg(
        F.min("m").alias("first_m"),
        F.max("mo_key").alias("last_mo_key"),
        F.max_by("spend", "m").alias("last_spend"),
        F.sum("spend").alias("y"),
        F.sum(F.col("spend") * F.col("m")).alias("my"),
    )
    # Sums over the months 0 to n - 1 of the group's history, empty ones included.
    n = (F.lit(target_m) - F.col("first_m")).cast("double")
    x, xx, xy = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6, F.col("my") - F.col("first_m") * F.col("y")
    slope = F.when(n > 1, (n * xy - x * F.col("y")) / F.nullif(n * xx - x * x, F.lit(0.0)))
    mean = F.col("y") / n
    forecast = F.when(n >= min_months, F.greatest(mean + slope * (n + 1) / 2, F.lit(0.0))).otherwise(mean)
    return groups.select(
        "account_type",
        "city_code",
        F.lit(target.year * 100 + target.month).alias("forecast_mo_key"),
        F.round(forecast, 2).alias("forecast_spend"),
        n.cast("bigint").alias("months_used"),
        "last_mo_key",
        F.round("last_spend", 2).alias("last_spend"),
        F.round(slope, 2).alias("monthly_trend"),
    )
