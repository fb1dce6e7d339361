"""Profiles of the delivered feed: repeats, lateness, near-miss keys, labels, hot subscribers.

Each profile is a grouped aggregate with map-side combining.  Shares are
divided by a grand total computed as a separate one-row aggregate, never by a
window over the whole table (which would pull every row into one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import month_key, rtrim_blanks


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Classify each transaction_id delivered more than once.

    kind, first that applies: 'conflict' (two distinct rows share a month but
    differ in time), 'replay' (two distinct rows share the time but differ
    elsewhere), 'other_month' (distinct rows differ in month), else 'exact'.
    NULL times count as equal to each other.
    """
    stored = (
        raw.groupBy("transaction_id")
        .agg(F.count("*").alias("stored_rows"), F.countDistinct("batch_id").alias("batches"))
        .where(F.col("stored_rows") >= 2)
    )
    distinct = raw.distinct().withColumn("mo_key", month_key("transaction_datetime"))
    # Only ids delivered more than once are profiled further.
    distinct = distinct.join(stored.select("transaction_id"), "transaction_id", "left_semi")
    ts_key = F.struct("transaction_datetime")
    replay = (
        distinct.groupBy("transaction_id", ts_key.alias("t"))
        .agg(F.count("*").alias("n"))
        .groupBy("transaction_id")
        .agg(F.max((F.col("n") > 1).cast("int")).alias("replay"))
    )
    conflict = (
        distinct.groupBy("transaction_id", F.struct("mo_key").alias("m"))
        .agg(F.countDistinct(ts_key).alias("times"))
        .groupBy("transaction_id")
        .agg(
            F.max((F.col("times") > 1).cast("int")).alias("conflict"),
            F.count("*").alias("month_values"),
        )
    )
    rows = distinct.groupBy("transaction_id").agg(
        F.count("*").alias("distinct_rows"), F.countDistinct("mo_key").alias("months")
    )
    kind = (
        F.when(F.col("conflict") == 1, "conflict")
        .when(F.col("replay") == 1, "replay")
        .when(F.col("month_values") > 1, "other_month")
        .otherwise("exact")
    )
    return (
        stored.join(rows, "transaction_id")
        .join(replay, "transaction_id")
        .join(conflict, "transaction_id")
        .select(
            "transaction_id",
            F.col("stored_rows").cast("long"),
            F.col("distinct_rows").cast("long"),
            F.col("batches").cast("long"),
            F.col("months").cast("long"),
            kind.alias("kind"),
        )
    )


def late_arrival_profile(staged: DataFrame) -> DataFrame:
    """Per delivery batch: rows, dated rows, rows over a day late, worst lateness, earliest day."""
    day = F.to_date("transaction_datetime")
    lateness = F.datediff(F.to_date("loaded_at"), day)
    return staged.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count("*").alias("rows"),
        F.count("transaction_datetime").alias("dated_rows"),
        F.count_if(lateness > 1).alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"),
        F.min(day).alias("earliest_date"),
    )


def _as_is(c):
    return c


def _relaxed(c):
    return F.lower(F.trim(c))


def near_miss_keys(subscribers: DataFrame, plans: DataFrame, cities: DataFrame) -> DataFrame:
    """Plan and city values that match no key exactly but would ignoring case and blanks."""

    def misses(column: str, keys: DataFrame, exact_value, exact_key) -> DataFrame:
        values = (
            subscribers.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("subscribers"))
        )
        k = keys.where(F.col("key").isNotNull())
        exact = values.join(k, exact_value(F.col("value")) == exact_key(F.col("key")), "left_semi")
        unmatched = values.join(exact.select("value"), "value", "left_anti")
        return (
            unmatched.join(k, _relaxed(F.col("value")) == _relaxed(F.col("key")))
            .groupBy("value", "subscribers")
            .agg(F.min("key").alias("matched_key"))
            .select(
                F.lit(column).alias("column_name"),
                "value",
                "matched_key",
                F.col("subscribers").cast("long"),
            )
        )

    return misses(
        "account_type", plans.select(F.col("account_type").alias("key")), _as_is, _as_is
    ).unionByName(
        misses("city_code", cities.select(F.col("code").alias("key")), rtrim_blanks, rtrim_blanks)
    )


def currency_label_profile(classified: DataFrame) -> DataFrame:
    """Rows, valid rows, usage and share of each currency label as sent."""
    total = classified.count()
    return classified.groupBy("currency").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.sum("usage_amount").cast("decimal(20,2)").alias("usage_total"),
        (F.count("*") / F.lit(float(total) if total else None)).cast("double").alias("share"),
    )


def heavy_subscribers(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Subscribers holding at least ``min_share`` of the distinct staged rows with a user."""
    with_user = staged.where(F.col("user_id").isNotNull())
    total = with_user.count()
    if total == 0:
        return with_user.select("user_id", F.lit(None).cast("double").alias("share")).limit(0)
    per_user = with_user.groupBy("user_id").agg((F.count("*") / F.lit(float(total))).alias("share"))
    return per_user.where(F.col("share") >= min_share)


def usage_outside_subscription(valid: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Valid usage dated before its subscription starts or after it ends (inclusive days)."""
    periods = subscribers.select(F.col("id").alias("sub_id"), "start_date", "end_date")
    day = F.to_date("transaction_datetime")
    rows = valid.where(F.col("transaction_datetime").isNotNull()).join(
        periods, F.col("user_id") == F.col("sub_id")
    )
    outside = F.coalesce(day < F.col("start_date"), F.lit(False)) | F.coalesce(
        day > F.col("end_date"), F.lit(False)
    )
    return rows.where(outside).select(
        "transaction_id",
        "batch_id",
        "user_id",
        day.alias("transaction_date"),
        "start_date",
        "end_date",
    )
