"""Subscriber retention: cohorts by sign-up month, and the risk of using nothing next quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace
from meterwise.functions.columns import month_key

FEATURES = ["quarter_use", "month_use", "active_days", "idle_days", "ends"]


def subscriber_cohorts(facts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per sign-up month and month since: subscribers of the cohort, those active, and their share."""
    cohorts = subscribers.where(F.col("start_date").isNotNull()).select(
        F.col("id").alias("user_id"), month_key("start_date").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months = lambda key: F.floor(F.col(key) / 100) * 12 + F.col(key) % 100
    since = (months("mo_key") - months("cohort_month")).cast("int").alias("months_since")
    active = facts.select("user_id", "mo_key").distinct().join(cohorts, "user_id").select("cohort_month", since)
    active = active.where("months_since >= 0").groupBy("cohort_month", "months_since").agg(F.count("*").alias("active"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def quarters_later(start: dt.date, quarters: int) -> dt.date:
    """The first day of the quarter that begins ``quarters`` after ``start``."""
    month = start.year * 12 + start.month - 1 + 3 * quarters
    return dt.date(month // 12, month % 12 + 1, 1)


def used_between(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Facts dated from ``start`` to the day before ``end``."""
    return facts.where((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end)))


def known_at(facts: DataFrame, day: dt.date) -> DataFrame:
    """Facts of batches that had arrived before ``day``."""
    return facts.where(F.col("loaded_at") < F.lit(day).cast("timestamp_ntz"))


def quarter_habits(facts: DataFrame, subscribers: DataFrame, quarter: dt.date) -> DataFrame:
    """How each subscriber active in the quarter before ``quarter`` used it, as known when ``quarter`` began."""
    recent = used_between(known_at(facts, quarter), quarters_later(quarter, -1), quarter)
    days = recent.groupBy("user_id", "transaction_date").agg(F.count("*").alias("n"))
    age = F.datediff(F.lit(quarter), "transaction_date")
    habits = days.groupBy("user_id").agg(
        F.log1p(F.sum("n")).alias("quarter_use"),
        F.log1p(F.coalesce(F.sum(F.when(age <= 30, F.col("n"))), F.lit(0))).alias("month_use"),
        F.log1p(F.count("*")).alias("active_days"),
        F.log1p(F.min(age)).alias("idle_days"),
    )
    ends = F.coalesce(F.col("end_date") < F.lit(quarters_later(quarter, 1)), F.lit(False)).cast("double")
    return habits.join(subscribers.select(F.col("id").alias("user_id"), ends.alias("ends")), "user_id")


def with_stopped(habits: DataFrame, facts: DataFrame, quarter: dt.date) -> DataFrame:
    """``habits`` with ``stopped``: true for subscribers without usage in ``quarter``."""
    active = used_between(facts, quarter, quarters_later(quarter, 1)).select("user_id").distinct()
    joined = habits.join(active.withColumn("active", F.lit(True)), "user_id", "left")
    return joined.withColumn("stopped", F.col("active").isNull()).drop("active")


def churn_risk(facts: DataFrame, subscribers: DataFrame, quarter: dt.date, training_quarters: int = 2) -> DataFrame:
    """Each active subscriber's risk of using no service in the quarter that begins on ``quarter``.

    ``facts`` carry the ``loaded_at`` of their batch.  A logistic regression learns
    from the quarters before, with only what had arrived when ``quarter`` began.
    Returns user_id, stopped (what then happened) and score.  Without earlier
    quarters to learn from, every score is 0.5.
    """
    known = known_at(facts, quarter)
    training = None
    for back in range(1, training_quarters + 1):
        past = quarters_later(quarter, -back)
        rows = with_stopped(quarter_habits(known, subscribers, past), known, past)
        training = rows if training is None else training.union(rows)
    features = array_to_vector(F.array(*[F.col(name).cast("double") for name in FEATURES])).alias("features")
    training = ScratchSpace(facts.sparkSession, "churn")(training.select(features, F.col("stopped").cast("double").alias("label")))
    habits = with_stopped(quarter_habits(known, subscribers, quarter), facts, quarter)
    if training.isEmpty():
        return habits.select("user_id", "stopped", F.lit(0.5).alias("score"))
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(training)
    logit = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True):
        logit = logit + F.col(name) * F.lit(weight)
    return habits.select("user_id", "stopped", (1 / (1 + F.exp(-logit))).alias("score"))
