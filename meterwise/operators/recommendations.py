"""Recommend services that a subscriber is likely to start using."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEARNING_DAYS = 90  # adoptions in so many days before the forecast teach the rates
PRIOR_USERS = 500  # how many subscribers of all plans weigh as much as a plan's own


def recommend_services(facts: DataFrame, subscribers: DataFrame, services: DataFrame, start: dt.date, n: int = 5) -> DataFrame:
    """The ``n`` unused services each subscriber is most likely to start using from ``start`` on.

    ``facts`` has user_id, service_id and loaded_at; only those loaded before
    ``start`` count.  Services rank by how many subscribers of the same plan who
    didn't use them have lately begun to, drawn towards the rate over all plans;
    ties go to the more popular service, then to the smaller id.
    """
    begin, split = (F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz") for day in (start, start - dt.timedelta(days=LEARNING_DAYS)))
    plans = subscribers.groupBy(F.col("id").alias("user_id")).agg(F.min("account_type").alias("plan"))
    first = facts.where(F.col("loaded_at") < begin).groupBy("user_id", "service_id").agg(F.min("loaded_at").alias("since"))
    users = first.groupBy("user_id").agg(
        F.collect_set("service_id").alias("used"), F.array_compact(F.collect_set(F.when(F.col("since") < split, F.col("service_id")))).alias("before")
    )
    users = users.join(plans, "user_id", "left")

    # Subscribers of each plan, those who used a service before, and those who began lately: services x plans rows.
    known = users.where(F.size("before") > 0)
    counts = known.select("plan", F.explode("used").alias("service_id"), "before").groupBy("plan", "service_id").agg(
        F.count_if(F.array_contains("before", F.col("service_id"))).alias("old"), F.count("*").alias("now")
    )
    sizes = known.groupBy(F.col("plan").alias("of_plan")).agg(F.count("*").alias("users"))
    plan_names = sizes.select("of_plan", "users").withColumn("ids", F.lit(services.agg(F.sort_array(F.collect_set("id"))).first()[0]))
    grid = plan_names.select("of_plan", "users", F.explode("ids").alias("id"))
    grid = grid.join(counts, F.col("of_plan").eqNullSafe(F.col("plan")) & (F.col("id") == F.col("service_id")), "left")
    grid = grid.select("of_plan", "id", "users", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("old", "now")])
    over = Window.partitionBy("id")
    overall = F.sum(F.col("now") - F.col("old")).over(over) / F.greatest(F.sum(F.col("users") - F.col("old")).over(over), F.lit(1))
    rate = (F.col("now") - F.col("old") + PRIOR_USERS * overall) / (F.col("users") - F.col("old") + PRIOR_USERS)
    grid = grid.withColumn("rate", rate).withColumn("popular", F.sum("now").over(over))
    order = F.sort_array(F.collect_list(F.struct((-F.col("rate")).alias("rate"), (-F.col("popular")).alias("popular"), "id")))
    ranked = grid.groupBy("of_plan").agg(F.transform(order, lambda s: s["id"]).alias("ranked"))
    # Those whose plan nobody had before take the services in order of popularity over all plans.
    common = grid.groupBy("id").agg(F.max("popular").alias("popular")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("popular")).alias("popular"), "id"))).alias("all")
    ).first()["all"]
    fallback = F.lit([row["id"] for row in common] or services.agg(F.sort_array(F.collect_set("id"))).first()[0])
    offers = users.join(ranked, F.col("plan").eqNullSafe(F.col("of_plan")), "left").withColumn("ranked", F.coalesce("ranked", fallback))
    unused = F.slice(F.filter("ranked", lambda s: ~F.array_contains("used", s)), 1, n)
    return offers.select("user_id", F.posexplode(unused).alias("place", "service_id")).select(
        "user_id", (F.col("place") + 1).alias("rank"), "service_id"
    )
