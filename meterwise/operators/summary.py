"""The daily summary: spend, count and average per day and attribute combination.

Facts meet the dimensions with four narrow columns and are grouped once.  Few
subscribers use a service twice a day, so combining facts before the join would
shuffle nearly all of them once more; adaptive execution splits the partition of
a very hot subscriber.  Each fact takes its subscriber's *current* plan and city and its service's current
name and category.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.config import ScratchSpace
from meterwise.functions.columns import day_text, month_key, round_ratio, rtrim_blanks
from meterwise.operators.keys import assign_report_ids
from meterwise.sources.tables import Dimensions

GRAIN = ["account_type", "service_name", "service_category", "city_code"]
SUMMARY_COLUMNS = schemas.SUMMARY.fieldNames()


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def filter_date_range(facts: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Facts whose transaction_date lies in [start, end].

    A month-key range is added next to the date range so that a read of the
    stored, month-partitioned facts touches only the months in range.  A
    reversed range selects nothing.
    """
    start, end = _as_date(start), _as_date(end)
    lo, hi = start.year * 100 + start.month, end.year * 100 + end.month
    return facts.where(
        F.col("mo_key").between(lo, hi)
        & F.col("transaction_date").between(F.lit(start), F.lit(end))
    )


def attribute_sides(dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """Subscribers' current plan and trimmed city, and services' name and category."""
    subs = dims.subscribers.select(
        F.col("id").alias("sub_id"),
        "account_type",
        rtrim_blanks("city_code").alias("city_code"),
    )
    svcs = dims.services.select(
        F.col("id").alias("svc_id"),
        "service_name",
        F.col("category").alias("service_category"),
    )
    return subs, svcs


def summarize(facts: DataFrame, dims: Dimensions, extra: list[str] | None = None) -> DataFrame:
    """Group facts at the summary grain (plus ``extra`` columns) without ranking."""
    extra = extra or []
    subs, svcs = attribute_sides(dims)
    joined = facts.join(subs, facts.user_id == subs.sub_id).join(svcs, facts.service_id == svcs.svc_id)
    # Whole cents as a long take half the room of a decimal sum in the shuffle.
    cents = (F.col("amount") * 100).cast("long")
    grouped = joined.groupBy("transaction_date", *GRAIN, *extra).agg(
        F.sum(cents).alias("cents"), F.count("*").alias("rows")
    )
    total = (F.col("cents").cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(schemas.SUMMARY_MONEY)
    return grouped.select(
        day_text("transaction_date").alias("day_key"),
        month_key("transaction_date").alias("mo_key"),
        *GRAIN,
        *extra,
        total.alias("total_spent"),
        F.col("rows").cast("long").alias("total_transactions"),
        round_ratio(total, F.col("rows"), 0).cast(schemas.MONEY).alias("avg_transaction_value"),
    )


def daily_summary(
    facts: DataFrame,
    dims: Dimensions,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Summary rows with report ids for facts dated in [start, end]."""
    grouped = summarize(filter_date_range(facts, start, end), dims)
    return assign_report_ids(grouped, GRAIN).select(*SUMMARY_COLUMNS)


def daily_summary_all_dates(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Summary rows with report ids for all facts, whatever their date."""
    return assign_report_ids(summarize(facts, dims), GRAIN).select(*SUMMARY_COLUMNS)


def daily_summary_by_currency(
    facts: DataFrame,
    dims: Dimensions,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """The daily summary with the currency label added to the grain and the id order."""
    grouped = summarize(filter_date_range(facts, start, end), dims, ["currency"])
    return assign_report_ids(grouped, GRAIN + ["currency"]).select(*SUMMARY_COLUMNS, "currency")


def fact_grain(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Each fact with day_key and its current grain attributes (for linking)."""
    subs, svcs = attribute_sides(dims)
    return (
        facts.join(subs, facts.user_id == subs.sub_id, "left")
        .join(svcs, facts.service_id == svcs.svc_id, "left")
        .withColumn("day_key", day_text("transaction_date"))
    )


def link_facts_to_summary(facts: DataFrame, summary: DataFrame, dims: Dimensions) -> DataFrame:
    """Each fact with the id of the summary row it was counted in (NULL if none).

    Matches day and all four grain attributes, NULL matching NULL.  The
    summary side is at most one row per day and attribute combination, far
    smaller than the facts, and the join is an equi-join on day_key so it
    shuffles (or broadcasts) like any other.
    """
    graded = fact_grain(facts, dims)
    s = summary.select(
            F.col("day_key").alias("s_day"),
            *[F.col(c).alias(f"s_{c}") for c in GRAIN],
            "report_id",
        )
    cond = graded.day_key == s.s_day
    for c in GRAIN:
        cond = cond & graded[c].eqNullSafe(s[f"s_{c}"])
    return graded.join(s, cond, "left").select(
        "transaction_id", "mo_key", "batch_id", "report_id"
    )


def link_candidates(facts: DataFrame, summary: DataFrame, dims: Dimensions) -> DataFrame:
    """Every summary row matching a fact on day, plan and service name only.

    This is the looser match a back-link on day, plan and service name makes,
    ignoring city and category; NULLs never match, and
    a fact may pair with several summary rows or none.
    """
    graded = fact_grain(facts, dims).where(
        F.col("account_type").isNotNull() & F.col("service_name").isNotNull()
    )
    s = summary.select(
            F.col("day_key").alias("s_day"),
            F.col("account_type").alias("s_plan"),
            F.col("service_name").alias("s_service"),
            "report_id",
        )
    return graded.join(
        s,
        (graded.day_key == s.s_day)
        & (graded.account_type == s.s_plan)
        & (graded.service_name == s.s_service),
    ).select("transaction_id", "mo_key", "report_id")


def summary_link_check(summary: DataFrame, links: DataFrame) -> DataFrame:
    """Per summary row: its count and the facts linked to it, plus links to no row."""
    linked = (
        links.where(F.col("report_id").isNotNull())
        .groupBy("report_id")
        .agg(F.count("*").alias("linked_facts"))
    )
    # Read twice below, so stored once: one row per summary row.
    linked = ScratchSpace(links.sparkSession, "summary-links")(linked)
    ids = summary.select("report_id")
    orphan_links = linked.join(ids, "report_id", "left_anti").agg(
        F.coalesce(F.sum("linked_facts"), F.lit(0)).alias("n")
    ).first()["n"]
    return summary.join(linked, "report_id", "left").select(
        "report_id",
        "total_transactions",
        F.coalesce("linked_facts", F.lit(0)).cast("long").alias("linked_facts"),
        F.lit(int(orphan_links)).cast("long").alias("orphan_links"),
    )


def summary_reconciliation(facts_in_range: DataFrame, summary: DataFrame) -> DataFrame:
    """Fact totals against summary totals, month by month."""
    f = facts_in_range.groupBy("mo_key").agg(
        F.sum("amount").cast("decimal(38,2)").alias("fact_amount"),
        F.count("*").alias("fact_rows"),
    )
    s = summary.groupBy("mo_key").agg(
        F.sum("total_spent").cast("decimal(38,2)").alias("summary_amount"),
        F.sum("total_transactions").cast("long").alias("summary_rows"),
    )
    return f.join(s, "mo_key", "full").select(
        "mo_key",
        "fact_amount",
        "summary_amount",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("summary_rows", F.lit(0)).cast("long").alias("summary_rows"),
    )
