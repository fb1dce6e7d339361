"""Check staged usage against the dimensions, quarantine failures, price the rest.

The four lookups run as left joins from the staged rows.  Cities and plans are
first joined onto subscribers (dimension to dimension, all small), so the
usage rows meet only two joins: the subscriber side and the service side.
The first failing lookup, tested in the order user, service, city, plan,
becomes the row's ``reason``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.config import ScratchSpace
from meterwise.functions.columns import (
    exact_price,
    fits_money,
    month_key,
    rtrim_blanks,
    time_text,
)
from meterwise.sources.tables import Dimensions


def city_lookup(cities: DataFrame) -> DataFrame:
    """Cities keyed by their code without trailing blanks.

    Should two stored codes differ only in trailing blanks, the smallest name
    is kept so that a lookup never multiplies rows.
    """
    return cities.where(F.col("code").isNotNull()).groupBy(
        rtrim_blanks("code").alias("city_key")
    ).agg(F.min("city_name").alias("city_name"))


def subscriber_profile(dims: Dimensions) -> DataFrame:
    """Subscribers with their plan and city resolved.

    ``city_code`` loses trailing blanks.  ``city_found`` compares trimmed codes
    (case and leading blanks count); ``plan_found`` compares account types
    exactly.
    """
    cities = city_lookup(dims.cities)
    plans = dims.plans.select(
        F.col("account_type").alias("plan_key"), "discount", F.lit(True).alias("plan_found")
    )
    subs = dims.subscribers.select(
        F.col("id").alias("sub_id"),
        "account_type",
        rtrim_blanks("city_code").alias("city_code"),
    )
    return (
        subs.join(cities, subs.city_code == cities.city_key, "left")
        .join(plans, subs.account_type == plans.plan_key, "left")
        .select(
            "sub_id",
            "account_type",
            "city_code",
            "city_name",
            "discount",
            F.col("city_key").isNotNull().alias("city_found"),
            F.coalesce("plan_found", F.lit(False)).alias("plan_found"),
        )
    )


def service_profile(services: DataFrame) -> DataFrame:
    """Services keyed for the lookup join."""
    return services.select(
        F.col("id").alias("svc_id"), "service_name", "category", "price"
    )


def lookup_dimensions(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Each staged row with its dimension attributes and first failing lookup.

    ``staged`` should already hold distinct rows.  Attributes are NULL where a
    lookup finds nothing; ``reason`` is NULL when all four succeed.  Further
    columns of ``staged`` are carried along.
    """
    subs = subscriber_profile(dims)
    svcs = service_profile(dims.services)
    joined = staged.join(subs, staged.user_id == subs.sub_id, "left").join(
        svcs, staged.service_id == svcs.svc_id, "left"
    )
    reason = (
        F.when(F.col("sub_id").isNull(), "user")
        .when(F.col("svc_id").isNull(), "service")
        .when(~F.col("city_found"), "city")
        .when(~F.col("plan_found"), "plan")
    )
    return joined.select(
        *staged.columns,
        "account_type",
        "city_code",
        "city_name",
        "discount",
        "service_name",
        "category",
        "price",
        reason.alias("reason"),
    )


def valid_transactions(looked_up: DataFrame) -> DataFrame:
    """Rows whose four lookups all succeed, without the reason column."""
    return looked_up.where(F.col("reason").isNull()).drop("reason")


def with_time_keys(df: DataFrame, ts: str = "transaction_datetime") -> DataFrame:
    """Add transaction_date, transaction_time and mo_key derived from ``ts``."""
    return df.withColumns(
        {
            "transaction_date": F.to_date(ts),
            "transaction_time": time_text(ts),
            "mo_key": month_key(ts),
        }
    )


def derive_time_keys(staged: DataFrame) -> DataFrame:
    """Date, time-of-day text and month key of each staged row."""
    return with_time_keys(staged).select(
        "transaction_id",
        "batch_id",
        "transaction_datetime",
        "transaction_date",
        "transaction_time",
        "mo_key",
    )


def classify(staged: DataFrame, dims: Dimensions, discount_divisor: int = 1) -> DataFrame:
    """Lookup, time keys and exact price of every distinct staged row.

    ``amount_exact`` is the cents-rounded price at full width and
    ``amount_fits`` whether it fits the fact column; both are NULL for rows
    with a reason.  This is the one pass over staging that facts, rejects and
    the batch outcome are all derived from.
    """
    looked = lookup_dimensions(staged, dims)
    priced = exact_price(
        F.col("usage_amount"), F.col("price"), F.col("discount"), discount_divisor
    )
    return with_time_keys(looked).withColumns(
        {
            "amount_exact": F.when(F.col("reason").isNull(), priced),
        }
    ).withColumn("amount_fits", fits_money(F.col("amount_exact")))


FACT_COLUMNS = schemas.FACTS.fieldNames()


def facts_from_classified(classified: DataFrame, *more: str) -> DataFrame:
    """Priced facts of classified rows, with the columns ``more``; rows whose amount overflows are left out."""
    return classified.where(
        F.col("reason").isNull() & F.coalesce(F.col("amount_fits"), F.lit(True))
    ).select(
        "transaction_id",
        "batch_id",
        "transaction_date",
        "transaction_time",
        "user_id",
        "service_id",
        F.col("amount_exact").cast(schemas.MONEY).alias("amount"),
        "currency",
        "mo_key",
        *more,
    )


def price_transactions(staged: DataFrame, dims: Dimensions, discount_divisor: int = 1) -> DataFrame:
    """Valid staged rows priced into facts (overflowing amounts left out)."""
    return facts_from_classified(classify(staged, dims, discount_divisor))


def rejects_from_classified(classified: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Quarantined rows with reason, message and a repeatable error id.

    ``error_description`` names the reason and the staged key that failed.
    ``error_id`` is yyyyMMdd of the transaction day times 10**8 plus the row's
    rank among the batch's rejects of that day (ordered by transaction_id,
    transaction_datetime, then the other staged columns, NULLs last); a reject
    with no timestamp uses day 0.
    """
    from meterwise.operators.keys import assign_error_ids

    rejected = classified.where(F.col("reason").isNotNull())
    description = (
        F.when(F.col("reason") == "user", F.format_string("User not found: %s", F.coalesce(F.col("user_id").cast("string"), F.lit("NULL"))))
        .when(F.col("reason") == "service", F.format_string("Service not found: %s", F.coalesce(F.col("service_id").cast("string"), F.lit("NULL"))))
        .when(F.col("reason") == "city", F.format_string("City not found for user %s: %s", F.col("user_id").cast("string"), F.coalesce(F.col("city_code"), F.lit("NULL"))))
        .otherwise(F.format_string("Plan not found for user %s: %s", F.col("user_id").cast("string"), F.coalesce(F.col("account_type"), F.lit("NULL"))))
    )
    with_ids = assign_error_ids(rejected, scratch)
    return with_ids.select(
        "error_id",
        "transaction_id",
        "batch_id",
        "reason",
        description.alias("error_description"),
        "user_id",
        "service_id",
        "transaction_datetime",
        F.col("usage_amount").alias("amount"),
        "currency",
        "mo_key",
    )


def reject_transactions(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Every distinct staged row failing a lookup, with reason, message and error id."""
    return rejects_from_classified(classify(staged, dims))


def rejects_excluding_plan(rejects: DataFrame) -> DataFrame:
    """Rejects for a missing user, service or city; rows rejected only for their plan are left out.

    This is the reject log of a load that checks plans only when pricing, so
    rows with an unknown plan never reach the reject table.
    """
    return rejects.where(F.col("reason").isin("user", "service", "city")).select(
        "transaction_id",
        "batch_id",
        "reason",
        "user_id",
        "service_id",
        "transaction_datetime",
        "amount",
        "currency",
    )


__all__ = [
    "classify",
    "derive_time_keys",
    "facts_from_classified",
    "lookup_dimensions",
    "price_transactions",
    "rejects_excluding_plan",
    "reject_transactions",
    "rejects_from_classified",
    "subscriber_profile",
    "valid_transactions",
    "with_time_keys",
]
