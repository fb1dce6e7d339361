"""Set-based data-quality checks: NULLs, keys, references, widths, date window.

Parquet does not enforce declared constraints, so each one is a query.  Every
check reads the table once and aggregates before any join: a reference-integrity check
first reduces the child table to its distinct values with counts, so a hot
key costs one partial-aggregate row, not a skewed shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise import schemas
from meterwise.functions.columns import month_key, rtrim_blanks

# Columns each table requires, in report order.
REQUIRED_COLUMNS = [
    ("usage_staged", ["transaction_id", "user_id", "service_id", "transaction_datetime"]),
    ("subscribers", ["id", "user_name"]),
    ("cities", ["code"]),
    ("plans", ["account_type"]),
    ("services", ["id"]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of required columns, one row per column (0 included)."""
    frames = []
    for table, cols in REQUIRED_COLUMNS:
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")
            .select(F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long"))
        )
    return _union(frames)


def check_primary_key(staged: DataFrame) -> DataFrame:
    """Key values held by two or more distinct staged rows, under both keys."""
    staging = (
        staged.where(F.col("transaction_id").isNotNull() & F.col("transaction_datetime").isNotNull())
        .groupBy("transaction_id", "transaction_datetime")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit("staging").alias("key_name"),
            "transaction_id",
            "transaction_datetime",
            F.lit(None).cast("int").alias("mo_key"),
            "occurrences",
        )
    )
    fact = (
        staged.withColumn("mo_key", month_key("transaction_datetime"))
        .where(F.col("transaction_id").isNotNull() & F.col("mo_key").isNotNull())
        .groupBy("transaction_id", "mo_key")
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit("fact").alias("key_name"),
            "transaction_id",
            F.lit(None).cast("timestamp_ntz").alias("transaction_datetime"),
            "mo_key",
            "occurrences",
        )
    )
    return staging.unionByName(fact)


def orphans(child: DataFrame, child_col, parent: DataFrame, parent_col, relation: str) -> DataFrame:
    """Non-NULL child values with no parent, with the child rows holding each."""
    values = (
        child.select(child_col.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count("*").alias("child_rows"))
    )
    keys = parent.select(parent_col.alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(keys, "value", "left_anti").select(
        F.lit(relation).alias("relation"),
        F.col("value").cast("string").alias("orphan_value"),
        F.col("child_rows").cast("long"),
    )


# Relation labels: child column -> parent column.
RELATIONS = [
    "usage_staged.user_id -> subscribers.id",
    "usage_staged.service_id -> services.id",
    "subscribers.city_code -> cities.code",
    "subscribers.account_type -> plans.account_type",
    "job_logs.job_id -> job_control.job_id",
]


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphaned references of the five relations; city codes ignore trailing blanks."""
    staged, subs = tables["usage_staged"], tables["subscribers"]
    return _union(
        [
            orphans(staged, F.col("user_id"), subs, F.col("id"), RELATIONS[0]),
            orphans(staged, F.col("service_id"), tables["services"], F.col("id"), RELATIONS[1]),
            orphans(subs, rtrim_blanks("city_code"), tables["cities"], rtrim_blanks("code"), RELATIONS[2]),
            orphans(subs, F.col("account_type"), tables["plans"], F.col("account_type"), RELATIONS[3]),
            orphans(tables["job_logs"], F.col("job_id"), tables["job_control"], F.col("job_id"), RELATIONS[4]),
        ]
    )


def _measured(col: str, trimmed: bool):
    c = rtrim_blanks(col) if trimmed else F.col(col)
    return F.char_length(c)


def check_type_bounds(tables: dict[str, DataFrame], classified: DataFrame) -> DataFrame:
    """Rows over each declared text width, plus priced amounts overflowing the fact column.

    ``classified`` holds distinct staged rows with their exact price (see
    :func:`meterwise.operators.lookup.classify`).
    """
    frames = []
    for table, cols in _by_table(schemas.TEXT_LIMITS).items():
        counts = tables[table].agg(
            *[
                F.count_if(_measured(col, trimmed) > limit).alias(col)
                for col, limit, trimmed in cols
            ]
        )
        stack = ", ".join(f"'{col}', `{col}`" for col, _, _ in cols)
        frames.append(
            counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, violations)")
            .select(F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("long"))
        )
    overflow = classified.agg(
        F.count_if(F.col("reason").isNull() & (F.col("amount_fits") == F.lit(False))).alias("violations")
    ).select(
        F.lit("usage_staged").alias("table_name"),
        F.lit("amount").alias("column_name"),
        F.col("violations").cast("long"),
    )
    return _union(frames + [overflow])


def _by_table(limits):
    out: dict[str, list] = {}
    for table, col, limit, trimmed in limits:
        out.setdefault(table, []).append((col, limit, trimmed))
    return out


# The accepted months of usage: 2024-01 through 2025-12.
WINDOW_FROM = dt.datetime(2024, 1, 1)
WINDOW_TO = dt.datetime(2026, 1, 1)


def check_date_window(staged: DataFrame, lo: dt.datetime = WINDOW_FROM, hi: dt.datetime = WINDOW_TO) -> DataFrame:
    """Distinct staged rows dated outside [lo, hi); undated rows are not reported."""
    ts = F.col("transaction_datetime")
    inside = (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))
    return staged.where(ts.isNotNull() & ~inside).select(
        "transaction_id", "batch_id", "transaction_datetime", "loaded_at"
    )


def dimension_checks(dims) -> DataFrame:
    """Constraint violations of the four dimension tables, one row per table and check."""
    cities_key = rtrim_blanks("code")
    city_keys = dims.cities.select(cities_key.alias("ck")).where("ck is not null").distinct()
    plan_keys = dims.plans.select(F.col("account_type").alias("pk")).where("pk is not null").distinct()

    def pk_violations(df: DataFrame, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("n"))
            .where(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))
        )

    def row(table: str, check: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("violations").cast("long"))

    def count_where(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.count_if(cond).alias("violations"))

    subs = dims.subscribers
    subs_fk = (
        subs.withColumn("ct", rtrim_blanks("city_code"))
        .join(city_keys, F.col("ct") == F.col("ck"), "left")
        .join(plan_keys, F.col("account_type") == F.col("pk"), "left")
    )
    fk_bad = (F.col("city_code").isNotNull() & F.col("ck").isNull()) | (
        F.col("account_type").isNotNull() & F.col("pk").isNull()
    )
    length = {
        t: reduce(lambda a, b: a | b, [_measured(c, tr) > lim for c, lim, tr in cols])
        for t, cols in _by_table(schemas.TEXT_LIMITS).items()
    }
    frames = [
        row("cities", "not_null", count_where(dims.cities, F.col("code").isNull())),
        row("cities", "primary_key", pk_violations(dims.cities.select(cities_key.alias("code")), "code")),
        row("cities", "length", count_where(dims.cities, F.coalesce(length["cities"], F.lit(False)))),
        row("plans", "not_null", count_where(dims.plans, F.col("account_type").isNull())),
        row("plans", "primary_key", pk_violations(dims.plans, "account_type")),
        row("plans", "length", count_where(dims.plans, F.coalesce(length["plans"], F.lit(False)))),
        row("services", "not_null", count_where(dims.services, F.col("id").isNull())),
        row("services", "primary_key", pk_violations(dims.services, "id")),
        row("services", "length", count_where(dims.services, F.coalesce(length["services"], F.lit(False)))),
        row("subscribers", "not_null", count_where(subs, F.col("id").isNull() | F.col("user_name").isNull())),
        row("subscribers", "primary_key", pk_violations(subs, "id")),
        row("subscribers", "foreign_key", count_where(subs_fk, fk_bad)),
        row("subscribers", "length", count_where(subs, F.coalesce(length["subscribers"], F.lit(False)))),
    ]
    return _union(frames)
