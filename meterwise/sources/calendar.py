"""The calendar dimension: one row per day of an inclusive date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Days covered by the calendar the reports join to: the two years the
# warehouse was laid out for.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def calendar_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Nine calendar columns per day from ``start`` to ``end`` inclusive.

    ``date_key`` counts days from 1 at ``start``.  ``week_num`` pairs the
    calendar year with the ISO week (so 2024-12-30 is ``2024w01``),
    ``iso_dayofweek`` runs 0 (Sunday) to 6, and names are English.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d")
    )
    d = F.col("d")
    return days.select(
        (F.datediff(d, F.lit(start)) + 1).cast("long").alias("date_key"),
        F.date_format(d, "yyyyMMdd").alias("calendar_date"),
        F.format_string("%dw%02d", F.year(d), F.weekofyear(d)).alias("week_num"),
        F.date_format(d, "MM").alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_num"),
        F.year(d).cast("int").alias("calendar_year"),
        (F.dayofweek(d) - 1).cast("int").alias("iso_dayofweek"),
        F.date_format(d, "EEEE").alias("dayofweek_name"),
    )


def month_ranges(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per month from the month of ``first`` to that of ``last``.

    ``range_from`` is the month's first day (included) and ``range_to`` the
    next month's first day (excluded); ``mo_key`` is year * 100 + month.
    """
    start = dt.date(first.year, first.month, 1)
    end = dt.date(last.year, last.month, 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))).alias("m")
    )
    m = F.col("m")
    return months.select(
        (F.year(m) * 100 + F.month(m)).cast("int").alias("mo_key"),
        m.alias("range_from"),
        F.add_months(m, 1).alias("range_to"),
    )
