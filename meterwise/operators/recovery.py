"""Decide which rows can still be stored after their batch failed or their lookup was corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_KEY = ["transaction_id", "mo_key"]
STORED = "stored"


def storage_outcomes(rows: DataFrame, stored_keys: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Classified ``rows`` with their ``outcome``: 'stored', or the first cause against it.

    The causes are the failed lookup, a missing time ('undated'), a price beyond
    the fact column ('overflow') and a fact key that is also in ``stored_keys``
    or held by another row that passes its lookups ('repeated').  Only rows equal
    in the columns ``within`` count as such others; of the rest that share a key,
    the one whose batch arrived first is stored.
    """
    fits = F.coalesce("amount_fits", F.lit(True))
    passed = rows.where("reason is null and transaction_datetime is not null")
    held = passed.groupBy(*FACT_KEY, *within).agg(
        F.count("*").alias("n"),
        F.bool_and(fits).alias("fits"),
        F.min(F.struct("loaded_at", "batch_id")).alias("batch"),
    )
    free = held.where("n = 1 and fits").join(stored_keys, FACT_KEY, "left_anti")
    chosen = free.groupBy(*FACT_KEY).agg(F.min("batch").alias("batch"))
    chosen = chosen.select(*FACT_KEY, F.col("batch.batch_id").alias("batch_id"), F.lit(True).alias("chosen"))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("transaction_datetime").isNull(), "undated")
        .when(~fits, "overflow")
        .when(F.col("chosen"), STORED)
        .otherwise("repeated")
    )
    return rows.join(chosen, [*FACT_KEY, "batch_id"], "left").withColumn("outcome", outcome).drop("chosen")


def correct_near_misses(subscribers: DataFrame, near_misses: DataFrame) -> DataFrame:
    """``subscribers`` with plans and cities that miss a key only by case or blanks replaced by that key."""
    corrected = subscribers
    for column in ("account_type", "city_code"):
        keys = near_misses.where(F.col("column_name") == column).select(F.col("value").alias(column), "matched_key")
        corrected = corrected.join(keys, column, "left").withColumn(column, F.coalesce("matched_key", column))
        corrected = corrected.drop("matched_key")
    return corrected.select(*subscribers.columns)
