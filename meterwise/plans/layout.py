"""Rewrite stored facts so that look-ups by day, subscriber and service each skip most files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.config import ScratchSpace
from meterwise.sources.warehouse import STORED_FACTS, Warehouse

ROWS_PER_FILE = 4_000_000
LOOKUP_COLUMNS = ["transaction_date", "user_id", "service_id"]
CURVE_COLUMNS = ["user_id", "service_id"]  # days are kept apart by month already


def curve_position(facts: DataFrame, columns: list[str], bits: int) -> Column:
    """Place of a row on a Z-shaped curve through equally full ranges of the columns.

    Neighbours on the curve are near each other in every column.  ``bits`` halvings are made of each.
    """
    cuts = 2**bits
    shares = F.array(*[F.lit(i / cuts) for i in range(1, cuts)])
    bounds = facts.agg(*[F.percentile_approx(column, shares).alias(column) for column in columns]).first()
    place = F.lit(0)
    for i, column in enumerate(columns):
        ranges = F.lit(0)
        for bound in bounds[column] or []:
            ranges = ranges + (F.col(column) > bound).cast("int")
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(ranges, bit).bitwiseAND(1), bit * len(columns) + i)
    return place


def optimize_facts(wh: Warehouse, months: list[int] | None = None) -> None:
    """Replace the stored facts of the given months (all by default) by few files, ordered along a curve.

    Facts stay in one partition per month.  Each month is cut at equally full ranges of
    subscriber and service, so a file holds few of either; a month of many rows
    gets finer ranges.  Months are rewritten one at a time, which bounds the
    space needed.
    """
    sizes = wh.stored_facts().groupBy("mo_key").count().collect()
    for month, rows in sorted((row.mo_key, row["count"]) for row in sizes if months is None or row.mo_key in months):
        bits = 2 if rows < 16 * ROWS_PER_FILE else min(5, int(np.ceil(np.log2(rows / ROWS_PER_FILE) / 2)))
        facts = wh.stored_facts().where(F.col("mo_key") == month)
        with ScratchSpace(wh.spark, "facts-rewrite") as scratch:
            # Read from the folder about to be overwritten, so stored aside first.
            placed = scratch(facts.withColumn("place", curve_position(facts, CURVE_COLUMNS, bits)))
            placed.repartitionByRange(4**bits, "place").sortWithinPartitions("place", *CURVE_COLUMNS, "transaction_date").select(
                *STORED_FACTS.fieldNames()
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 2 * ROWS_PER_FILE).partitionBy(
                "mo_key"
            ).parquet(wh.path("facts"))


def lookup_cost(wh: Warehouse) -> DataFrame:
    """Share of the fact files that a look-up of one value has to read, by column.

    A file must be read if its smallest and largest value enclose the one asked
    for.  Every distinct value counts once.
    """
    facts = wh.read_or_empty(STORED_FACTS, "facts")
    ends = [f(column).alias(f"{column}_{f.__name__}") for column in LOOKUP_COLUMNS for f in (F.min, F.max)]
    # Two values a file and column: no more than the list of files that the driver holds anyway.
    files = facts.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("rows"), *ends).toPandas()
    shares = []
    for column in LOOKUP_COLUMNS:
        kind = facts.schema[column].dataType.simpleString()
        number = (lambda values: pd.to_datetime(values).astype("int64")) if kind == "date" else (lambda values: values)
        low, high = (np.sort(number(files[f"{column}_{end}"].dropna()).to_numpy()) for end in ("min", "max"))

        def count_files(batches: Iterator[pd.DataFrame], low=low, high=high, number=number) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = number(batch.iloc[:, 0]).to_numpy()
                yield pd.DataFrame({"read": np.searchsorted(low, values, "right") - np.searchsorted(high, values, "left")})

        read = facts.select(column).dropna().distinct().mapInPandas(count_files, "read bigint")
        shares.append(read.agg(F.lit(column).alias("column_name"), (F.avg("read") / len(files)).alias("read_share")))
    costs = shares[0].unionByName(shares[1]).unionByName(shares[2])
    return costs.select("column_name", F.lit(int(files.rows.sum())).cast("long").alias("facts"), F.lit(len(files)).cast("long").alias("files"), "read_share")
