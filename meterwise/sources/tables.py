"""Read the raw warehouse inputs with their declared schemas.

Every table is read as ``<folder>/<name>.parquet`` with an explicit schema, so
no job depends on schema inference and Parquet column pruning and filter
pushdown apply from the first operator on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwise import schemas


def table_path(folder: str, name: str) -> str:
    """Path of raw table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of ``folder`` with its declared types, and only the columns it holds."""
    path = table_path(folder, name)
    return spark.read.schema(stored_fields(spark, path, schemas.RAW_TABLES[name])).parquet(path)


def stored_fields(spark: SparkSession, path: str, declared: StructType) -> StructType:
    """The declared fields that the files at ``path`` hold, so that an absent column isn't read as NULL."""
    present = set(spark.read.parquet(path).columns)
    return StructType([field for field in declared.fields if field.name in present])


@dataclass(frozen=True)
class Dimensions:
    """The four dimension tables, as stored."""

    cities: DataFrame
    plans: DataFrame
    services: DataFrame
    subscribers: DataFrame


def read_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """The four dimension tables of ``folder`` with declared schemas."""
    return Dimensions(
        cities=read_table(spark, folder, "cities"),
        plans=read_table(spark, folder, "plans"),
        services=read_table(spark, folder, "services"),
        subscribers=read_table(spark, folder, "subscribers"),
    )


# Values a staging column takes when the delivered feed lacks the column
# altogether; an explicit NULL in a present column is kept as NULL.
STAGING_DEFAULTS = {
    "usage_amount": "0.00",
    "currency": "RIALS",
}


def stage_columns(raw: DataFrame) -> list[Column]:
    """The staging table's columns over a delivered usage feed, cast to its schema.

    ``usage_amount`` and ``currency`` take their defaults only when the column is absent.
    """
    present = set(raw.columns)
    cols = []
    for field in schemas.USAGE_STAGED.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in STAGING_DEFAULTS:
            default = F.lit(STAGING_DEFAULTS[field.name]).cast(field.dataType)
            cols.append(default.alias(field.name))
        else:
            raise ValueError(f"usage feed lacks required column {field.name!r}")
    return cols


def stage_transactions(raw: DataFrame) -> DataFrame:
    """Shape a delivered usage feed into the staging table.

    Rows equal in every column collapse to one; rows differing in any column,
    ``batch_id`` included, stay separate.  Nothing is rejected here.
    """
    return raw.select(*stage_columns(raw)).distinct()


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the staged usage feed of ``folder``."""
    return stage_transactions(read_table(spark, folder, "usage_staged"))
