"""Declared schemas of the raw inputs and of every table the warehouse writes.

Ids and counts are 64-bit, money is ``decimal(10,2)`` as delivered, and
timestamps carry no zone.  Text widths that the source system declared are kept
in ``TEXT_LIMITS`` and checked by :mod:`meterwise.operators.quality` rather
than enforced by the storage format.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
SUMMARY_MONEY = DecimalType(15, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CITIES = _schema(("code", StringType()), ("city_name", StringType()))

PLANS = _schema(("account_type", StringType()), ("discount", MONEY))

SERVICES = _schema(
    ("id", LongType()),
    ("service_name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
)

SUBSCRIBERS = _schema(
    ("id", LongType()),
    ("user_name", StringType()),
    ("account_type", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("city_code", StringType()),
)

# The delivered usage feed as it sits in staging.
USAGE_STAGED = _schema(
    ("transaction_id", LongType()),
    ("user_id", LongType()),
    ("service_id", LongType()),
    ("transaction_datetime", TimestampNTZType()),
    ("usage_amount", MONEY),
    ("currency", StringType()),
    ("batch_id", LongType()),
    ("loaded_at", TimestampNTZType()),
)

# Usage that reached a batch after its first delivery.
USAGE_LATE = StructType([*USAGE_STAGED.fields[:-1], StructField("arrived_at", TimestampNTZType(), True)])

JOB_CONTROL = _schema(
    ("job_id", LongType()),
    ("job_name", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("status", StringType()),
    ("records_processed", LongType()),
    ("errors_logged", LongType()),
)

JOB_LOGS = _schema(
    ("log_id", LongType()),
    ("job_id", LongType()),
    ("log_timestamp", TimestampNTZType()),
    ("message", StringType()),
)

CALENDAR = _schema(
    ("date_key", LongType()),
    ("calendar_date", StringType()),
    ("week_num", StringType()),
    ("month_num", StringType()),
    ("month_name", StringType()),
    ("quarter_num", StringType()),
    ("calendar_year", IntegerType()),
    ("iso_dayofweek", IntegerType()),
    ("dayofweek_name", StringType()),
)

# Priced facts; stored partitioned by mo_key, then batch_id.
FACTS = _schema(
    ("transaction_id", LongType()),
    ("batch_id", LongType()),
    ("transaction_date", DateType()),
    ("transaction_time", StringType()),
    ("user_id", LongType()),
    ("service_id", LongType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("mo_key", IntegerType()),
)

# Quarantined rows; stored partitioned by batch_id.
REJECTS = _schema(
    ("error_id", LongType()),
    ("transaction_id", LongType()),
    ("batch_id", LongType()),
    ("reason", StringType()),
    ("error_description", StringType()),
    ("user_id", LongType()),
    ("service_id", LongType()),
    ("transaction_datetime", TimestampNTZType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("mo_key", IntegerType()),
)

# Rows of a retried batch that passed every lookup but can't be stored; stored partitioned by mo_key.
QUARANTINE = StructType(
    [*USAGE_STAGED.fields, StructField("outcome", StringType(), True), StructField("mo_key", IntegerType(), True)]
)

SUMMARY = _schema(
    ("report_id", LongType()),
    ("day_key", StringType()),
    ("mo_key", IntegerType()),
    ("account_type", StringType()),
    ("service_name", StringType()),
    ("service_category", StringType()),
    ("city_code", StringType()),
    ("total_spent", SUMMARY_MONEY),
    ("total_transactions", LongType()),
    ("avg_transaction_value", MONEY),
)

# Declared text widths, in characters.  Codes are measured after trailing
# blanks are removed, since the source stored them as blank-padded CHAR.
TEXT_LIMITS = [
    ("cities", "code", 6, True),
    ("cities", "city_name", 100, False),
    ("plans", "account_type", 50, False),
    ("services", "service_name", 100, False),
    ("services", "category", 50, False),
    ("subscribers", "user_name", 100, False),
    ("subscribers", "account_type", 50, False),
    ("subscribers", "city_code", 6, True),
    ("usage_staged", "currency", 10, False),
]

RAW_TABLES = {
    "cities": CITIES,
    "plans": PLANS,
    "services": SERVICES,
    "subscribers": SUBSCRIBERS,
    "usage_staged": USAGE_STAGED,
    "usage_late": USAGE_LATE,
    "job_control": JOB_CONTROL,
    "job_logs": JOB_LOGS,
}

__all__ = [
    "MONEY",
    "SUMMARY_MONEY",
    "CITIES",
    "PLANS",
    "SERVICES",
    "SUBSCRIBERS",
    "USAGE_STAGED",
    "USAGE_LATE",
    "JOB_CONTROL",
    "JOB_LOGS",
    "CALENDAR",
    "FACTS",
    "REJECTS",
    "QUARANTINE",
    "SUMMARY",
    "TEXT_LIMITS",
    "RAW_TABLES",
]
