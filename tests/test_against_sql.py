"""Every query with a DuckDB statement returns exactly the statement's rows."""

import pytest
from frames import data_dir, duckdb_result, multiset_diff, rows_of, spark_rows

from meterwise.plans import queries, streaming_queries
from meterwise.plans.oracle import oracle_statements

STATEMENTS = oracle_statements()
SLOW = {"backfill_summary"}


def query(name):
    return getattr(queries, name, None) or getattr(streaming_queries, name)


def check(spark, name, scale):
    folder = data_dir(scale)
    df = query(name)(spark, folder)
    got = spark_rows(df)
    names, records = duckdb_result(folder, STATEMENTS[name])
    assert df.columns == names
    want = rows_of(records, df.columns)
    only_spark, only_sql = multiset_diff(got, want)
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - SLOW))
def test_smallest_scale(spark, name):
    check(spark, name, "sf0.001")


# The copy with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize(
    "name",
    [
        "lookup_dimensions",
        "price_transactions",
        "load_batch",
        "daily_summary",
        "duplicate_transactions",
        "check_foreign_keys",
        "near_miss_keys",
        "assign_surrogate_keys",
        "summary_link_check",
        "stream_load",
        "stream_reject_monitor",
        "failed_batch_report",
        "retry_failed_batches",
        "reprocess_rejects",
        "update_warehouse",
        "subscriber_cohorts",
        "late_batch_rows",
        "issue_bills",
        "spend_limit_alerts",
    ],
)
def test_odd_rows(spark, name):
    check(spark, name, "odd")


def test_backfill_month_by_month(spark):
    check(spark, "backfill_summary", "sf0.001")
