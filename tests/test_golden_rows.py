"""Thirteen hand-priced usage rows over small seed dimensions, with expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from meterwise import schemas
from meterwise.plans import queries

D = Decimal
T = dt.datetime

CITIES = [("NYC", "New York City"), ("LAC", "Los Angeles"), ("CHI", "Chicago"),
          ("SFC", "San Francisco"), ("HOU", "Houston")]
PLANS = [("Normal", D("0.00")), ("Premium", D("5.00")), ("Platinum", D("15.00"))]
SERVICES = [(1, "Internet", "Communication", D("50.00")), (2, "Mobile", "Telecom", D("30.00")),
            (3, "Cable", "Entertainment", D("70.00")), (4, "Sms", "Telecom", D("0.05"))]
USER_PLAN_CITY = {1: ("Normal", "NYC"), 6: ("Normal", "NYC"), 2: ("Premium", "LAC"), 7: ("Premium", "LAC"),
                  3: ("Platinum", "CHI"), 8: ("Platinum", "CHI"), 4: ("Normal", "SFC"), 9: ("Normal", "SFC"),
                  5: ("Premium", "HOU"), 10: ("Premium", "HOU"),
                  11: (None, "NYC"), 12: ("Normal", None)}
LOADED = T(2025, 1, 3, 3, 0)
# (id, user, service, time, usage, currency, expected amount or reason)
ROWS = [
    (1, 1, 1, T(2024, 1, 5, 10, 15), D("50.00"), "RIALS", D("250000.00")),
    (2, 6, 1, T(2024, 1, 5, 23, 59, 59), D("10.01"), "USD", D("50050.00")),
    (3, 4, 1, T(2024, 1, 5, 12, 0), D("20.00"), "RIALS", D("100000.00")),
    (4, 1, 1, T(2024, 1, 5, 13, 0), None, "RIALS", None),
    (5, 2, 4, T(2024, 2, 29, 0, 0), D("0.10"), "USD", D("0.48")),
    (6, 1, 4, T(2024, 12, 30, 8, 0), D("0.50"), "RIALS", D("2.50")),
    (7, 3, 3, T(2025, 1, 1, 0, 0), D("100.00"), "USD", D("595000.00")),
    (8, 3, 2, T(2025, 1, 2, 0, 0), D("1.00"), "USD", D("2550.00")),
    (9, 99, 1, T(2024, 3, 1, 9, 0), D("5.00"), "RIALS", "user"),
    (10, 1, 99, T(2024, 3, 1, 9, 0), D("5.00"), "RIALS", "service"),
    (11, 99, 99, T(2024, 3, 1, 9, 0), D("5.00"), "RIALS", "user"),
    (12, 12, 1, T(2024, 3, 1, 9, 0), D("5.00"), "RIALS", "city"),
    (13, 11, 1, T(2024, 3, 1, 9, 0), D("5.00"), "RIALS", "plan"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    users = [(i, f"user_{i}", p, dt.date(2024, 1, 1), dt.date(2025, 1, 1), c)
             for i, (p, c) in USER_PLAN_CITY.items()]
    usage = [(r[0], r[1], r[2], r[3], r[4], r[5], 1, LOADED) for r in ROWS]
    for name, rows, schema in [
        ("cities", CITIES, schemas.CITIES), ("plans", PLANS, schemas.PLANS),
        ("services", SERVICES, schemas.SERVICES), ("subscribers", users, schemas.SUBSCRIBERS),
        ("usage_staged", usage, schemas.USAGE_STAGED),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_prices_and_reasons(spark, folder):
    facts = {r["transaction_id"]: r["amount"] for r in queries.price_transactions(spark, folder).collect()}
    rejects = {r["transaction_id"]: r["reason"] for r in queries.reject_transactions(spark, folder).collect()}
    for tid, *_, expected in ROWS:
        if isinstance(expected, str):
            assert rejects[tid] == expected and tid not in facts
        else:
            assert facts[tid] == expected and tid not in rejects


def test_rejects_excluding_plan_leave_out_missing_plan(spark, folder):
    ids = {r["transaction_id"] for r in queries.rejects_excluding_plan(spark, folder).collect()}
    assert ids == {9, 10, 11, 12}


def test_summary_rows_and_links(spark, folder):
    got = {
        r["report_id"]: (r["day_key"], r["account_type"], r["service_name"], r["city_code"],
                         r["total_spent"], r["total_transactions"], r["avg_transaction_value"])
        for r in queries.daily_summary(spark, folder).collect()
    }
    assert got == {
        2024010500000001: ("20240105", "Normal", "Internet", "NYC", D("300050.00"), 3, D("100017.00")),
        2024010500000002: ("20240105", "Normal", "Internet", "SFC", D("100000.00"), 1, D("100000.00")),
        2024022900000001: ("20240229", "Premium", "Sms", "LAC", D("0.48"), 1, D("0.00")),
        2024123000000001: ("20241230", "Normal", "Sms", "NYC", D("2.50"), 1, D("3.00")),
        2025010100000001: ("20250101", "Platinum", "Cable", "CHI", D("595000.00"), 1, D("595000.00")),
    }
    links = {r["transaction_id"]: r["report_id"] for r in queries.link_facts_to_summary(spark, folder).collect()}
    assert links[1] == links[2] == links[4] == 2024010500000001
    assert links[3] == 2024010500000002
    assert links[8] is None


def test_loose_back_link_candidates(spark, folder):
    assert queries.link_candidates(spark, folder).count() == 11


def test_build_warehouse_totals(spark, folder):
    row = queries.build_warehouse(spark, folder).first()
    assert (row["staged_rows"], row["facts"], row["rejects"], row["failed_batches"]) == (13, 8, 5, 0)
    assert row["summary_rows"] == 5 and row["linked_facts"] == 7
    assert row["total_spent"] == D("995052.98")
