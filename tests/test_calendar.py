"""Calendar attributes and month ranges."""

import datetime as dt

from meterwise.sources.calendar import calendar_dimension, month_ranges


def test_calendar_attributes(spark):
    cal = {r["calendar_date"]: r for r in calendar_dimension(spark).collect()}
    assert len(cal) == 731
    day = cal["20241230"]
    assert (day["date_key"], day["week_num"], day["month_num"], day["month_name"]) == (365, "2024w01", "12", "Dec")
    assert (day["quarter_num"], day["calendar_year"], day["iso_dayofweek"], day["dayofweek_name"]) == ("Q4", 2024, 1, "Monday")
    sunday = cal["20240107"]
    assert sunday["iso_dayofweek"] == 0 and sunday["dayofweek_name"] == "Sunday"
    assert cal["20240229"]["date_key"] == 60


def test_month_ranges_are_half_open(spark):
    rows = month_ranges(spark, dt.date(2024, 11, 15), dt.date(2025, 2, 3)).orderBy("mo_key").collect()
    assert [r["mo_key"] for r in rows] == [202411, 202412, 202501, 202502]
    assert rows[1]["range_from"] == dt.date(2024, 12, 1) and rows[1]["range_to"] == dt.date(2025, 1, 1)
