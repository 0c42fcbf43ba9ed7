"""Calendar helpers of the date filters."""

from __future__ import annotations

import datetime as dt

from barkeep.operators import filters


def test_one_month_back_clamps_to_month_end():
    assert filters.one_month_back("2026-03-31") == dt.date(2026, 2, 28)
    assert filters.one_month_back("2024-03-31") == dt.date(2024, 2, 29)
    assert filters.one_month_back("2026-01-15") == dt.date(2025, 12, 15)
    assert filters.one_month_back("2026-06-30") == dt.date(2026, 5, 30)


def test_previous_week_is_monday_to_sunday():
    assert filters.previous_week_bounds("2026-06-30") == (dt.date(2026, 6, 22), dt.date(2026, 6, 28))
    assert filters.previous_week_bounds("2026-06-29") == (dt.date(2026, 6, 22), dt.date(2026, 6, 28))
    assert filters.previous_week_bounds("2026-07-05") == (dt.date(2026, 6, 22), dt.date(2026, 6, 28))


def test_last_n_days_is_inclusive_and_bounded(spark):
    rows = [(dt.date(2026, 6, 30) - dt.timedelta(days=i), 2026) for i in range(-2, 12)]
    df = spark.createDataFrame(rows, "date date, year int")
    got = sorted(r.date for r in filters.last_n_days(df, "2026-06-30", 7).collect())
    assert got[0] == dt.date(2026, 6, 23) and got[-1] == dt.date(2026, 6, 30) and len(got) == 8
