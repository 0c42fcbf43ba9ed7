"""Physical plans: no Cartesian products or Python UDFs, one shuffle for the
per-ticker indicators, and filters that reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from barkeep.operators import filters, indicators
from barkeep.plans import jobs, questions
from barkeep.sources import tables

ANALYSES = [
    "daily_returns", "moving_averages", "rolling_volatility", "drawdown", "rolling_correlation",
    "watchlist_correlation", "indicator_snapshot", "watchlist_dashboard", "ytd_returns",
    "compare_performance", "classify_quote_payloads", "parse_history_lines",
    "zero_fill_history_bars", "payload_status_daily", "extract_tagged_sql",
    "watchlist_correlation_snapshot", "best_performer_per_watchlist_ytd", "result_digest",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_cartesian_or_python(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
               "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert op not in text, f"{name} plans {op}"


def test_indicators_share_one_shuffle(spark, sf0001):
    prices = tables.read_prices(spark, sf0001)
    tree = plan(indicators.all_indicators(prices)).split("\n\n")[0]
    assert tree.count("Exchange") == 1


def test_date_range_reaches_scan(spark, sf0001):
    text = plan(questions.price_history(tables.read_prices(spark, sf0001), "2026-06-30"))
    assert "PushedFilters" in text and "GreaterThanOrEqual(date" in text
    assert "ReadSchema: struct<date:date,close:double,ticker:string" in text


def test_ticker_filter_passes_window(spark, sf0001):
    prices = tables.read_prices(spark, sf0001)
    df = filters.select_ticker(indicators.drawdown(prices), "ZNX")
    scan = plan(df).split("(1) Scan parquet")[1].split("(2)")[0]
    assert "EqualTo(ticker,ZNX)" in scan


def test_date_range_prunes_year_partitions(spark, sf0001, scratch):
    from barkeep.plans import maintenance

    path = f"{scratch}/ind"
    maintenance.materialize_indicators(tables.read_prices(spark, sf0001), path)
    df = filters.last_n_days(spark.read.parquet(path), "2026-06-30", 30)
    text = plan(df)
    assert "PartitionFilters: [isnotnull(year" in text and "year#" in text.split("PartitionFilters")[1]


def test_version_store_read_is_pruned_to_touched_dates(spark, scratch):
    import datetime as dt

    from pyspark.sql import functions as F

    from barkeep.operators.upsert import touched_values

    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(30)]
    spark.createDataFrame(rows, "ticker string, date date, close double").write.partitionBy(
        "date").parquet(f"{scratch}/versions")
    stored = spark.read.schema("ticker string, close double, date date").parquet(f"{scratch}/versions")
    batch = spark.createDataFrame([("A", dt.date(2024, 1, 5), 2.0)], "ticker string, date date, close double")
    text = plan(stored.where(F.col("date").isin(touched_values(batch, "date"))))
    assert "(date#" in text.split("PartitionFilters: [")[1].split("]")[0]
