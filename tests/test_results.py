"""Result shaping: text rendering, previews, digests and CSV export."""

from __future__ import annotations

import datetime as dt

from barkeep.operators import results
from barkeep.schema import NO_DATA_MESSAGE, PRICES_SCHEMA

ROWS = [
    (dt.date(2024, 1, 15), 100.0, 105.0, 99.0, 1e7, -5, 1e7, "B", 2024, 1, 15),
    (dt.date(2024, 1, 14), None, 1.5, 0.1, 2.0, 1, 2.0, "A", 2024, 1, 14),
    (dt.date(2024, 1, 13), 1.0, 1.0, 1.0, 1.0, 1, 1.0, "A", 2024, 1, 13),
    (dt.date(2024, 1, 16), 1.0, 1.0, 1.0, 3.0, 1, 3.0, "C", 2024, 1, 16),
]


def test_stringify_keeps_nulls_and_reads_back(spark):
    df = spark.createDataFrame(ROWS, PRICES_SCHEMA)
    got = {r.ticker + r.date: r for r in results.stringify_result(df).collect()}
    b = got["B2024-01-15"]
    assert b.volume == "-5" and b.month == "1" and float(b.close) == 1e7
    assert got["A2024-01-14"].open is None


def test_digest_counts_all_rows_and_samples_in_order(spark):
    df = spark.createDataFrame(ROWS, PRICES_SCHEMA).select("ticker", "date", "close")
    d = results.result_digest(df, ["ticker", "date"]).first()
    assert d.row_count == 4 and d.message is None
    assert d.sample == [["A", "2024-01-13", "1.0"], ["A", "2024-01-14", "2.0"],
                        ["B", "2024-01-15", "1.0E7"]]
    empty = results.result_digest(df.where("false"), ["ticker", "date"]).first()
    assert empty.row_count == 0 and empty.sample == [] and empty.message == NO_DATA_MESSAGE


def test_preview_caps_in_order(spark):
    df = spark.createDataFrame(ROWS, PRICES_SCHEMA).select("ticker", "date", "close")
    got = [(r.ticker, str(r.date)) for r in results.preview(df, ["ticker", "date"], 2).collect()]
    assert got == [("A", "2024-01-13"), ("A", "2024-01-14")]


def test_export_writes_header_and_replaces(spark, scratch):
    import glob

    df = spark.createDataFrame(ROWS, PRICES_SCHEMA).select("ticker", "date", "close")
    path = f"{scratch}/out"
    results.export_result_csv(df, path)
    results.export_result_csv(df, path)
    files = glob.glob(f"{path}/*.csv")
    for f in files:
        with open(f) as fh:
            assert fh.readline().strip() == "ticker,date,close"
    back = spark.read.schema("ticker string, date date, close double").option("header", True).csv(path)
    assert back.count() == 4
