"""Streaming loads: the final tables do not depend on batching or restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from barkeep.plans import backfill as bf
from barkeep.plans import ingest
from barkeep.schema import PAYLOADS_SCHEMA
from barkeep.sources import tables
from barkeep.streaming.loads import start_history_backfill, start_quote_ingest
from barkeep.streaming.monitor import read_status, start_payload_monitor
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 1, 16, 1, 5, tzinfo=dt.timezone.utc)
DAY = {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}


def _quote(pid, ticker, day, close, fetched, landed):
    body = json.dumps({"Time Series (Daily)": {day: {**DAY, "4. close": str(close)}}})
    return (pid, ticker, body, fetched, landed)


_ARROW = pa.schema([("payload_id", pa.int64()), ("ticker", pa.string()), ("body", pa.string()),
                    ("fetched_at", pa.timestamp("us", tz="UTC")),
                    ("landed_at", pa.timestamp("us", tz="UTC"))])


def _land(folder, batches, first=0):
    """Write each batch as its own landed Parquet file, in landing order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=first):
        cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
        table = pa.table([list(c) for c in cols], schema=_ARROW)
        pq.write_table(table, os.path.join(folder, f"landed-{i:03d}.parquet"))


def _watch(spark, symbols):
    return spark.createDataFrame([(1, "o", None, symbols, T0)],
                                 "watchlist_id long, owner string, name string, symbols string, updated_at timestamp")


# Made-up payloads: a late, older fetch of AAA lands after a newer one; BBB is
# repeated in a later file; CCC is not watched.
ROWS = [
    [_quote(2, "AAA", "2024-01-15", 20, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1)),
     _quote(3, "BBB", "2024-01-15", 30, T0, T0)],
    [_quote(1, "AAA", "2024-01-15", 10, T0, T0 + dt.timedelta(days=3)),
     _quote(3, "BBB", "2024-01-15", 30, T0, T0),
     _quote(4, "CCC", "2024-01-15", 40, T0, T0)],
    [_quote(5, "bbb ", "2024-01-16", 31, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1))],
]


def test_quote_stream_equals_batch_load_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    _land(landing, ROWS)
    watch = _watch(spark, "aaa, BBB")
    table, versions, ck = f"{scratch}/prices", f"{scratch}/versions", f"{scratch}/ck"
    # One file per batch; stop after the first run and restart on the same checkpoint.
    q = start_quote_ingest(spark, landing, watch, table, versions, ck, max_files=1)
    q.awaitTermination()
    q = start_quote_ingest(spark, landing, watch, table, versions, ck, max_files=1)
    q.awaitTermination()
    streamed = tables.read_price_layout(spark, table, fmt="parquet")
    all_rows = spark.createDataFrame([r for b in ROWS for r in b], PAYLOADS_SCHEMA)
    batch_table, batch_versions = f"{scratch}/b_prices", f"{scratch}/b_versions"
    ingest.ingest_daily_quotes(all_rows, watch, batch_table, batch_versions)
    expected = tables.read_price_layout(spark, batch_table, fmt="parquet")
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in expected.collect()])
    got = {(r.ticker, str(r.date)): r.close for r in streamed.collect()}
    assert got == {("AAA", "2024-01-15"): 20.0, ("BBB", "2024-01-15"): 30.0,
                   ("BBB", "2024-01-16"): 31.0}


def test_restart_consumes_only_new_files(spark, scratch):
    landing = f"{scratch}/landing"
    watch = _watch(spark, "AAA,BBB")
    table, versions, ck = f"{scratch}/prices", f"{scratch}/versions", f"{scratch}/ck"
    _land(landing, ROWS[:1])
    start_quote_ingest(spark, landing, watch, table, versions, ck).awaitTermination()
    first = {(r.ticker, str(r.date)) for r in tables.read_price_layout(spark, table, "parquet").collect()}
    _land(landing, ROWS[2:], first=1)
    start_quote_ingest(spark, landing, watch, table, versions, ck).awaitTermination()
    rows = tables.read_price_layout(spark, table, "parquet").collect()
    assert first == {("AAA", "2024-01-15"), ("BBB", "2024-01-15")}
    assert len(rows) == 3 and len({(r.ticker, r.date) for r in rows}) == 3


HISTORY = [
    [(1, "AAA", "Date,Open,High,Low,Close,Volume\n2024-01-08,1,2,0.5,1.5,10\n2024-01-09,1,2,0.5,1.6,10",
      T0 + dt.timedelta(days=2), T0)],
    [(2, "AAA", "Date,Open,High,Low,Close,Volume\n2024-01-09,1,2,0.5,9.9,10\n2024-01-10,1,2,0.5,1.7,10",
      T0, T0 + dt.timedelta(days=5)),
     (1, "AAA", "Date,Open,High,Low,Close,Volume\n2024-01-08,1,2,0.5,1.5,10\n2024-01-09,1,2,0.5,1.6,10",
      T0 + dt.timedelta(days=2), T0)],
]


def test_history_stream_equals_batch_backfill(spark, scratch):
    landing = f"{scratch}/landing"
    _land(landing, HISTORY)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    q = start_history_backfill(spark, landing, f"{scratch}/prices", f"{scratch}/versions",
                               f"{scratch}/ck", start, end, max_files=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/versions").select(
        "ticker", "date", "open", "high", "low", "close", "volume", "adj_close").collect()
    all_rows = spark.createDataFrame([r for b in HISTORY for r in b], PAYLOADS_SCHEMA)
    expected = bf.backfill_bars(all_rows, start, end).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    closes = {str(r.date): r.close for r in got}
    assert closes == {"2024-01-08": 1.5, "2024-01-09": 1.6, "2024-01-10": 1.7}


def test_monitor_counts_each_payload_once(spark, scratch):
    landing = f"{scratch}/landing"
    _land(landing, ROWS)
    q = start_payload_monitor(spark, landing, f"{scratch}/seen", f"{scratch}/status",
                              f"{scratch}/ck", max_files=1)
    q.awaitTermination()
    got = {(str(r.fetch_date), r.status): (r.payloads, r.tickers)
           for r in read_status(spark, f"{scratch}/status").collect()}
    assert got == {("2024-01-16", "success"): (3, 3), ("2024-01-17", "success"): (2, 2)}
