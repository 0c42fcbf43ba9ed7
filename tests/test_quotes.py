"""Quote-feed decoding: made-up payloads with known outcomes, and the whole
sf0.01 payload table against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barkeep.functions.dates import fetch_day
from barkeep.plans import ingest, jobs
from barkeep.schema import PAYLOADS_SCHEMA
from barkeep.sources import tables
from tests import brute
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 1, 16, 1, 5, tzinfo=dt.timezone.utc)


def _body(series, **extra):
    return json.dumps({"Meta": {"symbol": "X"}, **extra, "Time Series (Daily)": series})


DAY = {"1. open": "100.0", "2. high": "105.0", "3. low": "99.0", "4. close": "103.0",
       "5. volume": "1000000"}

# Made-up feed responses covering each outcome, including odd rows.
CASES = [
    (1, "AAPL", _body({"2024-01-15": DAY}), "success"),
    (2, " msft\t", _body({"2024-01-12": {**DAY, "4. close": "90"}, "2024-01-15": DAY}), "success"),
    (3, "BAD", json.dumps({"Error Message": "Invalid API call."}), "error"),
    (4, "LIM", _body({"2024-01-15": DAY}, Note="rate limit"), "error"),
    (5, "NOS", json.dumps({"Meta": {}}), "no_data"),
    (6, "EMP", _body({}), "no_data"),
    (7, "HTM", "<html>502 Bad Gateway</html>", "error"),
    (8, "TRU", _body({"2024-01-15": DAY})[:40], "error"),
    (9, "NUL", None, "error"),
    (10, "FRA", _body({"2024-01-15": {**DAY, "5. volume": "12.9"}}), "error"),
    (11, "DSH", _body({"2024-01-15": {**DAY, "5. volume": "-"}}), "error"),
    (12, "MIS", _body({"2024-01-15": {k: v for k, v in DAY.items() if k != "2. high"}}), "error"),
    (13, "ADJ", _body({"2024-01-15": {**DAY, "5. adjusted close": "1"}}), "success"),
    (14, "INF", json.dumps({"Information": "notice"}), "no_data"),
    (15, "ARR", "[1, 2]", "error"),
    (16, "STR", _body("none"), "no_data"),
    (17, "NOB", _body({"2024-01-15": DAY, "2024-01-16": "oops"}), "error"),
    (18, "NOC", _body({"2024-01-12": [1], "2024-01-15": DAY, "2024-01-11": None}), "success"),
    (1, "AAPL", _body({"2024-01-15": DAY}), "success"),  # a repeated landing
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(pid, t, b, T0 + dt.timedelta(minutes=pid), T0) for pid, t, b, _ in CASES]
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def _payload_rows(spark, data_dir):
    df = tables.read_quote_payloads(spark, data_dir)
    return [(r.payload_id, r.ticker, r.body, r.fetched_at) for r in df.collect()]


def test_classify_matches_plain_rules(spark, sf001):
    rows = _payload_rows(spark, sf001)
    expected = {}
    for pid, ticker, body, fetched in rows:
        status, bar = brute.classify(body)
        bar = bar or (None,) * 6
        expected[pid] = (pid, brute.norm_ticker(ticker), fetched.replace(tzinfo=None), status,
                         *bar, bar[4])
    got = jobs.classify_quote_payloads(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], list(expected.values()))


def test_parse_series_matches_plain_rules(spark, sf001):
    expected = set()
    for pid, ticker, body, fetched in _payload_rows(spark, sf001):
        series = brute.eligible_series(body)
        for k, v in (series or {}).items():
            if isinstance(v, dict):
                expected.add((pid, k))
    got = {(r.payload_id, r.date_key) for r in jobs.parse_quote_series(spark, sf001).collect()}
    assert got == expected


def _writable_copy(spark, data_dir):
    """(table, versions) folders holding a fresh copy of the stored prices."""
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.write_price_layout(tables.read_prices(spark, data_dir), f"{root}/prices", fmt="parquet")
    return f"{root}/prices", f"{root}/versions"


def test_upsert_matches_plain_rules(spark, sf001):
    bars = brute.quote_bars(_payload_rows(spark, sf001))
    best = {}
    for pid, ticker, fetched, key, bar in bars:
        k = (ticker, bar[0])
        order = (fetched, pid, key)
        if k not in best or order > best[k][0]:
            best[k] = (order, bar)
    prices = {(r.ticker, r.date): tuple(r) for r in tables.read_prices(spark, sf001).collect()}
    for (ticker, d), (_, bar) in best.items():
        prices[(ticker, d)] = (d, *bar[1:5], bar[5], bar[4], ticker, d.year, d.month, d.day)
    got = jobs.load_quote_bars(spark, sf001, *_writable_copy(spark, sf001)).collect()
    assert_same_rows([tuple(r) for r in got], list(prices.values()))


def test_restated_bars_match_plain_rules(spark, sf001):
    best = {}
    for pid, ticker, fetched, key, bar in brute.quote_bars(_payload_rows(spark, sf001)):
        k = (ticker, bar[0])
        if k not in best or (fetched, pid, key) > best[k][0]:
            best[k] = ((fetched, pid, key), bar[4], pid)
    stored = {(r.ticker, r.date): r.close for r in tables.read_prices(spark, sf001).collect()}
    expected = [(t, d, stored[(t, d)], close, pid) for (t, d), (_, close, pid) in best.items()
                if (t, d) in stored and stored[(t, d)] != close]
    got = jobs.restated_bars(spark, sf001).collect()
    assert expected, "the sample feed restates some stored closes"
    assert_same_rows([tuple(r) for r in got], expected)


def test_daily_report_statuses(spark, sf001):
    report = jobs.ingest_daily_quotes(spark, sf001, *_writable_copy(spark, sf001))
    rows = report.collect()
    watched = {r.ticker for r in jobs.normalize_watchlists(spark, sf001).collect()}
    days = {r.run_date for r in rows}
    assert len(rows) == len(watched) * len(days)
    assert {r.status for r in rows} <= {"success", "no_data", "error"}
    for r in rows:
        assert (r.path is not None) == (r.status == "success")
        assert (r.error is not None) == (r.status == "error")
    # Newest payload per (ticker, day) decides, by the plain rules.
    newest = {}
    for pid, ticker, body, fetched in _payload_rows(spark, sf001):
        t = brute.norm_ticker(ticker)
        if t not in watched:
            continue
        k = (t, fetched.date())
        if k not in newest or (fetched, pid) > newest[k][0]:
            newest[k] = ((fetched, pid), brute.classify(body)[0])
    for r in rows:
        expect = newest.get((r.ticker, r.run_date), (None, "error"))[1]
        assert r.status == expect, r


def test_payload_status_counts(spark, sf001):
    got = {(r.fetch_date, r.status): (r.payloads, r.tickers)
           for r in jobs.payload_status_daily(spark, sf001).collect()}
    exp = {}
    seen = set()
    for pid, ticker, body, fetched in _payload_rows(spark, sf001):
        if pid in seen:
            continue
        seen.add(pid)
        k = (fetched.date(), brute.classify(body)[0])
        ids, tick = exp.setdefault(k, (set(), set()))
        ids.add(pid)
        tick.add(brute.norm_ticker(ticker))
    assert got == {k: (len(a), len(b)) for k, (a, b) in exp.items()}


def test_fetch_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 16, 1, 5, tzinfo=dt.timezone.utc),)],
                                   "t timestamp")
        assert df.select(fetch_day("t")).first()[0] == dt.date(2024, 1, 16)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ingest_keeps_newer_bar_when_older_fetch_lands_late(spark, scratch):
    early = T0
    late = T0 + dt.timedelta(days=1)
    first = spark.createDataFrame(
        [(20, "AAA", _body({"2024-01-15": {**DAY, "4. close": "200"}}), late, late)], PAYLOADS_SCHEMA)
    second = spark.createDataFrame(
        [(10, "AAA", _body({"2024-01-15": {**DAY, "4. close": "100"}}), early, late)], PAYLOADS_SCHEMA)
    watch = spark.createDataFrame([(1, "o", None, "aaa", T0)],
                                  "watchlist_id long, owner string, name string, symbols string, updated_at timestamp")
    table, versions = f"{scratch}/prices", f"{scratch}/versions"
    ingest.ingest_daily_quotes(first, watch, table, versions)
    ingest.ingest_daily_quotes(second, watch, table, versions)
    ingest.ingest_daily_quotes(second, watch, table, versions)
    rows = tables.read_price_layout(spark, table, fmt="parquet").collect()
    assert len(rows) == 1 and rows[0].close == 200.0
