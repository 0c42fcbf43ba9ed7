"""History-feed decoding: a made-up body with every line rule, and the whole
sf0.01 history table against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from barkeep.plans import backfill as bf
from barkeep.plans import jobs
from barkeep.schema import PAYLOADS_SCHEMA
from barkeep.sources import tables
from tests import brute
from tests.compare import assert_same_rows

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
T0 = dt.datetime(2024, 2, 1, 1, 0, tzinfo=dt.timezone.utc)

# A made-up history body covering each line rule, with a carriage return,
# outer blank lines and an extra field.
BODY = "\n".join([
    "",
    "Date,Open,High,Low,Close,Volume",
    "2024-01-08,100,105,99,103,1000",
    "",
    "2024-01-09,1,2",
    "not-a-date,1,1,1,1,1",
    "2023-12-29,x,1,1,1,1",
    "2024-01-13,1,1,1,1,1",
    "2024-01-10,,105,99,,12.9\r",
    "2024-1-11,100,105,99,104,2000,extra",
    "2024-01-12,abc,1,1,1,1",
    "2024-01-15,100,105,99,106,3000",
    "  ",
])


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(1, " aaa ", BODY, T0, T0), (1, " aaa ", BODY, T0, T0),
            (2, "BBB", "No data", T0, T0), (3, "CCC", None, T0, T0),
            (4, "DDD", "Date,Open,High,Low,Close,Volume", T0, T0)]
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def test_backfill_bars_and_report(payloads):
    stop = {r.date: r for r in bf.backfill_bars(payloads, START, END).collect()}
    assert sorted(stop) == [dt.date(2024, 1, 8), dt.date(2024, 1, 10), dt.date(2024, 1, 11)]
    assert stop[dt.date(2024, 1, 10)].volume == 12
    skip = {r.date for r in bf.backfill_bars(payloads, START, END, on_bad_number="skip").collect()}
    assert dt.date(2024, 1, 15) in skip and dt.date(2024, 1, 12) not in skip
    rep = bf.backfill_report(payloads, START, END).first()
    assert (rep.succeeded, rep.total) == (2, 4)


def _history_rows(spark, data_dir):
    df = tables.read_history_payloads(spark, data_dir)
    seen = {}
    for r in df.collect():
        seen[r.payload_id] = (r.payload_id, r.ticker, r.body, r.fetched_at)
    return list(seen.values())


def _expected_backfill(rows, start, end, skip_bad=False):
    best = {}
    for pid, ticker, body, fetched in rows:
        considered, first_bad = brute.history_plan(body, start, end)
        for no, d, vals, bad in considered:
            if skip_bad:
                if bad:
                    continue
            elif first_bad is not None and no >= first_bad:
                continue
            k = (brute.norm_ticker(ticker), d)
            order = (fetched, pid, no)
            if k not in best or order > best[k][0]:
                best[k] = (order, (k[0], d, *vals[:4], vals[4], vals[3]))
    return [v for _, v in best.values()]


def test_lines_match_plain_rules(spark, sf001):
    rows = _history_rows(spark, sf001)
    exp = [(pid, brute.norm_ticker(t), f.replace(tzinfo=None), no, fields)
           for pid, t, body, f in rows for no, _, fields in brute.history_lines(body)]
    got = jobs.parse_history_lines(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], exp)


def test_zero_fill_matches_plain_rules(spark, sf001):
    exp = []
    for pid, t, body, f in _history_rows(spark, sf001):
        for no, line, fields in brute.history_lines(body):
            if brute.wellformed(line, fields):
                vals, bad = brute.zero_fill(fields)
                exp.append((pid, brute.norm_ticker(t), no, brute.ymd(fields[0]), *vals, vals[3], bad))
    got = jobs.zero_fill_history_bars(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], exp)


def test_backfill_matches_plain_rules(spark, sf001):
    rows = _history_rows(spark, sf001)
    start, end = dt.date(2024, 1, 1), dt.date(2026, 12, 31)
    got = bf.backfill_bars(tables.read_history_payloads(spark, sf001), start, end).collect()
    assert_same_rows([tuple(r) for r in got], _expected_backfill(rows, start, end))
    got = bf.backfill_bars(tables.read_history_payloads(spark, sf001), start, end,
                           on_bad_number="skip").collect()
    assert_same_rows([tuple(r) for r in got], _expected_backfill(rows, start, end, skip_bad=True))


def test_backfill_report_matches_plain_rules(spark, sf001):
    rows = _history_rows(spark, sf001)
    start, end = dt.date(2024, 1, 1), dt.date(2026, 12, 31)
    ok = sum(1 for _, _, body, _ in rows
             if body is not None and brute.history_plan(body, start, end)[1] is None)
    rep = jobs.backfill_report(spark, sf001).first()
    assert (rep.succeeded, rep.total) == (ok, len(rows))


def test_backfill_job_writes_and_reruns(spark, payloads, scratch):
    table, versions = f"{scratch}/prices", f"{scratch}/versions"
    for _ in range(2):
        bf.backfill_history(payloads, table, versions, START, END)
    rows = tables.read_price_layout(spark, table, fmt="parquet").collect()
    assert sorted(r.date for r in rows) == [dt.date(2024, 1, 8), dt.date(2024, 1, 10),
                                            dt.date(2024, 1, 11)]
    assert all(r.year == 2024 and r.month == 1 for r in rows)
