"""Both feeds together: hand-worked rows, and plain rules over the sample tables. Made-up payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barkeep.plans import jobs
from barkeep.schema import PAYLOADS_SCHEMA
from barkeep.sources import tables
from tests import brute


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2026, 6, day, hour)


def quote(payload_id, ticker, closes, fetched, landed=None):
    """A quote payload: day of June 2026 to close."""
    series = {f"2026-06-{d:02d}": {"1. open": "1", "2. high": "9", "3. low": "1", "4. close": str(c), "5. volume": "5"}
              for d, c in closes.items()}
    return payload_id, ticker, json.dumps({"Time Series (Daily)": series}), fetched, landed or fetched


def history(payload_id, ticker, closes, fetched, landed=None):
    lines = ["Date,Open,High,Low,Close,Volume"] + [f"2026-06-{d:02d},1,9,1,{c},7" for d, c in closes.items()]
    return payload_id, ticker, "\n".join(lines), fetched, landed or fetched


def frames(spark, quotes, lines):
    return spark.createDataFrame(quotes, PAYLOADS_SCHEMA), spark.createDataFrame(lines, PAYLOADS_SCHEMA)


def _bars(spark, folder, newest_only):
    """Every bar of both feeds by the plain rules: (ticker, date), (fetched, id, quote, place), values, landed."""
    quotes = tables.read_quote_payloads(spark, folder).collect()
    landed = {r.payload_id: r.landed_at for r in quotes}
    for pid, ticker, fetched, key, bar in brute.quote_bars([r[:4] for r in quotes], newest_only):
        yield (ticker, bar[0]), (fetched, pid, True, key), bar[1:], landed[pid]
    for r in tables.read_history_payloads(spark, folder).distinct().collect():
        lines, stop = brute.history_plan(r.body, dt.date(1, 1, 1), dt.date(9999, 12, 31))
        for no, date, values, _ in lines:
            if stop is None or no < stop:
                yield (brute.norm_ticker(r.ticker), date), (r.fetched_at, r.payload_id, False, f"{no:09d}"), \
                    tuple(values), r.landed_at


def test_rebuild_and_versions_equal_plain_rules(spark, sf0001):
    from barkeep.sources.watchlists import watched_tickers

    watched = {r.ticker for r in watched_tickers(tables.read_watchlists(spark, sf0001)).collect()}
    best = {}
    for key, order, values, _ in _bars(spark, sf0001, newest_only=True):
        if (not order[2] or key[0] in watched) and (key not in best or order > best[key][0]):
            best[key] = order, values
    got = {(r.ticker, r.date): (r.open, r.high, r.low, r.close, r.volume)
           for r in jobs.rebuild_prices(spark, sf0001, "rebuilt_for_test").collect()}
    assert got == {key: values for key, (_, values) in best.items()}

    offered = {}
    for key, order, values, landed in _bars(spark, sf0001, newest_only=False):
        offered.setdefault(key, []).append((landed, order, values))
    versions = set()
    for key, bars in offered.items():
        known, stretch = None, []
        for time in sorted({b[0] for b in bars}):
            now = max(b[1:] for b in bars if b[0] <= time)[1]
            if now != known:
                stretch.append((time, now))
                known = now
        ends = [time for time, _ in stretch[1:]] + [None]
        versions |= {(*key, start, end, *values) for (start, values), end in zip(stretch, ends)}
    found = [tuple(r) for r in jobs.price_versions(spark, sf0001).collect()]
    assert len(found) == len(versions) and set(found) == versions
