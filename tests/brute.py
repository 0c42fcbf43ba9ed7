"""Plain-Python statements of the feed rules, row by row, for the tests.

These are deliberately naive re-statements of what each job returns; the
tests compare the Spark jobs with them on real and made-up tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

DEC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", re.ASCII)
WHOLE = re.compile(r"^\s*[+-]?[0-9]+\s*$", re.ASCII)
YMD = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
# Unicode White_Space characters, as code points.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_ws(s: str) -> str:
    """Remove outer Unicode White_Space characters."""
    return s.strip(WHITE_SPACE)


def norm_ticker(t):
    return None if t is None else strip_ws(t).upper()


def ymd(s):
    if s is None or not YMD.match(s):
        return None
    y, m, d = (int(x) for x in s.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def dec(s):
    return float(s.strip()) if isinstance(s, str) and DEC.match(s) else None


def whole(s):
    if not (isinstance(s, str) and WHOLE.match(s)):
        return None
    v = int(s.strip())
    return v if -2**63 <= v < 2**63 else None


def json_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _series_text(top):
    s = top.get("Time Series (Daily)")
    return s if isinstance(s, dict) else None


def typed_entry(key, value):
    if not isinstance(value, dict):
        return None

    def txt(k):
        v = value.get(k)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    bar = (ymd(key), dec(txt("1. open")), dec(txt("2. high")), dec(txt("3. low")),
           dec(txt("4. close")), whole(txt("5. volume")))
    return None if any(v is None for v in bar) else bar


def classify(body):
    """(status, bar or None) of one quote body."""
    top = json_object(body)
    if top is None or "Error Message" in top or "Note" in top:
        return "error", None
    series = _series_text(top)
    if not series:
        return "no_data", None
    key = max(series)
    bar = typed_entry(key, series[key])
    return ("success", bar) if bar else ("error", None)


def eligible_series(body):
    top = json_object(body)
    if top is None or "Error Message" in top or "Note" in top:
        return None
    series = _series_text(top)
    return series or None


def quote_bars(rows, newest_only=False):
    """[(payload_id, ticker, fetched_at, date_key, bar)] of parsable entries."""
    out = {}
    for pid, ticker, body, fetched_at in rows:
        series = eligible_series(body)
        if not series:
            continue
        keys = [max(series)] if newest_only else list(series)
        for k in keys:
            bar = typed_entry(k, series[k])
            if bar:
                out[(pid, k)] = (pid, norm_ticker(ticker), fetched_at, k, bar)
    return list(out.values())


def winners(bars, order):
    best = {}
    for b in bars:
        key = b["key"]
        if key not in best or order(b) > order(best[key]):
            best[key] = b
    return best


# ---- history --------------------------------------------------------------

def history_lines(body):
    """[(line_no, text, fields)] after the header, nothing skipped."""
    if body is None:
        return []
    parts = strip_ws(body).split("\n")
    out = []
    for i, line in enumerate(parts[1:], start=1):
        if line.endswith("\r"):
            line = line[:-1]
        out.append((i, line, line.split(",")))
    return out


def zero_fill(fields):
    vals, bad = [], False
    for i in range(1, 6):
        f = fields[i]
        if f == "":
            v = 0.0
        else:
            v = dec(f)
            if v is None:
                bad = True
        vals.append(v)
    vol = None if vals[4] is None else int(vals[4])
    return vals[:4] + [vol], bad


def wellformed(line, fields):
    return bool(strip_ws(line)) and len(fields) >= 6 and ymd(fields[0]) is not None


def history_plan(body, start, end):
    """(considered lines, first bad line) of one body."""
    considered = []
    for no, line, fields in history_lines(body):
        if not wellformed(line, fields):
            continue
        d = ymd(fields[0])
        if not (start <= d <= end) or d.weekday() >= 5:
            continue
        vals, bad = zero_fill(fields)
        considered.append((no, d, vals, bad))
    bads = [c[0] for c in considered if c[3]]
    return considered, (min(bads) if bads else None)


def extract_sql(body):
    top = json_object(body)
    if top is None:
        return None, "no text"
    content = top.get("content")
    if not isinstance(content, list) or not content or not isinstance(content[0], dict):
        return None, "no text"
    text = content[0].get("text")
    if not isinstance(text, str):
        return None, "no text"
    m = re.search(r"<SQL>(.*?)</SQL>", text, re.DOTALL)
    if not m:
        return None, "no span"
    return strip_ws(m.group(1)), None
