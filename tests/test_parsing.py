"""The number, date and ticker expressions against plain-Python rules on
many generated strings (one Spark job for all of them)."""

from __future__ import annotations

import random

from barkeep.functions.dates import parse_ymd_date
from barkeep.functions.numbers import parse_decimal, parse_whole
from barkeep.functions.text import normalize_ticker
from tests import brute

ALPHABET = "0123456789+-.eE /xN\t a"


def _strings(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    out = ["", " ", "12", "-1.5e3", "1.", ".5", "1e", "nan", "inf", "1_000", "0x10", "2024-1-5",
           "2024-02-30", "2024-13-01", "20240-1-5", "2024-01-05 ", "2024/01/05", "12.9", "-"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(1, 9))))
    for _ in range(n // 2):
        y, m, d = rnd.randrange(1990, 2031), rnd.randrange(0, 14), rnd.randrange(0, 33)
        out.append(f"{y}-{m:0{rnd.choice([1, 2])}d}-{d:0{rnd.choice([1, 2])}d}")
    return out


def test_parsers_match_plain_rules(spark):
    texts = _strings(11, 2000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = df.select("i", parse_decimal("s").alias("d"), parse_whole("s").alias("w"),
                    parse_ymd_date("s").alias("y"), normalize_ticker("s").alias("t")).collect()
    for r in got:
        s = texts[r.i]
        assert r.d == brute.dec(s), (s, r.d)
        assert r.w == brute.whole(s), (s, r.w)
        assert r.y == brute.ymd(s), (s, r.y)
        assert r.t == brute.norm_ticker(s), (s, r.t)
