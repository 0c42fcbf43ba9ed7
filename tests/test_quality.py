"""The weekday count of the data-quality report against a plain count."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barkeep.plans.quality import weekdays_between


def test_weekdays_between_matches_counting(spark):
    rnd = random.Random(3)
    pairs = []
    for _ in range(300):
        a = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(2000))
        pairs.append((a, a + dt.timedelta(days=rnd.randrange(40))))
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()
    for r in got:
        expect = sum(1 for i in range((r.b - r.a).days + 1)
                     if (r.a + dt.timedelta(days=i)).weekday() < 5)
        assert r.n == expect, r
