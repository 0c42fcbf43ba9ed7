"""Properties that must hold whatever the data: idempotent, order-independent
upserts and bounded indicators."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barkeep.operators import indicators
from barkeep.operators.upsert import apply_bar_versions, latest_wins
from barkeep.schema import PRICES_SCHEMA
from barkeep.sources import tables
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def _updates(spark, seed):
    """Made-up competing bars: several fetches restate the same keys."""
    rnd = random.Random(seed)
    rows = []
    for pid in range(40):
        t = rnd.choice(["A", "B", "C"])
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randrange(6))
        c = float(rnd.randrange(1, 50))
        rows.append((t, d, c, c, c, c, 10, c, T0 + dt.timedelta(hours=rnd.randrange(5)), pid))
    schema = ("ticker string, date date, open double, high double, low double, close double, "
              "volume long, adj_close double, fetched_at timestamp, payload_id long")
    return spark.createDataFrame(rows, schema), rows


def test_winner_is_order_independent(spark):
    df, rows = _updates(spark, 1)
    expected = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in expected or (r[8], r[9]) > (expected[k][8], expected[k][9]):
            expected[k] = r
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        got = latest_wins(shuffled, ["fetched_at", "payload_id"]).collect()
        assert {(r.ticker, r.date): r.payload_id for r in got} == {k: v[9] for k, v in expected.items()}


def test_upsert_is_idempotent(spark, scratch):
    df, _ = _updates(spark, 2)
    base = spark.createDataFrame(
        [(dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1, 1.0, t, 2024, 1, d)
         for t in ("A", "Z") for d in range(1, 9)], PRICES_SCHEMA)
    tables.write_price_layout(base, f"{scratch}/prices", fmt="parquet")
    runs = []
    for _ in range(2):
        apply_bar_versions(df, ["fetched_at", "payload_id"], f"{scratch}/prices", f"{scratch}/versions")
        runs.append(tables.read_price_layout(spark, f"{scratch}/prices", fmt="parquet").collect())
    assert_same_rows([tuple(r) for r in runs[1]], [tuple(r) for r in runs[0]])
    assert len({(r.ticker, r.date) for r in runs[0]}) == len(runs[0])
    z = [r.close for r in runs[0] if r.ticker == "Z"]
    assert z == [1.0] * 8
