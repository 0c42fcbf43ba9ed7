"""Stored results of logged statements; the responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from barkeep.plans import jobs
from barkeep.schema import MODEL_RESPONSES_SCHEMA, PRICES_SCHEMA

ASKED = dt.datetime(2026, 7, 1, 23, 30)
STATEMENTS = [
    ("SELECT ticker, close / 0 AS gone, 1 AS one FROM prices ORDER BY ticker;", ["ticker", "gone", "one"],
     [("A", None, 1), ("B", None, 1)]),
    ("SELECT count(*) AS n FROM market.prices WHERE date = Current_Date - 1", ["n"], [(1,)]),
    ("SELECT max(close) AS m, min(close) AS M, NULL AS x FROM PRICES", ["m", "M", "x"], [(2.0, 1.0, None)]),
    ("SELECT 'current_date' AS s, current_date() AS d FROM prices WHERE ticker = 'A'", ["s", "d"],
     [("current_date", ASKED.date())]),
    ("SELECT close FROM prices WHERE close > 99", ["close"], []),
    ("SELECT * FROM accounts", None, None),
    ("SELECT nothing FROM prices", None, None),
    ("SELECT raise_error('no') AS x FROM prices", None, None),
    ("DROP VIEW prices", None, None),
    (None, None, None),
]


def test_each_statement_has_its_own_typed_result(spark, scratch):
    prices = [(dt.date(2026, 6, 30 - i), 1.0, 1.0, 1.0, 1.0 + i, 5, 1.0 + i, t, 2026, 6, 30 - i)
              for i, t in enumerate("AB")]
    spark.createDataFrame(prices, PRICES_SCHEMA).write.parquet(f"{scratch}/prices.parquet")
    rows = [(i, "q", json.dumps({"content": [{"type": "text", "text": f"<SQL>{sql}</SQL>" if sql else "none"}]}), ASKED)
            for i, (sql, _, _) in enumerate(STATEMENTS)]
    spark.createDataFrame(rows, MODEL_RESPONSES_SCHEMA).write.parquet(f"{scratch}/model_responses.parquet")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    index = {r.response_id: r for r in jobs.run_readonly_sql_results(spark, scratch).collect()}
    assert len(index) == len(STATEMENTS) and spark.conf.get("spark.sql.ansi.enabled") == ansi
    for i, (sql, names, expected) in enumerate(STATEMENTS):
        row = index[i]
        assert row.status == ("error" if names is None else "success"), sql
        assert (row.column_names, row.row_count) == (names, None if names is None else len(expected)), sql
        if names:
            assert sorted(map(tuple, spark.read.parquet(row.path).collect())) == sorted(expected), sql
    assert spark.read.parquet(f"{scratch}/prices.parquet").count() == 2
