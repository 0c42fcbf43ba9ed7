"""Model responses: tagged SQL extraction and the read-only check."""

from __future__ import annotations

import json

from barkeep.plans import jobs
from barkeep.sources import tables
from tests import brute


def _resp(text):
    return json.dumps({"content": [{"type": "text", "text": text}], "finish": "complete"})


# Made-up model responses for the test, one per extraction case.
CASES = [
    (1, _resp("Here you go:\n<SQL>\n SELECT date, close FROM prices WHERE ticker = 'AAPL'\n</SQL>\nDone."),
     "SELECT date, close FROM prices WHERE ticker = 'AAPL'"),
    (2, _resp("I cannot answer that."), None),
    (3, _resp("<SQL></SQL>"), ""),
    (4, _resp("<SQL>SELECT 1 FROM prices</SQL> and <SQL>SELECT 2 FROM prices</SQL>"), "SELECT 1 FROM prices"),
    (5, _resp("<sql>SELECT 1 FROM prices</sql>"), None),
    (6, json.dumps({"completion": "<SQL>SELECT 1 FROM prices</SQL>"}), None),
    (7, json.dumps({"content": []}), None),
    (8, json.dumps({"content": [{"type": "image"}]}), None),
    (9, "not json at all", None),
    (10, None, None),
    (11, json.dumps({"content": [{"type": "text", "text": 5}]}), None),
    (12, _resp("<SQL>SELECT 'café' AS x FROM prices</SQL>"), "SELECT 'café' AS x FROM prices"),
]


def test_extraction_matches_plain_rules(spark, sf001):
    rows = tables.read_model_responses(spark, sf001).collect()
    got = {r.response_id: r.sql for r in jobs.extract_tagged_sql(spark, sf001).collect()}
    assert got == {r.response_id: brute.extract_sql(r.body)[0] for r in rows}


# Statements, and whether each is a single read of the price table alone.
STATEMENTS = [
    ("SELECT * FROM prices WHERE ticker = 'X'", True),
    ("SELECT * FROM (SELECT * FROM prices) p, accounts", False),
    ("SELECT * FROM (SELECT * FROM prices) p, (SELECT 1 AS x) q", True),
    ("SELECT close FROM prices UNION ALL TABLE accounts", False),
    ("TABLE prices", True),
    ("SELECT avg(a.x) OVER accounts FROM prices p JOIN accounts a USING (id) WINDOW accounts AS (ORDER BY date)",
     False),
    ("SELECT close AS call FROM prices", True),
    ("SELECT close AS set FROM prices", True),
    ("SELECT * FROM prices AS limit, accounts", False),
    ("SELECT * FROM prices a JOIN prices b ON a.date = b.date, accounts", False),
    ("SELECT (SELECT max(x) FROM accounts) FROM prices", False),
    ("SELECT * FROM prices WHERE ticker IN (SELECT ticker FROM accounts)", False),
    ("SELECT year(date), extract(month FROM date) FROM prices WHERE open IS DISTINCT FROM close", True),
    ("WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r WHERE n < 3) SELECT * FROM r, prices", True),
    ("WITH a AS (SELECT * FROM prices), b (x) AS (SELECT close FROM a) SELECT * FROM a, b", True),
    ("WITH a AS (SELECT * FROM prices) FROM a INSERT INTO prices SELECT *", False),
    ("FROM prices INSERT OVERWRITE TABLE prices SELECT *", False),
    ("SELECT * FROM parquet.`/data/accounts`", False),
    ("SELECT * FROM prices, range(3)", True),
    ("SELECT reflect('java.lang.System', 'exit', 0) FROM prices", False),
    ("WITH t AS (SELECT * FROM prices) SELECT * FROM t;", True),
    ("SELECT 'drop table prices' AS note FROM prices", True),
    ("SELECT ticker, MIN(r) AS drop FROM (SELECT ticker, close AS r FROM prices) t GROUP BY ticker", True),
    ("WITH t AS (SELECT * FROM prices) INSERT INTO prices SELECT * FROM t", False),
    ("SELECT * FROM prices -- ; DROP TABLE prices", True),
    ("DROP TABLE prices", False),
    ("INSERT INTO prices SELECT * FROM prices", False),
    ("SELECT 1; DELETE FROM prices", False),
    ("SELECT 1 AS one", False),
    ("", False),
    (None, False),
]
