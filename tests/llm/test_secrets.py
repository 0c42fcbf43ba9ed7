"""Credential patterns against plain regular expressions; every key is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from barkeep.llm import jobs, secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the three patterns, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_patterns_equal_plain_search_and_give_the_counts(spark, tmp_path):
    rng = random.Random(8)
    parts = ["password", "Token", "API_KEY", "apikey", "=", ": ", '"', "'", " ", "hunter22", "x", "é", "\n", "AKIA",
             "ABCDEFGH1234", "0123456789abcdef", "deadbeef", "secret=", "-._/+"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.find_secrets(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        listed = [f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_a_million_equal_letters_take_seconds(spark):
    texts = ["z" * 1_000_000, "Z" * 1_000_000, "7" * 1_000_000, "=" * 1_000_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    start = time.monotonic()
    assert [len(r.secrets) for r in secrets.find_secrets(docs, drop=("text",)).orderBy("doc_id").collect()] == [0, 0, 1, 0]
    assert time.monotonic() - start < 60
