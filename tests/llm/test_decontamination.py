"""Benchmark leaks against comparing every document with every item; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from barkeep.llm import decontaminate


def subsequence(a: list[str], b: list[str]) -> int:
    """Length of a longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *row[1:]] if not row else row
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def is_leak(item: list[str], text: list[str]) -> bool:
    share = subsequence(item, text) / len(item)
    return share >= 0.8 or share >= 0.6 and subsequence(item[-3:], text) == 3


def test_every_leak_is_found_whichever_words_it_drops(spark):
    rng = random.Random(4)
    common = [f"c{i}" for i in range(12)]
    items, rows = {}, []
    for item_id in range(30):
        words = rng.sample(common, rng.randrange(0, 12)) + [f"r{item_id}x{i}" for i in range(rng.randrange(9, 14))]
        rng.shuffle(words)
        items[item_id] = words
        for drops_rare in (False, True):
            for share in (0.5, 0.6, 0.7, 0.85):
                # Keep the answer, and drop the rarest or any other words.
                rest = sorted(words[:-3], key=lambda w: (w[0] == "r") if drops_rare else rng.random())
                kept = set(rest[:max(0, round(share * len(words) + 0.49) - 3)]) | set(words[-3:])
                rows.append([w for w in words if w in kept])
    rows += [[rng.choice(common + [f"z{rng.randrange(500)}"] * 8) for _ in range(30)] for _ in range(100)]
    for row in rows:  # other words in between
        for _ in range(rng.randrange(4)):
            row.insert(rng.randrange(len(row) + 1), f"z{rng.randrange(500)}")
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    wanted = {(d, i) for d, row in enumerate(rows) for i, item in items.items() if is_leak(item, row)}
    assert len(wanted) > 150 and got == wanted


def test_item_of_eleven_common_and_nine_rare_words(spark):
    common, rare = [f"c{i}" for i in range(11)], [f"r{i}" for i in range(9)]
    item = rare[:8] + common + rare[8:]  # the answer is two common words and a rare one
    rows = [common + rare[8:]] + [common[i % 3:] + [f"z{i}"] for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [r.doc_id for r in decontaminate.find_leaks(docs, benchmark).collect()] == [0]


def test_clashing_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "nothing here")], "doc_id long, text string")
    docs = docs.withColumns({"_id": F.lit(1), "_digest": F.lit(1), "digest": F.lit(2), "item_id": F.lit(3)})
    benchmark = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    left = decontaminate.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [2]
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == 2
    assert decontaminate.drop_leaks(docs.limit(0), benchmark).count() == 0
