"""Licence search against patterns over the same words; the texts are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from barkeep.llm import jobs, licenses


def plain_names(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Number of words, and every place where a name's words stand consecutively."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for name, label in licenses.NAMES.items() for i in range(len(words))
              if words[i:i + len(name.split())] == name.split()]
    return len(words), sorted(places)


def test_names_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(3)
    parts = ["MIT", "License", "license-", "apache", " ", "General\n", "public", "é", "mit-license", "x9", " ", "GPL."]
    texts = [None, "", "MIT License", "license", "The MIT License, the mit license", "MIT License " * 5000]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.find_licenses(docs.withColumn("n_words", F.lit("x"))).collect():
        assert (row.n_words, [(f.word, f.license) for f in row.licenses if f.by_name]) == plain_names(row.text)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.find_licenses(spark, str(tmp_path)).collect():
        n_words, places = plain_names(texts[row.doc_id])
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score == 1 or not places)


def test_notices_are_found_with_a_few_words_changed(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\")")
    texts = {"mit": "(c) 2020\n" + mit, "": mit.replace("obtaining a copy of this software", "who holds this software"),
             "isc": "Permission to use, copy, modify, and/or distribute this code for any purpose with or without fee "
                    "is hereby granted.", "cc": "Licensed under CC BY-NC 4.0."}
    docs = spark.createDataFrame([(i, t, label) for i, (label, t) in enumerate(texts.items())],
                                 "doc_id long, text string, label string")
    for row in licenses.find_licenses(docs).collect():
        assert [f.license for f in row.licenses] == [row.label] * bool(row.label)


def test_no_documents(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
