"""Find licence names and notices in whole texts through an index of their rarest words.

Words are runs of letters, digits and characters beyond ASCII, lower-cased. Two
kinds of template are searched for: short names, such as "mit license", and
notices, the sentences by which a licence is granted.

The index keeps each template's rarest words by document frequency in the corpus,
with their places in the template. A text's words are looked up in it. Each hit
proposes a start for its template, and the template's other rare words are looked
for at the same relative places. A name counts where all its words stand
consecutively, at every such place. A notice counts where words worth most of its
weight line up and its key phrase stands at its place; so it may differ in a few
words. Everything runs as DataFrame expressions: one pass counts documents for the
few words of the templates, one searches.

Null and empty texts have no words and no licences. Repeated rows get equal
results. Empty tables give empty results. Other columns stay, except those named
like the new ones, which are replaced.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands between words, once lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names: the words that must stand consecutively, and the licence.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as their licences word them: (licence, words, the key phrase that must be there).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "obtaining a copy of this software"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license "
               "is distributed on an as is basis", "distributed under the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license", "you can redistribute it"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met", "in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted", "with or without fee"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc", "this work is licensed under a creative commons attribution", "creative commons"),
    ("cc", "licensed under cc by", "under cc by"),
]

# Rare words of each notice that the index keeps, and the share of their weight that must line up.
RARE_WORDS = 5
LEAST_SHARE = 0.6

FOUND = "array<struct<word:int,license:string,by_name:boolean,share:double>>"


def words_of(text: Column) -> Column:
    """The lower-case words of a text; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN, -1), "")


def _templates() -> list[tuple[str, bool, list[str], list[str]]]:
    """``(licence, is a name, words, key phrase)`` of every template."""
    names = [(licence, True, name.split(), name.split()) for name, licence in NAMES.items()]
    return names + [(licence, False, notice.split(), key.split()) for licence, notice, key in NOTICES]


def word_weights(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word, over all documents."""
    vocabulary = sorted({word for template in _templates() for word in template[2]})
    held = F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = docs.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    seen = {row["word"]: row["count"] for row in counts.collect()}  # at most one row for each template word
    return {word: log((seen.get("", 0) + 1) / (seen.get(word, 0) + 1)) + 1 for word in vocabulary}


def build_index(weights: dict[str, float]) -> tuple[Column, dict[str, list[tuple[int, int]]]]:
    """The templates as one array, and for each rare word its postings ``(template, rank among its rare words)``.

    A template's array holds its rare words, rarest first, each with its place
    and share of the weight, and its key phrase with its place.
    """
    rows, postings = [], {}
    for number, (licence, is_name, words, key) in enumerate(_templates()):
        rarest = sorted(range(len(words)), key=lambda i: (-weights[words[i]], i))[:1 if is_name else RARE_WORDS]
        total = sum(weights[words[i]] for i in rarest)
        for rank, place in enumerate(rarest):
            postings.setdefault(words[place], []).append((number, rank))
        key_at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rows.append(F.struct(
            F.lit(licence).alias("license"), F.lit(is_name).alias("by_name"), F.lit(key_at).alias("key_at"),
            F.array(*map(F.lit, key)).alias("key"),
            F.array(*(F.struct(F.lit(i).alias("place"), F.lit(words[i]).alias("word"),
                               F.lit(weights[words[i]] / total).alias("share")) for i in rarest)).alias("rare")))
    return F.array(*rows), postings


def _proposals(hits: Column, templates: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Every hit's ``(template, rank, start)``."""
    names = F.array(*map(F.lit, postings))
    lists = F.array(*(F.array(*(F.struct(F.lit(t).alias("template"), F.lit(r).alias("rank")) for t, r in posting))
                      for posting in postings.values()))
    return F.flatten(F.transform(hits, lambda hit: F.transform(
        F.get(lists, F.array_position(names, hit["word"]).cast("int") - 1), lambda p: F.struct(
            F.get(templates, p["template"]).alias("of"), p["rank"].alias("rank"),
            (hit["at"] - F.get(F.get(templates, p["template"])["rare"], p["rank"])["place"]).alias("start")))))


def _verified(proposals: Column, words: Column) -> Column:
    """Proposals whose rare words line up and whose key phrase is in place, each start once."""
    def check(p):
        lined = F.transform(p["of"]["rare"], lambda r: F.coalesce(
            F.get(words, p["start"] + r["place"]) == r["word"], F.lit(False)))
        share = F.aggregate(F.zip_with(lined, p["of"]["rare"], lambda on, r: F.when(on, r["share"]).otherwise(0.0)),
                            F.lit(0.0), lambda total, x: total + x)
        key_start = p["start"] + p["of"]["key_at"]
        has_key = F.when(key_start >= 0, F.slice(
            words, F.greatest(key_start, F.lit(0)) + 1, F.size(p["of"]["key"])) == p["of"]["key"]).otherwise(False)
        # The first rare word in line speaks for all, so that no start is reported twice.
        first = F.array_position(lined, True) - 1 == p["rank"]
        return F.when(has_key & first, F.struct(
            p["start"].alias("word"), p["of"]["license"].alias("license"), p["of"]["by_name"].alias("by_name"),
            F.least(share, F.lit(1.0)).alias("share")))

    return F.filter(F.transform(proposals, check), lambda f: f["share"] >= LEAST_SHARE)


def find_licenses(docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: sorted ``(word, license, by_name, share)``.

    ``word`` is where the name or notice starts, in words from 0 (negative if a
    notice's beginning is cut off), and ``share`` how much of its weight is there.
    """
    templates, postings = build_index(word_weights(docs))
    docs = docs.drop("n_words", "licenses", "_words", "_hits")
    split = docs.withColumn("_words", words_of(F.col("text")))
    hits = F.filter(F.transform("_words", lambda word, at: F.when(
        word.isin(list(postings)), F.struct(at.alias("at"), word.alias("word")))), lambda hit: hit.isNotNull())
    found = split.select("*", F.size("_words").cast("long").alias("n_words"), hits.alias("_hits"))
    licenses = F.when(F.size("_hits") > 0, F.array_sort(_verified(
        _proposals(F.col("_hits"), templates, postings), F.col("_words")))).otherwise(F.array().cast(FOUND))
    return found.withColumn("licenses", licenses).drop("_words", "_hits", *drop)
