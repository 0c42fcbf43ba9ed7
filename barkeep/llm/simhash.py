"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A document's words are lower-cased (A-Z), cut at ASCII white space and joined
into shingles; each fingerprint bit is the majority of that bit over the
shingles' 64-bit hashes. Two fingerprints link when they differ in few bits.

Links are found between distinct fingerprints, so copies cost nothing. Each
fingerprint's distances to fixed reference fingerprints (pivots) are computed
once. By the triangle inequality two fingerprints within d bits have distances
within d of each other to every pivot, so the largest coordinate difference
discards pairs before they are compared. Pairs to look at agree on all but as
many of the fingerprint's blocks as bits may differ. Where very many
fingerprints agree so, they link through the values one bit away from each
instead, which takes a fixed number of rows for each and no pairs.

Null and empty texts have fingerprint zero and link like any other. Rows may
repeat; a null id never becomes a component's id unless all its ids are null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import annotate, components, text_digest
from barkeep.session import stage

HASH_SEED = 42
PIVOTS = 16
GROUP_LIMIT = 64
SLICE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit SimHash as a signed number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, "i8")
    for start in range(0, n, SLICE):
        part = words[start:min(start + SLICE, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, digest, fingerprint)`` for each document."""
    def make():
        return lambda batch: {"fingerprint": [fingerprint(t.as_py(), shingle_words)
                                              for t in batch.column("text")]}
    return annotate(docs.select("doc_id", "text", text_digest().alias("digest")),
                    "fingerprint long", make, drop=("text",))


def pivot_table(column: str) -> Column:
    """Hamming distances of a fingerprint to the pivots, one byte each."""
    rng = np.random.default_rng(64)
    pivots = rng.integers(-2**63, 2**63 - 1, PIVOTS, dtype="i8")
    return F.array(*(F.bit_count(F.col(column).bitwiseXOR(F.lit(int(p)))).cast("byte") for p in pivots))


def block_keys(column: str, max_bits: int) -> Column:
    """The fingerprint with every choice of ``max_bits`` of its blocks blanked.

    There are four blocks more than bits that may differ, so two fingerprints
    within that distance share at least one key.
    """
    blocks = max_bits + 4
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << b for i in keep for b in range(edges[i], edges[i + 1]))
             for keep in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("part"), F.col(column).bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)))


def links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``distinct`` has each ``fingerprint`` once. Groups of up to
    ``GROUP_LIMIT`` yield every such pair. Larger ones yield, for each value
    near a fingerprint, the pairs with the smallest fingerprint around it.
    """
    if not 0 < max_bits <= 2:
        raise ValueError("max_bits must be 1 or 2")
    keyed = (distinct.select("fingerprint", pivot_table("fingerprint").alias("near"),
                             F.explode(block_keys("fingerprint", max_bits)).alias("k"))
             .select("fingerprint", "near", "k.part", "k.key"))
    sizes = keyed.groupBy("part", "key").agg(F.count("*").alias("n")).where("n > 1")
    grouped, _ = stage(keyed.join(sizes, ["part", "key"]), "fingerprint-groups")
    small = grouped.where(F.col("n") <= GROUP_LIMIT)
    a, b = small.alias("a"), small.alias("b")
    furthest = F.greatest(*(F.abs(F.col("a.near")[i] - F.col("b.near")[i]) for i in range(PIVOTS)))
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (furthest <= max_bits)
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
                   ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    large = grouped.where(F.col("n") > GROUP_LIMIT).select("fingerprint").distinct()
    if max_bits == 1:
        # Halfway values reach two bits; one bit needs the neighbour itself.
        other = large.select(F.col("fingerprint").alias("a"), F.explode(F.array(
            *(F.col("fingerprint").bitwiseXOR(F.lit(v)) for v in bits))).alias("b"))
        around = other.join(large.select(F.col("fingerprint").alias("b")), "b").select("a", "b")
    else:
        halfway = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.lit(v)) for v in bits))
        around = (large.select("fingerprint", F.explode(halfway).alias("value"))
                  .groupBy("value").agg(F.collect_set("fingerprint").alias("all"))  # 65 at most
                  .where(F.size("all") > 1)
                  .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b"))
    return pairs.union(around).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, digest, fingerprint, component, component_id)`` for each document.

    ``component`` is the smallest fingerprint reachable over links and
    ``component_id`` the smallest ``doc_id``. Where rows repeat an id, two
    components can share theirs.
    """
    marks, _ = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct, _ = stage(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                        "distinct-fingerprints")
    nodes = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(nodes, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    ids = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return marks.join(labelled.join(ids, "label").select(
        "fingerprint", F.col("label").alias("component"), "component_id"), "fingerprint") \
        .select("doc_id", "digest", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest id."""
    found = near_duplicates(docs, shingle_words, max_bits)
    keep = (found.groupBy("component")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("k"))
            .select(F.col("k.doc_id").alias("_id"), F.col("k.digest").alias("_digest")))
    kept = docs.withColumn("_digest", text_digest()).alias("d").join(
        keep.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k._id"))
        & (F.col("d._digest") == F.col("k._digest")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_digest"]).drop("_digest")
