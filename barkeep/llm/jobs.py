"""Runnable jobs: each applies one text operator to a folder of tables.

A data folder holds ``documents`` (``doc_id``, ``text``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and
``embeddings`` (``vec_id``, ``embedding``) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm import (decontaminate, licenses, lines, neighbours, pii, quality, secrets, segment, simhash,
                         substrings, toxicity)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds, with the share of the item."""
    return (decontaminate.find_leaks(texts(spark, data_dir), table(spark, data_dir, "benchmark"))
            .select("doc_id", "item_id", "share"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(texts(spark, data_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's credentials: counts, all spans, and a digest of those found by pattern."""
    found = secrets.find_secrets(texts(spark, data_dir), drop=("text",))
    known = F.filter("secrets", lambda s: s["rank"] < 3)

    def count(rank):
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.describe(known), 256).alias("base_sha256"),
        secrets.describe(F.col("secrets")).alias("spans"))


def sample_segmentations(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of each document, with inclusion scores."""
    return segment.encode(texts(spark, data_dir), model_path or piece_model(), samples=2, drop=("text",))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a fifth of the ids is held out of training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = toxicity.score_toxicity(texts(spark, data_dir), table(spark, data_dir, "labels"),
                                     learn_from=~held_out, drop=("text",))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages of three or more lines that occurred earlier."""
    return lines.remove_repeated_lines(texts(spark, data_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts, all spans, and a digest of those found by rule."""
    found = pii.find_personal_data(texts(spark, data_dir), drop=("text",))
    known = F.filter("personal", lambda s: s["by_rule"])

    def describe(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(describe(known), 256).alias("base_sha256"),
                        describe(F.col("personal")).alias("spans"))


def remove_shared_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much lies in 50-byte strings of earlier ones, and a digest of the rest."""
    return substrings.remove_shared_strings(texts(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's importance weight, and whether the sample keeps it."""
    return quality.resample(texts(spark, data_dir), table(spark, data_dir, "labels"), drop=("text",))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licences: places of their names, and labels by name and by notice too."""
    found = licenses.find_licenses(texts(spark, data_dir), drop=("text",))
    named = F.filter("licenses", lambda f: f["by_name"])
    starts = F.transform(named, lambda f: f["word"].cast("long"))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda f: f["license"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["share"])), F.lit(0.0)).alias("score"))
