"""Prepare a corpus for training: filter, deduplicate, decontaminate, encode.

Each stage is written as Parquet and read again before the next, so a lost
executor never costs an earlier stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.llm import decontaminate, jobs, lines, quality, segment, simhash
from barkeep.session import stage


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with its other columns renamed, as operators replace columns named like those that they add."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"own_{c}" for c in docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling leaves out."""
    apart = _apart(docs)
    sampled = quality.resample(apart, jobs.table(spark, sf_dir, "labels"))
    return sampled.where("kept").select(*apart.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of lines that occurred earlier, and count the characters anew."""
    apart = _apart(docs)
    cleaned = lines.remove_repeated_lines(apart).select(*apart.columns).toDF(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(_apart(docs), shingle_words=3, max_bits=2).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each text as vocabulary pieces, in two sampled segmentations."""
    return segment.encode(docs.select("doc_id", "text"), jobs.piece_model(), samples=2, drop=("text",))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs, _ = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
