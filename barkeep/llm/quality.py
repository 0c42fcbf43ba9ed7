"""Choose training text by importance resampling of hashed n-grams.

Two generative models describe text as a bag of hashed character n-grams: one
of the target (documents labelled good) and one of the raw corpus. A
document's log weight is the log ratio of the two models per n-gram, times a
fixed number of n-grams, so that it tells what a text is like and not how long
it is. Adding Gumbel noise to the log weights and keeping the k largest draws
k documents without replacement, in proportion to their weights.

A null text counts as empty; an empty text has log weight 0. Rows that repeat
an id draw the same noise, so equal rows are kept or dropped together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import annotate
from barkeep.session import remove_staged, stage

BUCKET_BITS = 16
GRAM_BYTES = 4
CHUNK = 1 << 20


def gram_chunks(text: str | None):
    """The hashed n-grams of a whole text, as arrays of bucket numbers."""
    data = ("\n" + (text or "") + "\n\n").encode()
    for start in range(0, len(data) - GRAM_BYTES + 1, CHUNK):
        part = data[start:start + CHUNK + GRAM_BYTES - 1]
        grams = np.ndarray((len(part) - GRAM_BYTES + 1,), "<u4", part, strides=(1,))
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def labelled_ids(labels: DataFrame, good: int, limit: int) -> list[int]:
    """At most ``limit`` labelled ids, chosen by a hash so that reruns agree."""
    rows = (labels.where((F.col("quality") == good) & F.col("doc_id").isNotNull())
            .groupBy("doc_id").agg(F.xxhash64("doc_id").alias("h"))
            .orderBy("h", "doc_id").limit(limit).select("doc_id").collect())
    return [r.doc_id for r in rows]


def fit_log_ratio(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> np.ndarray:
    """Log of target over raw probability for each n-gram bucket.

    The raw model counts every document. The target model counts the
    documents of at most ``max_labelled`` good labels.
    """
    good = set(labelled_ids(labels, 1, max_labelled))

    def count(batches):
        raw = np.zeros(1 << BUCKET_BITS)
        target = np.zeros(1 << BUCKET_BITS)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for doc_id, text in zip(ids, texts):
                for grams in gram_chunks(text.as_py()):
                    for model in (raw, target) if doc_id in good else (raw,):
                        np.add.at(model, grams, 1.0)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_pydict(
            {"bucket": seen.astype("i4"), "raw": raw[seen], "target": target[seen]})

    rows = (docs.select("doc_id", "text").mapInArrow(count, "bucket int, raw double, target double")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
            .collect())
    raw, target = np.ones(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS)
    for row in rows:
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def log_weights(docs: DataFrame, log_ratio: np.ndarray, scale: float = 200.0,
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``log_weight``: the mean log ratio of the whole text's n-grams, times ``scale``."""
    table = log_ratio.astype("f4")

    def weight(text):
        total, n = 0.0, 0
        for grams in gram_chunks(text):
            total += float(table[grams].sum(dtype="f8"))
            n += len(grams)
        return scale * total / max(n, 1)

    def make():
        return lambda batch: {"log_weight": [weight(t.as_py()) for t in batch.column("text")]}

    return annotate(docs, "log_weight double", make, drop)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on the row's key and the seed only."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double")
    return -F.log(-F.log((bits + 0.5) / float(1 << 53)))


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 2048) -> float:
    """The k-th largest value of a column, by counting ever finer bins.

    Only bin counts reach the Spark driver, whatever k is.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / bins
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        rows = (df.where(F.col(column).between(low, high)).groupBy(part.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in rows:
            if k <= row.n:
                break
            k -= row.n
        if len(rows) == 1 and (row.low, row.high) == (low, high) and width <= abs(high) * 1e-15:
            break
        low, high = row.low, row.high
    return low


def resample(docs: DataFrame, labels: DataFrame, keep_good: float = 0.999, seed: int = 7,
             max_labelled: int = 20_000, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``log_weight``, ``sample_key`` and ``kept``.

    The sample takes as many documents as have a log weight that
    ``keep_good`` of the documents labelled good reach. ``drop`` names columns
    to leave out of the result. Without good labels every document is kept.
    """
    spark = docs.sparkSession
    log_ratio = fit_log_ratio(docs, labels, max_labelled)
    def keyed(df, dropped):
        return log_weights(df, log_ratio, drop=dropped).withColumn(
            "sample_key", F.col("log_weight") + gumbel(F.col("doc_id"), seed))

    scores, path = stage(keyed(docs.select("doc_id", "text"), ("text",)), "weights")
    good = labels.where("quality = 1").select("doc_id").distinct()
    floor = (scores.join(good, "doc_id", "left_semi")
             .agg(F.percentile_approx("log_weight", 1 - keep_good, 100_000)).first()[0])
    k = scores.where(F.col("log_weight") >= floor).count() if floor is not None else 0
    least = kth_largest(scores, "sample_key", k) if k else float("-inf")
    remove_staged(spark, path)
    return keyed(docs, drop).withColumn("kept", F.col("sample_key") >= least)
