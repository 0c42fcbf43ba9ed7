"""Remove passages of three or more lines that repeat across a corpus.

Every three consecutive lines form a window, and windows overlap. Lines are
compared without outer spaces. A window whose hash occurs anywhere earlier, by
``doc_id`` and then position, is repeated; the lines that repeated windows
cover are removed, and overlapping windows merge. Windows of blank lines only
don't count. Everything runs as DataFrame expressions.

Null and empty texts, and texts under three lines, pass unchanged. A null id
sorts before the others. Rows equal in id and text are one document and get the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.llm.rows import text_digest

BLANK = 0


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: ``(doc_id, digest, pos, window)``, ``pos`` its first line from 0."""
    hashed = docs.select("doc_id", text_digest().alias("digest"), F.transform(
        F.split("text", "\n", -1),
        lambda line: F.when(F.trim(line) == "", F.lit(BLANK)).otherwise(F.xxhash64(F.trim(line)))
    ).alias("hashes"))
    count = F.greatest(F.size("hashes") - 2, F.lit(0))
    triples = F.arrays_zip(*(F.slice("hashes", i, count).alias(f"l{i}") for i in (1, 2, 3)))
    windows = F.transform(triples, lambda t: F.when(
        (t["l1"] != BLANK) | (t["l2"] != BLANK) | (t["l3"] != BLANK),
        F.xxhash64(t["l1"], t["l2"], t["l3"])))
    return (hashed.where(F.size("hashes") > 2)
            .select("doc_id", "digest", F.posexplode(windows).alias("pos", "window"))
            .where(F.col("window").isNotNull()))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Per document, ``starts``: the first lines of its windows that occurred earlier."""
    windows = line_windows(docs)
    place = F.struct("doc_id", "digest", "pos")
    first = (windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(F.col("first") != F.col("last")).select("window", "first"))
    return (windows.join(first, "window").where(place > F.col("first"))
            .groupBy("doc_id", "digest").agg(F.collect_set("pos").alias("starts")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``, and their number as ``n_removed_lines``."""
    docs = docs.drop("n_removed_lines")
    # The rows travel as one value, so that no column of theirs clashes with the ones added here.
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    joined = whole.join(repeated_windows(docs), F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                        & (text_digest("doc.text") == F.col("digest")), "left")
    lines = joined.withColumn("lines", F.when(F.col("starts").isNotNull(), F.split("doc.text", "\n", -1)))
    covered = F.flatten(F.transform("starts", lambda p: F.array(p, p + 1, p + 2)))
    kept = lines.withColumn("kept", F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), covered))
    text = F.array_join(F.transform("kept", lambda i: F.col("lines")[i]), "\n")
    columns = {"text": F.when(F.col("starts").isNull(), F.col("doc.text")).otherwise(text)}
    return kept.select(
        *(columns.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns),
        F.when(F.col("starts").isNull(), 0).otherwise(F.size("lines") - F.size("kept"))
        .cast("long").alias("n_removed_lines"))
