"""The corpus pipeline on tables with clashing columns, and on empty ones; the texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ["_id", "_digest", "digest", "kept", "log_weight", "sample_key", "starts", "component_id", "n_removed_lines"]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder with a SentencePiece model")
@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_with_clashing_columns(spark, tmp_path, empty):
    good, bad = "The river runs past the old mill and the quiet garden. ", "xx qq zz 00 ## "
    rows = [(i, (good if i % 2 else bad) * 3 + f"word{i} word{i * 7} word{i * 11}", "en", "s", 100) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit(7) for c in CLASHING})
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    benchmark = spark.createDataFrame([(1, "seven tall ships sail west at dawn with salt and rope")],
                                      "item_id long, text string")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        (table.limit(0) if empty else table).write.parquet(f"{tmp_path}/{name}.parquet")
    current = corpus_pipeline.jobs.table(spark, str(tmp_path), "documents")
    for _, function in corpus_pipeline.STAGES[:-1]:
        current = function(spark, current, str(tmp_path))
        assert current.columns == docs.columns
        assert current.where(" or ".join(f"`{c}` is distinct from 7" for c in CLASHING)).count() == 0
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() == 0) is empty
