"""Conversations as rows: one row for each, its turns in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_turns(rows: DataFrame, missing: str = "") -> DataFrame:
    """``(conv_id, turns)`` from rows ``(conv_id, turn, role, text)``.

    ``turns`` is an array of ``(turn, role, text)`` by turn, null first; rows
    of one turn follow each other by role and text. A null role or text becomes
    ``missing``. Repeated rows stay.
    """
    return (rows.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(missing)).alias("role"),
        F.coalesce("text", F.lit(missing)).alias("text")).alias("row"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")))
