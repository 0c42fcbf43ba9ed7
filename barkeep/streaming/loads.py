"""Streaming quote loads and history backfills into the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barkeep.operators.upsert import apply_bar_versions
from barkeep.plans.backfill import HISTORY_ORDER
from barkeep.plans.ingest import QUOTE_ORDER, daily_quote_candidates
from barkeep.schema import PAYLOADS_SCHEMA
from barkeep.sources.history import history_bars


def read_landed(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Landed payload files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(PAYLOADS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def start_quote_ingest(spark: SparkSession, source: str, watchlists: DataFrame, table_path: str,
                       versions_path: str, checkpoint: str, table_name: str | None = None,
                       max_files: int | None = None, available_now: bool = True,
                       fmt: str = "parquet") -> StreamingQuery:
    """Apply the daily quote load to each micro-batch of landed payloads.

    Watchlists are static. The
    directories that a batch writes are registered when ``table_name`` names a
    catalog table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        candidates = daily_quote_candidates(batch, watchlists)
        apply_bar_versions(candidates, QUOTE_ORDER, table_path, versions_path, fmt, table_name)

    return _run(read_landed(spark, source, max_files), handle, checkpoint, available_now)


def start_history_backfill(spark: SparkSession, source: str, table_path: str, versions_path: str,
                           checkpoint: str, start, end, on_bad_number: str = "stop",
                           table_name: str | None = None, max_files: int | None = None,
                           available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Load each micro-batch of landed history payloads into the table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        bars = history_bars(batch, start, end, on_bad_number=on_bad_number)
        apply_bar_versions(bars, HISTORY_ORDER, table_path, versions_path, fmt, table_name)

    return _run(read_landed(spark, source, max_files), handle, checkpoint, available_now)
