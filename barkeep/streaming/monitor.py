"""Running feed monitor: payload outcomes per fetch day, kept as payloads land.

State is two Parquet tables partitioned by fetch day: the set of payloads
already counted (payload id, status, ticker) and the per-day counts. A batch
adds only payloads not yet in the set for their day (a repeated landing,
even in a later batch, counts once) and recomputes the counts of the days it
touched, rewriting just those partitions. Both steps can be repeated
without changing the result, so a retried batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barkeep.functions.dates import fetch_day
from barkeep.operators.upsert import one_file_per_day, touched_values
from barkeep.session import remove_staged, stage
from barkeep.sources.quotes import classify_quote_payloads
from barkeep.streaming.loads import _run, read_landed

_SEEN_SCHEMA = "payload_id long, status string, ticker string, fetch_date date"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


def update_status(batch: DataFrame, seen_path: str, status_path: str) -> None:
    """Fold one batch of landed payloads into the seen set and the day counts."""
    spark = batch.sparkSession
    st = classify_quote_payloads(batch).select(
        "payload_id", "status", "ticker", fetch_day("fetched_at").alias("fetch_date"))
    st, st_dir = stage(st, "payload_status")
    try:
        days = touched_values(st, "fetch_date")
        seen = _read_or_empty(spark, seen_path, _SEEN_SCHEMA)
        seen_days = seen.where(F.col("fetch_date").isin(days))
        new = st.join(seen_days.select("fetch_date", "payload_id"), on=["fetch_date", "payload_id"],
                      how="left_anti").select("payload_id", "status", "ticker", "fetch_date")
        (one_file_per_day(new, "fetch_date", by="payload_id", counted=st)
         .write.mode("append").partitionBy("fetch_date").parquet(seen_path))
    finally:
        remove_staged(spark, st_dir)
    touched = _read_or_empty(spark, seen_path, _SEEN_SCHEMA).where(F.col("fetch_date").isin(days))
    # The counts come from another table than they are written to, so they need no staging.
    counts = touched.groupBy("fetch_date", "status").agg(
        F.count("*").alias("payloads"),
        F.count_distinct("ticker").alias("tickers"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (counts.repartition(n, "fetch_date").write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy("fetch_date").parquet(status_path))


def read_status(spark: SparkSession, status_path: str) -> DataFrame:
    return _read_or_empty(spark, status_path,
                          "status string, payloads long, tickers long, fetch_date date").select(
        "fetch_date", "status", "payloads", "tickers")


def start_payload_monitor(spark: SparkSession, source: str, seen_path: str, status_path: str,
                          checkpoint: str, max_files: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Maintain per-day payload outcome counts as payloads land."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_status(batch, seen_path, status_path)

    return _run(read_landed(spark, source, max_files), handle, checkpoint, available_now)
