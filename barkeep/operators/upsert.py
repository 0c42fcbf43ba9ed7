"""Last-write-wins merges of bars into the price table.

Both feeds write the same (ticker, date) keys; a later fetch replaces an
earlier one. Winners are picked with a grouped ``max_by`` on an ordering
struct (fetched_at, payload id, position in payload): Spark aggregates it
partially before the shuffle, so a key restated by thousands of payloads
collapses map-side instead of piling into one task.

A *version store* remembers, for every bar written by a load, the ordering
struct that put it there. It lets incremental loads that arrive out of order
(an old fetch landing late) compare against what is already stored, so the
result never depends on how the input was batched. It is Parquet partitioned
by the month of the bar's date; a batch rewrites only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.schema import BAR_FILE_COLUMNS, BARS_COLUMNS
from barkeep.session import remove_staged, stage
from barkeep.sources.tables import add_partitions, write_price_layout

KEY = ["ticker", "date"]


# Rows of one partition that go to one file.
DAY_FILE_ROWS = 2_000_000


def latest_wins(bars: DataFrame, order_cols: list[str], key: list[str] = KEY) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` struct."""
    others = [c for c in bars.columns if c not in key]
    picked = bars.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order_cols])).alias("_w"))
    return picked.select(*key, *[F.col(f"_w.{c}").alias(c) for c in others])


def _read_versions(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column in ``df``, for static pruning.

    A semi-join on the partition column does not get dynamic partition
    pruning here (the filtering side has no selective predicate), so the
    touched partition values are gathered and applied as a partition filter.
    Their number is bounded by the calendar days in one batch, not by data
    volume.
    """
    return [r[0] for r in df.select(col).distinct().collect()]


def one_file_per_day(rows: DataFrame, day: str, by: str, counted: DataFrame | None = None,
                     most: int = DAY_FILE_ROWS) -> DataFrame:
    """``rows`` dealt out so that each day is written as one file, or as several if it is large.

    Days with more than ``most`` rows are split by a hash of ``by``. ``counted``
    is a cheaper table with at least as many rows for each day. Only large days
    are listed on the Spark driver, and there are no more than calendar days.
    """
    large = (counted or rows).groupBy(day).count().where(F.col("count") > most).collect()
    files = F.lit(1)
    for row in large:
        files = F.when(F.col(day) == row[day], -(-row["count"] // most)).otherwise(files)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, day, F.pmod(F.xxhash64(by), files))


def apply_bar_versions(candidates: DataFrame, order_cols: list[str], table_path: str,
                       versions_path: str, fmt: str = "parquet", table_name: str | None = None) -> None:
    """Merge candidate bars into a stored table through its version store.

    ``candidates`` holds ``ticker``, ``date``, the bar columns and the
    ``order_cols``. For each key the candidate with the greatest ordering
    wins, unless the version store already holds a greater one. Winning bars
    overwrite their ``ticker/year/month/day`` directories of the table (only
    those), and the version store's touched months are rewritten. With
    ``table_name`` the directories written are registered in the catalog.
    Re-applying the same candidates changes nothing, so a retried batch is
    harmless.

    Intermediate rows are staged as Parquet under the shared checkpoint root
    and removed at the end.
    """
    cols = KEY + [c for c in BAR_FILE_COLUMNS if c != "date"] + order_cols
    batch, batch_dir = stage(latest_wins(candidates.select(*cols), order_cols), "batch")
    try:
        merge_winners(batch, order_cols, table_path, versions_path, fmt, table_name)
    finally:
        remove_staged(candidates.sparkSession, batch_dir)


def merge_winners(batch: DataFrame, order_cols: list[str], table_path: str, versions_path: str,
                  fmt: str = "parquet", table_name: str | None = None) -> None:
    """``apply_bar_versions`` for a written table that holds each (ticker, date) once."""
    spark = batch.sparkSession
    cols = KEY + [c for c in BAR_FILE_COLUMNS if c != "date"] + order_cols
    batch = batch.select(*cols)
    # By month, a long history is in few directories: making one takes longer than writing its rows.
    month = F.date_format("date", "yyyy-MM").alias("stored_month")
    stored = _read_versions(spark, versions_path, batch.select(*cols, month).schema)
    stored_touched = stored.where(F.col("stored_month").isin(
        touched_values(batch.select(month), "stored_month"))).select(*cols)
    # The winner carries where it came from, so the keys this batch changed
    # are known without joining the merge back to the batch. On a tie (the
    # same payload applied again) the stored version wins, so a rerun rewrites
    # no bar.
    both = (stored_touched.withColumn("_from_batch", F.lit(False))
            .unionByName(batch.withColumn("_from_batch", F.lit(True)))
            .withColumn("_stored", ~F.col("_from_batch")))
    # Materialise before rewriting the partitions it was read from.
    merged, merged_dir = stage(latest_wins(both, order_cols + ["_stored"]).drop("_stored"), "merged")
    try:
        # The version store comes last: if a load stops before it, its bars are
        # still newer than the store, and a rerun writes and registers them.
        changed = merged.where(F.col("_from_batch"))
        write_price_layout(changed.select(*BARS_COLUMNS), table_path, fmt=fmt, replace="touched")
        if table_name:
            add_partitions(changed, table_name)
        (one_file_per_day(merged.drop("_from_batch").select("*", month), "stored_month", by="ticker")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stored_month").parquet(versions_path))
    finally:
        remove_staged(spark, merged_dir)
