"""Stored tables: the price table in its two layouts, and the catalog.

Two layouts hold the same rows:

* the interchange layout, one directory per ``ticker/year/month/day`` with a
  header line in every file, month and day zero-padded (``month=01``);
* flat Parquet tables (the landed inputs and compacted copies), read with a
  declared schema so column pruning and filters reach the scan.
"""

from __future__ import annotations

import itertools
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.schema import (
    BAR_FILE_COLUMNS, MODEL_RESPONSES_SCHEMA, PAYLOADS_SCHEMA, PRICE_COLUMNS,
    PRICE_PARTITION_COLUMNS, PRICES_SCHEMA, WATCHLISTS_SCHEMA,
)
from barkeep.session import remove_staged, stage
from barkeep.sources.bar_files import mounted_folder, read_files, write_files

# Statements that register directories at a time.
STATEMENTS_AT_ONCE = 8

# From this many directories on, those registered before are looked up and left out.
MANY_PARTITIONS = 5000

_SCHEMAS = {
    "prices": PRICES_SCHEMA,
    "quote_payloads": PAYLOADS_SCHEMA,
    "history_payloads": PAYLOADS_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "model_responses": MODEL_RESPONSES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one flat Parquet table of a data folder with its declared schema."""
    schema = _SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def read_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_payloads")


def read_history_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_payloads")


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


def read_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_responses")


def with_partition_columns(bars: DataFrame) -> DataFrame:
    """Derive year, month and day from ``date`` (never trusting stored ones)."""
    return (bars.withColumn("year", F.year("date"))
                .withColumn("month", F.month("date"))
                .withColumn("day", F.dayofmonth("date")))


def partition_path(ticker, date, prefix: str = "prices"):
    """Directory of one bar in the interchange layout, month and day padded."""
    return F.format_string(
        prefix + "/ticker=%s/year=%04d/month=%02d/day=%02d",
        ticker, F.year(date), F.month(date), F.dayofmonth(date))


def _layout_frame(bars: DataFrame) -> DataFrame:
    """Bars as written: the seven file columns plus padded partition strings."""
    return bars.select(
        *[F.col(c) for c in BAR_FILE_COLUMNS],
        F.col("ticker"),
        F.format_string("%04d", F.year("date")).alias("year"),
        F.format_string("%02d", F.month("date")).alias("month"),
        F.format_string("%02d", F.dayofmonth("date")).alias("day"),
    )


def write_price_layout(bars: DataFrame, path: str, fmt: str = "csv",
                       replace: str = "all") -> None:
    """Write bars in the ``ticker/year/month/day`` layout.

    ``replace='all'`` overwrites the whole folder; ``replace='touched'`` uses
    dynamic partition overwrite, so only the directories of the written bars
    are replaced and every other partition is left as it is. Partition values
    are written as padded strings, so a rerun never adds ``month=1`` beside
    ``month=01``. Each task writes whole years of a ticker, so each directory has
    one file and few directories are shared between tasks.
    """
    if replace not in ("all", "touched"):
        raise ValueError(f"replace must be 'all' or 'touched', not {replace!r}")
    if fmt not in ("csv", "parquet"):
        raise ValueError(f"unsupported layout format {fmt!r}")
    spark = bars.sparkSession

    def write(rows: DataFrame, mode: str) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", mode).option("header", True)
         .partitionBy(*PRICE_PARTITION_COLUMNS).format(fmt).save(path))

    # An explicit count keeps adaptive execution from merging the shuffle into
    # a few tasks: directories are then written by many tasks in parallel.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = _layout_frame(bars).repartition(n, "ticker", "year")
    folder = mounted_folder(spark, path)
    if folder is None:
        write(out, "static" if replace == "all" else "dynamic")
        return
    if replace == "all":
        write(spark.createDataFrame([], out.schema), "static")
    left, left_path = stage(write_files(out.sortWithinPartitions(*PRICE_PARTITION_COLUMNS), folder, fmt), "bars")
    try:
        if not left.isEmpty():
            write(left.repartition(n, "ticker", "year"), "dynamic")
    finally:
        remove_staged(spark, left_path)


def read_price_layout(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Scan a folder in the interchange layout with the declared schema.

    Partition values come from directory names and are cast to the declared
    types: tickers stay text ('012345' keeps its zero) and padded month and
    day names read as the same integers as unpadded ones.
    """
    folder = mounted_folder(spark, path)
    if folder is not None and fmt in ("csv", "parquet") and os.path.isdir(folder):
        return read_files(spark, folder, fmt).select(*PRICE_COLUMNS)
    reader = spark.read.schema(PRICES_SCHEMA).option("basePath", path)
    if fmt == "csv":
        df = reader.option("header", True).csv(path)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        raise ValueError(f"unsupported layout format {fmt!r}")
    return df.select(*PRICE_COLUMNS)


def write_prices_csv(prices: DataFrame, path: str) -> DataFrame:
    """Write prices in the interchange layout and return the folder read back."""
    write_price_layout(prices, path, fmt="csv", replace="all")
    return read_price_layout(prices.sparkSession, path, fmt="csv")


def price_table_ddl(table: str, path: str, fmt: str = "csv") -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}"
                     for f in PRICES_SCHEMA.fields)
    options = "OPTIONS (header 'true')" if fmt == "csv" else ""
    return (f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {fmt} {options} "
            f"PARTITIONED BY ({', '.join(PRICE_PARTITION_COLUMNS)}) "
            f"LOCATION '{path}'")


def register_prices(spark: SparkSession, database: str, path: str,
                    table: str = "prices", fmt: str = "csv") -> str:
    """Create the database and the external partitioned table if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{table}`"
    spark.sql(price_table_ddl(qualified, path, fmt))
    return qualified


def recover_partitions(spark: SparkSession, qualified_table: str,
                       gather_stats: bool = False) -> None:
    """Register every partition directory present under the table's folder.

    The directory listing runs as a distributed job. Per-partition file
    statistics (one more listing task per partition) are skipped unless
    asked for; queries do not need them.
    """
    key = "spark.sql.hive.gatherFastStats"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(gather_stats).lower())
    try:
        spark.sql(f"ALTER TABLE {qualified_table} RECOVER PARTITIONS")
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def add_partitions(bars: DataFrame, qualified_table: str, at_once: int = 500) -> None:
    """Register the directories of these bars only; those known already stay.

    The work follows the number of bars. Only for many bars is the catalog asked
    what it knows: a name takes a tenth of the time to list that it takes to
    register again. Directory names are registered as they are written
    (``month=01``), like ``recover_partitions`` does, so both can be used on one table.
    """
    spark = bars.sparkSession
    names = _layout_frame(bars).select(*PRICE_PARTITION_COLUMNS).distinct()
    if names.count() >= MANY_PARTITIONS:
        names = names.join(_registered(spark, qualified_table), PRICE_PARTITION_COLUMNS, "left_anti")
    key = "spark.sql.legacy.skipTypeValidationOnAlterPartition"
    before = spark.conf.get(key, "false")

    def literal(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    specs = ("PARTITION (" + ", ".join(f"{c}={literal(row[c])}" for c in PRICE_PARTITION_COLUMNS) + ")"
             for row in names.toLocalIterator())
    def add(some: str) -> None:
        spark.sql(f"ALTER TABLE {qualified_table} ADD IF NOT EXISTS {some}")

    spark.conf.set(key, "true")  # otherwise '01' would be registered as 1, a second name of the same day
    try:
        # Reading a long statement takes as long as running it, so several are read at a time.
        with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
            while some := [s for _ in range(STATEMENTS_AT_ONCE) if (s := " ".join(itertools.islice(specs, at_once)))]:
                list(pool.map(add, some))
    finally:
        spark.conf.set(key, before)


def _registered(spark: SparkSession, qualified_table: str) -> DataFrame:
    """Partition values as the catalog holds them, as text."""
    names = F.split("partition", "/")
    values = [F.url_decode(F.replace(F.split(names[i], "=", 2)[1], F.lit("+"), F.lit("%2B")))
              for i in range(len(PRICE_PARTITION_COLUMNS))]
    return spark.sql(f"SHOW PARTITIONS {qualified_table}").select(
        *[v.alias(c) for v, c in zip(values, PRICE_PARTITION_COLUMNS)])


def visible_partitions(spark: SparkSession, qualified_table: str) -> DataFrame:
    """Distinct partitions a query of the table sees, as integers.

    The catalog knows them, so no data file is opened.
    """
    return _registered(spark, qualified_table).select(
        *[F.col(c).cast(PRICES_SCHEMA[c].dataType).alias(c) for c in PRICE_PARTITION_COLUMNS]).distinct()


def compact_recent(prices: DataFrame, path: str, as_of: str, days: int = 90) -> None:
    """Copy the last ``days`` days (inclusive) of all columns to flat Parquet.

    The target is replaced on every run; the source is only read. Rows are
    range-partitioned and sorted by (ticker, date) so readers that filter on a
    ticker skip most row groups.
    """
    from barkeep.operators.filters import last_n_days

    recent = last_n_days(prices, as_of, days).select(*PRICE_COLUMNS)
    (recent.repartitionByRange("ticker", "date")
           .sortWithinPartitions("ticker", "date")
           .write.mode("overwrite").parquet(path))


__all__ = [
    "table_path", "read_table", "read_prices", "read_quote_payloads",
    "read_history_payloads", "read_watchlists", "read_model_responses",
    "with_partition_columns", "partition_path", "write_price_layout",
    "read_price_layout", "write_prices_csv", "price_table_ddl", "register_prices",
    "add_partitions", "recover_partitions", "visible_partitions", "compact_recent",
]
