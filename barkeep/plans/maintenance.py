"""Table maintenance: registration, partition repair, compaction, the
materialised indicator table and the published indicator views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators.indicators import all_indicators
from barkeep.schema import VIEW_CORR, VIEW_DRAWDOWN, VIEW_RETURNS, VIEW_SMA, VIEW_VOL20
from barkeep.sources import tables


def register_and_repair(spark: SparkSession, database: str, table: str, path: str,
                        fmt: str = "csv") -> DataFrame:
    """Create database and external table if absent, register every partition
    directory present, and return the partitions a query now sees."""
    qualified = tables.register_prices(spark, database, path, table=table, fmt=fmt)
    tables.recover_partitions(spark, qualified)
    return tables.visible_partitions(spark, qualified)


def materialize_indicators(prices: DataFrame, path: str) -> DataFrame:
    """Store every per-ticker indicator for every bar, partitioned by year.

    Recomputed in full on each run (a restated close changes later averages
    and peaks), and the target is replaced. Returns the stored table.
    """
    ind = all_indicators(prices).withColumn("year", F.year("date"))
    cols = ["ticker", "date", "year", "close", "prev_close", "daily_return", "sma_7",
            "sma_20", "vol_20", "peak", "drawdown", "max_drawdown"]
    n = int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = ind.select(*cols)
    (out.repartition(n, "year", F.pmod(F.xxhash64("ticker"), F.lit(16)))
        .sortWithinPartitions("ticker", "date")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("year").parquet(path))
    return prices.sparkSession.read.schema(out.schema).parquet(path).select(*cols)


# The published views as SQL text. Spark resolves the text anew for each query,
# so a view always shows the table's present files. Rows that share a ticker and
# date are copies, and one stands for them.
_BARS = """(SELECT ticker, date, any_value(close) AS close
     FROM (SELECT /*+ REPARTITION(ticker) */ ticker, date, close FROM {prices})
     GROUP BY ticker, date)"""

INDICATOR_VIEWS = {
    VIEW_RETURNS: f"""
        SELECT ticker, date, close, prev_close,
               try_divide(close - prev_close, prev_close) AS daily_return
        FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM {_BARS})
        WHERE prev_close IS NOT NULL""",
    VIEW_SMA: f"""
        SELECT ticker, date, close,
               avg(close) OVER (days ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
               avg(close) OVER (days ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20
        FROM {_BARS}""",
    VIEW_VOL20: f"""
        SELECT ticker, date, close,
               stddev_samp(daily_return) OVER (days ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
        FROM {VIEW_RETURNS}""",
    VIEW_DRAWDOWN: f"""
        SELECT *, min(drawdown) OVER (days ROWS UNBOUNDED PRECEDING) AS max_drawdown
        FROM (SELECT *, try_divide(close - peak, peak) AS drawdown
              FROM (SELECT *, max(close) OVER (days ROWS UNBOUNDED PRECEDING) AS peak FROM {_BARS}))""",
    VIEW_CORR: f"""
        SELECT * FROM (
          SELECT ticker1, ticker2, date,
                 try_divide(covar_samp(return1, return2) OVER shared,
                            stddev_samp(return1) OVER shared * stddev_samp(return2) OVER shared) AS correlation_60d
          FROM (SELECT a.ticker AS ticker1, b.ticker AS ticker2, date,
                       a.daily_return AS return1, b.daily_return AS return2
                FROM {VIEW_RETURNS} a JOIN {VIEW_RETURNS} b USING (date)
                WHERE a.ticker < b.ticker AND a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL)
          WINDOW shared AS (PARTITION BY ticker1, ticker2 ORDER BY date
                            ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))
        WHERE correlation_60d IS NOT NULL""",
}


def register_indicator_views(spark: SparkSession, prices: str) -> DataFrame:
    """Publish the five indicator views, replacing any of the same name.

    ``prices`` names the price table as SQL does: a catalog table, or a folder
    as ``parquet.`/path```. Rows added or replaced there later show in the
    views without another registration. Returns one row per view with its
    column names in order.
    """
    rows = []
    for name, text in INDICATOR_VIEWS.items():
        query = text.replace("(days ", "(PARTITION BY ticker ORDER BY date ").replace("{prices}", prices)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
        rows.append((name, spark.table(name).columns))
    return spark.createDataFrame(rows, "view_name string, column_names array<string>")
