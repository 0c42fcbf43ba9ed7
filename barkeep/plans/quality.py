"""Data-quality report of the stored bars, per ticker.

Tells a data team which tickers need a backfill or a correction: bars on
weekends, prices that were zero-filled from empty fields, NULL closes, and
weekdays missing between a ticker's first and last bar (no holiday calendar,
so market holidays count as missing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barkeep.operators.indicators import unique_bars


def weekdays_between(first: Column, last: Column) -> Column:
    """Number of Monday-to-Friday dates from ``first`` to ``last`` inclusive.

    Whole weeks contribute five each; the remaining days (at most six) are
    counted from the starting weekday, so no calendar is generated.
    """
    n = F.datediff(last, first) + 1
    rem = n % 7
    start = F.weekday(first)
    partial = F.when(rem > 0, F.size(F.filter(F.sequence(F.lit(0), rem - 1),
                                              lambda k: (start + k) % 7 < 5))).otherwise(0)
    return (F.floor(n / 7) * 5 + partial).cast("long")


def bar_quality(prices: DataFrame) -> DataFrame:
    """Per ticker: bar count, date span and the data-quality counts."""
    bars = unique_bars(prices)
    zero = ((F.col("open") == 0) | (F.col("high") == 0) | (F.col("low") == 0)
            | (F.col("close") == 0))
    weekend = F.weekday("date") >= 5
    agg = bars.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(weekend).alias("weekend_bars"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_price_bars"),
        F.count_if(F.col("close").isNull()).alias("null_close_bars"),
        F.count_if(~weekend).alias("_weekday_bars"))
    missing = weekdays_between(F.col("first_date"), F.col("last_date")) - F.col("_weekday_bars")
    return agg.select("ticker", F.col("bars").cast("long"), "first_date", "last_date",
                      F.col("weekend_bars").cast("long"), F.col("zero_price_bars").cast("long"),
                      F.col("null_close_bars").cast("long"),
                      missing.cast("long").alias("missing_weekdays"))
