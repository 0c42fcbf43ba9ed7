"""Declared schemas of the stored and landed tables.

Always give Spark the schema: partition inference would read ticker ``0700``
as the integer 700 and a padded ``month=01`` as a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns stored in each price file, in file order.
BAR_FILE_COLUMNS = ["date", "open", "high", "low", "close", "volume", "adj_close"]

# Partition columns of the price table, in directory order.
PRICE_PARTITION_COLUMNS = ["ticker", "year", "month", "day"]

# Full price table layout: file columns, then partition columns.
PRICE_COLUMNS = BAR_FILE_COLUMNS + PRICE_PARTITION_COLUMNS

PRICES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# A bar with its ticker, as produced by the loaders before partition columns.
BARS_COLUMNS = ["ticker"] + BAR_FILE_COLUMNS

# Landed feed responses, one row per response, as the landing zone stores them.
PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

WATCHLISTS_SCHEMA = T.StructType([
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("owner", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

MODEL_RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Keys of the quote feed's JSON body.
QUOTE_ERROR_KEY = "Error Message"
QUOTE_NOTE_KEY = "Note"
QUOTE_SERIES_KEY = "Time Series (Daily)"
# Field names inside one day of the quote series, in bar order.
QUOTE_FIELD_OPEN = "1. open"
QUOTE_FIELD_HIGH = "2. high"
QUOTE_FIELD_LOW = "3. low"
QUOTE_FIELD_CLOSE = "4. close"
QUOTE_FIELD_VOLUME = "5. volume"

# Outcomes of loading one payload.
STATUS_SUCCESS = "success"
STATUS_NO_DATA = "no_data"
STATUS_ERROR = "error"

# Names of the five published indicator views.
VIEW_RETURNS = "v_returns"
VIEW_SMA = "v_sma"
VIEW_VOL20 = "v_vol20"
VIEW_DRAWDOWN = "v_drawdown"
VIEW_CORR = "v_corr"

# Message shown when a question's result has no rows.
NO_DATA_MESSAGE = "No data found for the given criteria."
