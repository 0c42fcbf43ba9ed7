"""The daily quote load, its report, and feed monitoring.

Feed responses are landed before the load runs, so one job decodes every
payload on the executors, joins them to the watched tickers, and reports
every (ticker, fetch day) at once, with no loop over tickers. A failing
payload is a status row, never an exception, so one ticker's failure cannot
stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkeep.functions.dates import fetch_day
from barkeep.operators.upsert import apply_bar_versions, latest_wins
from barkeep.schema import STATUS_ERROR, STATUS_SUCCESS
from barkeep.session import stage
from barkeep.sources.quotes import classify_quote_payloads, quote_bars
from barkeep.sources.tables import partition_path
from barkeep.sources.watchlists import watched_tickers

# Ordering of competing bars: the later fetch wins, then the larger payload id,
# then (inside one payload) the greater date key.
QUOTE_ORDER = ["fetched_at", "payload_id", "date_key"]


def ingest_report(payloads: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One row per watched ticker and UTC fetch day, from its newest payload.

    Days run from the earliest to the latest fetch day of the payloads. The
    newest payload of the ticker that day (latest fetched_at, then larger
    payload id) sets the status; no payload that day is an ``error``. ``path``
    is the directory the loaded bar goes to, for successes only.
    """
    return _report(classify_quote_payloads(payloads), payloads, watchlists)


def _report(outcomes: DataFrame, payloads: DataFrame, watchlists: DataFrame) -> DataFrame:
    """The report from classified payloads; of ``payloads`` only the fetch times are read."""
    status = outcomes.withColumn("run_date", fetch_day("fetched_at"))
    watched = watched_tickers(watchlists)
    newest = (status.join(watched, on="ticker", how="left_semi")
              .groupBy("ticker", "run_date").agg(F.max_by(
                  F.struct("status", "date", "reason"),
                  F.struct("fetched_at", "payload_id")).alias("_n"))
              .select("ticker", "run_date", "_n.*"))
    # The day range is two scalar subqueries over the fetch times alone (one
    # pruned column, no decoding), so the grid of watched tickers by day is
    # generated per ticker row without a join.
    days = payloads.select(fetch_day(F.min("fetched_at")).alias("lo"),
                           fetch_day(F.max("fetched_at")).alias("hi"))
    lo = days.select("lo").scalar()
    hi = days.select("hi").scalar()
    grid = watched.select("ticker", F.explode(F.sequence(lo, hi)).alias("run_date"))
    report = grid.join(newest, on=["ticker", "run_date"], how="left")
    st = F.coalesce(F.col("status"), F.lit(STATUS_ERROR))
    path = F.when(st == STATUS_SUCCESS, partition_path(F.col("ticker"), F.col("date")))
    error = (F.when(st != STATUS_ERROR, F.lit(None).cast("string"))
             .when(F.col("status").isNull(), F.lit("no payload for this ticker and day"))
             .otherwise(F.col("reason")))
    return report.select("run_date", "ticker", st.alias("status"), path.alias("path"),
                         error.alias("error"))


def daily_quote_candidates(payloads: DataFrame, watchlists: DataFrame) -> DataFrame:
    """The newest parsable bar of every success payload of a watched ticker."""
    bars = quote_bars(payloads, newest_only=True)
    return bars.join(watched_tickers(watchlists), on="ticker", how="left_semi")


def ingest_daily_quotes(payloads: DataFrame, watchlists: DataFrame, table_path: str, versions_path: str,
                        fmt: str = "parquet", table_name: str | None = None) -> DataFrame:
    """Run the daily load: upsert winning bars into the table, return the report.

    The table at ``table_path`` is in the ``ticker/year/month/day`` layout and
    only the directories of winning bars are rewritten; the version store
    keeps late, older fetches from displacing newer bars. Each payload is
    decoded once, to a small row that serves the load and the report. The
    report reads those rows under the session's checkpoint folder.
    """
    outcomes, _ = stage(classify_quote_payloads(payloads), "quote-outcomes")
    bars = (outcomes.where(F.col("status") == STATUS_SUCCESS)
            .join(watched_tickers(watchlists), on="ticker", how="left_semi")
            .withColumn("date_key", F.date_format("date", "yyyy-MM-dd")))
    apply_bar_versions(bars, QUOTE_ORDER, table_path, versions_path, fmt, table_name)
    return _report(outcomes, payloads, watchlists)


def all_quote_winners(payloads: DataFrame) -> DataFrame:
    """Per (ticker, date), the bar of every parsable entry of the latest fetch."""
    return latest_wins(quote_bars(payloads, newest_only=False), QUOTE_ORDER)


def restated_bars(prices: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored bars whose close the winning newer payload restates.

    Equal closes give no row; a NULL on exactly one side counts as a change.
    """
    win = all_quote_winners(payloads).select(
        "ticker", "date", F.col("close").alias("new_close"), "payload_id")
    old = prices.select("ticker", "date", F.col("close").alias("old_close"))
    joined = old.join(win, on=["ticker", "date"], how="inner")
    return joined.where(~F.col("old_close").eqNullSafe(F.col("new_close"))).select(
        "ticker", "date", "old_close", "new_close", "payload_id")


def payload_status_daily(payloads: DataFrame) -> DataFrame:
    """Payloads and tickers per UTC fetch day and outcome.

    Classification already yields one row per payload id, so payloads are a
    plain count; only tickers need a distinct count.
    """
    st = classify_quote_payloads(payloads).withColumn("fetch_date", fetch_day("fetched_at"))
    return st.groupBy("fetch_date", "status").agg(
        F.count("*").alias("payloads"),
        F.count_distinct("ticker").alias("tickers"))


_MICROS_PER_HOUR = 3_600_000_000


def landing_delay_daily(payloads: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per UTC fetch day: payloads, payloads that landed late, longest delay.

    A payload is late when it landed more than ``late_hours`` after it was
    fetched; those are the files a daily load misses and a later run (or the
    stream) picks up. Repeated landings of one payload count once.
    """
    one = payloads.dropDuplicates(["payload_id"])
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(_MICROS_PER_HOUR)
    per = one.select(fetch_day("fetched_at").alias("fetch_date"), delay.alias("_h"))
    return per.groupBy("fetch_date").agg(
        F.count("*").alias("payloads"),
        F.count_if(F.col("_h") > late_hours).cast("long").alias("late_payloads"),
        F.max("_h").alias("max_delay_hours"))
