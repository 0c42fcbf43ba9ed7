"""Runnable jobs over a folder of tables, one per named analysis or load.

Each job takes a session and the folder holding the landed and stored tables
(``prices``, ``quote_payloads``, ``history_payloads``, ``watchlists``,
``model_responses`` as Parquet) and returns a DataFrame. Jobs that write
place their output in a fresh folder under the shared checkpoint root
(``spark.checkpoint.dir``) and return what they wrote, read back.

Default parameters are the ones the analyses were specified with: an
``as_of`` day of 2026-06-30, and a backfill range of 2024-01-01 to
2026-12-31.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barkeep.operators import correlation, filters, indicators, results
from barkeep.operators.upsert import apply_bar_versions
from barkeep.plans import backfill as backfill_plan
from barkeep.plans import answers, feeds, ingest, maintenance, questions
from barkeep.plans import watchlists as wl
from barkeep.schema import BARS_COLUMNS
from barkeep.session import work_path
from barkeep.sources import history, quotes, responses, tables
from barkeep.sources.watchlists import normalize_watchlists as _normalize
from barkeep.sources.watchlists import watched_tickers, watchlist_pairs

AS_OF = "2026-06-30"
BACKFILL_START = "2024-01-01"
BACKFILL_END = "2026-12-31"


def _prices(spark, data_dir):
    return tables.read_prices(spark, data_dir)


# ---- watchlists -----------------------------------------------------------

def normalize_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(tables.read_watchlists(spark, data_dir))


def on_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    tickers = _normalize(tables.read_watchlists(spark, data_dir)).select("ticker")
    return filters.on_watchlist(_prices(spark, data_dir), tickers)


# ---- quote feed -----------------------------------------------------------

def classify_quote_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.classify_quote_payloads(tables.read_quote_payloads(spark, data_dir)).drop("reason")


def parse_quote_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.parse_quote_series(tables.read_quote_payloads(spark, data_dir))


def latest_quote_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.latest_quote_entry(tables.read_quote_payloads(spark, data_dir))


def payload_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.payload_status_daily(tables.read_quote_payloads(spark, data_dir))


def landing_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.landing_delay_daily(tables.read_quote_payloads(spark, data_dir))


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.restated_bars(_prices(spark, data_dir), tables.read_quote_payloads(spark, data_dir))


def load_quote_bars(spark: SparkSession, data_dir: str, table_path: str,
                    versions_path: str, table_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Merge every parsable quote day into the price table at ``table_path``.

    Returns the table after the merge. Re-running on the same payloads
    changes nothing.
    """
    payloads = tables.read_quote_payloads(spark, data_dir)
    apply_bar_versions(quotes.quote_bars(payloads), ingest.QUOTE_ORDER, table_path, versions_path,
                       fmt, table_name)
    return tables.read_price_layout(spark, table_path, fmt)


def ingest_daily_quotes(spark: SparkSession, data_dir: str, table_path: str,
                        versions_path: str, table_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Daily load into the price table at ``table_path``; returns the report.

    With ``table_name`` the table's partition directories are registered in
    the catalog afterwards, so the new bars are visible at once.
    """
    return ingest.ingest_daily_quotes(
        tables.read_quote_payloads(spark, data_dir), tables.read_watchlists(spark, data_dir),
        table_path, versions_path, fmt, table_name)


# ---- history feed ---------------------------------------------------------

def parse_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parse_history_lines(tables.read_history_payloads(spark, data_dir))


def drop_malformed_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.drop_malformed_history_lines(tables.read_history_payloads(spark, data_dir))


def zero_fill_history_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.zero_fill_history_bars(tables.read_history_payloads(spark, data_dir))


def stop_at_first_bad_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stop_at_first_bad_number(tables.read_history_payloads(spark, data_dir),
                                            BACKFILL_START, BACKFILL_END)


def backfill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_plan.backfill_report(tables.read_history_payloads(spark, data_dir),
                                         BACKFILL_START, BACKFILL_END)


def backfill_history(spark: SparkSession, data_dir: str, table_path: str, versions_path: str,
                     table_name: str | None = None, on_bad_number: str = "stop",
                     fmt: str = "parquet") -> DataFrame:
    """Backfill the price table at ``table_path``; returns the loaded bars."""
    return backfill_plan.backfill_history(
        tables.read_history_payloads(spark, data_dir), table_path, versions_path, BACKFILL_START, BACKFILL_END,
        on_bad_number, fmt, table_name)


# ---- both feeds -----------------------------------------------------------

def rebuild_prices(spark: SparkSession, data_dir: str, name: str = "rebuilt_prices") -> DataFrame:
    """Rebuild the price table from all landed payloads and publish it as ``barkeep.<name>``."""
    return feeds.publish(feeds.rebuilt_prices(
        tables.read_quote_payloads(spark, data_dir), tables.read_history_payloads(spark, data_dir),
        tables.read_watchlists(spark, data_dir)), name)


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.reconcile_feeds(tables.read_quote_payloads(spark, data_dir),
                                 tables.read_history_payloads(spark, data_dir), BACKFILL_START, BACKFILL_END)


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.price_versions(tables.read_quote_payloads(spark, data_dir),
                                tables.read_history_payloads(spark, data_dir))


# ---- stored table ---------------------------------------------------------

def with_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    p = tables.with_partition_columns(_prices(spark, data_dir).select("ticker", "date"))
    return p.withColumn("path", tables.partition_path(F.col("ticker"), F.col("date")))


def write_prices_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.write_prices_csv(_prices(spark, data_dir), work_path(spark, "prices_csv"))


def read_prices_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a price folder in the interchange layout with the declared schema."""
    return tables.read_price_layout(spark, folder, fmt="csv")


def register_and_repair_prices(spark: SparkSession, folder: str, database: str = "barkeep",
                               table: str = "prices") -> DataFrame:
    """Register the folder as an external table, repair it, list its partitions."""
    return maintenance.register_and_repair(spark, database, table, folder, fmt="csv")


def compact_recent_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "compact_recent")
    tables.compact_recent(_prices(spark, data_dir), path, AS_OF, 90)
    return spark.read.parquet(path)


def materialize_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "indicators")
    return maintenance.materialize_indicators(_prices(spark, data_dir), path)


def register_indicator_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.register_indicator_views(spark, f"parquet.`{tables.table_path(data_dir, 'prices')}`")


# ---- indicators -----------------------------------------------------------

def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.daily_returns(_prices(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.moving_averages(_prices(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rolling_volatility(_prices(spark, data_dir))


def running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.running_peak(_prices(spark, data_dir))


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.drawdown(_prices(spark, data_dir))


def max_drawdown_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.max_drawdown_by_ticker(_prices(spark, data_dir))


def return_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.return_pairs(_prices(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.rolling_correlation(_prices(spark, data_dir))


def watchlist_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watchlist_correlation(_prices(spark, data_dir), tables.read_watchlists(spark, data_dir))


def rolling_correlation_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    lists = tables.read_watchlists(spark, data_dir)
    listed = filters.on_watchlist(_prices(spark, data_dir), watched_tickers(lists))
    return correlation.rolling_correlation_fast(correlation.return_pairs(listed, watchlist_pairs(lists)))


def indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.indicator_snapshot(_prices(spark, data_dir), AS_OF)


# ---- questions ------------------------------------------------------------

def recent_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.recent_sma(_prices(spark, data_dir), AS_OF)


def best_performer_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.best_performer_ytd(_prices(spark, data_dir), AS_OF)


def ytd_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.ytd_returns(_prices(spark, data_dir), AS_OF)


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.top_performers(_prices(spark, data_dir), AS_OF, 5)


def max_drawdown_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.max_drawdown_ytd(_prices(spark, data_dir), AS_OF)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.price_history(_prices(spark, data_dir), AS_OF)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.previous_close(_prices(spark, data_dir), AS_OF)


def past_month_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.past_month_prices(_prices(spark, data_dir), AS_OF)


def long_sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.long_sma(_prices(spark, data_dir), AS_OF)


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.price_trend(_prices(spark, data_dir), AS_OF)


def best_performer_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.best_performer_last_week(_prices(spark, data_dir), AS_OF)


def compare_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.compare_performance(_prices(spark, data_dir), AS_OF)


def period_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.period_volatility(_prices(spark, data_dir), AS_OF)


def worst_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.worst_day(_prices(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.crossover_backtest(_prices(spark, data_dir))


def worst_drawdowns_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.worst_drawdowns_top_k(_prices(spark, data_dir), 10)


def bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from barkeep.plans.quality import bar_quality as report

    return report(_prices(spark, data_dir))


# ---- watchlist views ------------------------------------------------------

def watchlist_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watchlist_dashboard(_prices(spark, data_dir), tables.read_watchlists(spark, data_dir), AS_OF)


def best_performer_per_watchlist_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.best_performer_per_watchlist_ytd(_prices(spark, data_dir),
                                               tables.read_watchlists(spark, data_dir), AS_OF)


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watchlist_returns(_prices(spark, data_dir), tables.read_watchlists(spark, data_dir))


def watchlist_month_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watchlist_month_performance(_prices(spark, data_dir),
                                          tables.read_watchlists(spark, data_dir), AS_OF)


def watchlist_correlation_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.watchlist_correlation_snapshot(_prices(spark, data_dir),
                                             tables.read_watchlists(spark, data_dir), AS_OF)


# ---- results --------------------------------------------------------------

def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.preview(questions.price_history(_prices(spark, data_dir), AS_OF),
                           ["ticker", "date"], 50)


def stringify_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.stringify_result(_prices(spark, data_dir))


def result_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.result_digest(questions.price_history(_prices(spark, data_dir), AS_OF),
                                 ["ticker", "date"], 3)


def export_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "export")
    results.export_result_csv(questions.price_history(_prices(spark, data_dir), AS_OF), path)
    return spark.read.schema("ticker string, date date, close double").option(
        "header", True).csv(path)


# ---- streams --------------------------------------------------------------

def _landed_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly one table file, usable as a file-stream source."""
    path = tables.table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def ingest_incremental_stream(spark: SparkSession, data_dir: str, table_path: str,
                              work_dir: str, table_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the landed quote payloads into the table at ``table_path``.

    Runs until every landed file is consumed, then returns the table. The
    checkpoint and version store live under ``work_dir``; rerunning with the
    same folder resumes where the last run stopped.
    """
    from barkeep.streaming.loads import start_quote_ingest

    query = start_quote_ingest(spark, _landed_glob(data_dir, "quote_payloads"),
                               tables.read_watchlists(spark, data_dir), table_path,
                               f"{work_dir}/versions", f"{work_dir}/checkpoint",
                               table_name=table_name, fmt=fmt)
    query.awaitTermination()
    return tables.read_price_layout(spark, table_path, fmt)


def backfill_history_stream(spark: SparkSession, data_dir: str, table_path: str,
                            work_dir: str, table_name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the landed history payloads into the table; return the loaded bars."""
    from barkeep.streaming.loads import start_history_backfill

    query = start_history_backfill(spark, _landed_glob(data_dir, "history_payloads"), table_path,
                                   f"{work_dir}/versions", f"{work_dir}/checkpoint",
                                   BACKFILL_START, BACKFILL_END, table_name=table_name, fmt=fmt)
    query.awaitTermination()
    schema = tables.read_prices(spark, data_dir).select("ticker", "date").schema
    try:
        loaded = spark.read.schema(schema).parquet(f"{work_dir}/versions")
    except AnalysisException:  # no payload held a bar, so nothing was written
        loaded = spark.createDataFrame([], schema)
    return (tables.read_price_layout(spark, table_path, fmt)
            .join(loaded, ["ticker", "date"], "left_semi").select(*BARS_COLUMNS))


def stream_payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payload-outcome counts per fetch day over the landed quote payloads."""
    from barkeep.streaming.monitor import read_status, start_payload_monitor

    root = work_path(spark, "payload_monitor")
    query = start_payload_monitor(spark, _landed_glob(data_dir, "quote_payloads"),
                                  f"{root}/seen", f"{root}/status", f"{root}/checkpoint")
    query.awaitTermination()
    return read_status(spark, f"{root}/status")


# ---- model responses ------------------------------------------------------

def extract_tagged_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.extract_tagged_sql(tables.read_model_responses(spark, data_dir))


def validate_readonly_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    ex = responses.extract_tagged_sql(tables.read_model_responses(spark, data_dir))
    return responses.validate_readonly_sql(ex)


def run_readonly_sql_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged read-only statement; index of the stored results."""
    return answers.store_results(tables.read_model_responses(spark, data_dir), tables.table_path(data_dir, "prices"))


__all__ = sorted(name for name, value in list(globals().items())
                 if not name.startswith("_") and callable(value)
                 and getattr(value, "__module__", None) == __name__)
