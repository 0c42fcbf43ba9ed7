"""Backfill of date ranges from landed CSV history payloads.

Every landed payload is parsed on the executors (see
``barkeep.sources.history``), the winning bar per (ticker, date) is chosen
with one partially aggregated shuffle, and the winners are upserted; no
ticker is fetched or written one at a time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barkeep.operators.upsert import latest_wins, merge_winners
from barkeep.schema import BARS_COLUMNS
from barkeep.session import stage
from barkeep.sources.history import backfill_outcomes, history_bars, loaded_bars, with_load_plan

log = logging.getLogger(__name__)

# Ordering of competing history bars: later fetch, then larger payload id,
# then (inside one payload) the later line.
HISTORY_ORDER = ["fetched_at", "payload_id", "line_no"]

DEFAULT_START = "2024-01-01"


def backfill_bars(payloads: DataFrame, start=DEFAULT_START, end=None,
                  on_bad_number: str = "stop") -> DataFrame:
    """One bar per (ticker, date) loaded by the history payloads."""
    if end is None:
        raise ValueError("end date is required; pass the last day to load")
    bars = history_bars(payloads, start, end, on_bad_number=on_bad_number)
    return latest_wins(bars, HISTORY_ORDER).select(*BARS_COLUMNS)


def backfill_report(payloads: DataFrame, start=DEFAULT_START, end=None) -> DataFrame:
    """One row: payloads that loaded without being stopped, and all payloads."""
    if end is None:
        raise ValueError("end date is required; pass the last day to load")
    out = backfill_outcomes(payloads, start, end)
    return out.agg(F.count_if("ok").cast("long").alias("succeeded"),
                   F.count("*").cast("long").alias("total"))


def backfill_history(payloads: DataFrame, table_path: str, versions_path: str,
                     start=DEFAULT_START, end=None, on_bad_number: str = "stop",
                     fmt: str = "parquet", table_name: str | None = None) -> DataFrame:
    """Load the payloads into the table and return the loaded bars.

    Logs how many payloads succeeded, of how many. Bodies are decoded once: the
    counts are observed on the rows that the load writes. The result reads a
    table under the session's checkpoint folder.
    """
    if end is None:
        raise ValueError("end date is required; pass the last day to load")
    counts = Observation("backfill")
    one_row = F.coalesce("line_no", F.lit(1)) == 1  # of each payload, also without lines
    plan = with_load_plan(payloads, start, end, keep_empty=True).observe(
        counts, F.count_if(one_row).alias("total"),
        F.count_if(one_row & F.col("has_body") & F.col("first_bad_line").isNull()).alias("succeeded"))
    winners, _ = stage(latest_wins(loaded_bars(plan, on_bad_number), HISTORY_ORDER), "backfill")
    merge_winners(winners, HISTORY_ORDER, table_path, versions_path, fmt, table_name)
    log.info("backfill: %d of %d payloads succeeded", counts.get["succeeded"], counts.get["total"])
    return winners.select(*BARS_COLUMNS)
