"""How loads write and register: files for each day, and partitions of the batch only."""

from __future__ import annotations

import datetime as dt
import glob
import logging

import pytest
from pyspark.sql import functions as F

from barkeep.operators.upsert import apply_bar_versions, one_file_per_day
from barkeep.plans import backfill, jobs, maintenance
from barkeep.schema import PAYLOADS_SCHEMA
from barkeep.sources import tables


def _bars(spark, tickers, days, close=1.5):
    rows = [(t, dt.date(2026, 1, d), 1.0, 2.0, 0.5, close, 10, close, dt.datetime(2026, 6, 2)) for t in tickers for d in days]
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                       "close double, volume long, adj_close double, fetched_at timestamp")


def test_small_days_give_one_file_and_large_ones_several(spark, scratch):
    small = spark.range(40).select(F.lit("a").alias("day"), F.col("id").cast("string").alias("ticker"))
    large = spark.range(1000).select(F.lit("b").alias("day"), F.col("id").cast("string").alias("ticker"))
    one_file_per_day(small.union(large).repartition(8), "day", by="ticker", most=200).write.partitionBy("day").parquet(
        f"{scratch}/out")
    assert len(glob.glob(f"{scratch}/out/day=a/*.parquet")) == 1
    assert 2 <= len(glob.glob(f"{scratch}/out/day=b/*.parquet")) <= 5


def test_load_registers_the_partitions_it_wrote(spark, scratch):
    table, versions, name = f"{scratch}/prices", f"{scratch}/versions", "loads_" + scratch.rsplit("-", 1)[-1].lower()
    stored = tables.with_partition_columns(_bars(spark, ["012", "O'X"], [1, 2]).drop("fetched_at"))
    tables.write_price_layout(stored, table, fmt="parquet")
    maintenance.register_and_repair(spark, "barkeep_test", name, table, fmt="parquet")
    # A directory that no load wrote stays unregistered: the table isn't listed again.
    tables.write_price_layout(tables.with_partition_columns(_bars(spark, ["UNSEEN"], [5]).drop("fetched_at")), table,
                              fmt="parquet", replace="touched")
    qualified = f"barkeep_test.{name}"
    for _ in range(2):
        apply_bar_versions(_bars(spark, ["012", "O'X", "NEW"], [2, 3], close=7.0), ["fetched_at"], table, versions,
                           table_name=qualified)
        spark.catalog.refreshTable(qualified)
        got = {(r.ticker, r.day): r.close for r in spark.table(qualified).where("month = 1").collect()}
        assert got == {("012", 1): 1.5, ("O'X", 1): 1.5} | {(t, d): 7.0 for t in ("012", "O'X", "NEW") for d in (2, 3)}
    assert spark.table(qualified).count() == 8


def test_backfill_counts_payloads_while_it_loads(spark, scratch, caplog):
    bodies = ["Date,Open,High,Low,Close,Volume\n2026-06-01,1,2,1,2,5", "Date\n", None,
              "Date,Open,High,Low,Close,Volume\n2026-06-02,1,2,1,2,5\n2026-06-03,1,2,1,N/A,5"]
    rows = [(i, "AAA", body, dt.datetime(2026, 6, 9), dt.datetime(2026, 6, 9)) for i, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows + rows[:1], PAYLOADS_SCHEMA)
    with caplog.at_level(logging.INFO, logger="barkeep"):
        loaded = backfill.backfill_history(payloads, f"{scratch}/t", f"{scratch}/v", "2026-01-01", "2026-12-31")
    assert loaded.count() == 2
    assert "2 of 4 payloads succeeded" in caplog.text


def test_versions_of_a_month_share_a_directory(spark, scratch):
    table, versions = f"{scratch}/prices", f"{scratch}/versions"
    apply_bar_versions(_bars(spark, ["AAA", "BBB"], range(1, 29)), ["fetched_at"], table, versions, fmt="csv")
    assert len(glob.glob(f"{versions}/*=*")) == 1
    # A later load of one day keeps the versions of the month's other days.
    apply_bar_versions(_bars(spark, ["AAA"], [3], close=7.0).withColumn("fetched_at", F.lit(dt.datetime(2026, 6, 3))),
                       ["fetched_at"], table, versions, fmt="csv")
    stored = spark.read.schema("ticker string, date date, close double").parquet(versions).collect()
    assert len(stored) == 56 and [(r.ticker, r.date.day) for r in stored if r.close == 7.0] == [("AAA", 3)]


def test_repair_reads_no_file_statistics(spark, scratch):
    name = "repair_" + scratch.rsplit("-", 1)[-1].lower()
    bars = _bars(spark, ["AAA"], [1]).withColumn("date", F.lit(dt.date(2026, 11, 12)))
    tables.write_price_layout(bars, f"{scratch}/prices")
    maintenance.register_and_repair(spark, "barkeep_test", name, f"{scratch}/prices")
    shown = spark.sql(f"DESCRIBE EXTENDED barkeep_test.{name} "
                      "PARTITION (ticker='AAA', year='2026', month='11', day='12')")
    assert "numFiles" not in str(shown.collect())


@pytest.mark.parametrize("load", ["load_quote_bars", "ingest_daily_quotes", "backfill_history",
                                  "ingest_incremental_stream", "backfill_history_stream"])
def test_loads_keep_the_interchange_format(spark, scratch, sf0001, load):
    table = f"{scratch}/prices"
    tables.write_price_layout(tables.read_prices(spark, sf0001), table)
    getattr(jobs, load)(spark, sf0001, table, f"{scratch}/work", fmt="csv")
    assert not glob.glob(f"{table}/*/*/*/*/*.parquet")
    assert tables.read_price_layout(spark, table).groupBy("ticker", "date").count().where("count > 1").isEmpty()


def test_many_known_partitions_are_not_registered_again(spark, scratch, monkeypatch):
    name = "known_" + scratch.rsplit("-", 1)[-1].lower()
    bars = _bars(spark, ["012", "A+B/C'D"], range(1, 9))
    tables.write_price_layout(bars.where("day(date) < 8"), f"{scratch}/prices")
    maintenance.register_and_repair(spark, "barkeep_test", name, f"{scratch}/prices")
    monkeypatch.setattr(tables, "MANY_PARTITIONS", 2)
    sql, statements = type(spark).sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or sql(self, text, *a, **k))
    for _ in range(2):
        tables.add_partitions(bars, f"barkeep_test.{name}")
    assert sum(s.count("PARTITION (") for s in statements) == 2  # the two new days, once
    assert tables.visible_partitions(spark, f"barkeep_test.{name}").count() == 16
