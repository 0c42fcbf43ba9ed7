"""A load that stops between its writes loses nothing when it runs again."""

from __future__ import annotations

import datetime as dt

import pytest

from barkeep.operators import upsert
from barkeep.sources import tables

ORDER = ["fetched_at"]


def _bars(spark):
    day, at = dt.date(2026, 6, 1), dt.datetime(2026, 6, 2)
    rows = [(t, day, 1.0, 2.0, 0.5, 1.5, 10, 1.5, at) for t in ("AAA", "BBB")]
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                       "close double, volume long, adj_close double, fetched_at timestamp")


@pytest.mark.parametrize("stop_at", ["table", "versions"])
def test_rerun_after_a_stopped_load_has_every_bar(spark, scratch, monkeypatch, stop_at):
    table, versions = f"{scratch}/prices", f"{scratch}/versions"
    write = upsert.write_price_layout

    def stopped(*args, **kwargs):
        if stop_at == "versions":
            write(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(upsert, "write_price_layout", stopped)
    with pytest.raises(RuntimeError):
        upsert.apply_bar_versions(_bars(spark), ORDER, table, versions)
    monkeypatch.setattr(upsert, "write_price_layout", write)
    for _ in range(2):
        upsert.apply_bar_versions(_bars(spark), ORDER, table, versions)
        found = tables.read_price_layout(spark, table, fmt="parquet").select("ticker").collect()
        assert sorted(r.ticker for r in found) == ["AAA", "BBB"]
