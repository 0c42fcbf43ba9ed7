"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from barkeep.plans import jobs
from barkeep.plans import sql as reference_sql
from barkeep.sources import tables
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {"preview_rows", "top_performers", "worst_drawdowns_top_k"}


def _csv_copy(spark, data_dir, scratch):
    path = f"{scratch}/prices_csv"
    tables.write_price_layout(tables.read_prices(spark, data_dir), path, fmt="csv")
    return path


# Jobs that read a price folder in the interchange layout get one written first.
PREPARED = {
    "read_prices_csv": lambda spark, d, tmp: jobs.read_prices_csv(spark, _csv_copy(spark, d, tmp)),
    "register_and_repair_prices": lambda spark, d, tmp: jobs.register_and_repair_prices(
        spark, _csv_copy(spark, d, tmp), "barkeep_test", "prices_" + tmp.rsplit("-", 1)[-1]),
}


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, scratch, name):
    cols, expected = duckdb_rows(sf001, reference_sql.load(name))
    if name in PREPARED:
        df = PREPARED[name](spark, sf001, scratch)
    else:
        df = getattr(jobs, name)(spark, sf001)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
