"""Incomplete rows are set aside one by one: counts agree with their plain SQL statement."""

from __future__ import annotations

import duckdb
import pytest

from martforge.plans.quarantine import LOAD_WITH_QUARANTINE_SQL, load_with_quarantine


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_counts_per_extract(spark, data_dir, name):
    db = duckdb.connect()
    for table in ("shop_orders", "shop_order_items"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir / name / table}.parquet'")
    want = sorted(db.execute(LOAD_WITH_QUARANTINE_SQL).fetchall())
    got = load_with_quarantine(spark, str(data_dir / name))
    assert got.columns == [d[0] for d in db.description]
    assert sorted(tuple(r) for r in got.collect()) == want
    assert sum(r[3] for r in want) > 0


def test_counting_does_not_build_the_facts_again(spark, data_dir):
    files = " ".join(load_with_quarantine(spark, str(data_dir / "sf0.001")).inputFiles())
    assert "shop_order_items" in files and "shop_payments" not in files and "shop_products" not in files
