"""Exact rounding and approximate counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from martforge.functions.expressions import margin_percent, round_ratio
from martforge.plans.raw_reports import monthly_distinct_customers_approx_from


def test_ratios_are_rounded_once_half_away_from_zero(spark):
    rows = [(4_999_999, 10_000_000), (5, 10), (-5, 10), (5, -10), (-4_999_999, 10_000_000), (14, 10), (15, 10), (-15, 10), (7, 0), (0, 3), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0, 1, -1, -1, 0, 1, 2, -2, None, 0, None]


def test_margin_of_nearly_half_a_tenth(spark):
    df = spark.createDataFrame([(12_349_999_999, 100_000_000_000), (-1235, 10_000), (1, 3)], "m long, r long")
    assert [r[0] for r in df.select(margin_percent(F.col("m"), F.col("r"))).collect()] == [
        Decimal("12.3"), Decimal("-12.4"), Decimal("33.3")
    ]


def test_distinct_customers_are_exact_when_few_and_close_when_many(spark):
    few = spark.range(5000).selectExpr("id % 99 as customer_id", "timestamp'2025-03-10 12:00:00' as ordered_at")
    many = spark.range(300_000).selectExpr("id % 95000 as customer_id", "timestamp'2025-05-01 01:00:00' as ordered_at")
    got = {(r.year, r.month): (r.order_rows, r.approx_customers) for r in
           monthly_distinct_customers_approx_from(few.union(many)).collect()}
    assert got[2025, 3] == (5000, 99)
    assert got[2025, 4][0] == 300_000 and abs(got[2025, 4][1] - 95_000) < 0.05 * 95_000
