"""The column profile stays exact for any spread of values, and puts few of them in order."""

from __future__ import annotations

from martforge.plans import profile

from small import extracts

LEAST, MOST = -(2**63), 2**63 - 1


def _column(found, name: str) -> tuple:
    row = found.where(f"table_name = 'orders' AND column_name = '{name}'").first()
    return tuple(row[c] for c in ("rows", "nulls", "distinct_values", "lowest", "lower_quartile", "upper_quartile", "highest", "outliers"))


def test_only_values_near_the_quartiles_are_ordered(spark, monkeypatch):
    ordered, usual = [], profile.rows_below

    def counted(counts, by, value):
        ordered.append(counts.count())
        return usual(counts, by, value)

    monkeypatch.setattr(profile, "rows_below", counted)
    source = extracts(spark, orders=[{"batch": "2025_01", "id": i} for i in range(1, 4001)])
    assert _column(profile.profile_raw_columns_from(source), "order_id") == (4000, 0, 4000, 1, 1000, 3000, 4000, 0)
    assert sum(ordered) < 400


def test_extreme_and_crowded_values(spark):
    # All but two values share the narrowest part of the widest possible range.
    totals = [LEAST, MOST, *range(10), None]
    source = extracts(spark, orders=[
        {"batch": "2025_01", "id": i, "total_cents": total, "subtotal_cents": None, "channel": f"c{i % 3}"} for i, total in enumerate(totals)
    ])
    found = profile.profile_raw_columns_from(source).cache()
    assert _column(found, "total_cents") == (13, 1, 12, LEAST, 1, 7, MOST, 2)
    assert _column(found, "subtotal_cents") == (13, 13, 0, None, None, None, None, 0)
    assert _column(found, "channel") == (13, 0, 3, 2, 2, 2, 2, 0)
