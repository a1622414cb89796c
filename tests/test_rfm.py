"""RFM scores agree with a direct count over the order facts of the one-pass mart."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import pytest

from martforge import schemas as S
from martforge.operators.rank import cut_values
from martforge.plans.reports import mart_of, rfm_scores_from


def test_cuts_of_many_rows_with_heavy_ties(spark):
    rows = spark.range(300_000).selectExpr("id", "cast(pow(id % 1000, 2) / 40000 as int) as v", "id % 3 as w")
    cuts = cut_values(rows, ["v", "w"], 5)
    total, below, want = 300_000, 0, {}
    for v, n in sorted(tuple(r) for r in rows.groupBy("v").count().collect()):
        want[v] = 5 * below // total
        below += n
    assert {v: sum(v >= c for c in cuts["v"]) for v in want} == want
    assert cuts["w"] == [1, 2, 2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd_complete_orders"])
def test_rfm_scores_match_a_direct_count(spark, data_dir, odd_complete, folder):
    m = mart_of(spark, odd_complete if folder == "odd_complete_orders" else str(data_dir / folder))
    ids = {r.customer_key: r.customer_id for r in m.dim_customer.select("customer_key", "customer_id").collect()}
    per = {}
    for r in m.fact_orders.select("customer_key", "date_key", "total_cents").collect():
        if r.customer_key == S.UNKNOWN_KEY:
            continue
        last, n, cents = per.get(r.customer_key, (0, 0, 0))
        per[r.customer_key] = (max(last, r.date_key), n + 1, cents + (r.total_cents or 0))
    as_of = dt.date(2025, 12, 31)
    base = {}
    for key, (last, n, cents) in per.items():
        last_day = dt.date(last // 10000, last // 100 % 100, last % 100)
        base[ids[key]] = ((as_of - last_day).days, n, cents)
    total = len(base)
    assert total > 100
    ranked = [sorted(v[i] for v in base.values()) for i in range(3)]

    def score(count_before: int) -> int:
        return 1 + (5 * count_before) // total

    want = {}
    for cid, (rec, freq, mon) in base.items():
        want[cid] = (
            rec, freq, mon,
            score(total - bisect_right(ranked[0], rec)),
            score(bisect_left(ranked[1], freq)),
            score(bisect_left(ranked[2], mon)),
        )
    got = {
        r.customer_id: (r.recency_days, r.frequency, int(r.monetary_cents), r.r_score, r.f_score, r.m_score)
        for r in rfm_scores_from(m).collect()
    }
    assert got == want
    assert all(1 <= s <= 5 for v in got.values() for s in v[3:])
