"""Whitened embeddings against a full eigendecomposition and exact integers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from llm.rows import frame, with_clashes
from martforge.llm.whitening import fit_whitening, whiten, whole_vectors

_SCHEMA = "vec_id long, embedding array<float>"


def _whitened(spark, rows, components=4):
    vectors = whole_vectors(with_clashes(frame(spark, rows, _SCHEMA)))
    return whiten(vectors, fit_whitening(vectors, components)).collect()


def test_main_directions_match_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    drawn = draw.normal(size=(400, 40)) * np.linspace(2, 1, 40) @ np.linalg.qr(draw.normal(size=(40, 40)))[0]
    rows = [(i, v.astype("f4").tolist()) for i, v in enumerate(drawn)]
    rows += [(1000 + i, rows[0][1]) for i in range(900)] + [(1, rows[1][1]), (None, rows[2][1])]  # copies, a repeated and a missing id
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("-inf")] + [0.0] * 39, [1.0] * 7]
    got = _whitened(spark, rows + [(5000 + i, v) for i, v in enumerate(odd)])

    whole = {i: np.floor(np.array(v, "f4").astype(float) * 256) for i, v in rows}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(rows) and {r.vec_id for r in got} == set(whole)
    signs = defaultdict(set)
    for r in got:
        far = sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[r.vec_id], sums))
        want = (whole[r.vec_id] - sums / n) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert (r.n, r.deviation) == (n, far) and abs(abs(r.whitened) - abs(want)) < 1e-8
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-10 and r.identity_error < 1e-10
        if abs(want) > 1e-6:
            signs[r.component].add(np.sign(want) == np.sign(r.whitened))
    assert all(len(s) == 1 for s in signs.values())


def test_few_directions_and_no_vectors(spark):
    assert _whitened(spark, []) == [] and _whitened(spark, [(1, None)]) == []
    assert _whitened(spark, [(1, [0.5, 2.0]), (2, [0.5, 2.0])]) == []  # no variance
    line = _whitened(spark, [(i, [float(i), 2.0 * i, 1.0]) for i in range(5)])  # all on one line
    assert {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12


def test_large_entries_stay_exact(spark):
    got = _whitened(spark, [(0, [0.0]), (1, [2.0**20]), (2, [2.0**40])], 1)
    whole = [0, 2**28, 2**48]
    far = [(3 * x - sum(whole)) ** 2 for x in whole]
    assert {r.vec_id: r.deviation for r in got} == {i: f if f < 2**63 else None for i, f in enumerate(far)}
