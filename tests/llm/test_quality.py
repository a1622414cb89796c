"""Quality scores by held-out accuracy, and the network's gradient against differences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from llm.rows import frame, with_clashes
from martforge.llm import quality

_SCHEMA = "doc_id long, text string, quality int"


def _pages(n: int) -> list[tuple[int, str, int]]:
    """Made-up prose; in poor pages one part, anywhere in the text, is debris."""
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdeilmnorstué") for _ in range(draw.randint(1, 9))) for _ in range(300)]
    prose = lambda k: " ".join(draw.choice(words) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(k))
    debris = [lambda: " | ".join(draw.choices(words, k=80)), lambda: f"{draw.choice(words)} " * 120,
              lambda: "!! ".join(draw.choices(words, k=80)).upper()]
    rows = []
    for i in range(n):
        good, parts = i % 3 > 0, [prose(draw.randint(3, 200)) for _ in range(3)]
        if not good:
            parts[draw.randint(0, 2)] = draw.choice(debris)()
        rows.append((i, "\n".join(parts), int(good)))
    return rows


def test_quality_of_unseen_texts(spark):
    rows = _pages(900)
    odd = [(9001, None, None), (9002, "", 1), (9003, rows[0][1], 7), (None, rows[0][1], 0)]
    model = quality.learn_quality(frame(spark, rows[:600] + odd, _SCHEMA))
    unseen = rows[600:] + [(-1, "word. " * 200_000, 0)]
    empty = [(-2, None, 0), (-3, "", 0), (-3, "", 0)]
    got = quality.score_quality(with_clashes(frame(spark, unseen + empty, _SCHEMA)), model).collect()
    assert len(got) == len(unseen) + 3 and all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if not r.text}) == 1
    assert sum(r.predicted == r.quality for r in got if r.text) >= 0.97 * len(unseen)


def test_without_both_labels_all_scores_are_equal(spark):
    texts = frame(spark, [(1, "any text"), (2, None)])
    for rows, score in (([], 0.5), ([(1, "a", 1), (2, "b", 1)], 1.0)):
        model = quality.learn_quality(frame(spark, rows, _SCHEMA))
        assert [r.score for r in quality.score_quality(texts, model).collect()] == [score, score]


def test_passages_cover_the_whole_text():
    for size in (0, 1, 499, 500, 501, 10**6 + 7):
        passages = quality.encode_passages(b"x" * size)
        assert len(passages) == min(max(1, -(-size // quality.PASSAGE_BYTES)), quality.MAX_PASSAGES)
        assert sum(np.expm1(np.array([p[-1] for p in passages]) * 6)) == pytest.approx(size)


def test_gradient_matches_differences():
    draw = np.random.default_rng(0)
    bags, labels = [draw.normal(size=(n, quality.FEATURES)) for n in (1, 4, 2)], np.array([1.0, 0.0, 1.0])
    every, sizes = np.concatenate(bags), np.array([1, 4, 2])
    shapes = quality.fit(bags, labels).weights
    net = quality.Network(every.mean(0), every.std(0), {k: draw.normal(size=v.shape) for k, v in shapes.items()})

    def loss() -> float:
        p = net.forward(every, np.array([0, 1, 5]), sizes)["score"]
        return -float(np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for name, slope in net.gradient(every, sizes, labels).items():
        for at in np.ndindex(slope.shape):
            weight = net.weights[name]
            weight[at] += 1e-5
            up = loss()
            weight[at] -= 2e-5
            down = loss()
            weight[at] += 1e-5
            assert slope[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)
