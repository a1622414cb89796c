"""Search, toxicity and language identification: brute force and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from llm.rows import frame, with_clashes
from martforge.llm import metric_search
from martforge.llm.language import UNDETERMINED, identify_languages, learn_languages
from martforge.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity

_VECTORS = "vec_id long, embedding array<float>"


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 300)  # several trees and query blocks
    monkeypatch.setattr(metric_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(metric_search, "PAGE", 8)  # several levels
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.3 * draw.normal(size=12)).astype("f4").tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[3][1]) for i in range(700)]  # one very common vector: many ties
    odd = [(5000, None), (5100, [None] * 12), (5200, [float("nan")] * 12), (5300, [float("inf")] + [0.0] * 11), (None, rows[0][1])]
    vectors = metric_search.scaled_vectors(spark.createDataFrame(rows + odd + rows[:250], _VECTORS))  # some delivered twice
    got = metric_search.highest_products(vectors, vectors.where("id % 100 = 0")).collect()
    ids = np.array([i for i, _ in rows])
    whole = np.floor(np.array([np.array(v, "f4") for _, v in rows], float) * 1024)
    want = []
    for n in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[n]
        order = [j for j in np.lexsort((ids, -scores)) if j != n][:10]
        want += [(ids[n], rank + 1, ids[j], int(scores[j])) for rank, j in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_computes_few_distances_among_clusters():
    """The tree finds what a full scan finds, and looks at a small part of the vectors for it."""
    draw = np.random.default_rng(5)
    vectors = np.floor(1024 * (draw.normal(size=(40, 8))[draw.integers(40, size=6000)] + 0.02 * draw.normal(size=(6000, 8))))
    space = metric_search.Space(float((vectors**2).sum(1).max()))
    root = metric_search.build_page(np.arange(6000), vectors, space.distances(vectors, vectors[:1])[:, 0], space)
    levels, page = 1, root
    while page.below:
        levels, page = levels + 1, page.below[0]
    assert levels >= 2

    class Counted(np.ndarray):
        seen = 0

        def __matmul__(self, other):
            Counted.seen += len(self)
            return np.asarray(self) @ np.asarray(other)

    def count(page):
        page.vectors = page.vectors.view(Counted)
        for below in page.below:
            count(below)

    count(root)
    for n in range(0, 6000, 300):
        ids, scores = metric_search.search_tree(root, vectors[0], space, n, vectors[n], 10, -np.inf)
        every = (vectors @ vectors[n]).astype(int)
        want = [j for j in np.lexsort((np.arange(6000), -every)) if j != n][:10]
        assert (ids.tolist(), scores.tolist()) == (want, every[want].tolist())
    assert Counted.seen < 0.5 * 20 * 6000


def test_search_of_few_or_no_vectors(spark):
    few = metric_search.scaled_vectors(spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0])], _VECTORS))
    got = metric_search.highest_products(few, few.where("id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1024 * 1024)]
    none = metric_search.scaled_vectors(spark.createDataFrame([], _VECTORS))
    assert metric_search.highest_products(none, none).count() == 0


def _insults(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up prose in which toxic rows hold made-up insults, some of them disguised."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeilmnorstu") for _ in range(draw.randint(3, 8))) for _ in range(600)]
    rows = []
    for i in range(n):
        text = [draw.choice(words) for _ in range(draw.randint(20, 200))] + ["grobund"] * draw.randint(0, 1)
        toxic = i % 5 == 0
        if toxic:
            stem = draw.choice(["zorkel", "grobul", "Z0rkel", "GR0bul", "zоrkel"])  # the last with a Cyrillic o
            text.insert(draw.randint(0, len(text)), stem + draw.choice(["", "s", "ing", "ed"]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_toxicity_of_unseen_texts(spark):
    schema = "doc_id long, text string, toxic int"
    lexicon = learn_lexicon(frame(spark, _insults(1000, 1) + [(9999, None, 0), (9998, "", None)], schema))
    unseen = _insults(500, 1)[250:] + [(-1, None, 0), (-2, "", 0), (-3, "zorkel " * 50_000, 1)]
    got = score_toxicity(with_clashes(frame(spark, unseen, schema)), lexicon).collect()
    assert len(got) == len(unseen) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == r.toxic for r in got) >= 0.98 * len(got)


def test_toxicity_in_a_rare_language(spark):
    # Made-up texts and insults: the rare language has one in a hundred toxic rows, each with its own insult.
    draw = random.Random(8)
    words = {k: ["".join(draw.choices(letters, k=6)) for _ in range(60)] for k, letters in (("often", "abcdeilm"), ("rare", "noprstuv"))}
    insults = {"often": "zorkel", "rare": "wyxkom"}
    text = lambda lang, toxic: " ".join(draw.choices(words[lang], k=12) + [insults[lang]] * toxic)
    sizes = [("often", 1, 990), ("often", 0, 4000), ("rare", 1, 10), ("rare", 0, 100)]
    rows = [(text(lang, toxic), toxic) for lang, toxic, n in sizes for _ in range(n)]
    lexicon = learn_lexicon(frame(spark, [(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int"))
    unseen = frame(spark, [(i, text("rare", i % 2)) for i in range(100)])
    assert all(r.predicted == r.doc_id % 2 for r in score_toxicity(unseen, lexicon).collect())


def test_exception_phrases_cancel_their_terms(spark):
    lexicon = Lexicon({" trash": 5.0, fold("trash can"): -5.0}, slope=3.0, offset=-4.0)
    rows = frame(spark, [(1, "You are TRASH"), (2, "the trash can is full"), (3, "trаsh"), (4, "tr4sh talk")])
    got = {r.doc_id: r.predicted for r in score_toxicity(rows, lexicon).collect()}
    assert got == {1: 1, 2: 0, 3: 1, 4: 1}


def test_without_labels_everything_is_clean(spark):
    lexicon = learn_lexicon(frame(spark, [], "doc_id long, text string, toxic int"))
    assert [r.predicted for r in score_toxicity(frame(spark, [(1, "any text")]), lexicon).collect()] == [0]


def test_languages_of_unseen_texts(spark):
    # Made-up languages: syllables of their own, some of them shared.
    draw = random.Random(4)
    syllables = {"aa": "ka ri to me lu shi".split(), "bb": "ß üb ach ter me lu".split(), "cc": "ção ñe el ri to qu".split()}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(3, 80)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 150)]
    schema = "doc_id long, text string, lang string"
    classifier = learn_languages(frame(spark, rows[:300] + [(900, None, "aa"), (901, "ka ri", None)], schema))
    odd = [(-1, None, "und"), (-2, "", "und"), (-3, "12 + 34 ... ½ ² Ⅳ ٣", "und"), (-4, "ka ri to " * 100_000, "aa")]
    got = identify_languages(with_clashes(frame(spark, rows[300:] + odd, schema)), classifier).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 0)
    assert all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == r.lang for r in got) >= 0.98 * len(got)


def test_without_training_rows_languages_are_undetermined(spark):
    none = learn_languages(frame(spark, [], "doc_id long, text string, lang string"))
    found = identify_languages(frame(spark, [(1, "any text")]), none).withColumn("ok", F.col("lang_pred") == UNDETERMINED)
    assert found.first().ok
