"""Phrase counts and collocations against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from llm.rows import documents, frame, lower, with_clashes
from martforge.llm import collocations


def _expected(rows, least: int, best: int, most: int = 5, percent: int = 100) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        found = []
        for p, a in often.items():
            if 100 * inside[p] < percent * a:
                cuts = [(1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), a, left, right, score))
        for rank, (*_, phrase, a, left, right, score) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), a, left, right, sizes[lang], score))
    return sorted(out)


def _rows() -> list[tuple]:
    """Made-up texts in three languages with set phrases, repeats, odd white space and a very common word."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["Été", "ÉTÉ", "日本", "a-b", "\x1f"]
    phrases = ["in the House of", "in the house", "one and the same", "ho ho ho ho ho ho ho", "tab\there", "no . phrase", "New York City Hall Square park"]
    rows = []
    for i in range(400):
        parts = [draw.choice(phrases) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(0, 60))]
        rows.append((i, draw.choice([" ", "  ", " the "]).join(parts) + draw.choice(["", "!", "\r\n", ",,"]), draw.choice(["en", "de", None])))
    rows += [(1000 + i, t, "xx") for i, t in documents()]
    return rows + [(5000, "long story " * 30_000, "en"), (5001, "", "zz"), (5002, None, None), (5003, "x", "und")]


def test_collocations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_BYTES", 3_000)  # many shards
    rows = _rows()
    docs = with_clashes(frame(spark, rows, "doc_id long, text string, lang string"))
    got = collocations.mine_collocations(docs, min_count=10, best=25)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 10, 25)
    looser = collocations.mine_collocations(docs, min_count=6, max_words=3, best=10**6, embedded_percent=70)
    assert sorted(map(tuple, looser.collect())) == _expected(rows, 6, 10**6, 3, 70)


def test_no_phrases(spark):
    none = frame(spark, [], "text string, lang string")
    assert collocations.mine_collocations(none).count() == 0
    few = frame(spark, [("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations.mine_collocations(few).count() == 0
    assert [r.phrase for r in collocations.mine_collocations(few, min_count=1).collect()] == ["a b c"]
