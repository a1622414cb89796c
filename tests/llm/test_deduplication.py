"""Line and near-duplicate removal, and benchmark search, against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import pytest
import xxhash

from llm.rows import documents, frame, lower, with_clashes
from martforge.llm.components import connected_components
from martforge.llm.decontaminate import mark_contaminated
from martforge.llm.line_dedup import drop_shared_lines
from martforge.llm.simhash import covering_masks, keep_one_per_group, near_duplicate_groups


@pytest.mark.parametrize("least", [2, 5])
def test_shared_lines_stay_in_the_first_document_only(spark, least):
    rows = documents()
    key = lambda line: lower(line).strip(" \t\n\v\f\r")
    holders: dict[str, set[int]] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    want = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < least or min(holders[key(x)]) == doc]
        want[doc] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    got = drop_shared_lines(with_clashes(frame(spark, rows)), min_documents=least).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == want
    assert all(r.items == "kept" for r in got)
    assert sum(w[2] for w in want.values()) > 20


def test_rows_that_share_an_id_lose_only_their_own_shared_lines(spark):
    shared, own = "the same first line", "a line of its own"
    rows = [(1, shared), (2, f"{shared}\n{own}"), (2, f"{own} too\n{shared}"), (2, f"{own} too\n{shared}"), (None, shared)]
    got = sorted((r.doc_id or 0, r.text) for r in drop_shared_lines(frame(spark, rows)).collect())
    assert got == [(0, shared), (1, shared), (2, own), (2, f"{own} too"), (2, f"{own} too")]


def test_near_duplicates_match_all_pairs(spark):
    rows = documents()
    prints = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = {r.doc: (r.print % (1 << 64), r.component) for r in near_duplicate_groups(frame(spark, rows)).collect()}
    assert got == {doc: (prints[doc], root[doc]) for doc in prints}
    left = keep_one_per_group(with_clashes(frame(spark, rows)))
    assert {r.doc_id for r in left.collect()} == set(root.values())
    assert "tree" in left.columns


def test_rows_without_or_with_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{name}{i * i}" for i in range(50)) for name in "abcd")
    rows = [(None, a), (None, b), (None, b), (None, c), (5, c), (7, d), (7, d), (7, "other words"), (8, "Other  words"), (9, d)]
    left = keep_one_per_group(with_clashes(frame(spark, rows))).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, a), (0, b), (5, c), (7, d), (7, "other words")]
    groups = near_duplicate_groups(frame(spark, rows)).collect()
    want = [(0, 0), (0, 0), (0, 5), (5, 5), (7, 7), (7, 7), (8, 7), (9, 7)]
    assert sorted((r.doc or 0, r.component or 0) for r in groups) == want


def test_every_pair_of_bits_is_dropped_by_some_mask():
    masks = covering_masks(2)
    assert len(masks) == 7
    for a, b in combinations(range(64), 2):
        assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (200, 202), (201, 202)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 if n < 100 else n // 100 * 100 for link in links for n in link}


@pytest.mark.parametrize("short_item", ["w1 w2", "naïve été"])
def test_benchmark_passages_match_a_word_by_word_search(spark, short_item):
    rows = documents()
    long_text = rows[3][1]
    items = [(1, long_text), (2, short_item), (3, None), (4, "..."), (10, rows[4][1]), (11, rows[4][1])]
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = find(lower(text))
        n = min(13, len(words))
        for i in range(len(words) - n + 1) if words else ():
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    want = {}
    for doc, text in rows:
        words, hit, found = find(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= names
        want[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    marked = mark_contaminated(with_clashes(frame(spark, rows)), frame(spark, items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in marked.collect()}
    assert got == want
    assert sum(w[3] for w in want.values()) >= 2


def test_empty_tables(spark):
    none = frame(spark, [])
    assert drop_shared_lines(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
    assert mark_contaminated(none, frame(spark, [], "item_id long, text string")).count() == 0
    clean = mark_contaminated(frame(spark, [(1, "a b")]), frame(spark, [], "item_id long, text string")).first()
    assert (clean.n_words, clean.n_hit, clean.contaminated) == (2, 0, False)


def test_digest_of_an_emptied_document(spark):
    text = "exactly the same line"
    got = {r.doc_id: r.text for r in drop_shared_lines(frame(spark, [(1, text), (2, text)])).collect()}
    assert got == {1: text, 2: ""}
    assert hashlib.sha256(got[2].encode()).hexdigest().startswith("e3b0c442")
