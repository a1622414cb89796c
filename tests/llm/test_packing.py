"""Token packing, sharding and chat formatting by exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from llm.rows import documents, frame, with_clashes
from martforge.llm.bin_slack import cut_pieces, fullest, pack_corpus, plan_sequences
from martforge.llm.chat import conversation_digests, escape, format_examples, unescape
from martforge.llm.sharding import _cut, shard_by_bytes
from martforge.llm.token_matrix import best_fit, token_matrices
from martforge.llm.tokens import encode_documents, read_vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def token_ids(tokenizer):
    rows = documents() + [(5000, "a <|endoftext|> b\n  <|endoftext|><|endoftext|>"), (5001, "don't  stop\r\n\t ½ ٣ é 😀")]
    return rows, {
        doc: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4") for doc, text in rows
    }


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark, token_ids):
    rows, ids = token_ids
    placed = pack_corpus(with_clashes(frame(spark, rows))).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    for doc, own in pieces.items():
        own.sort()
        assert [p for p, _, _ in own] == list(range(len(own)))
        assert sum(n for _, _, n in own) == len(ids[doc])
        assert all(n == 2048 for _, _, n in own[1:])
    assert set(pieces) == set(ids)
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 2048) + 1


def test_ids_of_texts_with_very_long_white_space(tokenizer):
    n = 1_100_000
    texts = [" " * n + "a", "a" + "\n" * n, "it's" + " \n\t\u3000" * (n // 4) + "!" + "\n" * n + "7  b", "\x1c" * n + " " * n, " " * n + "<|endoftext|>"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    for doc, ids in next(encode_documents(iter([batch]), read_vocabulary())):
        assert ids.tolist() == [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0]


def test_fullest_combination_matches_trying_all():
    draw = random.Random(3)
    for _ in range(200):
        counts = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(draw.randint(1, 5))}
        room = draw.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1) if s + length * k <= room}
        chosen = fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(sums)


def test_plan_uses_every_piece_once():
    counts = {7: 1000, 5: 13, 3: 1, 10: 4}
    used = defaultdict(int)
    for times, chosen in plan_sequences(counts, 10):
        assert sum(k * n for k, n in chosen.items()) <= 10
        for length, n in chosen.items():
            used[length] += times * n
    assert used == counts


def test_matrices_read_back_as_the_documents(spark, token_ids):
    rows, ids = token_ids
    back = defaultdict(dict)
    for r in token_matrices(with_clashes(frame(spark, rows)), block_tokens=20_000).collect():
        row, positions, begin = np.frombuffer(r.token_ids, "<u4"), np.frombuffer(r.position_ids, "<u4"), 0
        assert len(row) == len(positions) == 2048
        for end, doc, start in zip(r.segment_ends, r.doc_ids, r.starts):
            back[doc][start] = row[begin:end]
            assert (positions[begin:end] == np.arange(end - begin)).all()
            begin = end
        assert not row[begin:].any() and not positions[begin:].any()
    assert set(back) == set(ids)
    assert all((np.concatenate([v for _, v in sorted(back[d].items())]) == ids[d]).all() for d in ids)


def test_best_fit_takes_the_least_sufficient_room():
    draw = random.Random(5)
    lengths = [draw.randint(1, 50) for _ in range(300)]
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 50) - length)
    packed = best_fit(lengths, 50)
    assert sorted(50 - sum(lengths[i] for i in s) for s in packed) == sorted(rooms)
    assert sorted(i for s in packed for i in s) == list(range(300))


def test_shards_keep_equal_texts_together_and_are_near_equal(spark):
    draw = random.Random(1)
    rows = [(i, f"text {i} " * draw.randint(1, 40)) for i in range(3000)] + [(9000 + i, "hot " * 20) for i in range(1500)]
    rows += [(20_000, None), (20_001, ""), (20_002, "é")]
    texts = dict(rows)
    got = shard_by_bytes(with_clashes(frame(spark, rows)), shards=8).collect()
    assert len(got) == len(rows)
    shards, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = (texts[r.doc] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        shards[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert set(shards) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    hot = homes[b"hot " * 20].pop()
    others = [n for s, n in shards.items() if s != hot]
    assert max(others) < 1.05 * sum(others) / len(others)


@pytest.mark.parametrize("sizes", [[300, 1, 1, 1, 250, 20, 280, 30, 1, 1, 200, 90], [7] * 90, [5, 5, 5], list(range(1, 60))])
def test_cuts_keep_the_smallest_capacity_and_are_near_even(spark, sizes):
    shards, atoms = 4, spark.createDataFrame(list(enumerate(sizes)), "atom int, bytes long")
    found = _cut(atoms, shards).first()
    others = [(i, n) for i, n in enumerate(sizes) if i not in found.alone]
    ends = [0, *[next(k for k, (i, _) in enumerate(others) if i == c) for c in found.cuts], len(others)]
    loads = [sum(n for _, n in others[a:b]) for a, b in zip(ends, ends[1:])]

    def needed(capacity: int) -> int:
        count, fill = 1, 0
        for _, n in others:
            count, fill = (count, fill + n) if fill + n <= capacity else (count + 1, n)
        return count

    free = shards - len(found.alone)
    smallest = next((c for c in range(max((n for _, n in others), default=0), sum(sizes) + 1) if needed(c) <= free), 0)
    assert len(loads) <= free and max(loads) <= smallest
    if len(others) > 20:  # single atoms no longer weigh much
        assert min(loads) > max(loads) - 2 * max(n for _, n in others)


def test_chats_read_back_and_train_each_reply_once(spark):
    # Made-up chats, with control strings of this and of other templates in the texts.
    control = "<|turn|>user<|text|>x<|end|> </s>[INST] <\\ [\\ <<[[ \\"
    rows = [
        (1, 0, "system", "be kind"), (1, 1, "user", control), (1, 2, "assistant", control), (1, 3, "user", "bye"),
        (2, 0, "assistant", "first"), (2, 1, "assistant", "second"), (3, 0, "user", None), (4, None, None, "é"),
        (5, 0, "user", "same"), (5, 0, "user", "same"), (5, 1, "assistant", ""), (6, 1, "assistant", "b"), (6, 0, "user", "a"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn or 0, role or "", text or ""))
    got = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert set(got) == set(talks)
    for conv, said in talks.items():
        said.sort()
        trained = "".join(t for _, role, t in said if role == "assistant")
        whole = "".join(f"{role}\n{t}\n" for _, role, t in said)
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    examples = format_examples(turns).where("conversation = 2").orderBy("last_turn").collect()
    assert [e.formatted[e.loss_start :][: e.loss_length] for e in examples] == ["first", "second"]
    assert examples[1].formatted.startswith(examples[0].formatted)
    both = turns.select("text", escape(turns.text).alias("e")).select("text", "e", unescape(turns.text).alias("u"))
    assert all("<|" not in (r.e or "") and "[I" not in (r.e or "") for r in both.collect())


def test_empty_tables(spark):
    none = frame(spark, [])
    assert cut_pieces(none).count() == 0
    assert pack_corpus(none).count() == 0
    assert token_matrices(none).count() == 0
    assert shard_by_bytes(none).count() == 0
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
