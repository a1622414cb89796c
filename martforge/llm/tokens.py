"""Token ids of texts with a given byte-level vocabulary, batch by batch inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Ends every document in a packed sequence.
END_ID = 0

# How the vocabulary splits a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitter remembers a step for every character of a white-space run and fails at a million of them, so
# runs from this length on are cut out first.
_LONG_RUN = 100_000
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{{_LONG_RUN},}}")


class Vocabulary(NamedTuple):
    ranks: bytes
    #: Strings with an id of their own wherever they stand in a text.
    special: dict[str, int]


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> Vocabulary:
    """The vocabulary's files (a few MB), read once by the job and shipped to its tasks."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as described:
        return Vocabulary(ranks.read(), {t["content"]: t["id"] for t in json.load(described)["added_tokens"]})


def encoding(ranks: bytes, split: str = _SPLIT):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "corpus",
        pat_str=split,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def text_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """A function from a text to its token ids, for texts with white-space runs of any length."""
    encoder = encoding(vocabulary.ranks)
    spaces = cache(lambda: encoding(vocabulary.ranks, r"\s+"))  # few texts need it
    special = re.compile(f"({'|'.join(map(re.escape, vocabulary.special)) or '(?!)'})")

    def ordinary(text: str) -> list[int]:
        if len(text) < _LONG_RUN:
            return encoder.encode_ordinary(text)
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of a run belongs to what follows it, if anything does.
            end = run.end() - (run.end() < len(text))
            ids += encoder.encode_ordinary(text[done : run.start()])
            ids += spaces().encode_ordinary(text[run.start() : end])
            done = end
        return ids + encoder.encode_ordinary(text[done:])

    def encode(text: str) -> list[int]:
        ids = []
        for i, part in enumerate(special.split(text)):  # every second part is a special string
            ids += [vocabulary.special[part]] if i % 2 else ordinary(part)
        return ids

    return encode


def encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[Iterator[tuple[object, np.ndarray]]]:
    """Per batch of (id, text) rows, the ids with each document's token ids and the closing id."""
    encode = text_encoder(vocabulary)
    for batch in batches:
        docs, texts = batch.column(0), batch.column(1)
        yield (
            (docs[i].as_py(), np.append(np.array(encode(texts[i].as_py() or ""), "<u4"), END_ID).astype("<u4"))
            for i in range(batch.num_rows)
        )


def piece_starts(length: int, capacity: int) -> range:
    """Where the pieces of a document begin: all have ``capacity`` tokens but the first, which may be shorter."""
    first = (length - 1) % capacity + 1
    return range(first - capacity, length, capacity)
