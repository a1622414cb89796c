"""Write documents as packed matrices of token ids, ready to be trained on.

Each task packs the documents of its partition block by block: a block holds a bounded number of tokens,
its pieces are taken longest first, and each goes into the open sequence with the least room that still
fits it. Open sequences are found by their room in a segment tree. Nothing is shuffled, memory is bounded by
the block, and a lost task is repeated alone with the same result. Only the last sequences of a block
stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table
from martforge.llm.tokens import encode_documents, read_vocabulary

CAPACITY = 2048
BLOCK_TOKENS = 1 << 22

_ROWS = (
    "sequence_id long, token_ids binary, position_ids binary, segment_ends array<int>, "
    "doc_ids array<long>, starts array<long>"
)


class RoomTree:
    """Open sequences by free room, with the least sufficient room found in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.any = [0] * (2 * self.leaves)  # open sequences below each node

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.any[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the least room of at least ``need``, and that room."""
        node = need + self.leaves
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of indexes into ``lengths``, filled by best fit in decreasing order."""
    tree, sequences = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = (len(sequences), capacity)
            sequences.append([])
        sequences[found[0]].append(i)
        tree.put(found[0], found[1] - lengths[i])
    return sequences


def _matrix(pieces: list[tuple[int, int, np.ndarray]], first: int, capacity: int, pad_id: int) -> pa.RecordBatch:
    sequences = best_fit([len(p[2]) for p in pieces], capacity)
    ids = np.full((len(sequences), capacity), pad_id, "<u4")
    positions = np.zeros((len(sequences), capacity), "<u4")
    ends = []
    for row, members in enumerate(sequences):
        end, own = 0, []
        for i in members:
            piece = pieces[i][2]
            ids[row, end : end + len(piece)] = piece
            positions[row, end : end + len(piece)] = np.arange(len(piece))
            end += len(piece)
            own.append(end)
        ends.append(own)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first, first + len(sequences)), pa.int64()),
            pa.array([r.tobytes() for r in ids], pa.binary()),
            pa.array([r.tobytes() for r in positions], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([[pieces[i][0] for i in m] for m in sequences], pa.list_(pa.int64())),
            pa.array([[pieces[i][1] for i in m] for m in sequences], pa.list_(pa.int64())),
        ],
        ["sequence_id", "token_ids", "position_ids", "segment_ends", "doc_ids", "starts"],
    )


def token_matrices(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    pad_id: int = 0,
    tokenizer_dir: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """One row per packed sequence of ``capacity`` tokens.

    ``token_ids`` and ``position_ids`` hold little-endian unsigned 32-bit numbers, padded at the end with
    ``pad_id`` and 0; positions start again at 0 with every segment. ``segment_ends`` are the cumulative
    lengths of the segments, and ``doc_ids`` and ``starts`` say which document each is from and at which of
    its ids it begins. A document is its text's ids and a closing id; one longer than a sequence is split
    without loss. NULL is the empty text. Repeated rows are packed one by one. An empty table gives an empty
    result.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, held, pieces = TaskContext.get().partitionId() << 33, 0, []
        for encoded in encode_documents(batches, vocabulary.value):
            for doc, ids in encoded:
                for start in range(0, len(ids), capacity):
                    pieces.append((doc, start, ids[start : start + capacity]))
                    held += len(pieces[-1][2])
                    if held >= block_tokens:
                        yield (packed := _matrix(pieces, first, capacity, pad_id))
                        first, held, pieces = first + packed.num_rows, 0, []
        if pieces:
            yield _matrix(pieces, first, capacity, pad_id)

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(pack, _ROWS)


def write_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    return token_matrices(read_table(spark, folder, "documents"))
