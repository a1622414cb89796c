"""Pack documents into as few token sequences as possible by minimum bin slack.

Each sequence takes the longest piece left and the combination of other pieces that fills it most, found
by subset sums held in the bits of one integer. What matters for that is only how many pieces there are of
each length, at most ``capacity`` counts whatever the size of the corpus, so the sequences are planned from
these counts: one plan row states a combination and how often it is repeated. Spark counts the pieces,
numbers those of equal length and places each by its number; no list of pieces leaves the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import kept, read_table
from martforge.llm.tokens import encode_documents, piece_starts, read_vocabulary

CAPACITY = 2048

_PIECES = "doc long, piece int, start long, length long, ids_crc32 long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as any choice can."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        copies = min(counts[length], room // length)
        step = 1
        while copies and not reach >> room & 1:  # 1, 2, 4, ... copies give every number of them
            take = min(step, copies)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & within
            copies -= take
            step *= 2
    fill, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> fill & 1:
            chosen[length] = chosen.get(length, 0) + take
            fill -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many sequences in a row have each, until no piece is left."""
    left = {length: n for length, n in counts.items() if n}
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        yield times, chosen
        left = {k: rest for k, n in left.items() if (rest := n - times * chosen.get(k, 0))}


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    ``pieces`` must be stored rows, such as a table or a checkpoint: they are read several times. Equal rows
    are placed one by one. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    numbered = pieces.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    cells = kept(numbered.groupBy("length", "_part").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity

    plan, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for times, chosen in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + times * copies, copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    places = spark.createDataFrame(
        plan, "length long, low long, high long, copies long, first_sequence long, first_offset long"
    )
    by_length = places.groupBy("length").agg(
        F.collect_list(F.struct("low", "high", "copies", "first_sequence", "first_offset")).alias("places")
    )

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = numbered.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_part"])
    number = F.col("_before") + F.col("_rank")
    placed = (
        ranked.withColumn("_number", number)
        .join(F.broadcast(by_length), "length")  # at most ``capacity`` rows
        .withColumn("_place", F.filter("places", lambda p: (F.col("_number") >= p.low) & (F.col("_number") < p.high))[0])
        .withColumn("_nth", F.col("_number") - F.col("_place.low"))
    )
    return placed.select(
        *[F.col(c) for c in pieces.columns],
        (F.col("_place.first_sequence") + F.floor(F.col("_nth") / F.col("_place.copies"))).alias("sequence_id"),
        (F.col("_place.first_offset") + F.col("_nth") % F.col("_place.copies") * F.col("length")).alias("offset"),
    )


def cut_pieces(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's ids and a closing id; NULL is the empty text. Only longer documents are cut,
    into full pieces but for the first.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in encode_documents(batches, vocabulary.value):
            rows = []
            for doc, ids in encoded:
                for piece, start in enumerate(piece_starts(len(ids), capacity)):
                    own = ids[max(start, 0) : start + capacity]
                    rows.append((doc, piece, max(start, 0), len(own), zlib.crc32(own.tobytes())))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, _PIECES)


def pack_corpus(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence and place in it, in as few sequences as possible."""
    pieces = kept(cut_pieces(documents, capacity=capacity, tokenizer_dir=tokenizer_dir))
    return place_pieces(pieces, capacity).withColumnRenamed("doc", "doc_id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_corpus(read_table(spark, folder, "documents"))
