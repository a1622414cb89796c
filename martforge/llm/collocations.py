"""Mine phrases whose words occur together more often than their parts explain.

Phrase counts are kept as a weighted acyclic automaton: a state is a phrase, a transition adds a word, and a
state's weight is how often its phrase occurs. The automaton is a table of transitions (``source``, ``word``),
built one phrase length at a time:

* the corpus is cut into shards of bounded size. Each sorts its phrases of the current length and counts them,
  which gives the shard's own transitions;
* the shards' transitions are united by range of (``source``, ``word``), that is by phrase prefix, and their
  weights summed. Transitions below the minimum count are dropped. That loses nothing, as no longer phrase can
  occur more often than the phrases inside it;
* the states kept go back to the shards, which look for longer phrases only where two of them overlap. The shards
  are bucketed by their number, so only the states travel and the texts stay where they are.

A phrase's parts are looked up by composition: what follows the first word of a phrase is reached by the same
last transition from what follows the first word of its prefix. So no part is ever searched for in the text.
Every step's table is written to the checkpoint folder, so a lost executor repeats one step at most. The shards of
a step are dropped once those of the next are written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table, step_database, stored, whole_text

MIN_COUNT = 100
MAX_WORDS = 5
BEST = 2_000
UNKNOWN_LANGUAGE = "und"

#: Bytes of text that a shard collects before it is counted; one longer document makes a larger shard.
SHARD_BYTES = 8_000_000
#: Readers hold several rows of a file at once, so large ones are dealt over files and buckets.
SHARDS_PER_FILE = 8
SHARDS_PER_BUCKET = 2
#: Spark's own limit unless ``spark.sql.sources.bucketing.maxBuckets`` is raised; beyond it buckets hold more shards.
MAX_BUCKETS = 100_000

# Pieces end at these signs; spaces and tabs divide words.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b"."
_TO_WORDS = bytes.maketrans(_ENDS + bytes(range(65, 91)), _BREAK * len(_ENDS) + bytes(range(97, 123)))

# What only these functions read, an entry per word of the shard, is kept as bytes: 32-bit places in the shard's
# lists of words or phrases, and the 64-bit ids of the words.
_WORDS = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.list_(pa.int64())),
                    ("places", pa.binary())])
_PHRASES = pa.schema([("shard", pa.int64()), ("source", pa.list_(pa.int64())), ("word", pa.list_(pa.int64())),
                      ("n", pa.list_(pa.int64())), ("places", pa.binary()), ("text", pa.binary())])


def _count_words(texts: list[bytes]) -> tuple[list, np.ndarray, np.ndarray]:
    """The distinct words, their counts, and the word at every place of the texts (-1 between pieces)."""
    words = _BREAK.join([*texts, b""]).translate(_TO_WORDS).replace(_BREAK, b" . ").split()
    places, distinct = pd.factorize(np.array(words, object))
    counts = np.bincount(places, minlength=len(distinct))
    at = next((i for i, w in enumerate(distinct) if w == _BREAK), None)
    if at is not None:  # the break is no word: the last one takes its number
        places = np.where(places == at, -1, np.where(places == len(distinct) - 1, at, places))
        distinct[at], counts[at] = distinct[-1], counts[-1]
        distinct, counts = distinct[:-1], counts[:-1]
    return list(distinct), counts, places


def _word_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = defaultdict(list), defaultdict(int)

    def counted(lang: str) -> pa.RecordBatch:
        words, counts, places = _count_words(held.pop(lang))
        size.pop(lang)
        row = [[lang], [pa.array(words, pa.binary()).cast(pa.string())], [counts], [places.astype("i4").tobytes()]]
        return pa.record_batch([pa.array(v, f.type) for v, f in zip(row, _WORDS)], _WORDS)

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, text in zip(batch["lang"].to_pylist(), texts):
            held[lang].append(text.as_py())
            size[lang] += len(held[lang][-1])
            if size[lang] >= SHARD_BYTES:
                yield counted(lang)
    for lang in list(held):
        yield counted(lang)


def _longer_phrases(length: int, last: bool):
    """A task function from shards with their kept phrases of ``length`` words to those one word longer.

    The ``last`` ones are only counted: no longer phrases need their places.
    """

    def extend(shard: int, places: np.ndarray, text: np.ndarray | None, at: np.ndarray, state: np.ndarray) -> list:
        kept = np.zeros(max(places.max(initial=-1), at.max(initial=-1)) + 2, np.int64)  # the last: no phrase
        kept[at] = state
        states = kept[places]
        text = states if text is None else text
        # Words outside every kept phrase are done with: all between two phrases become one gap.
        inside = np.zeros(len(text) + length + 1, np.int64)
        starts = np.flatnonzero(states)
        inside[starts] += 1
        inside[starts + length] -= 1
        used = np.cumsum(inside)[: len(text)] > 0
        needed = used | np.concatenate([[False], used[:-1]])
        text, states = np.where(used, text, 0)[needed], states[needed]
        # Where two kept phrases start one after the other, they make a phrase that is one word longer.
        begin = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0)) if len(states) else starts
        sources, source = np.unique(states[begin], return_inverse=True)
        words, word = np.unique(text[begin + length], return_inverse=True)
        pairs, found, counts = np.unique(source * max(len(words), 1) + word, return_inverse=True, return_counts=True)
        lists = [sources[pairs // max(len(words), 1)], words[pairs % max(len(words), 1)], counts]
        if last:
            return [shard, *lists, b"", b""]
        places = np.full(len(text), -1, np.int32)
        places[begin] = found
        return [shard, *lists, places.tobytes(), text.tobytes()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                places = np.frombuffer(batch["places"][i].as_buffer(), np.int32)
                text = np.frombuffer(batch["text"][i].as_buffer(), np.int64) if length > 1 else None
                at, state = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("at", "state"))
                row = extend(batch["shard"][i].as_py(), places, text, at, state)
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(row, _PHRASES)], _PHRASES)

    return run


def _sql(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(
        f"{f.name} {f'array<{names[f.type.value_type]}>' if pa.types.is_list(f.type) else names[f.type]}" for f in schema
    )


def _transitions(shards: DataFrame, *by: str) -> DataFrame:
    """The shards' own transitions, a row each: their place in the shard's lists, the transition and its weight."""
    lists = [F.col(c) for c in by if c != "lang"] + [F.col("n")]
    rows = shards.select("shard", *[c for c in by if c == "lang"], F.posexplode(F.arrays_zip(*lists)).alias("at", "t"))
    return rows.select("shard", "at", *[c if c == "lang" else F.col("t")[c].alias(c) for c in by], F.col("t.n").alias("n"))


def _united(transitions: DataFrame, by: list[str], min_count: int, numbers: int, length: int) -> DataFrame:
    """All shards' transitions as one automaton: weights summed to ``a``, range by range of the prefix.

    Every shard's row of a transition that is kept stays, to go back to its shard with the ``id`` of the state
    reached; ``first`` marks one row of each.
    """
    same = Window.partitionBy(*by)
    rows = transitions.repartitionByRange(*by).withColumn("_row", F.monotonically_increasing_id())
    rows = rows.withColumn("a", F.sum("n").over(same)).withColumn("_first", F.min("_row").over(same))
    return rows.where(F.col("a") >= min_count).select(
        "shard", "at", *by, "a", ((F.col("_first") + 1) * numbers + length).alias("id"),
        (F.col("_row") == F.col("_first")).alias("first"),
    )


def phrase_counts(
    documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, text_col: str = "text",
    lang_col: str = "lang",
) -> tuple[DataFrame, list[DataFrame]]:
    """All words per language (``lang``, ``n``), and one table per phrase length with the phrases that occur
    ``min_count`` times or more.

    Such a table has ``lang``, ``phrase``, its count ``a``, and for every cut, after one word first, the counts
    ``firsts`` and ``rests`` of the two parts; ``id``, ``source`` (the phrase without its last word) and ``rest``
    (without its first) link the tables. NULL texts are empty, NULL languages are ``und``.
    """
    texts = documents.select(
        whole_text(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    )
    if max_words < 2:
        raise ValueError("a phrase has two words at least")
    with step_database(documents.sparkSession) as steps:
        return _counted(texts, steps, min_count, max_words)


def _counted(texts: DataFrame, steps: str, min_count: int, max_words: int) -> tuple[DataFrame, list[DataFrame]]:
    spark = texts.sparkSession

    def written(rows: DataFrame, name: str, rows_per_file: int = 0, buckets: int = 0) -> DataFrame:
        writer = rows.write.options(compression="zstd", maxRecordsPerFile=rows_per_file)
        (writer.bucketBy(buckets, "shard") if buckets else writer).saveAsTable(f"{steps}.{name}")
        return spark.table(f"{steps}.{name}")

    def dropped(name: str) -> None:
        spark.sql(f"DROP TABLE {steps}.{name}")

    shards = texts.mapInArrow(_word_shards, _sql(_WORDS)).withColumn("shard", F.monotonically_increasing_id())
    shards = written(shards, "shards1", SHARDS_PER_FILE)
    buckets = min(shards.count() // SHARDS_PER_BUCKET + 1, MAX_BUCKETS)
    sizes = shards.select("lang", F.aggregate("n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n"))
    totals = stored(sizes.groupBy("lang").agg(F.sum("n").alias("n")))
    own = _transitions(shards.withColumnRenamed("words", "word"), "lang", "word")
    known = written(_united(own, ["lang", "word"], min_count, max_words + 1, 1), "known1")
    none = F.array().cast("array<long>")
    level = stored(known.where("first").select(
        "id", F.lit(0).cast("long").alias("source"), F.col("id").alias("word"), F.lit(0).cast("long").alias("rest"),
        "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", none.alias("firsts"), none.alias("rests"),
    ))
    levels = [level]
    for length in range(1, max_words):
        back = known.select("shard", "at", "id").repartition(buckets, "shard")
        back = back.groupBy("shard").agg(F.collect_list(F.struct("at", "id")).alias("kept"))
        back = back.select("shard", F.col("kept.at").alias("at"), F.col("kept.id").alias("state"))
        rows = shards.select("shard", "places", *["text"] * (length > 1))
        rows = rows if length > 1 else rows.repartition(buckets, "shard")
        longer = rows.join(back.hint("shuffle_hash"), "shard").mapInArrow(
            _longer_phrases(length, length + 1 == max_words), _sql(_PHRASES)
        )
        shards = written(longer, f"shards{length + 1}", SHARDS_PER_FILE, buckets)
        dropped(f"shards{length}")
        dropped(f"known{length}")
        own = _transitions(shards, "source", "word")
        known = written(_united(own, ["source", "word"], min_count, max_words + 1, length + 1), f"known{length + 1}")
        rests = level.select(
            F.col("source").alias("_from"), F.col("word").alias("_by"), F.col("id").alias("rest"), F.col("a").alias("_rest"),
            F.col("rests").alias("_rests"), "last",
        )
        prefix = level.select(
            F.col("id").alias("source"), F.col("rest").alias("_from"), "lang", F.col("phrase").alias("_phrase"),
            F.concat("firsts", F.array("a")).alias("firsts"),
        )
        seen = known.where("first").select("id", "source", "word", "a")
        level = stored(
            seen.join(prefix, "source").withColumn("_by", F.col("word")).join(rests, ["_from", "_by"]).select(
                "id", "source", "word", "rest", "lang", F.concat_ws(" ", "_phrase", "last").alias("phrase"), "last", "a",
                "firsts", F.concat(F.array("_rest"), "_rests").alias("rests"),
            )
        )
        levels.append(level)
    return totals, levels


def mine_collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, best: int = BEST,
    embedded_percent: int = 100, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Each language's ``best`` phrases of 2 to ``max_words`` words by score, with ``rank`` from 1.

    Cut in two, a phrase that occurs ``a`` times among ``n`` words has parts that occur ``l`` and ``r`` times and
    the score ``floor(1000 * a * n / (l * r))``. Its lowest-scoring cut counts, of equal ones the first. A phrase
    is left out if a longer one that holds it occurs at least ``embedded_percent`` percent as often. Equal scores
    are ordered by ``a``, then by phrase. Phrases don't cross the ends of sentences, clauses, lines or texts.
    Without phrases of ``min_count`` occurrences the result is empty.
    """
    totals, levels = phrase_counts(documents, min_count, max_words, text_col, lang_col)
    kept = None
    for level, longer in zip(levels[1:], [*levels[2:], None]):
        own = level.select("id", "lang", "phrase", "a", "firsts", "rests")
        if longer is not None:
            # One word more is enough to look at: a phrase in between occurs as often as the longest, or more.
            around = longer.select(F.explode(F.array("source", "rest")).alias("id"), F.col("a").alias("_a"))
            own = own.join(around.groupBy("id").agg(F.max("_a").alias("_a")), "id", "left").where(
                f"_a is null or 100 * _a < {int(embedded_percent)} * a"
            ).drop("_a")
        kept = own if kept is None else kept.unionByName(own)
    # Decimals of 38 digits hold the products exactly, and DIV keeps the whole part of their quotient.
    cuts = F.expr(
        "transform(arrays_zip(firsts, rests), (c, i) -> struct("
        "(1000 * CAST(a AS DECIMAL(18, 0)) * n) DIV (CAST(c.firsts AS DECIMAL(18, 0)) * c.rests) AS score,"
        " i AS i, c.firsts AS l, c.rests AS r))"
    )
    n = F.col("n").cast("decimal(15,0)")
    scored = kept.join(totals, "lang").withColumn("n", n).withColumn("cut", F.array_min(cuts))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("n").cast("long").alias("n"),
        "cut.score",
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return mine_collocations(read_table(spark, folder, "documents").select("text", "lang"))
