"""Find benchmark passages in training documents.

Benchmark items become windows of consecutive words; the distinct windows, hashed, are the broadcast
side of a join that every word window of every document probes while its partition is scanned, so
documents are not shuffled to be searched. A hash match is only a candidate: the words behind it are
compared before it counts. Words are runs of ASCII letters, digits and all non-ASCII characters, with
A-Z lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import ascii_lower, read_table, row_with, whole_text

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many lies in a benchmark window.
HIT_SHARE = 20
#: Up to this many distinct windows (about 100 MB) are broadcast; beyond it Spark picks the join.
BROADCAST_WINDOWS = 500_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), _BETWEEN_WORDS), "")


def _windows(words: Column, length: int) -> Column:
    """Every window of ``length`` words as (pos from 1, length, hash)."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))
    return F.coalesce(
        F.transform(
            starts,
            lambda i: F.struct(
                i.alias("pos"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, length)).alias("hash")
            ),
        ),
        F.array().cast("array<struct<pos:int,length:int,hash:bigint>>"),
    )


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """One row per distinct window: its length, hash, words and the ids of the items holding it."""
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), _words(whole_text(text_col)).alias("words")
    ).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    grams = items.select(
        "item",
        length.alias("length"),
        F.explode_outer(
            F.transform(
                F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.slice("words", i, length)
            )
        ).alias("gram"),
    )
    return grams.groupBy("length", F.xxhash64("gram").alias("hash"), F.concat_ws(" ", "gram").alias("gram")).agg(
        F.collect_set("item").alias("items")
    )


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Every input row plus ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window of ``window`` consecutive words of an
    item (the whole item, if it is shorter); ``items`` holds the sorted ids of the items found; a row is
    contaminated when a word was hit and hits are at least one word in 20. NULL and empty texts have no
    words and are clean; items without words match nothing. Rows that repeat an id share their hits, and
    each is checked against its own words. Input columns with the names of the results are replaced.
    """
    windows = _benchmark_windows(benchmark, item_col, item_text_col, window).persist()
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # 1 to ``window``
    small = windows.count() <= BROADCAST_WINDOWS
    probes = documents.select(F.col(id_col).alias("doc"), _words(whole_text(text_col)).alias("words"))
    found = probes.select(
        "doc", F.explode_outer(F.concat(*[_windows(F.col("words"), n) for n in lengths or [window]])).alias("w")
    ).select("doc", "w.pos", "w.length", "w.hash")
    hits = (
        found.join(F.broadcast(windows) if small else windows, ["length", "hash"])
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set(F.struct("pos", "length", "gram", "items")).alias("_hits"))
    )
    rows = documents.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), whole_text(text_col).alias("_text"))
    joined = rows.join(hits, F.col("_id") == F.col("_doc"), "left").select(
        "_row", "_hits", _words(F.col("_text")).alias("_words")
    )
    real = F.filter("_hits", lambda h: F.concat_ws(" ", F.slice("_words", h.pos, h.length)) == h.gram)
    checked = joined.select("_row", F.size("_words").cast("long").alias("_n"), real.alias("_hits"))
    covered = F.array_distinct(
        F.flatten(F.transform("_hits", lambda h: F.sequence(h.pos, h.pos + h.length - 1)))
    )
    counted = checked.select(
        "_row",
        "_n",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("_covered"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda h: h["items"])))).alias("_items"),
    )
    n_hit = F.greatest(F.col("_covered"), F.lit(0))
    return counted.select(
        row_with(
            documents.columns,
            n_words=F.col("_n"),
            n_hit=n_hit,
            items=F.coalesce("_items", F.array().cast("array<string>")),
            contaminated=(n_hit > 0) & (n_hit * HIT_SHARE >= F.col("_n")),
        )
    )


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items found and the verdict."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contaminated(documents, read_table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
