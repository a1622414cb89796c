"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; two documents are linked when theirs differ in at most ``MAX_BITS`` bits, and
linked documents form groups. Candidates come from covering hash tables: every bit position gets a
non-zero code of ``MAX_BITS + 1`` bits, and table ``v`` keeps the positions whose code has an odd overlap
with ``v``. The codes of any ``MAX_BITS`` positions miss at least one ``v`` entirely, so a pair within the
radius agrees on all kept bits of some table: no link can be missed.

Fingerprints that meet in a table are verified without forming pairs: two of them differ in at most two
bits exactly when some value lies within one bit of both. Each candidate names the values within one bit
of it, and a value is named by at most 65 fingerprints, so groups stay small however many near copies
there are. Identical fingerprints are reduced to one row before any of this.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.corpus import SPACE_CLASS, ascii_lower, kept, read_table, row_with, whole_text

BITS = 64
MAX_BITS = 2
SHINGLE_WORDS = 3

_TWO_LANES = (1 << 32) + 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """The kept bits of each table: any ``radius`` positions are all dropped by at least one mask."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _shingle_hashes(text: Column, words: int) -> tuple[Column, Column]:
    """The text's words, and from a column of them the hash of every shingle, repeats included."""
    split = F.array_remove(F.split(ascii_lower(text), f"[{SPACE_CLASS}]+"), "")
    w = F.col("_words")
    names = [f"w{i}" for i in range(words)]
    shifted = F.arrays_zip(*[F.slice(w, i + 1, F.greatest(F.size(w), F.lit(1))).alias(n) for i, n in enumerate(names)])
    # Shorter texts have one shingle: the missing words are NULL, which concat_ws leaves out.
    whole = F.slice(shifted, 1, F.greatest(F.size(w) - (words - 1), F.lit(1)))
    return split, F.transform(whole, lambda s: F.xxhash64(F.concat_ws(" ", *[s[n] for n in names])))


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """Two independent hashes of a row's id, which may be NULL, and its text."""
    own = [F.col(id_col), whole_text(text_col)]
    return [F.xxhash64(*own).alias("h1"), F.xxhash64(F.lit(1), *own).alias("h2")]


def fingerprints(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc`` and its 64-bit ``print``: a bit is set when over half of the shingle hashes have it.

    There is one row per distinct id and text, known by the two hashes ``h1`` and ``h2`` of both.
    Shingles are ``shingle_words`` consecutive lower-cased (A-Z) words joined by a space; a shorter text is
    one shingle; a text without words, or NULL, has the fingerprint 0.
    """
    split, hashes = _shingle_hashes(whole_text(text_col), shingle_words)
    shingles = documents.select(
        F.col(id_col).alias("doc"), *_row_key(id_col, text_col), split.alias("_words")
    ).select("doc", "h1", "h2", F.explode_outer(hashes).alias("h"))
    # One sum counts two bits, 32 places apart, so 32 sums give the counts of all 64.
    lanes = [F.sum(F.shiftright("h", i).bitwiseAND(F.lit(_TWO_LANES))).alias(f"s{i}") for i in range(32)]
    # Exact copies of a row add to both sides of "over half" alike.
    counts = shingles.groupBy("doc", "h1", "h2").agg(F.count("h").alias("n"), *lanes)
    bits = []
    for i in range(32):
        low, high = F.col(f"s{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"s{i}", 32)
        bits += [
            F.when(low * 2 > F.col("n"), F.lit(1 << i)).otherwise(F.lit(0)),
            F.when(high * 2 > F.col("n"), F.lit(_signed(1 << (i + 32)))).otherwise(F.lit(0)),
        ]
    return counts.select("doc", "h1", "h2", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long").alias("print"))


def _links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all fingerprints within the radius."""
    masks = covering_masks()
    tables = distinct.select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("table", "key"),
    )
    crowded = (
        tables.groupBy("table", "key").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b")
    )
    candidates = tables.join(crowded.select("table", "key"), ["table", "key"], "left_semi")
    dropped = F.array(*[F.array(*[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1], F.lit(0)) for m in masks])
    near = candidates.select(
        "print", F.explode(F.element_at(dropped, F.col("table") + 1)).alias("flip")
    ).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    return (
        near.groupBy("value")
        .agg(F.collect_set("print").alias("near"))
        .where(F.size("near") > 1)
        .select(F.array_min("near").alias("a"), F.explode("near").alias("b"))
        .where("a < b")
        .distinct()
    )


def _grouped(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``root`` of every fingerprint's group, and per root the ``first`` text: of the smallest id, NULL last."""
    order = F.struct(F.isnull("doc").alias("no_id"), "doc", "h1", "h2")
    distinct = prints.groupBy("print").agg(F.min(order).alias("first"))
    groups = connected_components(kept(_links(distinct))).withColumnRenamed("node", "print")
    grouped = distinct.join(groups, "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    return grouped.select("print", "root"), grouped.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One row per distinct id and text: ``doc``, its ``print`` and ``component``, the smallest id it is linked to.

    Links are fingerprints at most two bits apart, followed to their end. Documents without words share the
    fingerprint 0 and are linked like any others. An empty table gives an empty result. Different texts
    with the same id, or without one, are documents of their own; ``component`` is NULL when no text of the
    group has an id.
    """
    prints = kept(fingerprints(documents, id_col, text_col, shingle_words))
    roots, firsts = _grouped(prints)
    labels = roots.join(firsts, "root").select("print", F.col("first.doc").alias("component"))
    return prints.join(labels, "print").select("doc", "print", "component")


def keep_one_per_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """One input row of each near-duplicate group: that with the smallest id, or any if none has an id.

    Of rows that repeat both id and text one is kept.
    """
    _, firsts = _grouped(kept(fingerprints(documents, id_col, text_col, shingle_words)))
    rows = documents.select(F.struct("*").alias("_row"), *_row_key(id_col, text_col))
    chosen = rows.join(firsts.select("first.h1", "first.h2"), ["h1", "h2"], "left_semi")
    return chosen.dropDuplicates(["h1", "h2"]).select(row_with(documents.columns))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document id of its group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return groups.select(
        F.col("doc").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
