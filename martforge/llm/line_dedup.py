"""Drop lines that several documents share: licence headers, navigation, repeated paragraphs.

Each document is exploded into lines; a line's key is the trimmed line with A-Z lower-cased, held as
two independent 64-bit hashes. Per key the smallest and the largest document id say whether more than
one document has it and which document keeps it, so the shuffle combines a common line on the map
side and moves two numbers per key, never a list of documents; only a higher threshold than two
documents needs a distinct count. The lines to drop go back to their
document as positions, and the text is cut at those positions; texts are not exploded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import SPACES, ascii_lower, kept, read_table, row_with, whole_text

MIN_KEY_CHARS = 10


def _line_keys(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    lines = documents.select(
        F.col(id_col).alias("doc"),
        F.xxhash64(whole_text(text_col)).alias("text"),
        # The outer form keeps Spark from splitting the text a second time for a "not empty" filter.
        F.posexplode_outer(F.split(ascii_lower(whole_text(text_col)), "\n")).alias("pos", "line"),
    )
    key = F.btrim("line", F.lit(SPACES))
    return (
        lines.select("doc", "text", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "text", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The lines left when the sorted positions ``dropped`` are cut out, in order."""
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), dropped).alias("after"),
        F.concat(dropped, F.array(F.size(lines))).alias("until"),
    )
    return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g.after + 2, g.until - g.after - 1)))


def drop_shared_lines(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_KEY_CHARS,
    min_documents: int = 2,
) -> DataFrame:
    """Every input row with shared lines removed from its text, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in ``min_documents`` (2 or more) documents or more stays
    only in the document with the smallest id, with all its repeats there. NULL and empty texts are
    one empty line and come back as the empty text, as does a text that loses all its lines. Rows that
    repeat an id count as one document, but each loses only its own shared lines; a row without an id keeps
    its lines. Input columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    if min_documents < 2:
        raise ValueError("a shared line is in two documents at least")
    several = F.max("doc") > F.min("doc") if min_documents == 2 else F.count_distinct("doc") >= min_documents
    keys = kept(_line_keys(documents, id_col, text_col, min_chars))
    # Stored, so that the join below deals its rows anew and Spark can split the lines of a hot key.
    shared = kept(
        keys.groupBy("h1", "h2")
        .agg(F.min("doc").alias("keeper"), several.alias("several"))
        .where("several")
        .drop("several")
    )
    drops = (
        keys.join(shared, ["h1", "h2"])
        .where("doc <> keeper")
        .groupBy(F.col("doc").alias("_doc"), F.col("text").alias("_hash"))
        .agg(F.array_sort(F.collect_set("pos")).alias("_dropped"))
    )
    rows = documents.select(F.struct("*").alias("_row"), F.col(id_col).alias("_id"), whole_text(text_col).alias("_text"))
    same = (F.col("_id") == F.col("_doc")) & (F.xxhash64("_text") == F.col("_hash"))
    joined = rows.join(drops, same, "left").select(
        "_row", "_text", "_dropped", F.split("_text", "\n").alias("_lines")
    )
    text = F.when(F.col("_dropped").isNull(), F.col("_text")).otherwise(
        F.concat_ws("\n", _without(F.col("_lines"), F.col("_dropped")))
    )
    made = {
        text_col: text,
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long"),
    }
    return joined.select(row_with(documents.columns, **made))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and the digest of what is left."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
