"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage is a function of the session, the documents so far and the folder of the source tables. Its result
is written as Parquet in the shared checkpoint folder and read from there by the next stage, so a lost executor
or a restart costs one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.bin_slack import pack_corpus
from martforge.llm.corpus import read_table
from martforge.llm.decontaminate import mark_contaminated
from martforge.llm.line_dedup import drop_shared_lines
from martforge.llm.simhash import keep_one_per_group
from martforge.llm.toxicity import held_out, labelled_documents, learn_lexicon, score_toxicity
from martforge.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the toxicity lexicon rejects."""
    lexicon = learn_lexicon(labelled_documents(docs, read_table(spark, folder, "labels"), ~held_out()))
    return score_toxicity(docs, lexicon).where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the lines that an earlier document has, too; a document may become empty."""
    lines = drop_shared_lines(docs).select(docs.columns)
    return lines.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold benchmark passages."""
    marked = mark_contaminated(docs, read_table(spark, folder, "benchmark"))
    return marked.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in token sequences."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    base = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
