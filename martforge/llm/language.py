"""Identify languages with a string kernel.

Two texts are as alike as the character n-grams (one to three characters) they share: the kernel is the
number of n-grams present in both, divided by the root of the product of each one's own number. Ridge
regression of one language against the rest is done in the space that some landmark texts span (the Nyström
method). Its weights, the kernel against the landmarks and their n-grams multiply out to one matrix of
n-grams by languages, so a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import hashed_sample, read_table, row_with

#: Documents per language that the classifier is fitted on, and how many of them are landmarks.
TRAINING_DOCUMENTS = 400
LANDMARKS = 40
RIDGE = 0.1
#: Characters n-grams are hashed into this many presence bits.
FEATURES = 1 << 15
UNDETERMINED = "und"

_BATCH = 128


def presence(text: str) -> np.ndarray:
    """The features of all n-grams of one to three characters in the lower-cased text, with repeats."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    found, gram = [], np.zeros(len(codes), np.uint32)
    for n in range(min(3, len(codes))):
        gram = gram[: len(codes) - n] * np.uint32(1_000_003) + codes[n:] + np.uint32(1)
        found.append((gram * np.uint32(2_654_435_761)) >> np.uint32(17))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


@dataclass
class Classifier:
    languages: list[str]
    weights: np.ndarray  # features x languages

    def predict(self, texts: list[str]) -> np.ndarray:
        """A probability per text and language."""
        seen = np.zeros((len(texts), FEATURES), np.float32)
        for row, text in zip(seen, texts):
            row[presence(text)] = 1
        margins = seen @ self.weights / np.sqrt(np.maximum(seen.sum(1), 1))[:, None]
        odds = np.exp(4 * (margins - margins.max(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)


def fit(languages: np.ndarray, seen: np.ndarray) -> Classifier:
    """A classifier from rows of presence features and the language of each."""
    names = sorted(set(languages))
    marks = np.concatenate([np.flatnonzero(languages == n)[:LANDMARKS] for n in names])
    scaled = seen / np.sqrt(np.maximum(seen.sum(1), 1))[:, None]
    landmarks = scaled[marks]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    values = np.maximum(values, 1e-6)
    project = vectors / np.sqrt(values)  # from kernels against the landmarks to the space they span
    mapped = (scaled @ landmarks.T) @ project
    targets = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    weights = np.linalg.solve(mapped.T @ mapped + RIDGE * np.eye(len(marks)), mapped.T @ targets)
    return Classifier(names, (landmarks.T @ (project @ weights)).astype(np.float32))


def _presence_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bits = []
        for text in batch["text"]:
            row = np.zeros(FEATURES, np.uint8)
            row[presence(text)] = 1
            bits.append(np.packbits(row).tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "lang": batch["lang"], "bits": bits})


def learn_languages(documents: DataFrame) -> Classifier | None:
    """A classifier from about ``TRAINING_DOCUMENTS`` rows per ``lang``, or all, chosen by hashed ``doc_id``.

    Rows without a language or text are left out; with none left there is no classifier.
    """
    usable = documents.where("lang is not null and length(text) > 0")
    chosen = hashed_sample(usable.select("doc_id", "lang"), "doc_id", TRAINING_DOCUMENTS, "lang").distinct()
    texts = usable.join(chosen, ["doc_id", "lang"], "left_semi").select("doc_id", "lang", "text")
    rows = texts.mapInPandas(_presence_bits, "doc_id string, lang string, bits binary").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "doc_id", "bits"])  # the same landmarks from the same rows
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
    return fit(rows["lang"].to_numpy(str), np.unpackbits(bits, axis=1).astype(np.float32))


def identify(classifier: Classifier | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for NULL and texts without letters."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if classifier and t and any(map(str.isalpha, t))]
            for at in range(0, len(known), _BATCH):
                part = known[at : at + _BATCH]
                odds = classifier.predict([texts.iat[i] for i in part])
                for i, row in zip(part, odds):
                    langs[i], scores[i] = classifier.languages[row.argmax()], row.max()
            yield pd.DataFrame({"lang": langs, "score": scores})

    return predict(text)


def identify_languages(
    documents: DataFrame, classifier: Classifier | None, text_col: str = "text"
) -> DataFrame:
    """Every input row plus ``lang_pred`` and ``score``; input columns with these names are replaced."""
    rows = documents.select(F.struct("*").alias("_row"), identify(classifier, F.col(text_col)).alias("_found"))
    return rows.select(
        row_with(documents.columns, lang_pred=F.col("_found.lang"), score=F.col("_found.score"))
    )


def held_out() -> Column:
    """Whether a document is kept from learning, to test on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, by a classifier from the documents that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents.select("doc_id", "text"), learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
