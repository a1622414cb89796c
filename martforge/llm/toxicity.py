"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, look-alike letters and digit substitutions to Latin letters, everything
else that is not a letter to a space. Terms are beginnings of words, or whole words, that labelled toxic
documents use far more often than clean ones; a stem stands for all its endings. Words that begin like a term
but are common in clean documents become exceptions that cancel it, as do phrases the caller gives. All terms
and exceptions are found in one pass over the text by an Aho-Corasick automaton, and the sum of their
weights, divided by the root of the text's length, is turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import SPACE_CLASS, hashed_sample, read_table, row_with, whole_text

#: Labelled documents the lexicon is learned from, at most about this many, chosen by hashed id.
TRAINING_DOCUMENTS = 20_000
#: A term occurs in at least this many toxic documents, however many there are, ...
MIN_TOXIC_DOCUMENTS = 4
#: ... its share there is at least this many times its share of the clean ones, ...
MIN_RATIO = 20.0
#: ... and a likelihood-ratio test tells the two shares apart: chance exceeds this about once in 100,000 terms.
MIN_EVIDENCE = 20.0
SHORTEST_TERM, LONGEST_TERM = 3, 10

# Letters of other scripts and signs that stand in for Latin letters, and the letters they look like.
_LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ԛ": "q", "ԝ": "w", "ɡ": "g", "ı": "i",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}


def _folding() -> dict[int, str]:
    table = {i: chr(i) if chr(i).isalpha() else " " for i in range(128)}
    table |= {0xFF41 + i: chr(97 + i) for i in range(26)}  # full-width letters
    table |= {ord(sign): letter for sign, letter in _LOOKALIKES.items()}
    return table | {i: "" for i in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible characters


_FOLDING = _folding()


def fold(text: str | None) -> str:
    """The folded text between two spaces, so that a term can begin or end with a word's edge."""
    return f" {(text or '').lower().translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Weights of terms and exceptions, and the logistic curve from their sum to a probability."""

    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, weight)
        if self.weights:
            found.make_automaton()
        return found


def _raw(automaton, text: str | None) -> float:
    folded = fold(text)
    total = sum(weight for _, weight in automaton.iter(folded)) if len(automaton) else 0.0
    return max(total, 0.0) / np.sqrt(1 + len(folded) / 100)


def raw_score(lexicon: Lexicon, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([_raw(automaton, t) for t in texts], dtype="float64")

    return score(text)


def _features(text: str) -> set[str]:
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(SHORTEST_TERM, min(len(word), LONGEST_TERM) + 1))
    return found


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update(_features(text))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame(
            {"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]}
        )


def _evidence(toxic: int, clean: int) -> Column:
    """The likelihood-ratio statistic of a term's toxic and clean documents against those of the whole."""

    def part(found: str, size: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (size / (toxic + clean))
        return F.when(F.col(found) > 0, F.col(found) * F.log(F.col(found) / expected)).otherwise(0.0)

    return 2 * (part("toxic", toxic) + part("clean", clean))


def _pick_terms(rows: list, toxic: int, clean: int) -> dict[str, float]:
    """The strongest terms, none of which begins like another; of equally strong ones the longest."""
    weighed = []
    for row in rows:
        weight = float(np.log((row.toxic + 0.5) / (toxic + 1)) - np.log((row.clean + 0.5) / (clean + 1)))
        if weight >= np.log(MIN_RATIO):
            weighed.append((row.toxic * weight, len(row.term.rstrip()), -len(row.term), row.term, weight))
    picked: dict[str, float] = {}
    beginnings: set[str] = set()
    for *_, term, weight in sorted(weighed, reverse=True):
        own = {term[:n] for n in range(1, len(term) + 1)}
        if term not in beginnings and not own & picked.keys():
            picked[term] = weight
            beginnings |= own
    return picked


def _fit_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a little shrinkage."""
    x = np.column_stack([scores, np.ones_like(scores)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + 0.01 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        w -= np.clip(step, -5, 5)
    return float(max(w[0], 0.0)), float(w[1])


def _one_per_copy_group(labelled: DataFrame) -> DataFrame:
    """One row per label and smallest hash of five words in a row, which near copies mostly share."""
    words = labelled.withColumn("words", F.split("text", f"[{SPACE_CLASS}]+"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 5)))
    groups = words.select("toxic", "text", F.array_min(hashes).alias("group")).groupBy("toxic", "group")
    return groups.agg(F.min_by("text", F.xxhash64("text")).alias("text"))  # the same one each time


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Near copies count once, so a text with many copies doesn't make its own words suspicious. Without both
    toxic and clean rows the lexicon is empty and calls everything clean.
    """
    usable = labelled.where("toxic in (0, 1)").select("toxic", whole_text("text").alias("text"))
    training = _one_per_copy_group(usable).persist()
    sizes = {int(r.toxic): r["count"] for r in training.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon()
    often = F.col("toxic") >= MIN_TOXIC_DOCUMENTS
    counts = (
        training.select("text", "toxic")
        .mapInPandas(_count_features, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(often | (F.col("clean") >= 3))
        .persist()
    )
    # Both lists are bounded by the words of the training documents.
    telling = counts.where(often & (_evidence(sizes[1], sizes[0]) >= MIN_EVIDENCE)).collect()
    weights = _pick_terms(telling, sizes[1], sizes[0])
    picked = counts.sparkSession.createDataFrame([(t,) for t in weights], "begin string")
    ends = F.sequence(F.lit(SHORTEST_TERM + 1), F.length("term"))
    harmless = (
        counts.where(F.col("term").endswith(" ") & (F.col("clean") >= 3))
        .where(F.col("clean") / sizes[0] > F.col("toxic") / sizes[1])
        .select("term", F.explode(F.transform(ends, lambda n: F.left("term", n))).alias("begin"))
        .join(picked, "begin", "left_semi")
        .select("term")
        .distinct()
        .collect()
    )
    for phrase in sorted(r.term for r in harmless) + [fold(e) for e in exceptions]:
        inside = sum(w * phrase.count(t) for t, w in weights.items() if w > 0)
        if inside:
            weights = weights | {phrase: weights.get(phrase, 0.0) - inside}
    lexicon = Lexicon(weights)
    seen = training.select("toxic", raw_score(lexicon, F.col("text")).alias("score")).toPandas()
    training.unpersist()
    counts.unpersist()
    lexicon.slope, lexicon.offset = _fit_curve(seen["score"].to_numpy(), seen["toxic"].to_numpy(float))
    return lexicon


def labelled_documents(documents: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """The texts of about ``TRAINING_DOCUMENTS`` labelled documents, or all, for whose ``doc_id`` ``usable`` holds."""
    chosen = hashed_sample(labels.where(usable & F.col("toxic").isNotNull()), "doc_id", TRAINING_DOCUMENTS)
    return documents.select("doc_id", "text").join(chosen.select("doc_id", "toxic"), "doc_id")


def score_toxicity(documents: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Every input row plus ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    NULL and empty texts get the score of a text without any term. Input columns with the names of the
    results are replaced.
    """
    exponent = raw_score(lexicon, F.col(text_col)) * lexicon.slope + lexicon.offset
    scored = documents.select(F.struct("*").alias("_row"), (1 / (1 + F.exp(-exponent))).alias("_score"))
    predicted = F.when(F.col("_score") >= 0.5, 1).otherwise(0)
    return scored.select(row_with(documents.columns, score=F.col("_score"), predicted=predicted))


def held_out() -> Column:
    """Whether a document is kept from learning, to test on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def flag_toxic(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a lexicon from the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(labelled_documents(documents, read_table(spark, folder, "labels"), ~held_out()))
    return score_toxicity(documents, lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")
