"""Score texts for quality by attention over their passages.

A document is a bag of passages, and only the document is labelled. Every passage of the whole text is encoded
by surface features: its mix of signs, its words and their repeats. A small network learns from the documents'
labels which passages tell something (gated attention) and scores the weighted mean of the encoded passages.
A page that is fine but for one long run of debris is thus judged by that run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import hashed_sample, read_table, row_with, whole_text

#: Labelled documents the network is fitted on, at most about this many, chosen by hashed id.
TRAINING_DOCUMENTS = 10_000
#: Bytes of a passage. A text has up to MAX_PASSAGES of them; a longer text has longer ones, not more.
PASSAGE_BYTES = 500
MAX_PASSAGES = 64
HIDDEN = 12
ROUNDS, BATCH_DOCUMENTS, STEP = 40, 256, 0.01
GOOD_FROM = 0.3

# Kinds of bytes, each counted as a share of its passage: lower case, upper case, digits, white space, sentence
# signs, other ASCII signs, and bytes of characters beyond ASCII.
_KINDS = b"aA0 .#~"


def _kind(byte: int) -> int:
    sign = chr(byte)
    if byte > 127:
        return _KINDS[6]
    if sign.isalpha():
        return _KINDS[1] if sign.isupper() else _KINDS[0]
    return _KINDS[2] if sign.isdigit() else _KINDS[3] if byte <= 32 else _KINDS[4] if sign in ".,;:'\"-?" else _KINDS[5]


_TO_KIND = bytes(map(_kind, range(256)))
FEATURES = len(_KINDS) + 6


def _encode(passage: bytes) -> list[float]:
    kinds, words = passage.translate(_TO_KIND), passage.split()
    size, count = max(len(passage), 1), max(len(words), 1)
    counts = [kinds.count(k) for k in _KINDS]
    return [
        *(c / size for c in counts),
        sum(map(eq, words, words[1:])) / count,  # words that repeat the one before
        len(set(words)) / count,
        counts[5] / count,  # signs per word
        kinds.count(b" # ") / count,  # signs that stand alone
        min(len(words) and size / count, 30) / 10,
        np.log1p(len(passage)) / 6,
    ]


def encode_passages(text: bytes) -> list[list[float]]:
    """The features of all passages of a text; an empty text has one empty passage."""
    number = min(max(-(-len(text) // PASSAGE_BYTES), 1), MAX_PASSAGES)
    ends = [len(text) * i // number for i in range(number + 1)]
    return [_encode(text[a:b]) for a, b in zip(ends, ends[1:])]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Encoder, gated attention and the logistic layer on the weighted passages."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the passages of several documents, which begin at ``starts``."""
        w = self.weights
        x = (passages - self.mean) / self.scale
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        view, gate = np.tanh(hidden @ w["view"]), _sigmoid(hidden @ w["gate"])
        pull = (view * gate) @ w["attend"]
        pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), sizes))
        attention = pull / np.repeat(np.add.reduceat(pull, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * hidden, starts)
        score = _sigmoid(bag @ w["judge"] + w["base"])
        return {"x": x, "hidden": hidden, "view": view, "gate": gate, "attention": attention, "bag": bag, "score": score}

    def gradient(self, passages: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss of these documents changes with each weight."""
        w, starts = self.weights, np.concatenate([[0], np.cumsum(sizes)[:-1]])
        s = self.forward(passages, starts, sizes)
        wrong = (s["score"] - labels) / len(labels)
        to_bag = np.repeat(wrong, sizes)[:, None] * w["judge"]
        inner = (to_bag * s["hidden"]).sum(1)
        mean = np.repeat(np.add.reduceat(s["attention"] * inner, starts), sizes)
        to_pull = s["attention"] * (inner - mean)
        to_gated = to_pull[:, None] * w["attend"]
        to_view = to_gated * s["gate"] * (1 - s["view"] ** 2)
        to_gate = to_gated * s["view"] * s["gate"] * (1 - s["gate"])
        to_hidden = s["attention"][:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T
        to_hidden = to_hidden * (1 - s["hidden"] ** 2)
        return {
            "encode": s["x"].T @ to_hidden, "shift": to_hidden.sum(0), "view": s["hidden"].T @ to_view,
            "gate": s["hidden"].T @ to_gate, "attend": (s["view"] * s["gate"]).T @ to_pull,
            "judge": s["bag"].T @ wrong, "base": wrong.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray) -> Network:
    """A network from each document's encoded passages and its label, by Adam over shuffled batches."""
    draw, every = np.random.default_rng(3), np.concatenate(bags)
    small = lambda *shape: draw.normal(scale=0.3, size=shape)
    net = Network(every.mean(0), every.std(0) + 1e-3, {
        "encode": small(FEATURES, HIDDEN), "shift": np.zeros(HIDDEN), "view": small(HIDDEN, HIDDEN),
        "gate": small(HIDDEN, HIDDEN), "attend": small(HIDDEN), "judge": small(HIDDEN), "base": np.zeros(1),
    })
    first = {k: np.zeros_like(v) for k, v in net.weights.items()}
    second = {k: np.zeros_like(v) for k, v in net.weights.items()}
    steps = 0
    for _ in range(ROUNDS):
        order = draw.permutation(len(bags))
        for at in range(0, len(bags), BATCH_DOCUMENTS):
            chosen = order[at : at + BATCH_DOCUMENTS]
            sizes = np.array([len(bags[i]) for i in chosen])
            steps += 1
            for k, g in net.gradient(np.concatenate([bags[i] for i in chosen]), sizes, labels[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = STEP * np.sqrt(1 - 0.99**steps) / (1 - 0.9**steps)
                net.weights[k] = net.weights[k] * (1 - 1e-4) - rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return net


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [np.array(encode_passages(t.as_py()), "f4").tobytes() for t in batch["text"].cast(pa.binary())]
        yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(bags, pa.binary())], ["doc_id", "quality", "bag"])


def learn_quality(labelled: DataFrame) -> Network | float:
    """A network from rows with ``doc_id``, ``text`` and ``quality`` (0 or 1).

    Without both kinds of label it is their mean, or 0.5, as the score of every text.
    """
    usable = labelled.where("quality in (0, 1)").select(
        F.col("doc_id").cast("string"), whole_text("text").alias("text"), F.col("quality").cast("int")
    )
    found = usable.mapInArrow(_encoded, "doc_id string, quality int, bag binary").toPandas()
    found = found.sort_values(["doc_id", "bag"], ignore_index=True)  # the same network from the same rows
    if found["quality"].nunique() < 2:
        return float(found["quality"].mean()) if len(found) else 0.5
    bags = [np.frombuffer(b, "f4").reshape(-1, FEATURES).astype(float) for b in found["bag"]]
    return fit(bags, found["quality"].to_numpy(float))


def quality_score(model: Network | float, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if isinstance(model, float) or not len(texts):
                yield pd.Series([model] * len(texts), dtype="float64")
                continue
            bags = [encode_passages((t or "").encode("utf-8", "replace")) for t in texts]
            sizes = np.array([len(b) for b in bags])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            yield pd.Series(model.forward(np.array([p for b in bags for p in b]), starts, sizes)["score"])

    return score(text)


def labelled_documents(documents: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """The texts of about ``TRAINING_DOCUMENTS`` labelled documents, or all, for whose ``doc_id`` ``usable`` holds."""
    chosen = hashed_sample(labels.where(usable & F.col("quality").isNotNull()), "doc_id", TRAINING_DOCUMENTS)
    return documents.select("doc_id", "text").join(chosen.select("doc_id", "quality"), "doc_id")


def score_quality(documents: DataFrame, model: Network | float, text_col: str = "text") -> DataFrame:
    """Every input row plus ``score`` (0 to 1, higher is better) and ``predicted`` (1 from a score of 0.3).

    NULL texts are scored as empty ones. Input columns with the names of the results are replaced.
    """
    rows = documents.select(F.struct("*").alias("_row"), quality_score(model, F.col(text_col)).alias("_score"))
    predicted = F.when(F.col("_score") >= GOOD_FROM, 1).otherwise(0)
    return rows.select(row_with(documents.columns, score=F.col("_score"), predicted=predicted))


def held_out() -> Column:
    """Whether a document is kept from learning, to test on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a network from the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(labelled_documents(documents, read_table(spark, folder, "labels"), ~held_out()))
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
