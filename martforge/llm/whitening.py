"""Whiten embeddings: project them on their main directions, each scaled to unit variance.

The directions are found by Chebyshev-filtered subspace iteration. A block of vectors Q is multiplied by the
covariance without ever forming it: each pass over the stored rows adds up centred XᵀXQ, task by task. A
polynomial of the covariance, evaluated by its three-term recurrence, damps everything in the unwanted part of
the spectrum and lets the wanted directions grow. QR and a Rayleigh-Ritz step then give eigenvalues and
vectors, and their residuals certify them; the iteration ends when these reach the precision of doubles. The
driver holds the block, a few columns as long as an embedding, and no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table, stored

SCALE = 256
COMPONENTS = 4
#: Columns of the block beyond the wanted ones; they speed up the iteration.
GUARDS = 20
DEGREE = 8
#: Largest residual of a certified direction, as a share of the greatest eigenvalue.
PRECISION = 1e-13
MAX_ROUNDS = 60


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``, the entries times ``scale`` rounded down.

    Left out are vectors that are NULL or empty, hold a NULL or non-finite entry, or differ in length from
    most of the others.
    """
    finite = F.forall("_v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    given = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("_v"))
    given = given.where(F.coalesce((F.size("_v") > 0) & finite, F.lit(False)))
    usual = given.groupBy(F.size("_v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    x = F.transform("_v", lambda c: F.floor(c * float(scale)).cast("long"))
    return given.where(F.size("_v") == (usual.d if usual else 0)).select("vec_id", x.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all batches of rows: each task adds up its own, Spark those of the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch))
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells, pa.int32()), pa.array(total.ravel()[cells])], ["cell", "part"])

    found = rows.select("x").mapInArrow(run, "cell int, part double").groupBy("cell").agg(F.sum("part"))
    total = np.zeros(int(np.prod(shape)))
    for cell, value in found.collect():  # one row per cell of the block
        total[cell] = value
    return total.reshape(shape)


@dataclass
class Whitening:
    """What the fit found: row count and exact sums of the distinct vectors, and their main directions."""

    n: int
    sums: list[int]
    values: np.ndarray  # eigenvalues, falling
    directions: np.ndarray  # a column each
    explained: np.ndarray  # shares of the total variance
    identity_error: float
    passes: int


def _exact_sums(rows: DataFrame) -> tuple[int, list[int]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch)
                small = np.abs(x).max() < 2**40  # then a batch can't pass 64 bits
                sums = [Decimal(int(s)) for s in (x if small else x.astype(object)).sum(0)]
                yield pa.record_batch(
                    [pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.decimal128(38)),
                     pa.array([len(x)] * len(sums), pa.int64())], ["i", "s", "n"],
                )

    found = rows.select("x").mapInArrow(run, "i int, s decimal(38,0), n long").groupBy("i").agg(F.sum("s"), F.sum("n"))
    sums = sorted(found.collect())
    return (sums[0][2] if sums else 0), [int(s[1]) for s in sums]


def _main_directions(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the covariance that ``times`` multiplies a block by."""
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(size, min(size, wanted + GUARDS))))[0]
    low, best = np.inf, np.inf
    for _ in range(MAX_ROUNDS):
        # Rayleigh-Ritz: the best directions within the block, from the product that the filter needs anyway.
        product = times(block)
        ritz, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        order = np.argsort(-ritz)
        ritz, block, product = ritz[order], block @ turn[:, order], product @ turn[:, order]
        residual = np.linalg.norm(product[:, :wanted] - block[:, :wanted] * ritz[:wanted], axis=0).max()
        stalled = residual >= best / 2 and residual <= 1e3 * PRECISION * ritz[0]
        if ritz[0] <= 0 or residual <= PRECISION * ritz[0] or stalled:
            return ritz[:wanted], block[:, :wanted]
        best = min(best, residual)
        # The unwanted spectrum ends between the last wanted value and the last of the block. Its lower end is
        # a guess: directions below it would grow, show up in the block and lower it.
        high = ritz[(wanted + len(ritz)) // 2]
        low = min(low, ritz[-1] - (high - ritz[-1]) / 2)
        low = max(min(low, 0.9 * high), 0.0)
        half, middle = (high - low) / 2, (high + low) / 2
        first = sigma = half / (ritz[0] - middle)
        before, now = block, (product - middle * block) * (sigma / half)
        for _ in range(DEGREE - 1):
            after = 1 / (2 / first - sigma)
            before, now = now, (times(now) - middle * now) * (2 * after / half) - sigma * after * before
            sigma = after
        block = np.linalg.qr(now)[0]
    raise ArithmeticError("the main directions could not be told apart to the precision of doubles")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The main directions of the distinct vectors ``x``; None without vectors.

    Directions without variance are left out, so there may be fewer than ``components``.
    """
    fit = stored(vectors.select("x").distinct())
    n, sums = _exact_sums(fit)
    if not n:
        return None
    mean, size, passes = np.array([s / n for s in sums]), len(sums), 0

    def times(block: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return _added_up(fit, part, block.shape) / n

    variance = _added_up(fit, lambda x: ((x - mean) ** 2).sum(keepdims=True)[0], (1,))[0] / n
    values, directions = _main_directions(times, size, min(components, size))
    some = values > 1e-12 * max(variance, 1e-300)
    values, directions = values[some], directions[:, some]
    scaled = directions / np.sqrt(values)
    spread = scaled.T @ times(scaled) if len(values) else np.zeros((0, 0))
    error = float(np.abs(spread - np.eye(len(values))).max(initial=0.0))
    return Whitening(n, sums, values, directions, values / max(variance, 1e-300), error, passes)


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Per vector and component (from 1): ``whitened``, with what the fit found beside it.

    ``deviation`` is the vector's squared distance from the mean times ``n`` squared, a whole number; NULL if
    it passes 64 bits.
    """
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, k = fitted.n, len(fitted.values)
        mean = np.array([s / n for s in fitted.sums])
        scaled = fitted.directions / np.sqrt(fitted.values)
        reach = max(map(abs, fitted.sums))
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch)
            small = (n * int(np.abs(x).max()) + reach) ** 2 * len(mean) < 2**63
            kind = np.int64 if small else object
            far = ((n * x.astype(kind) - np.array(fitted.sums, kind)) ** 2).sum(1)
            far = [int(v) if v < 2**63 else None for v in far]
            rows = len(x)
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))), np.tile(np.arange(1, k + 1), rows), np.full(rows * k, n),
                [v for v in far for _ in range(k)], ((x - mean) @ scaled).ravel(), np.tile(fitted.explained, rows),
                np.full(rows * k, fitted.identity_error),
            ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.record_batch([columns[0], *map(pa.array, columns[1:], kinds[1:])], [p.split()[0] for p in names.split(", ")])

    return vectors.select("vec_id", "x").mapInArrow(run, names)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four main directions."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))
