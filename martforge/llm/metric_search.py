"""Exact search for the vectors with the highest inner product, with M-trees.

Among vectors of one length, the highest inner product is the smallest distance. One more coordinate brings
all candidates to the same length (queries have 0 there), which turns the search into one in a metric space.

Every vector belongs to the region of the nearest of a bounded number of sampled vectors. Vectors of
neighbouring regions share a tree of about ``TREE_ROWS`` vectors, and a region with more than that, such as one
with very many copies, is spread over several trees. A query is sent only to trees with a region whose radius
can hold a result better than those that the sampled vectors already give it. Queries of
neighbouring regions travel in blocks of bounded size, and a tree goes only to blocks with a query for it.

A tree has pages of at most ``PAGE`` entries. An entry above the leaves has a routing vector, the radius that
covers everything below it, and its distance to the routing vector of its own page. A search opens the pages in
order of the least distance that anything in them can have, and ends when that exceeds its tenth best so far.
The stored distance to the page's routing vector rules out most entries without computing their own.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table, stored

TOP = 10
SCALE = 1024
ROUTING_VECTORS = 256
TREE_ROWS = 16_384
BLOCK_QUERIES = 4_096
#: Entries of a tree's page.
PAGE = 128
#: One row in this many, by id, is a query.
QUERY_EVERY = 100

_FOUND = "query_id long, vec_id long, score long"


def scaled_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v``, each component x as floor(1024 x); rows with a NULL or non-finite part are left out.

    Rows that repeat an id count once, with the smallest of their vectors.
    """
    finite = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return embeddings.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("v"),
    ).groupBy("id").agg(F.min("v").alias("v"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled with zeros, which add nothing to a product."""
    lengths = np.array(column.combine_chunks().value_lengths())
    flat = np.array(column.combine_chunks().flatten())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


@dataclass
class Space:
    """Distances between candidates that are all brought to one squared length, and from queries to them."""

    length2: float

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors as numbers whose products are exact: doubles, unless these would have to round."""
        return vectors.astype(float) if self.length2 < 2**53 else vectors

    def distances(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        rows, others = rows.astype(float), others.astype(float)
        last, own = (np.sqrt(np.maximum(self.length2 - (v * v).sum(1), 0)) for v in (rows, others))
        return np.sqrt(np.maximum(2 * (self.length2 - rows @ others.T - last[:, None] * own), 0))

    def from_queries(self, products: np.ndarray | float, query_length2: np.ndarray | float) -> np.ndarray:
        return np.sqrt(np.maximum(query_length2 + self.length2 - 2 * products, 0))

    def slack(self, query_length2: np.ndarray | float) -> np.ndarray:
        """More than rounding can amount to in a distance."""
        return 1e-6 * (1 + np.sqrt(query_length2 + self.length2))


@dataclass
class Page:
    """Entries in order of their distance to the page's own routing vector; leaves have ids in place of pages."""

    apart: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray | None = None
    radii: np.ndarray | None = None
    below: list[Page] = field(default_factory=list)


def build_page(ids: np.ndarray, vectors: np.ndarray, apart: np.ndarray, space: Space) -> Page:
    """An M-tree over vectors whose distances to the routing vector of its first page are ``apart``."""
    order = np.lexsort((ids, apart))
    ids, vectors, apart = ids[order], vectors[order], apart[order]
    if len(ids) <= PAGE:
        return Page(apart, vectors, ids)
    # Routing vectors are spread over the distances; each vector goes to the nearest.
    fanout = min(PAGE, -(-2 * len(ids) // PAGE))
    chosen = np.linspace(0, len(ids) - 1, fanout).astype(int)
    far = space.distances(vectors, vectors[chosen])
    nearest = far.argmin(1)
    groups = [np.flatnonzero(nearest == g) for g in range(fanout)]
    if max(map(len, groups)) > len(ids) // 2:  # mostly copies: near equal parts, whatever their distances
        groups = np.array_split(np.arange(len(ids)), fanout)
    entries = [(g, rows) for g, rows in enumerate(groups) if len(rows)]
    entries.sort(key=lambda e: apart[chosen[e[0]]])
    at = chosen[[g for g, _ in entries]]
    return Page(
        apart[at], vectors[at], radii=np.array([far[rows, g].max() for g, rows in entries]),
        below=[build_page(ids[rows], vectors[rows], far[rows, g], space) for g, rows in entries],
    )


def search_tree(
    root: Page, centre: np.ndarray, space: Space, query_id: int, query: np.ndarray, top: int, worst: float
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``top`` vectors of a tree, but for those that cannot be among all best.

    ``centre`` is the routing vector of the first page, and ``worst`` a score that the query's last result
    reaches at least.
    """
    length2 = float((query.astype(float) ** 2).sum())
    slack = space.slack(length2)

    def reach() -> float:
        return np.inf if worst == -np.inf else float(space.from_queries(worst, length2)) + slack

    ids, scores, limit = np.zeros(0, np.int64), np.zeros(0, np.int64), reach()
    queue, opened = [(0.0, 0, float(space.from_queries(float(centre @ query), length2)), root)], 0
    while queue:
        least, _, distance, page = heapq.heappop(queue)
        if least > limit:
            break
        gap = np.abs(page.apart - distance)
        if page.ids is None:
            rows = np.flatnonzero(gap - page.radii <= limit)
            far = space.from_queries((page.vectors[rows] @ query).astype(float), length2)
            for row, own, low in zip(rows, far, far - page.radii[rows]):
                if low <= limit:
                    opened += 1
                    heapq.heappush(queue, (float(low), opened, float(own), page.below[row]))
            continue
        rows = np.flatnonzero(gap <= limit)
        new = (page.vectors[rows] @ query).astype(np.int64)
        good = (page.ids[rows] != query_id) & (new >= worst)
        if good.any():
            ids, scores = np.append(ids, page.ids[rows][good]), np.append(scores, new[good])
            best = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[best], scores[best]
            if len(ids) == top and scores[-1] > worst:
                worst = int(scores[-1])
                limit = reach()
    return ids, scores


def highest_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``top`` highest inner products.

    Both frames have ``id`` and ``v``, whole numbers whose products fit a long; every query is a row of
    ``vectors`` and is not its own result. Ties go to the smaller id. With fewer candidates all are returned;
    without vectors or queries the result is empty.
    """
    spark = vectors.sparkSession
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, length2 = vectors.agg(F.max(F.size("v")), F.max(square)).first()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(ROUTING_VECTORS).toArrow()
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space, sampled, routing = Space(float(length2)), sample["id"].to_numpy(), _matrix(sample["v"], width)

    def route(batches):
        for batch in batches:
            far = space.distances(_matrix(pa.Table.from_batches([batch])["v"], width), routing)
            yield batch.append_column("region", pa.array(far.argmin(1), pa.int32())).append_column("far", pa.array(far.min(1)))

    routed = vectors.mapInArrow(route, "id long, v array<long>, region int, far double")
    found = routed.groupBy("region").agg(F.count("*"), F.max("far")).collect()  # at most ROUTING_VECTORS rows
    sizes, radii = np.zeros(len(routing), np.int64), np.full(len(routing), -np.inf)
    for region, size, radius in found:
        sizes[region], radii[region] = size, radius
    starts = np.concatenate([[0], np.cumsum(sizes)])
    first, last = starts[:-1] // TREE_ROWS, (starts[1:] - 1) // TREE_ROWS

    def send(batches):
        """Per query: a score that its last result reaches at least, and the trees that may hold better ones."""
        for batch in batches:
            ids, rows = batch["id"].to_numpy(), space.rows(_matrix(pa.Table.from_batches([batch])["v"], width))
            products = (rows @ space.rows(routing).T).astype(float)
            square = (rows.astype(float) ** 2).sum(1)[:, None]
            others = np.sort(np.where(sampled == ids[:, None], -np.inf, products), 1)
            worst = others[:, -top] if len(sampled) >= top else np.full(len(ids), -np.inf)
            far = space.from_queries(products, square)
            near = far - radii <= (space.from_queries(worst[:, None], square) + space.slack(square))
            trees = [
                np.unique(np.concatenate([np.arange(first[r], last[r] + 1) for r in np.flatnonzero(own)] or [[]])).astype("i4")
                for own in near
            ]
            yield pa.record_batch(
                [batch["id"], batch["v"], pa.array(worst), pa.array(far.argmin(1), pa.int32()), pa.array(trees, pa.list_(pa.int32()))],
                ["id", "v", "worst", "region", "trees"],
            )

    def answer(key, left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            rows = space.rows(_matrix(left["v"], width))
            root = build_page(left["id"].to_numpy(), rows, space.distances(rows, rows[:1])[:, 0], space)
            for query_id, query, worst in zip(
                right["id"].to_numpy(), space.rows(_matrix(right["v"], width)), right["worst"].to_numpy()
            ):
                ids, scores = search_tree(root, rows[0], space, query_id, query, top, worst)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def part(starts: np.ndarray, rows: int) -> Column:
        """Parts of about ``rows`` rows that keep a region together, or spread it if it is larger."""
        start = F.array(*[F.lit(int(n)) for n in starts])
        low, size = start[F.col("region")], start[F.col("region") + 1] - start[F.col("region")]
        return F.floor((low + F.pmod(F.xxhash64("id"), size)) / rows).cast("int")

    asked = stored(queries.mapInArrow(send, "id long, v array<long>, worst double, region int, trees array<int>"))
    asking = dict(asked.groupBy("region").count().collect())  # at most ROUTING_VECTORS rows
    blocks = np.cumsum([0] + [asking.get(r, 0) for r in range(len(routing))])
    asked = asked.select("id", "v", "worst", part(blocks, BLOCK_QUERIES).alias("block"), F.explode("trees").alias("tree"))
    needed = asked.select(*[F.col(c).alias(c) for c in ("tree", "block")]).distinct()
    candidates = routed.select("id", "v", part(starts, TREE_ROWS).alias("tree")).join(needed, "tree")
    found = candidates.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(answer, _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by id, among all others."""
    vectors = scaled_vectors(read_table(spark, folder, "embeddings"))
    return highest_products(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0))
