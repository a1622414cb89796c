"""Hand-offs of raw rows to other systems: CSV for a bulk loader and per-extract snapshot folders, whole or drawn.

Each query writes into a new folder under the cluster's shared checkpoint folder and returns what
the receiving side would see: the CSV rows read back with the table's types, the manifests, or counts of the files' rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.session import checkpoint_dir, tune
from martforge.sources.exports import csv_round_trip, write_snapshot_folders
from martforge.sources.snapshots import part_files, read_parts
from martforge.sources.tables import Extracts, read_extracts, read_source


def new_output_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders written as headerless CSV and read back; equal to the input as a multiset."""
    tune(spark)
    orders = read_source(spark, folder, "orders")
    return csv_round_trip(spark, orders, new_output_folder(spark, "orders-csv"))


def write_snapshot_folder(spark: SparkSession, folder: str, max_rows: int = 100_000) -> DataFrame:
    """Every extract written as ``<batch_id>/<table>/part-*.parquet`` plus its manifest."""
    tune(spark)
    extracts = {t: read_source(spark, folder, t) for t in S.SOURCE_TABLES}
    return write_snapshot_folders(spark, extracts, new_output_folder(spark, "snapshots"), max_rows)


def is_drawn(order_id: Column, share: float, seed: int) -> Column:
    """Whether an order belongs to a random draw that holds each order with probability ``share``.

    The id and the seed alone decide, so every table draws the same orders without a join, in any row order. Rows
    without an order are never drawn.
    """
    steps = 1 << 53
    return order_id.isNotNull() & (F.pmod(F.xxhash64(F.lit(seed), order_id), F.lit(steps)) < F.lit(int(share * steps)))


def draw_orders(source: Extracts, share: float, seed: int) -> Extracts:
    """All rows of the drawn orders, with all rows of the customers and products that these name."""
    drawn = {t: source.table(t).where(is_drawn(F.col("order_id"), share, seed)) for t in ("orders", "order_items", "payments")}
    for table, key, naming in (("customers", "customer_id", "orders"), ("products", "product_id", "order_items")):
        drawn[table] = source.table(table).join(drawn[naming].select(key).distinct(), key, "left_semi")
    return Extracts(**drawn)


def rows_per_order(rows: Extracts) -> DataFrame:
    """Per order: its rows in each table, and the rows of the customers and products that it names, each once."""
    counts = [
        rows.table(t).groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
        for t, name in (("orders", "order_rows"), ("order_items", "line_rows"), ("payments", "payment_rows"))
    ]
    for table, key, naming, name in (("customers", "customer_id", "orders", "customer_rows"), ("products", "product_id", "order_items", "product_rows")):
        each = rows.table(table).groupBy(key).agg(F.count(F.lit(1)).alias(name))
        counts.append(rows.table(naming).select("order_id", key).distinct().join(each, key).select("order_id", name))
    names = [c.columns[-1] for c in counts]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.groupBy("order_id").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


def write_test_snapshot(spark: SparkSession, folder: str, share: float = 0.02, seed: int = 1) -> DataFrame:
    """A small snapshot for tests: randomly drawn orders with everything they refer to, faults and repeats included.

    Written like a full snapshot, a folder with a manifest per extract. Returns the drawn orders with the rows that
    the written files hold for them.
    """
    drawn = draw_orders(read_extracts(tune(spark), folder), share, seed)
    out = new_output_folder(spark, "test-snapshot")
    write_snapshot_folders(spark, {t: drawn.table(t).hint("rebalance", S.BATCH) for t in S.SOURCE_TABLES}, out)
    files = part_files(spark, out)
    return rows_per_order(Extracts(**{t: read_parts(spark, files, t) for t in S.SOURCE_TABLES}))
