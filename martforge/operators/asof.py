"""As-of lookup over versioned rows: the latest version at or before a point in a sequence.

Spark has no as-of join. Joining every request to every earlier version would fan out, so the
lookup unions requests and versions, partitions by the key, orders by the sequence (versions
before requests at the same point) and carries the last version forward. Requests are reduced to
distinct (key, seq) pairs first, so a key's window holds at most two rows per sequence point,
however many detail rows share the key; callers join the answers back with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    requests: DataFrame,
    versions: DataFrame,
    key: str,
    seq: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """For each distinct (key, seq) of ``requests``: the values of the version with the greatest
    seq' <= seq. Requests with no such version are left out. ``versions`` must be unique on
    (key, seq)."""
    req = requests.select(key, seq).where(F.col(key).isNotNull()).distinct()
    req = req.select(key, seq, F.lit(1).alias("_side"), F.lit(None).alias("_v"))
    ver = versions.select(
        key, seq, F.lit(0).alias("_side"), F.struct(*[F.col(c) for c in value_cols]).alias("_v")
    )
    req = req.withColumn("_v", F.col("_v").cast(ver.schema["_v"].dataType))
    w = (
        Window.partitionBy(key)
        .orderBy(seq, "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        ver.unionByName(req)
        .withColumn("_v", F.last("_v", ignorenulls=True).over(w))
        .where((F.col("_side") == 1) & F.col("_v").isNotNull())
    )
    return found.select(key, seq, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def first_after(requests: DataFrame, rows: DataFrame, key: str, seq: str, into: str) -> DataFrame:
    """Every request with ``into``: the smallest seq above its own under which ``rows`` hold its key, else NULL.

    ``seq`` names a point that many rows share, such as an extract, so the points that hold one key are few
    and fit into one array per key. That leaves an equi-join, in which no request meets more than one row.
    """
    points = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(seq).alias("_points"))
    later = F.array_min(F.filter("_points", lambda point: point > F.col(seq)))
    return requests.join(points, key, "left").withColumn(into, later).drop("_points")


def asof_join(requests: DataFrame, versions: DataFrame, key: str, seq: str, value_cols: Sequence[str]) -> DataFrame:
    """Every request with the values of the version of its key with the greatest seq' <= seq, else NULLs.

    ``versions`` must be unique on (key, seq). As in ``first_after``, ``seq`` names a point that many rows share,
    so a key's versions fit into one array and requests are shuffled once, by the key.
    """
    version = F.struct(F.col(seq).alias("_seq"), *value_cols)
    history = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(version).alias("_history"))
    then = F.array_max(F.filter("_history", lambda v: v["_seq"] <= F.col(seq)))
    found = requests.join(history, key, "left").withColumn("_then", then)
    return found.select(*requests.columns, *[F.col(f"_then.{c}").alias(c) for c in value_cols], F.col("_then").isNotNull().alias("found"))
