"""Keyed de-duplication: one whole row per key.

Written as a grouped ``max`` over a struct of the row rather than a ranking window. The aggregate
runs partially on the map side, so a key holding a large share of the rows (a shared guest
account, a best-selling product) is combined before the shuffle instead of landing whole in one
task, and the pick is deterministic: the greatest row by the preferred columns, then the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_one_per_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str] = (), count_as: str | None = None
) -> DataFrame:
    """One row per key, all columns kept in their order.

    ``prefer`` lists SQL expressions compared first, greatest wins and NULL loses. Remaining columns
    break ties, so exact repeats collapse and the choice is reproducible. ``count_as`` adds the number
    of input rows of each key.
    """
    first = {p: f"_p{i}" for i, p in enumerate(prefer)}  # a preferred column travels once, not again among the rest
    ranked = [f"{p} AS {name}" for p, name in first.items()]
    ranked += [f"`{c}`" for c in df.columns if c not in keys and c not in first]
    aggs = [F.expr(f"max(struct({', '.join(ranked)})) AS _row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    columns = [f"`{c}`" if c in keys else f"_row.`{first.get(c, c)}` AS `{c}`" for c in df.columns]
    return df.groupBy(*keys).agg(*aggs).selectExpr(*columns, *([count_as] if count_as else []))


def newest_per_key(df: DataFrame, key: str, seq: str) -> DataFrame:
    """The row with the greatest ``seq`` of each key, for rows that are unique on both together.

    No other column decides, so columns that the caller doesn't read are never shuffled. A key holds at most one
    row per ``seq``, so none is too frequent for one task.
    """
    newest = F.max(seq).over(Window.partitionBy(key))
    return df.withColumn("_newest", newest).where(F.col(seq) == F.col("_newest")).drop("_newest")
