"""Surrogate keys: dense, positive, stable integers for new natural keys.

Keys are numbered in the order (group, hash of the natural key, natural key), where ``group`` is the extract
that first brought the key. The rows are dealt into ranges of the hash; a small table of row counts per group
and range gives each range its offset, and rows are numbered inside their range. Ranges keep the order, so the
number of ranges follows the session's shuffle partitions without changing any key. There is no global sort and
no single-task window over data rows, and a recomputed task yields the same keys. Applying extracts one at a
time with ``base`` = current maximum gives exactly the keys that numbering all extracts at once gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_keys(
    new_keys: DataFrame,
    natural_key: str,
    key_col: str,
    group_col: str | None = None,
    base: Column | int = 0,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = base + dense number of each row of ``new_keys`` (one row per natural key)."""
    group = [group_col] if group_col else []
    ranges = ranges or 4 * int(new_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The hash as a share of its own range: a larger hash never falls into a lower range.
    share = F.xxhash64(natural_key).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    df = new_keys.withColumn("_range", F.floor(share * ranges).cast("int"))
    counts = df.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    # At most groups x ranges rows, so a global running sum is cheap.
    running = Window.orderBy(*group, "_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_range", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_range").orderBy(F.xxhash64(natural_key), natural_key)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (
        df.join(F.broadcast(offsets), [*group, "_range"])
        .withColumn(key_col, (base_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_range", "_offset")
    )
