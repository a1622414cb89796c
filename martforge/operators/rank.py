"""Cut values that divide rows into equal parts by position, without a global sort of the rows.

A row's position is the number of rows with a strictly smaller value, so rows with equal values share
a part. Rows are first counted per distinct value, which combines a common value before the shuffle.
The distinct values are range-partitioned and stored, so that every later step sees the same ranges;
each range's row count gives its offset through a small running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_dir


def rows_below(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """Row counts ``n`` per group and distinct value, plus ``below``, the group's rows with a smaller value, and
    ``total``, all its rows. A group of any size is spread over many tasks."""
    spark = counts.sparkSession
    checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    stored = counts.repartitionByRange(ranges, *by, value).withColumn("range", F.spark_partition_id()).checkpoint()

    every = Window.partitionBy(*by)
    earlier = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy(*by, "range").agg(F.sum("n").alias("m")).select(  # a row per group and range
        *by, "range", F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("offset"), F.sum("m").over(every).alias("total")
    )
    smaller = Window.partitionBy(*by, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored.withColumn("inside", F.coalesce(F.sum("n").over(smaller), F.lit(0))).join(
        F.broadcast(offsets), [*by, "range"]
    )
    return placed.withColumn("below", F.col("offset") + F.col("inside")).drop("range", "offset", "inside")


def cut_values(df: DataFrame, columns: list[str], parts: int) -> dict[str, list[int]]:
    """Per whole-number column the smallest values with at least 1/parts, 2/parts, ... of all rows below.

    A cut that no value reaches is left out, so a row's part, from 0, is the number of cuts that its
    value has reached. NULLs are not ranked and not counted.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).cast("decimal(38,0)").alias("v")) for c in columns]))
    counts = df.select(values.alias("x")).select("x.*").where("v is not null").groupBy("col", "v").agg(F.count("*").alias("n"))
    cuts = rows_below(counts, ["col"], "v").groupBy("col").agg(
        *[F.min(F.when(F.col("below") * parts >= F.col("total") * k, F.col("v"))).alias(f"c{k}") for k in range(1, parts)]
    )
    found = {r["col"]: [int(v) for v in r[1:] if v is not None] for r in cuts.collect()}  # a row per column
    return {c: found.get(c, []) for c in columns}
