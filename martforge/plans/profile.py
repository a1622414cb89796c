"""Profile every raw column of every extract: what structural checks can't see.

A column that is suddenly half empty, has a single value or lies far outside its usual range passes every type
and key check. Values are compared by a measure that all types have: numbers as they are, texts by their length,
instants by their microseconds since 1970 and truth values as 1 and 0.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import schemas as S
from martforge.operators.rank import rows_below
from martforge.plans.job import held
from martforge.plans.warehouse import new_warehouse_root
from martforge.session import tune
from martforge.sources.tables import Extracts, read_extracts

STEPS = 1000  # equal parts of a column's range, of which only those with a quartile are sorted
_MEASURES_SQL = {"string": "length({0})", "timestamp": "epoch_us({0})", "boolean": "CAST({0} AS INT)"}

# Reference SQL (tables registered as views under their own names).
PROFILE_RAW_COLUMNS_SQL = f"""
WITH cells AS ({" UNION ALL ".join(
    f"SELECT _batch_id, '{t}' AS table_name, '{f.name}' AS column_name, CAST({f.name} AS VARCHAR) AS v, "
    f"CAST({_MEASURES_SQL.get(f.dataType.simpleString(), '{0}').format(f.name)} AS BIGINT) AS m FROM shop_{t}"
    for t in S.SOURCE_TABLES for f in S.contract_schema(t).fields
)}),
placed AS (SELECT *, cume_dist() OVER (PARTITION BY _batch_id, table_name, column_name ORDER BY m) AS share
           FROM cells WHERE v IS NOT NULL),
quartiles AS (
  SELECT _batch_id, table_name, column_name, min(m) FILTER (share >= 0.25) AS q1, min(m) FILTER (share >= 0.75) AS q3
  FROM placed GROUP BY ALL
)
SELECT _batch_id, table_name, column_name, count(*) AS rows, count(*) - count(v) AS nulls,
       count(DISTINCT v) AS distinct_values, min(m) AS lowest, any_value(q1) AS lower_quartile,
       any_value(q3) AS upper_quartile, max(m) AS highest,
       count_if(2 * (CAST(q1 AS HUGEINT) - m) > 3 * (CAST(q3 AS HUGEINT) - q1)
                OR 2 * (CAST(m AS HUGEINT) - q3) > 3 * (CAST(q3 AS HUGEINT) - q1)) AS outliers
FROM cells LEFT JOIN quartiles USING (_batch_id, table_name, column_name) GROUP BY ALL
"""


def _measure(column: str, kind: T.DataType) -> Column:
    value = F.col(column)
    if isinstance(kind, T.StringType):
        value = F.char_length(value)
    elif isinstance(kind, T.TimestampType):
        value = F.unix_micros(value)
    return value.cast("long")


def value_counts(source: Extracts, table: str) -> DataFrame:
    """Per extract, column and measure: the table's rows ``n`` and how many ``different`` values have that measure.

    Only texts can share a measure and still differ, so only they are counted by value first.
    """
    columns = S.contract_schema(table).fields
    texts = [f.name for f in columns if isinstance(f.dataType, T.StringType)]
    others = [f for f in columns if f.name not in texts]
    rows, by = source.table(table), [S.BATCH, "column_name"]
    measures = rows.select(S.BATCH, *[_measure(f.name, f.dataType).alias(f.name) for f in others])
    counts = measures.unpivot(S.BATCH, [f.name for f in others], "column_name", "measure").groupBy(*by, "measure").agg(
        F.count("*").alias("n")).withColumn("different", F.lit(1).cast("long"))
    if texts:
        words = rows.unpivot(S.BATCH, texts, "column_name", "text").groupBy(*by, "text").agg(F.count("*").alias("n"))
        counts = counts.unionByName(words.groupBy(*by, _measure("text", T.StringType()).alias("measure")).agg(
            F.sum("n").alias("n"), F.count("*").alias("different")))
    return counts.withColumn("table_name", F.lit(table))


def quartiles_of(known: DataFrame, by: list[str]) -> DataFrame:
    """The lower and upper quartile of each group's measures beside their range, exactly and without sorting them all.

    ``known`` holds row counts ``n`` per group and measure, with the group's ``lowest`` and ``highest`` measure and
    its number of ``values``. Each group is cut into equally wide steps. Their row counts tell the steps that hold
    the quartiles, and only the measures of these are put in order, however many they are.
    """
    low, high, m = (F.col(c).cast("double") for c in ("lowest", "highest", "measure"))
    # Rounding never puts a larger measure into a lower step.
    stepped = known.withColumn("step", F.floor((m - low) / F.greatest(high - low, F.lit(1.0)) * STEPS))
    earlier = Window.partitionBy(*by).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = stepped.groupBy(*by, "values", "step").agg(F.sum("n").alias("held")).withColumn(  # at most STEPS + 1 rows a group
        "before", F.coalesce(F.sum("held").over(earlier), F.lit(0))
    )
    wanted = {"lower_quartile": F.col("values"), "upper_quartile": F.col("values") * 3}
    holds = [(F.col("before") * 4 < w) & ((F.col("before") + F.col("held")) * 4 >= w) for w in wanted.values()]
    near = stepped.join(F.broadcast(steps.where(reduce(or_, holds)).select(*by, "step", "before")), [*by, "step"])
    reached = (F.col("before") + F.col("below") + F.col("n")) * 4
    with held(near):
        placed = rows_below(near, [*by, "step"], "measure")
    return placed.groupBy(*by, "lowest", "highest").agg(
        *[F.min(F.when(reached >= w, F.col("measure"))).alias(name) for name, w in wanted.items()]
    )


def profile_raw_columns_from(source: Extracts) -> DataFrame:
    """One row per extract, table and column: rows, missing and distinct values, range, quartiles and outliers.

    The quartiles are the smallest measures that a quarter and three quarters of the values don't exceed. An
    outlier lies more than 1.5 times their distance outside them. A column without values has none of these.
    """
    spark, by = source.orders.sparkSession, [S.BATCH, "table_name", "column_name"]
    counted = reduce(DataFrame.unionByName, [value_counts(source, t) for t in S.SOURCE_TABLES])
    path = new_warehouse_root(spark, "profile")
    counted.write.parquet(path, compression="zstd")  # every measure below reads the counts, not the rows
    counts = spark.read.schema(counted.schema).parquet(path)

    has_value = F.col("measure").isNotNull()
    totals = counts.groupBy(*by).agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~has_value, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(has_value, F.col("different"))), F.lit(0)).alias("distinct_values"),
        F.min("measure").alias("lowest"), F.max("measure").alias("highest"),
    )
    bounds = totals.select(*by, "lowest", "highest", (F.col("rows") - F.col("nulls")).alias("values"))
    known = counts.where(has_value).select(*by, "measure", "n")
    quartiles = quartiles_of(known.join(F.broadcast(bounds), by), by)  # a row per extract and column
    # Found once per column: the least and the greatest measure in use that is no outlier's.
    low, high, lowest, highest = (F.col(c).cast("decimal(20,0)") for c in ("lower_quartile", "upper_quartile", "lowest", "highest"))
    reach = (high - low) * F.lit(1.5).cast("decimal(2,1)")
    usual = quartiles.select(
        *by, "lower_quartile", "upper_quartile", F.greatest(F.ceil(low - reach), lowest).cast("long").alias("_from"),
        F.least(F.floor(high + reach), highest).cast("long").alias("_to"),
    )
    outliers = known.join(F.broadcast(usual), by).groupBy(*by, "lower_quartile", "upper_quartile").agg(
        F.sum(F.when(F.col("measure").between(F.col("_from"), F.col("_to")), 0).otherwise(F.col("n"))).alias("outliers")
    )
    return totals.join(outliers, by, "left").select(
        *by, "rows", "nulls", "distinct_values", "lowest", "lower_quartile", "upper_quartile", "highest",
        F.coalesce("outliers", F.lit(0)).alias("outliers"),
    )


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile_raw_columns_from(read_extracts(tune(spark), folder))
