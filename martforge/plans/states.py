"""Compare two states of the mart, and rebuild it from the raw layer beside the one that is read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.job import NotNullViolation, build_extract, extract_ids, land_sources, publish_mart, utc_now
from martforge.plans.mart import replay_mart
from martforge.plans.warehouse import Warehouse, new_warehouse_root
from martforge.session import tune
from martforge.sources.tables import Extracts, read_extracts


def changed_rows(before: DataFrame, after: DataFrame, key: str, ignore: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Rows of two versions of a table that differ, matched by a unique key.

    ``change`` is ``removed``, ``added`` or ``changed``; ``changed_columns`` names the differing columns of
    a changed row in order. NULL equals only NULL.
    """
    values = sorted(c for c in before.columns if c != key and c not in ignore)
    sides = [df.select(key, F.struct(*values).alias(side)) for df, side in ((before, "_old"), (after, "_new"))]
    both = sides[0].join(sides[1], key, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new")))
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]
    change = F.when(F.col("_new").isNull(), "removed").when(F.col("_old").isNull(), "added").otherwise("changed")
    return both.select(
        F.col(key).cast("long").alias("row_id"), change.alias("change"),
        F.when(change == "changed", F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


def mart_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """The differing rows of all mart tables of two states."""
    tables = [
        changed_rows(before[t], after[t], key).select(F.lit(t).alias("table_name"), "*") for t, key in S.MART_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def changes_since(wh: Warehouse, state: int) -> DataFrame:
    """The differing rows of all mart tables between an earlier state and the present one.

    Where extracts only added versions since, no other key than theirs can differ, and the rest isn't compared.
    """
    before, after = {}, {}
    for table in S.MART_TABLES:
        written = wh.written_since(table, state)
        before[table] = wh.mart_table(table, state, of=written)
        after[table] = wh.mart_table(table) if written is None else written
    return mart_changes(before, after)


def store_mart(spark: SparkSession, source: Extracts) -> Warehouse:
    """A new warehouse with the raw rows of every extract and the mart after applying them all in order."""
    wh = Warehouse(tune(spark), new_warehouse_root(spark))
    land_sources(wh, source, extract_ids(source))
    publish_mart(wh, replay_mart(wh.raw_extracts()))
    return wh


def mart_snapshot_diff(spark: SparkSession, folder: str, batch: str = "snap_2025_06") -> DataFrame:
    """What applying one extract again changes in the mart of all extracts."""
    wh = store_mart(spark, read_extracts(spark, folder))
    before = wh.state()
    try:
        build_extract(wh, batch, utc_now())
    except NotNullViolation:
        pass  # the extract can't be applied, so the mart stays as it was
    return changes_since(wh, before)


def rebuild_mart(wh: Warehouse) -> DataFrame:
    """Build the mart anew from the raw layer as it stands, and publish it in place of the present one.

    Upserts never delete, so facts whose raw rows a corrected reload dropped stay in the mart until it is
    rebuilt. The old state stays readable. One row per table: its rows before and after, and the stale rows,
    whose keys the rebuilt table no longer has.
    """
    before = wh.mart()
    publish_mart(wh, replay_mart(wh.raw_extracts()))
    after, counts = wh.mart(), []
    for table, key in S.MART_KEYS.items():
        tagged = before[table].select(key, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
            after[table].select(key, F.lit(0).alias("old"), F.lit(1).alias("new"))
        )
        per_key = tagged.groupBy(key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        counts.append(per_key.select(
            F.lit(table).alias("table_name"), "old", "new", F.when(F.col("new") == 0, F.col("old")).otherwise(0).alias("stale")
        ).groupBy("table_name").agg(
            F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.sum("stale").alias("stale_rows")
        ))
    return reduce(DataFrame.unionByName, counts)


def rebuild_after_reload(source: Extracts, batch: str, orders: DataFrame) -> DataFrame:
    """Store all extracts and their mart, reload the raw orders of ``batch`` with ``orders``, and rebuild the mart."""
    wh = store_mart(source.orders.sparkSession, source)
    wh.land(batch, wh.stage({"orders": orders.withColumn(S.BATCH, F.lit(batch))}, utc_now()))
    return rebuild_mart(wh)
