"""Running orders and revenue per business day, corrected by late and re-sent order rows.

Each order counts once, in its latest version: a row from the greatest extract id holding it.
A re-sent order therefore moves from its old day and amount to its new ones, whatever its age.

A ``foreachBatch`` sink keeps two tables, each with one folder per micro-batch:

* ``orders``: the version of every order that the micro-batch brought, if it beats all earlier ones;
* ``days``: the totals per calendar day. They are the previous micro-batch's, minus the versions that were
  beaten, plus those that beat them. That table has one row per day, so writing it again costs the
  calendar's size, not the data's.

Both depend on earlier folders only, so a replayed micro-batch writes the same folders again and counts once.
The version order within an extract is fixed (a row with a business date first, then landing time, order
instant and amount), so the counted row does not depend on how rows are split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martforge import schemas as S
from martforge.functions.expressions import business_date
from martforge.sources.records import file_system

# Compared from left to right, the greatest wins; ``day`` follows from the instant.
_VERSION = "struct<batch: string, has_day: boolean, loaded: timestamp, ordered: timestamp, total: bigint, day: date>"
_ORDERS = f"order_id bigint, latest {_VERSION}"
_DAYS = "business_date date, orders bigint, total_cents decimal(38,0)"


def order_versions(orders: DataFrame) -> DataFrame:
    """The best version of each order among the given rows."""
    version = F.struct(
        F.col(S.BATCH).alias("batch"), F.col("ordered_at").isNotNull().alias("has_day"), F.col(S.LOADED).alias("loaded"),
        F.col("ordered_at").alias("ordered"), F.coalesce("total_cents", F.lit(0)).cast("long").alias("total"),
        business_date("ordered_at").alias("day"),
    )
    return orders.groupBy("order_id").agg(F.max(version).alias("latest"))


class DailyRevenueSink:
    """Folds the orders of each micro-batch into the per-day table kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, table: str, columns: str, epochs: list[int]) -> DataFrame:
        if not epochs:
            return self.spark.createDataFrame([], columns)
        rows = self.spark.read.schema(columns).parquet(*[f"{self.root}/{table}/epoch={e}" for e in epochs])
        return rows.drop("epoch")

    def epochs(self) -> list[int]:
        """The micro-batches whose totals are written whole, ascending."""
        files, path = file_system(self.spark, self.root)
        done = files.globStatus(path(f"{self.root}/days/epoch=*/_SUCCESS")) or []
        return sorted(int(f.getPath().getParent().getName().removeprefix("epoch=")) for f in done)

    def current(self) -> DataFrame:
        return self._read("days", _DAYS, self.epochs()[-1:])

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        before = [e for e in self.epochs() if e < epoch]
        arrived = order_versions(batch)
        known = self._read("orders", _ORDERS, before).join(arrived.select("order_id"), "order_id", "left_semi")
        known = known.groupBy("order_id").agg(F.max("latest").alias("beaten"))
        better = arrived.join(known, "order_id", "left").where("beaten IS NULL OR latest > beaten")
        stored = f"{self.root}/orders/epoch={epoch}"
        better.write.mode("overwrite").parquet(stored)
        better = self.spark.read.schema(better.schema).parquet(stored)

        def part(version: str, sign: int) -> DataFrame:
            day, total = F.col(f"{version}.day"), F.col(f"{version}.total").cast("decimal(38,0)")
            return better.where(day.isNotNull()).select(
                day.alias("business_date"), F.lit(sign).cast("long").alias("orders"), (total * sign).alias("total_cents")
            )

        days = self._read("days", _DAYS, before[-1:]).unionByName(part("latest", 1)).unionByName(part("beaten", -1))
        days = days.groupBy("business_date").agg(
            F.sum("orders").alias("orders"), F.sum("total_cents").cast("decimal(38,0)").alias("total_cents")
        )
        days.where("orders <> 0").write.mode("overwrite").parquet(f"{self.root}/days/epoch={epoch}")


def start_daily_revenue(
    order_stream: DataFrame, state_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    sink = DailyRevenueSink(order_stream.sparkSession, state_root)
    writer = order_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_revenue(spark: SparkSession, state_root: str) -> DataFrame:
    """The per-day table as of the last whole micro-batch."""
    return DailyRevenueSink(spark, state_root).current()
