"""The order fact kept current while the rows of customers, orders, lines and payments stream in.

One streaming query reads the four tables' arrivals as a union (each row tagged with its table,
its columns in a per-table struct) and a ``foreachBatch`` sink:

1. writes the micro-batch's rows into a folder of their own, partitioned by table and extract; a replayed
   micro-batch writes the same folder again, so no row counts twice;
2. applies, in ascending extract order, every extract that is complete and not yet applied, with the steps of
   the warehouse job: the customer dimension first (type 1, stable keys), then the order facts. An
   application adds only the rows that the extract holds, as a new version that readers see once it is whole.

Rows arrive in ascending landing order, so an extract is complete once every table has shown a
row of a later extract; ``flush`` applies the extracts still waiting when the input is known to
be complete. An extract whose kept orders lack a required value changes no orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martforge import schemas as S
from martforge.plans.job import missing_required, seed_mart, write_dimension, write_orders
from martforge.plans.mart import kept_rows
from martforge.plans.warehouse import Warehouse, empty_extracts
from martforge.sources.records import file_system

TABLES = ["customers", "orders", "order_items", "payments"]


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of all four tables: table name, extract id, landing time and a struct per table."""
    parts = []
    for t in TABLES:
        cols = [F.lit(t).alias("_table"), F.col(S.BATCH), F.col(S.LOADED)]
        for u in TABLES:
            body = F.struct(*[F.col(c) for c in S.CONTRACT_COLUMNS[u]]) if u == t else F.lit(None).cast(
                S.contract_schema(u)
            )
            cols.append(body.alias(u))
        parts.append(streams[t].select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class OrderFactSink:
    """Lands micro-batches and applies complete extracts to dim_customer and fact_orders.

    The sink is the warehouse's only writer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landed = f"{root.rstrip('/')}/landed"
        self.warehouse = Warehouse(spark, root)

    def fact_orders(self) -> DataFrame:
        return self.warehouse.mart_table("fact_orders")

    def dim_customer(self) -> DataFrame:
        return self.warehouse.mart_table("dim_customer")

    def _arrived(self, table: str, batch: str) -> DataFrame:
        """The landed rows of one table and extract; other partitions are not read."""
        stored = T.StructType([
            T.StructField(S.LOADED, T.TimestampType()), T.StructField(table, S.contract_schema(table)),
            T.StructField("_table", T.StringType()), T.StructField(S.BATCH, T.StringType()),
        ])
        rows = self.spark.read.schema(stored).parquet(self.landed)
        return rows.where((F.col("_table") == table) & (F.col(S.BATCH) == batch)).select(f"{table}.*", S.BATCH, S.LOADED)

    def _apply(self, batch: str) -> None:
        wh = self.warehouse
        seed_mart(wh)
        raw = empty_extracts(self.spark).map(lambda t, none: self._arrived(t, batch) if t in TABLES else none)
        version, tables = wh.new_version(), ["dim_customer"]
        write_dimension(wh, version, "dim_customer", raw.customers, F.lit(raw.orders.agg(F.max(S.LOADED)).first()[0]))
        if not missing_required(raw.orders):
            write_orders(wh, version, raw, kept_rows(raw.orders, "order_id"))
            tables.append("fact_orders")
        # Of a refused extract, the customers are known from here on.
        wh.publish("mart", version, tables, batch)

    def apply_complete(self, all_arrived: bool = False) -> None:
        """Apply every landed extract that is complete and not yet applied, in order."""
        # One row per table and extract: a short list.
        places = self.spark.read.schema(f"_table string, {S.BATCH} string").parquet(self.landed).distinct().collect()
        newest = {t: max((p[S.BATCH] for p in places if p["_table"] == t), default="") for t in TABLES}
        applied = {p.extract for p in self.warehouse.published}
        for batch in sorted({p[S.BATCH] for p in places} - applied):
            if not all_arrived and batch >= min(newest.values()):
                break
            self._apply(batch)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        # By table and extract, so that applying an extract reads its own rows only.
        batch.write.mode("overwrite").partitionBy("_table", S.BATCH).parquet(f"{self.landed}/epoch={epoch}")
        self.apply_complete()

    def flush(self) -> None:
        """Apply every landed extract not yet applied (the input is complete)."""
        files, path = file_system(self.spark, self.landed)
        if files.exists(path(self.landed)):
            self.apply_complete(all_arrived=True)


def start_order_fact(
    streams: dict[str, DataFrame], state_root: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    sink = OrderFactSink(streams["orders"].sparkSession, state_root)
    writer = tagged_union(streams).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
