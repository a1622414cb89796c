"""Erase customers' names and e-mail addresses from a warehouse for good.

Old versions of a table, a reload of an old extract and a rebuild from the raw layer could each bring erased values
back. So the ids of erased customers are recorded first, all later loads respect that record, and no stored version
from before the erasure is left.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.job import extract_ids, publish_tables, utc_now
from martforge.plans.mart import kept_rows, replay_dimension
from martforge.plans.warehouse import VERSION, Warehouse, new_warehouse_root
from martforge.session import tune
from martforge.sources.tables import read_extracts

_LOG = logging.getLogger(__name__)
_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def inactive_customers(orders: DataFrame, days: int) -> DataFrame:
    """The customers whose last order came more than ``days`` times 24 hours before the last order of all.

    Customers without a dated order aren't among them.
    """
    at = F.unix_micros("ordered_at")
    newest = orders.agg(F.max(at)).first()[0] or 0
    last = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max(at).alias("last"))
    return last.where(F.col("last") < newest - days * _MICROS_PER_DAY).select("customer_id")


def publish_customers(wh: Warehouse, customers: DataFrame) -> str:
    """Replace the published customer dimension; returns its version."""
    version = wh.new_version()
    wh.write("mart", "dim_customer", version, customers.select(*S.DIM_CUSTOMER_COLUMNS))
    publish_tables(wh, version, ["dim_customer"], complete=True)
    return version


def rebuild_customers(wh: Warehouse) -> None:
    """Build the customer dimension anew from the raw layer."""
    publish_customers(wh, replay_dimension(kept_rows(wh.raw("customers"), "customer_id"), "customers"))


def erase_customers(wh: Warehouse, ids: DataFrame) -> list[str]:
    """Set the names and addresses of the given customers to NULL in the raw layer and the mart.

    All else stays, surrogate keys included. Earlier states of both tables can't be read afterwards. A stopped
    erasure is completed by running it again. Returns the folders with older versions that other jobs wrote: they
    are not removed here and must be, for the erasure to be complete.
    """
    version = wh.new_version()
    ids.select("customer_id").write.parquet(f"{wh.root}/erased/customers/{VERSION}={version}")
    wh.publish("erased", version, ["customers"])

    raw = wh.new_version()
    wh.write("raw", "customers", raw, wh.without_erased(wh.raw("customers")))
    for extract in sorted({p.extract for p in wh.published if p.layer == "raw" and "customers" in p.tables}):
        wh.publish("raw", raw, ["customers"], extract)
    mart = publish_customers(wh, wh.without_erased(wh.mart_table("dim_customer")))

    left = wh.remove_versions("raw", "customers", but=raw) + wh.remove_versions("mart", "dim_customer", but=mart)
    if left:
        _LOG.warning("erased values may remain in versions of earlier jobs: %s", left)
    return left


def erase_inactive_customers(spark: SparkSession, folder: str, inactive_days: int = 365) -> DataFrame:
    """Store all customers, erase the inactive ones, then load every extract again and rebuild the dimension.

    One row per customer, as the rebuilt dimension holds them, with the number of their raw rows.
    """
    source, wh = read_extracts(tune(spark), folder), Warehouse(spark, new_warehouse_root(spark))

    def land_customers() -> None:
        staged = wh.stage({"customers": source.customers}, utc_now())
        for extract in extracts:
            wh.land(extract, staged)

    extracts = extract_ids(source)
    land_customers()
    rebuild_customers(wh)
    erase_customers(wh, inactive_customers(source.orders, inactive_days))
    land_customers()
    rebuild_customers(wh)
    raw_rows = wh.raw("customers").groupBy("customer_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    erased = wh.erased_customers().withColumn("erased", F.lit(True))
    return raw_rows.join(wh.mart_table("dim_customer"), "customer_id").join(erased, "customer_id", "left").select(
        "customer_id", F.coalesce("erased", F.lit(False)).alias("erased"), *S.DIM_CUSTOMER_ATTRS, "raw_rows"
    )
