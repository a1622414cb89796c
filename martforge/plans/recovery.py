"""Bring back extracts that were rejected for their columns, once their files are corrected.

Later extracts have been applied in the meantime, so a recovered one fills gaps and replaces older rows only:
facts, customers and products that a later extract has loaded stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.guard import BrokenMart
from martforge.plans.job import (
    NotNullViolation,
    ReconciliationError,
    Rules,
    newer_keys,
    run_all,
    run_extract,
    run_summary,
    stage_extracts,
)
from martforge.plans.mart import build_dim_date
from martforge.plans.warehouse import Warehouse, new_warehouse_root
from martforge.session import tune
from martforge.sources.tables import Extracts, read_extract_files, read_extracts

_OUTCOMES = ["added", "replaced", "kept", "skipped"]
_SCHEMA = "batch_id string, table_name string, added bigint, replaced bigint, kept bigint, skipped bigint"


def rejected_runs(wh: Warehouse) -> list[str]:
    """The extracts whose latest run was refused for the columns of their files, ascending."""
    refused = run_summary(wh.runs()).where("error_type = 'SchemaMismatchError'")
    return sorted(r.batch_id for r in refused.select("batch_id").collect())


def recovery_outcome(wh: Warehouse, batch: str, before: int) -> DataFrame:
    """Per mart table, what became of the keys that a recovered extract holds.

    ``before`` is the state that its build started from. Each key is new to its table (``added``), replaces an
    older row (``replaced``, also where nothing changed), gives way to a newer one or an existing day (``kept``), or
    is a line without an order fact (``skipped``).
    """
    raw, counts = wh.raw_extracts(batch), []
    version = wh.mart_versions("fact_order_items")[-1]
    sources = dict(zip(S.MART_TABLES, [build_dim_date(raw.orders), raw.customers, raw.products, raw.orders, raw.order_items]))
    for table, key in S.MART_KEYS.items():
        own = sources[table].select(key).distinct()
        known = wh.mart_table(table, before, of=own).select(key)
        newer = known if table == "dim_date" else newer_keys(wh, table, batch, own, before)
        marked = own.join(known.withColumn("known", F.lit(True)), key, "left").join(newer.withColumn("newer", F.lit(True)), key, "left")
        outcome = F.when(F.col("newer"), "kept")
        if table == "fact_order_items":
            written = wh.rows("mart", table, [version]).select(key, F.lit(True).alias("written"))
            marked = marked.join(written, key, "left")
            outcome = outcome.when(F.col("written").isNull(), "skipped")
        outcome = outcome.when(F.col("known"), "replaced").otherwise("added")
        counts.append(marked.select(outcome.alias("outcome")).agg(
            F.lit(batch).alias("batch_id"), F.lit(table).alias("table_name"), *[F.count_if(F.col("outcome") == o).alias(o) for o in _OUTCOMES]
        ))
    return reduce(DataFrame.unionByName, counts)


def recover_extracts(wh: Warehouse, corrected: Extracts, batches: list[str]) -> DataFrame:
    """Land and apply corrected extracts in ascending order, each as a logged run of its own.

    One row per extract and mart table, see ``recovery_outcome``. An extract that can't be built gives no rows and
    leaves the mart as it was; failed checks are logged and leave it changed, as in every run.
    """
    staged, outcomes = stage_extracts(wh, corrected, batches) if batches else {}, []
    for batch in sorted(batches):
        before = wh.state()
        try:
            run_extract(wh, batch, staged, rules=Rules(keep_newer=True, placed_lines=True))
        except (NotNullViolation, BrokenMart):
            continue
        except ReconciliationError:
            pass
        outcomes += recovery_outcome(wh, batch, before).collect()  # one row per mart table
    return wh.spark.createDataFrame(outcomes, _SCHEMA)


def recover_rejected_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Run every extract, then recover those that were rejected for their columns."""
    source, wh = read_extracts(tune(spark), folder), Warehouse(spark, new_warehouse_root(spark))
    run_all(wh, source, read_extract_files(spark, folder), rules=Rules(placed_lines=True))
    return recover_extracts(wh, source, rejected_runs(wh))
