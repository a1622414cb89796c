"""The warehouse job: validate, land, build the mart, check, publish, reconcile and log, one extract at a time.

Every stage writes a new version into the warehouse (``plans.warehouse``) and publishes it all or nothing, so
a run stopped midway leaves the previous state readable and its start row logged as running. A mart version is
published only if its keys, references and required values pass the gate (``plans.guard``).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.operators.dedup import keep_one_per_key
from martforge.operators.merge import absent_rows, scd1_changes
from martforge.plans.checks import CHECK_NAMES, reconcile
from martforge.plans.guard import LINE_AMOUNTS, BrokenMart, broken_rules
from martforge.plans.mart import Mart, build_dim_date, kept_rows, line_facts, order_versions
from martforge.plans.runlog import run_log_latest_from
from martforge.plans.warehouse import Landing, Warehouse, at_once
from martforge.sources.contracts import check_file_contracts_from
from martforge.sources.tables import Extracts


class SchemaMismatchError(Exception):
    """A data file's columns differ from its table's contract."""


class NotNullViolation(Exception):
    """A kept row lacks a value the mart requires."""


class ReconciliationError(Exception):
    """Raw and mart disagree on at least one reconciliation check."""


class RunStopped(Exception):
    """The run was stopped on request (used to exercise restarts)."""


@dataclass(frozen=True)
class Rules:
    """Which rows of an extract a run applies, where the usual build takes them all."""

    keep_newer: bool = False  # leave alone what a later extract has loaded
    placed_lines: bool = False  # where an extract's rows for a line differ, take one whose order is in the mart


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# --- stages ------------------------------------------------------------------------------------


def contract_breaches(files: DataFrame) -> dict[str, str]:
    """Per extract with data files that break their contract: every such file and its columns."""
    bad = check_file_contracts_from(files).where(~F.col("ok"))
    breaches: dict[str, list[str]] = {}
    for r in bad.orderBy("table_name", "file_name").collect():
        breaches.setdefault(r.batch_id, []).append(
            f"{r.table_name}/{r.file_name}: missing {list(r.missing)}, unexpected {list(r.unexpected)}"
        )
    return {batch: f"extract {batch}: " + "; ".join(lines) for batch, lines in breaches.items()}


def newer_keys(wh: Warehouse, table: str, batch: str, of: DataFrame, state: int | None = None) -> DataFrame:
    """The keys of a mart table that an extract after ``batch`` has loaded, each once.

    A fact names its extract. A dimension row doesn't, so its raw rows in the extracts applied by then tell.
    """
    key, source = S.MART_KEYS[table], {"dim_customer": "customers", "dim_product": "products"}.get(table)
    if source is None:
        return wh.mart_table(table, state, of=of).where(F.col(S.BATCH) > batch).select(key)
    later = {p.extract for p in wh.published[:state] if p.layer == "mart" and p.extract and p.extract > batch}
    return wh.raw(source).where(F.col(S.BATCH).isin(sorted(later))).select(key).distinct()


def applied_rows(wh: Warehouse, table: str, batch: str, kept: DataFrame, rules: Rules) -> DataFrame:
    """The rows of an extract, one per key, that the rules let into a mart table."""
    return absent_rows(newer_keys(wh, table, batch, kept), kept, [S.MART_KEYS[table]]) if rules.keep_newer else kept


def lines_with_orders(lines: DataFrame, orders: DataFrame, rules: Rules) -> DataFrame:
    """One raw row per extract and line, with the day and buyer of its order; ``placed`` where ``orders`` hold that."""
    known = orders.withColumn("placed", F.lit(True))
    if not rules.placed_lines:
        return kept_rows(lines, "order_item_id").join(known, "order_id", "left")
    found = lines.join(known, "order_id", "left")
    return keep_one_per_key(found, [S.BATCH, "order_item_id"], prefer=["placed", S.LOADED])


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows that several jobs use: computed by the first of them and kept by the executors until the context ends."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_dimension(
    wh: Warehouse, version: str, table: str, source: DataFrame, changed_at: Column, batch: str = "",
    rules: Rules = Rules(),
) -> None:
    """Write the customers or products of an extract that are new to their dimension or changed."""
    natural, key, attrs = {
        "dim_customer": ("customer_id", "customer_key", S.DIM_CUSTOMER_ATTRS),
        "dim_product": ("product_id", "product_key", S.DIM_PRODUCT_ATTRS),
    }[table]
    kept = applied_rows(wh, table, batch, kept_rows(source, natural), rules)
    top = wh.rows("mart", table, wh.mart_versions(table)).agg(F.max(key)).first()[0]
    with held(source.select(natural).distinct()) as ids:
        ids.count()  # Spark then knows how few they are, and reads their rows without shuffling the dimension
        old = wh.mart_table(table, of=ids)
        changes = scd1_changes(old, kept, natural, key, attrs, changed_at.cast("timestamp"), max(top or 0, 0))
        wh.write("mart", table, version, changes)


def write_orders(wh: Warehouse, version: str, raw: Extracts, kept: DataFrame) -> None:
    """Write the order facts of an extract's kept orders, whose customers this version already holds."""
    customers = wh.mart_table("dim_customer", of=raw.orders, unpublished=version).withColumn("first_seq", F.lit(""))
    orders = order_versions(kept, raw.order_items, raw.payments, customers)
    wh.write("mart", "fact_orders", version, orders.select(*S.FACT_ORDERS_COLUMNS))


@contextmanager
def orders_of_lines(wh: Warehouse, lines: DataFrame, version: str) -> Iterator[DataFrame]:
    """The day and buyer of the order facts that an extract's lines name; ``version`` holds the extract's own orders.

    Most lines come with their order. Only the other orders are looked up in what earlier versions wrote. Their ids
    are counted before that, so that Spark knows how few they are and doesn't shuffle the whole fact table for them.
    """
    columns = ["order_id", "date_key", "customer_key"]
    own = wh.rows("mart", "fact_orders", [version]).select(columns)
    named = lines.where("order_id IS NOT NULL").select("order_id").distinct()
    with held(absent_rows(own, named, ["order_id"])) as elsewhere:
        found = elsewhere.count()
        yield own.unionByName(wh.mart_table("fact_orders", of=elsewhere).select(columns)) if found else own


def write_lines(wh: Warehouse, version: str, raw: Extracts, kept: DataFrame) -> None:
    """Write the line facts of an extract's kept lines that have an order; this version already holds their products."""
    products = wh.mart_table("dim_product", of=raw.order_items, unpublished=version)
    wh.write("mart", "fact_order_items", version, line_facts(kept.where("placed"), products).select(*S.FACT_ORDER_ITEMS_COLUMNS))


def missing_required(orders: DataFrame) -> dict[str, int]:
    """How many kept orders of an extract lack each value that an order fact can't do without; empty if none does.

    Where no raw row lacks one, no kept row does, and nothing is de-duplicated.
    """
    def lacking(rows: DataFrame) -> dict[str, int]:
        found = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in S.ORDER_REQUIRED]).first()
        return {c: found[c] for c in S.ORDER_REQUIRED if found[c]}

    return lacking(orders) and lacking(kept_rows(orders, "order_id"))


@dataclass(frozen=True)
class Applied:
    """What an extract brought to the fact tables, one raw row per key, and the facts that it wrote."""

    kept_orders: DataFrame
    kept_lines: DataFrame
    orders: DataFrame
    lines: DataFrame


def build_extract(wh: Warehouse, batch: str, now: dt.datetime, rules: Rules = Rules()) -> None:
    """Apply one landed extract to the published mart and publish all five tables together."""
    with applied_extract(wh, batch, now, rules):
        pass


@contextmanager
def applied_extract(wh: Warehouse, batch: str, now: dt.datetime, rules: Rules = Rules()) -> Iterator[Applied]:
    """As ``build_extract``, with the extract's kept rows at hand until the context ends, so that checks needn't find them again."""
    seed_mart(wh)
    raw, version = wh.raw_extracts(batch), wh.new_version()

    def write_days() -> None:
        known = wh.rows("mart", "dim_date", wh.mart_versions("dim_date"))
        wh.write("mart", "dim_date", version, absent_rows(known, build_dim_date(raw.orders), ["date_key"]))

    missing, *_ = at_once(
        lambda: missing_required(raw.orders), write_days,
        lambda: write_dimension(wh, version, "dim_customer", raw.customers, F.lit(now), batch, rules),
        lambda: write_dimension(wh, version, "dim_product", raw.products, F.lit(now), batch, rules),
    )
    if missing:
        raise NotNullViolation(f"orders of {batch} without a required value: {missing}")
    with held(applied_rows(wh, "fact_orders", batch, kept_rows(raw.orders, "order_id"), rules)) as kept_orders:
        write_orders(wh, version, raw, kept_orders)
        with orders_of_lines(wh, raw.order_items, version) as orders:
            kept = applied_rows(wh, "fact_order_items", batch, lines_with_orders(raw.order_items, orders, rules), rules)
            with held(kept) as kept_lines:
                write_lines(wh, version, raw, kept_lines)
                publish_tables(wh, version, extract=batch)
                yield Applied(kept_orders, kept_lines, *[wh.rows("mart", t, [version]) for t in ("fact_orders", "fact_order_items")])


def publish_tables(
    wh: Warehouse, version: str, tables: list[str] = S.MART_TABLES, extract: str | None = None, complete: bool = False,
    may_lack: tuple[str, ...] = LINE_AMOUNTS,
) -> None:
    """Publish a written version of mart tables if its rows keep all rules; else the mart stays as it was."""
    written = {t: wh.rows("mart", t, [version]) for t in tables}
    before = {t: [] if complete else wh.mart_versions(t) for t in ("dim_date", "dim_customer", "dim_product")}
    dimensions = {t: wh.rows("mart", t, [*versions, *[version] * (t in tables)]) for t, versions in before.items()}
    refuse_broken(written, dimensions, may_lack)
    wh.publish("mart", version, tables, extract, complete)


def refuse_broken(written: dict[str, DataFrame], dimensions: dict[str, DataFrame], may_lack: tuple[str, ...]) -> None:
    if broken := broken_rules(written, dimensions, may_lack):
        raise BrokenMart(broken)


def publish_mart(wh: Warehouse, mart: Mart, may_lack: tuple[str, ...] = LINE_AMOUNTS, stored: bool = False) -> None:
    """Replace the whole published mart by the given tables together, if they keep all rules.

    Tables that have to be computed are written first and checked as written. ``stored`` ones are cheap to read, so
    they are checked where they are, and a broken mart is refused before any of it is copied.
    """
    version, tables = wh.new_version(), {t: mart.table(t) for t in S.MART_TABLES}
    if stored:
        refuse_broken(tables, tables, may_lack)
    at_once(*[partial(wh.write, "mart", t, version, rows) for t, rows in tables.items()])
    if stored:
        wh.publish("mart", version, S.MART_TABLES, complete=True)
    else:
        publish_tables(wh, version, complete=True, may_lack=may_lack)


def seed_mart(wh: Warehouse) -> None:
    """Give a new warehouse its empty mart, which holds the Unknown members only."""
    if not wh.mart_versions("dim_date"):
        publish_mart(wh, wh.empty_mart())


def merge_versions(wh: Warehouse) -> None:
    """Write the current mart as one complete version, so that readers have nothing to merge any more."""
    publish_mart(wh, Mart(**wh.mart()))


def reconcile_extract(wh: Warehouse, batch: str, applied: Applied) -> list[dict]:
    """The six checks of an extract against the facts that carry its id, in their usual order."""
    rows = reconcile(
        applied.kept_orders, applied.kept_lines,
        applied.orders.where(F.col(S.BATCH) == batch), applied.lines.where(F.col(S.BATCH) == batch),
        wh.spark.range(1).select(F.lit(batch).alias(S.BATCH)),
    ).collect()
    checks = [{"check": r.check, "source": r.source, "mart": r.mart, "ok": r.ok} for r in rows]
    return sorted(checks, key=lambda c: CHECK_NAMES.index(c["check"]))


@contextmanager
def _timed(row: dict, column: str):
    began = time.perf_counter()
    yield
    row[column] = time.perf_counter() - began


def stage_extracts(wh: Warehouse, source: Extracts, batches: list[str]) -> dict[str, Landing]:
    """Write the source rows of the given extracts in one pass per table, ready to be landed one by one."""
    own = F.col(S.BATCH).isin(batches)
    return wh.stage({t: source.table(t).where(own) for t in S.SOURCE_TABLES}, utc_now())


def land_sources(wh: Warehouse, source: Extracts, batches: list[str]) -> dict[str, dict[str, int]]:
    """Write and publish the source rows of the given extracts; returns each one's row counts."""
    staged = stage_extracts(wh, source, batches)
    return {batch: wh.land(batch, staged) for batch in batches}


def run_extract(
    wh: Warehouse, batch: str, staged: dict[str, Landing], breach: str | None = None, clock=utc_now,
    stop_after_landing: bool = False, rules: Rules = Rules(),
) -> dict:
    """Land, build and reconcile one staged extract; returns its finish row in the run log.

    The run is its log row: appended when it starts, filled in stage by stage, and appended again
    when it ends. An extract with a ``breach`` of its column contracts lands nothing, a failed build
    leaves the mart as it was, failed checks leave it changed; each is logged and then raised.
    ``stop_after_landing`` ends the run between landing and the build without a finish row, as a
    killed run would.
    """
    row = {"run_id": wh.next_run_id(), "batch_id": batch, "load_method": "bulk", "status": "running",
           "started_at": clock()}
    wh.log(row)
    try:
        with _timed(row, "load_seconds"):
            if breach:
                raise SchemaMismatchError(breach)
            landed = wh.land(batch, staged)
            row["row_counts"] = [{"table_name": t, "rows": n} for t, n in landed.items()]
        if stop_after_landing:
            raise RunStopped(batch)
        with ExitStack() as until_checked:
            with _timed(row, "transform_seconds"):
                applied = until_checked.enter_context(applied_extract(wh, batch, clock(), rules))
            with _timed(row, "reconcile_seconds"):
                row["checks"] = reconcile_extract(wh, batch, applied)
        if wrong := [c["check"] for c in row["checks"] if not c["ok"]]:
            raise ReconciliationError(f"{batch}: failed checks {wrong}")
        row["status"] = "success"
    except RunStopped:
        raise
    except ReconciliationError:
        row |= {"status": "failed", "error": "reconciliation failed"}
        raise
    except Exception as e:
        row |= {"status": "failed", "error": f"{type(e).__name__}: {e}"}
        raise
    finally:
        if row["status"] != "running":
            row["finished_at"] = clock()
            wh.log(row)
    return row


def extract_ids(source: Extracts, files: DataFrame | None = None) -> list[str]:
    """Every extract id named by the source tables or the listing, ascending (one per extract)."""
    ids = [source.table(t).select(S.BATCH) for t in S.SOURCE_TABLES]
    ids += [] if files is None else [files.select(F.col("batch_id").alias(S.BATCH))]
    return sorted(r[0] for r in reduce(DataFrame.unionByName, ids).distinct().collect())


def run_all(wh: Warehouse, source: Extracts, files: DataFrame, batches: list[str] | None = None,
            stop_at: str | None = None, rules: Rules = Rules()) -> None:
    """Run extracts in ascending order; a failed run is logged and the next extract follows.

    All files are checked first, and the rows of all sound extracts are written together. The run of
    ``stop_at`` ends after landing.
    """
    batches = extract_ids(source, files) if batches is None else batches
    breaches = contract_breaches(files)
    staged = stage_extracts(wh, source, [b for b in batches if b not in breaches])
    for b in batches:
        try:
            run_extract(wh, b, staged, breaches.get(b), stop_after_landing=(b == stop_at), rules=rules)
        except (SchemaMismatchError, NotNullViolation, BrokenMart, ReconciliationError, RunStopped):
            continue


def run_summary(runs: DataFrame) -> DataFrame:
    """Per run's extract: status, error type, failed checks and rows landed (latest run per extract)."""
    cur = run_log_latest_from(runs)
    latest = cur.groupBy("batch_id").agg(F.max("run_id").alias("run_id"))
    cur = cur.join(latest, ["batch_id", "run_id"])
    failed = F.array_sort(F.transform(F.filter(F.coalesce("checks", F.array()), lambda c: ~c["ok"]),
                                      lambda c: c["check"]))
    landed = F.aggregate(F.coalesce("row_counts", F.array().cast(S.RUN_LOG_SCHEMA["row_counts"].dataType)),
                         F.lit(0).cast("long"), lambda acc, x: acc + x["rows"])
    return cur.select(
        "batch_id", "status",
        F.when(F.col("error").isNotNull(), F.substring_index("error", ":", 1)).alias("error_type"),
        failed.alias("failed_checks"),
        landed.alias("rows_landed"),
    )
