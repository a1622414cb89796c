"""A warehouse on shared storage: ordinary Parquet tables partitioned by version.

``<root>/<layer>/<table>/version=<id>/`` holds the rows of one write; nothing is ever changed in place. What a
version wrote becomes visible, in all its tables at once, when its record appears in ``<root>/published``:

* layer ``raw``: an extract's rows are those of the newest version published for it;
* layer ``mart``: a version holds only the rows that it adds or changes, so publishing an extract costs what
  the extract holds, not what the mart holds. The current row of a key is the one of its newest version. A
  version published as ``complete`` replaces all before it, after which readers have nothing to merge.

A stopped job leaves rows without a record, which nobody reads, and earlier states stay readable. A warehouse
has one writer.

Layer ``erased`` lists customers whose names and addresses must not be stored any more (``plans.erasure``). Whatever
is landed later loses these values before it is written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge import schemas as S
from martforge.operators.dedup import newest_per_key
from martforge.plans.mart import Mart, replay_mart
from martforge.session import checkpoint_dir, tune
from martforge.sources.records import append_record, file_system, no_rows, read_records
from martforge.sources.tables import Extracts, conform

VERSION = "version"
PERSONAL = ["full_name", "email"]
_PUBLISHED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField(VERSION, T.StringType()),
    T.StructField("extract", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("complete", T.BooleanType()),
])


def new_warehouse_root(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def empty_extracts(spark: SparkSession) -> Extracts:
    return Extracts(**{t: no_rows(spark, S.raw_schema(t)) for t in S.SOURCE_TABLES})


def at_once(*jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so that their tasks fill the cluster together.

    The first failure is raised after every job has ended.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        running = [pool.submit(job) for job in jobs]
    return [job.result() for job in running]


@dataclass
class Landing:
    """Raw rows of one table, written but unpublished: their version and the row count of each extract."""

    version: str
    rows: dict[str, int]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = tune(spark)
        self.root = root.rstrip("/")
        self.published = sorted(read_records(spark, f"{self.root}/published", _PUBLISHED).collect())
        self._last_run_id: int | None = None
        self._written: set[str] = set()
        self._empty_mart: Mart | None = None

    # --- versions -----------------------------------------------------------------------------

    def new_version(self) -> str:
        """An unused version id; ids sort in the order of their publication."""
        return f"{len(self.published) + 1:08d}-{uuid.uuid4().hex[:8]}"

    def write(self, layer: str, table: str, version: str, rows: DataFrame) -> None:
        writer = rows.write
        if layer == "raw":  # each task writes the extracts it reads, so landing shuffles no rows
            writer = writer.partitionBy(S.BATCH)
        writer.parquet(f"{self.root}/{layer}/{table}/{VERSION}={version}", compression="zstd")
        self._written.add(f"{layer}/{table}/{VERSION}={version}")

    def rows(self, layer: str, table: str, versions: Iterable[str], batch: str | None = None) -> DataFrame:
        """All rows that the given versions wrote, with their version; of raw rows, only those of one extract if given."""
        schema = S.raw_schema(table) if layer == "raw" else self.empty_mart().table(table).schema
        stored, folder = T.StructType([*schema.fields, T.StructField(VERSION, T.StringType())]), f"{self.root}/{layer}/{table}"
        paths = [f"{folder}/{VERSION}={v}" for v in versions]
        if batch is not None:
            paths = [path for of_version in paths for path in self._extract_folders(of_version, batch)]
        if not paths:
            return no_rows(self.spark, stored)
        return self.spark.read.schema(stored).option("basePath", folder).parquet(*paths).select(*stored.names)

    def _extract_folders(self, folder: str, batch: str) -> list[str]:
        """The folder of one extract's rows in a raw version, if it has any; Spark escapes some characters in its name."""
        fs, path = file_system(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path(folder))]
        return [f"{folder}/{name}" for name in names if unquote(name) == f"{S.BATCH}={batch}"]

    def publish(self, layer: str, version: str, tables: Iterable[str], extract: str | None = None, complete: bool = False) -> None:
        """Make what a version wrote visible, in all the given tables together."""
        record = {"seq": len(self.published) + 1, "layer": layer, VERSION: version, "extract": extract,
                  "tables": list(tables), "complete": complete}
        append_record(self.spark, f"{self.root}/published", f"{record['seq']:08d}", record)
        self.published.append(Row(**record))

    def remove_versions(self, layer: str, table: str, but: str) -> list[str]:
        """Remove every stored version of a table but one, published or not; earlier states of it can't be read then.

        Only what this object wrote is removed. Returns the folders of earlier jobs, which their owner must remove.
        """
        fs, path = file_system(self.spark, self.root)
        stored = [s.getPath().getName() for s in fs.listStatus(path(f"{self.root}/{layer}/{table}"))]
        old = {f"{layer}/{table}/{name}" for name in stored if name.startswith(f"{VERSION}=") and name != f"{VERSION}={but}"}
        for folder in old & self._written:
            if not fs.delete(path(f"{self.root}/{folder}"), True):
                raise OSError(f"could not remove {folder}")
        return sorted(f"{self.root}/{folder}" for folder in old - self._written)

    # --- erased customers ---------------------------------------------------------------------

    def erased_customers(self) -> DataFrame:
        """The ids of all customers ever erased, each once."""
        paths = [f"{self.root}/erased/customers/{VERSION}={p.version}" for p in self.published if p.layer == "erased"]
        if not paths:
            return self.spark.createDataFrame([], "customer_id long")
        return self.spark.read.schema("customer_id long").parquet(*paths).distinct()

    def without_erased(self, customers: DataFrame) -> DataFrame:
        """Customer rows, with the names and addresses of erased customers set to NULL."""
        if not any(p.layer == "erased" for p in self.published):
            return customers
        marked = customers.join(self.erased_customers().withColumn("_erased", F.lit(True)), "customer_id", "left")
        kept = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in PERSONAL}
        return marked.withColumns(kept).select(customers.columns)

    # --- raw layer ----------------------------------------------------------------------------

    def raw(self, table: str, batch: str | None = None) -> DataFrame:
        own = {p.extract: p.version for p in self.published if p.layer == "raw" and table in p.tables}
        if batch is not None:  # its own folder alone, so that Spark plans joins by the size of this extract
            return self.rows("raw", table, [own[batch]] if batch in own else [], batch).drop(VERSION)
        rows = self.rows("raw", table, sorted(set(own.values())))
        if own:  # a condition on folder names alone: other extracts are not read
            extracts: dict[str, list[str]] = {}
            for b, v in own.items():
                extracts.setdefault(v, []).append(b)
            rows = rows.where(reduce(or_, [(F.col(VERSION) == v) & F.col(S.BATCH).isin(bs) for v, bs in extracts.items()]))
        return rows.drop(VERSION)

    def raw_extracts(self, batch: str | None = None) -> Extracts:
        return Extracts(**dict(zip(S.SOURCE_TABLES, at_once(*[partial(self.raw, t, batch) for t in S.SOURCE_TABLES]))))

    def stage(self, tables: dict[str, DataFrame], loaded_at: dt.datetime) -> dict[str, Landing]:
        """Write the rows of all extracts in ``tables`` in one pass per table, without publishing them."""
        version = self.new_version()

        def write(table: str) -> Landing:
            rows = self.without_erased(tables[table]) if table == "customers" else tables[table]
            rows = rows.withColumn(S.LOADED, F.lit(loaded_at).cast("timestamp"))
            self.write("raw", table, version, conform(rows, S.raw_schema(table)))
            written = self.rows("raw", table, [version])
            return Landing(version, dict(written.groupBy(S.BATCH).count().collect()))  # one row per extract

        return dict(zip(tables, at_once(*[partial(write, t) for t in tables])))

    def land(self, batch: str, staged: dict[str, Landing]) -> dict[str, int]:
        """Publish one extract's staged rows of each table together; returns row counts.

        They replace what the extract had in these tables, also where no row is staged for it.
        """
        self.publish("raw", next(iter(staged.values())).version, staged, batch)
        return {t: landing.rows.get(batch, 0) for t, landing in staged.items()}

    # --- mart ---------------------------------------------------------------------------------

    def empty_mart(self) -> Mart:
        """The mart of no extracts (Unknown members only); planned once, it gives table schemas."""
        if self._empty_mart is None:
            self._empty_mart = replay_mart(empty_extracts(self.spark))
        return self._empty_mart

    def state(self) -> int:
        """A number for what is published now; ``mart`` reads it back later."""
        return len(self.published)

    def mart_versions(self, table: str, state: int | None = None) -> list[str]:
        """The published versions that make up a mart table."""
        found: list[str] = []
        for p in self.published[:state]:
            if p.layer == "mart" and table in p.tables:
                found = [p.version] if p.complete else [*found, p.version]
        return found

    def mart_table(
        self, table: str, state: int | None = None, of: DataFrame | None = None, unpublished: str | None = None
    ) -> DataFrame:
        """A mart table as published now or in an earlier state; before the first build, the empty one.

        ``of`` narrows it to the keys that the given rows hold, before anything is merged. A version being
        written reads its own rows by naming itself in ``unpublished``.
        """
        versions, key = self.mart_versions(table, state), S.MART_KEYS[table]
        if not versions and not unpublished:
            return self.empty_mart().table(table)
        versions += [unpublished] if unpublished else []
        rows = self.rows("mart", table, versions)
        if of is not None:
            rows = rows.join(of.select(key).distinct(), key, "left_semi")
        if len(versions) > 1:
            rows = newest_per_key(rows, key, VERSION)
        return rows.select(*self.empty_mart().table(table).columns)

    def written_since(self, table: str, state: int) -> DataFrame | None:
        """The current rows of the keys that a mart table got since an earlier state; None if it was replaced as a whole."""
        old, now = self.mart_versions(table, state), self.mart_versions(table)
        if not old or now[:len(old)] != old:
            return None
        rows, added = self.rows("mart", table, now[len(old):]), len(now) - len(old)
        return (newest_per_key(rows, S.MART_KEYS[table], VERSION) if added > 1 else rows).drop(VERSION)

    def mart(self, state: int | None = None) -> dict[str, DataFrame]:
        self.empty_mart()
        return dict(zip(S.MART_TABLES, at_once(*[partial(self.mart_table, t, state) for t in S.MART_TABLES])))

    def register_views(self) -> None:
        """Make every stored table readable by name in SQL: raw_<table>, the mart's tables and run_log."""
        for t in S.SOURCE_TABLES:
            self.raw(t).createOrReplaceTempView(f"raw_{t}")
        for name, table in self.mart().items():
            table.createOrReplaceTempView(name)
        self.runs().createOrReplaceTempView("run_log")

    # --- run log ------------------------------------------------------------------------------

    def log(self, row: dict) -> None:
        append_record(self.spark, f"{self.root}/runs", f"{row['run_id']:012d}-{row['status']}", row)

    def runs(self) -> DataFrame:
        return read_records(self.spark, f"{self.root}/runs", S.RUN_LOG_SCHEMA)

    def next_run_id(self) -> int:
        """One above the highest logged run id; read from the log once, then counted (one writer)."""
        if self._last_run_id is None:
            self._last_run_id = self.runs().agg(F.max("run_id")).first()[0] or 0
        self._last_run_id += 1
        return self._last_run_id


def stored_mart(spark: SparkSession, mart: Mart) -> Mart:
    """The mart's tables written once and read from there, for jobs that use each of them several times."""
    wh = Warehouse(spark, new_warehouse_root(spark, "mart"))
    version = wh.new_version()
    at_once(*[partial(wh.write, "mart", t, version, mart.table(t)) for t in S.MART_TABLES])
    return Mart(**{t: wh.rows("mart", t, [version]).drop(VERSION) for t in S.MART_TABLES})
