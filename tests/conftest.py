"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="martforge-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="martforge-run-")


@pytest.fixture(scope="session")
def odd_complete(data_dir, tmp_path_factory) -> str:
    """The odd tables without orders lacking a required value, so that no extract fails and NULLs,
    repeats and unknown references elsewhere flow through the whole build."""
    import pyarrow.parquet as pq

    from martforge import schemas as S

    out = tmp_path_factory.mktemp("odd_complete")
    for source in (data_dir / "odd").glob("*.parquet"):
        table = pq.read_table(source)
        if source.stem == "shop_orders":
            for column in S.ORDER_REQUIRED:
                table = table.filter(table[column].is_valid())
        pq.write_table(table, out / source.name)
    return str(out)
