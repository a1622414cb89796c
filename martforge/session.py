"""Session settings the jobs rely on, applied only where the cluster left them unset."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings: adaptive execution re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed ones (one customer or product may hold a large share of rows).
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Enable adaptive execution settings the cluster has not set itself."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; a scratch folder only when none is set.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage, and a session without it
    is refused. The scratch fallback exists for local sessions (tests, a laptop) only.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="martforge-ckpt-")
    sc.setCheckpointDir(path)
    return path
