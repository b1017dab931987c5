"""Spark session defaults and the shared working folder.

Jobs that keep state between runs (backfilled panels, caches, saved models,
stream checkpoints) keep it under the shared folder the cluster names in
``spark.checkpoint.dir``.  A folder is only invented when that setting is
missing and Spark runs in local mode, which is the case in unit tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from
# runtime sizes (a small side becomes a broadcast, a skewed partition is
# split), and partitions are coalesced after small shuffles.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for one job; remove them once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "stationrain",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="stationrain-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from where the session has it."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))


def input_key(tables_dir: str) -> str:
    """A short stable name for a folder of input tables."""
    norm = tables_dir.rstrip("/")
    digest = hashlib.sha1(os.path.abspath(norm).encode() if "://" not in norm
                          else norm.encode()).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'tables'}-{digest}"


# Version of the layout and meaning of stored job state (backfilled panels,
# caches, published versions, models, stream checkpoints).  A change that
# makes old state unreadable or wrong bumps it, so jobs start afresh instead
# of resuming incompatible state.
STATE_VERSION = 4


def workspace(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for state derived from the tables in ``tables_dir``."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root, "stationrain", f"state-v{STATE_VERSION}", input_key(tables_dir), *parts])
