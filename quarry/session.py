"""Session settings and the shared work folder.

Every job that writes intermediate or output files puts them under the folder
the cluster names in ``spark.checkpoint.dir``, which is shared by all executors.
A job never invents a machine-local folder on a cluster: only a local-mode
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that make the jobs scale: adaptive execution re-plans joins and
# shuffle widths at run time, splits skewed join partitions, and broadcasts
# only sides whose measured size is under the threshold.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (the ingest's set of seen order ids) lives in RocksDB,
    # off the JVM heap, and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Shuffle partitions per available core when no count is set, and the least
# count. Adaptive execution merges small partitions after each shuffle but never
# splits a large one, so the starting count must scale with the cluster.
PARTITIONS_PER_CORE = 4
FEWEST_PARTITIONS = 200


def build_session(master: str | None = "local[*]", app: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Pass ``master=None`` to take the cluster's own master. Without an explicit
    ``shuffle_partitions`` a count already set (also in ``extra``) is kept; else it is ``PARTITIONS_PER_CORE`` times the
    cluster's default parallelism; size it from the largest shuffle instead
    (about one partition per 200 MB) when that is known.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if shuffle_partitions is None and not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(FEWEST_PARTITIONS, PARTITIONS_PER_CORE * cores)))
    return spark


@contextmanager
def use_utc(spark: SparkSession) -> Iterator[None]:
    """Read and write in UTC inside the ``with`` block; the session's own time zone returns after it."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the setting from the session. Only a local-mode session without the
    setting gets a temporary folder of its own (and registers it as the
    checkpoint folder); a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/quarry/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, for per-run databases and tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
