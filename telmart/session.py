"""Session construction and shared storage locations.

The library never picks machine-local scratch space on its own: stored tables,
streaming checkpoints and lineage cuts go under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing (a laptop or a unit
test) does :func:`ensure_work_dir` create a private folder for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on.  AQE re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions (one
# corporate account or one campaign may hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Twenty years of month folders are listed without starting a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per shuffle partition and per file split on a cluster: large
# enough to keep task overhead small, small enough that a task's sort and
# aggregation buffers fit in one executor core's share of memory.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(shuffle_bytes: int, executor_cores_total: int,
                 partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for a cluster job that shuffles about ``shuffle_bytes``.

    The initial shuffle partition count gives each partition about
    ``partition_bytes`` (at least two waves of tasks over all cores); AQE
    then coalesces small partitions at run time and splits skewed join
    partitions, so an over-estimate costs little.  Parquet splits are read in
    pieces of the same size.  Streams keep their state in RocksDB so large
    dedup and aggregation states stay off the JVM heap.
    """
    partitions = max(-(-int(shuffle_bytes) // partition_bytes), 2 * int(executor_cores_total), 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }

def build_session(master: str | None = None, app_name: str = "telmart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any.

    The setting itself comes first: it is the same in every session, while the context adds a
    part of its own that later sessions cannot find.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_work_dir(spark: SparkSession) -> str:
    """Return the shared work folder, creating a private one only when unset."""
    base = checkpoint_dir(spark) or tempfile.mkdtemp(prefix="telmart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder."""
    ensure_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([ensure_work_dir(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one run."""
    return work_path(spark, "telmart", f"{name}-{uuid.uuid4().hex[:12]}")


def local_path(path: str) -> str:
    """A local path without its ``file:`` scheme; a path in another store is an error."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    if "://" in path:
        raise ValueError(f"{path} is not a local folder")
    return os.path.abspath(path)
