"""Stored tables that are replaced or upserted as a whole.

A versioned table is a folder of snapshots ``v00000001``, ``v00000002``, ...;
a snapshot is complete once Spark has written its ``_SUCCESS`` marker, and
readers always use the newest complete one.  Writing the next snapshot
instead of overwriting in place lets a job read the current contents and
write the new ones in the same plan, and a failed write never damages the
snapshot readers see.  (A table format with MERGE support does the same job
on clusters that have one.)
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-supported file system)."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers of the complete snapshots under ``root``, ascending."""
    fs, hpath = file_system(spark, root)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and path_exists(spark, f"{root.rstrip('/')}/{name}/_SUCCESS"):
            versions.append(int(m.group(1)))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot, or None for a table never written."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1]))


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot and return it read back."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    target = version_path(root, (versions[-1] if versions else 0) + 1)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
