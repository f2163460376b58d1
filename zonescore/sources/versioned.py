"""Tables kept as numbered versions under one folder (``<root>/v=<n>``).

Each version is written into its own folder and counts once its write job
has committed (its success marker is there); readers take the highest
committed version.  Writing version n never touches the version a job reads from, so
an upsert can read version n-1 and write version n safely, and rewriting the
same version n after a failure replaces it whole.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from zonescore.sources import tables

_VERSION = re.compile(r"v=(\d+)")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number, or None for a table never written.

    Only the version folders directly under ``root`` are listed, so the cost
    does not grow with the files inside them; a folder counts once it holds
    the marker its write job commits.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    found = []
    for status in fs.listStatus(path):
        m = _VERSION.fullmatch(status.getPath().getName())
        if status.isDirectory() and m and _committed(spark, f"{root}/{status.getPath().getName()}"):
            found.append(int(m.group(1)))
    return max(found) if found else None


def _committed(spark: SparkSession, folder: str) -> bool:
    return tables.path_exists(spark, f"{folder}/_SUCCESS")


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """One version, read from its own folder (no discovery over the other versions)."""
    return spark.read.parquet(f"{root}/v={int(version)}")


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else read_version(spark, root, v)


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as version ``version`` (an empty frame still leaves a readable, empty version)."""
    df.write.mode("overwrite").parquet(f"{root}/v={int(version)}")
