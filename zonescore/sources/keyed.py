"""Tables stored as partitions of key hashes, of which an upsert rewrites only those it touches.

An upsert has two steps.  ``prepare`` merges the new rows with the partitions
that hold their keys and stores the result under ``<root>/_runs/<run>``;
``publish`` then replaces these partitions of the table with Spark's dynamic
partition overwrite.  A run that was stopped is finished by calling both again
with the same run name: a stored result is published again, never merged
again.  The newest run has to be finished before the next one starts.  A
DataFrame of the table has to be read to its end before the next ``publish``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.sources import tables

# Partitions per table; a table keeps the number it was created with.
BUCKETS = 256


def run_path(root: str, run: str) -> str:
    return f"{root}/_runs/{run}"


def read_buckets(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows with their ``bucket``; no rows where nothing is stored."""
    with_bucket = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
    if not tables.path_exists(spark, path):
        return tables.empty_table(spark, with_bucket)
    return spark.read.schema(with_bucket).parquet(path)


def read_keyed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_buckets(spark, root, schema).drop("bucket")


def prepare(spark: SparkSession, root: str, run: str, rows: DataFrame, key: str, schema: T.StructType,
            merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Store the new content of every partition that holds a key of ``rows``; that content, with its ``bucket``.

    ``merge(stored, rows)`` gets the stored rows of these partitions only, and
    must return at least one row for each partition that had one.
    """
    target = run_path(root, run)
    if not tables.is_stored(spark, target):
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]  # no more than ``buckets`` numbers
        stored = read_buckets(spark, root, schema).filter(F.col("bucket").isin(touched)).drop("bucket")
        (merge(stored, rows).select(*schema.fieldNames()).withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(target))
    return read_buckets(spark, target, schema)


def publish(spark: SparkSession, root: str, run: str, schema: T.StructType) -> None:
    """Replace the partitions that ``prepare`` stored for ``run``; all others keep their files."""
    (read_buckets(spark, run_path(root, run), schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(root))
