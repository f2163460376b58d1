"""Fixed schemas of the stored tables, and reading and writing them.

Raw tables are append-only logs; derived tables (marts) are rebuilt in full
and replaced.  Reading always applies the declared schema, so a file with an
unexpected layout fails early instead of flowing through with wrong types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACE_SIGHTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("userratingcount", T.IntegerType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("hasdelivery", T.BooleanType()),
    T.StructField("hex_id", T.StringType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

CELL_CONTOURS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hex_id", T.StringType()),
    T.StructField("hex_contour", T.StringType()),
    T.StructField("inserted_at", T.TimestampNTZType()),
])

PLACE_CATALOGUE = T.StructType([
    T.StructField("id_location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("userratingcount", T.IntegerType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("hasdelivery", T.BooleanType()),
    T.StructField("types", T.ArrayType(T.StringType())),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PROBE_REQUESTS = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_m", T.DoubleType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_seq", T.LongType()),
    T.StructField("probe_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

SEARCH_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    T.StructField("created_at", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "place_sightings": PLACE_SIGHTINGS,
    "cell_contours": CELL_CONTOURS,
    "place_catalogue": PLACE_CATALOGUE,
    "probe_requests": PROBE_REQUESTS,
    "search_responses": SEARCH_RESPONSES,
    "search_areas": SEARCH_AREAS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet`` with its fixed schema."""
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append a batch to a raw log; duplicates are kept, an empty batch adds nothing."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> int:
    """Replace a derived table with ``df`` and return the number of rows written.

    ``df`` must not read ``path`` itself; derived tables are built from the
    raw logs only.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the catalog table ``name`` show the Parquet folder ``path``; the folder it showed before stays."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
        return
    literal = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{literal}'")
    spark.catalog.refreshTable(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a write job committed ``path`` (its success marker is there)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def read_log(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """A raw log stored across several folders or files, read as one table."""
    existing = [p for p in paths if path_exists(spark, p)]
    if not existing:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*existing)


def append_missing(spark: SparkSession, pending_path: str, log_path: str, schema: T.StructType, key: str) -> None:
    """Append the stored pending rows that the log does not hold yet.

    Rows are told apart by id, ``key`` and load time, so neither rows of other
    writers nor a partly committed append hide rows that are still missing.
    """
    same = ["id", key, "inserted_at"]
    held = read_log(spark, [log_path], schema).select(*same)
    missing = spark.read.schema(schema).parquet(pending_path).join(held, same, "left_anti").checkpoint()
    if not missing.isEmpty():
        append_rows(missing.select(*schema.fieldNames()), log_path)
