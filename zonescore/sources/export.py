"""Comma-separated export for map tools.

Dialect: UTF-8, ``,`` between fields, one header line, ``\\n`` line ends.  A
field holding a comma, quote or line break is quoted and its quotes are
doubled; leading and trailing spaces are kept (Spark trims them on write
unless told otherwise); NULL is an empty unquoted field and an empty string
is ``""``.  Each task writes its own part file, so the export never passes
through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, the parser hands an unquoted empty field over as ``nullValue`` and a
# quoted ``""`` as ``emptyValue``, then turns whatever equals ``nullValue``
# into NULL.  A sentinel no exported text contains keeps the two apart.
_READ_NULL_SENTINEL = "\u0000<null>\u0000"
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "nullValue": _READ_NULL_SENTINEL, "emptyValue": "",
                    "multiLine": "true", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files under a new folder ``path``; raises if it exists or the write fails."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with their schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
