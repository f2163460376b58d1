"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonescore.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: what follows survives the loss of any executor
    without computing ``df`` again, and Spark plans later joins from the
    stored size.  The folder is left to the cluster's clean-up of its
    checkpoint folder, because the returned table is read lazily.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
