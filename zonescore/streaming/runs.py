"""Continuous versions of the staging, density, outcome, quarantine, zone and
ingest jobs on Structured Streaming.

Sources are folders (or glob patterns) where raw log files land, read with
the tables' fixed schemas.  Progress lives in each query's checkpoint
folder, so a stopped query restarts where it left off.

Staged places, staged cells and places per cell are kept by key (see
``zonescore.sources.keyed``): a micro-batch rewrites only the partitions that
hold its keys, and one replayed after a failure publishes what it had stored.

Results that change as a whole with every batch (zones, hourly totals) are
stored as numbered versions (see ``zonescore.sources.versioned``): micro-batch
``b`` writes version ``b + 1``, and a replay rewrites the same version.  Old
versions can be expired by the owner of the folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonescore.plans import history, ingest, marts
from zonescore.sources import keyed, tables, versioned


def stream_path(path: str) -> str:
    """A folder or pattern a file stream can watch; one file becomes a one-file pattern."""
    if path.endswith(".parquet") and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _version(spark: SparkSession, root: str, version: int, empty: Callable[[], DataFrame]) -> DataFrame:
    """Stored version ``version``; version 0 (before any batch) is the empty table."""
    if version == 0:
        return empty()
    return versioned.read_version(spark, root, version)


def _start(df: DataFrame, checkpoint: str, handler, available_now: bool, output_mode: str = "append"
           ) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


CELL_COUNTS = T.StructType([T.StructField("hex_id", T.StringType()), T.StructField("count_places", T.LongType())])


def _run(batch_id: int) -> str:
    return f"batch-{batch_id}"


def _moved(before: DataFrame, after: DataFrame) -> DataFrame:
    """By how much each cell's number of places changes when ``after`` replaces its partitions of ``before``."""
    replaced = before.join(F.broadcast(after.select("bucket").distinct()), "bucket", "left_semi")
    return (after.select("hex_id", F.lit(1).alias("d")).unionByName(replaced.select("hex_id", F.lit(-1).alias("d")))
            .groupBy("hex_id").agg(F.sum("d").alias("d")).filter("d != 0"))


def _add_counts(counts: DataFrame, delta: DataFrame) -> DataFrame:
    return counts.join(delta, "hex_id", "full_outer").select(
        "hex_id", (F.coalesce("count_places", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("count_places"))


def read_density(spark: SparkSession, root: str) -> DataFrame:
    """Places per cell as kept by ``stage_places_stream``; cells that all places left stay stored with 0."""
    return keyed.read_keyed(spark, root, CELL_COUNTS).filter("count_places > 0")


def stage_places_stream(spark: SparkSession, source: str, staged_root: str, checkpoint: str,
                        density_root: str | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None, buckets: int = keyed.BUCKETS) -> StreamingQuery:
    """Keep the staged-place table (and optionally places per cell) current as sightings land.

    Rows may arrive in any order; a late row with an older time never
    replaces a newer one, since each batch is merged with the same
    newest-wins rule as a full restage.  Counts per cell move by the
    difference between old and new rows; they are stored before the new rows
    replace the old, so a replayed batch counts no move twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        run = _run(batch_id)
        after = history.prepare_staged(spark, staged_root, batch, run, buckets=buckets)
        if density_root is not None:
            moved = _moved(keyed.read_buckets(spark, staged_root, history.STAGED_PLACES), after)
            keyed.prepare(spark, density_root, run, moved, "hex_id", CELL_COUNTS, _add_counts, buckets)
            keyed.publish(spark, density_root, run, CELL_COUNTS)
        keyed.publish(spark, staged_root, run, history.STAGED_PLACES)

    stream = read_log_stream(spark, source, tables.PLACE_SIGHTINGS, max_files_per_trigger)
    return _start(stream, checkpoint, handle, available_now)


def _hour(c: str) -> F.Column:
    return F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")


def response_outcomes_hourly_stream(spark: SparkSession, source: str, counts_root: str, checkpoint: str,
                                    available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of calls per (hour, outcome).

    There is deliberately no watermark: a call arriving late still counts
    in its own hour.  The state is one running total per (hour, outcome), so
    it grows with the covered time span, not with the number of calls.
    """
    stream = read_log_stream(spark, source, tables.SEARCH_RESPONSES, max_files_per_trigger)
    totals = (stream.select(_hour("requested_at").alias("hour"), ingest.outcome().alias("outcome"))
              .groupBy("hour", "outcome").agg(F.count(F.lit(1)).alias("responses")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = _version(spark, counts_root, batch_id,
                          lambda: spark.createDataFrame([], "hour timestamp_ntz, outcome string, responses bigint"))
        kept = before.join(batch.select("hour", "outcome"), ["hour", "outcome"], "left_anti")
        versioned.write_version(kept.unionByName(batch), counts_root, batch_id + 1)

    return _start(totals, checkpoint, handle, available_now, output_mode="update")


def rejected_places_stream(spark: SparkSession, source: str, quarantine: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None
                           ) -> StreamingQuery:
    """Append incomplete place elements of arriving responses to a quarantine folder.

    A stateless query into the file sink, whose commit log makes every
    micro-batch land exactly once.
    """
    stream = read_log_stream(spark, source, tables.SEARCH_RESPONSES, max_files_per_trigger)
    rejected = ingest.rejected_places(ingest.explode_places(stream))
    w = rejected.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(quarantine)


_PLACE = T.StructType(tables.PLACE_SIGHTINGS.fields)
_CONTOUR = T.StructType(tables.CELL_CONTOURS.fields)


def zone_scores_stream(spark: SparkSession, sightings_source: str, contours_source: str, out_root: str,
                       checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                       buckets: int = keyed.BUCKETS) -> StreamingQuery:
    """Keep the zone table current while both raw logs keep growing.

    Both logs feed one query (tagged and unioned), so each micro-batch
    upserts both staged tables and then rescores every zone from them:
    priors, moments and bounds are global, so any new row may move any zone.
    """
    places = read_log_stream(spark, sightings_source, tables.PLACE_SIGHTINGS, max_files_per_trigger).select(
        F.struct(*[F.col(f.name) for f in _PLACE.fields]).alias("place"), F.lit(None).cast(_CONTOUR).alias("contour"))
    cells = read_log_stream(spark, contours_source, tables.CELL_CONTOURS, max_files_per_trigger).select(
        F.lit(None).cast(_PLACE).alias("place"), F.struct(*[F.col(f.name) for f in _CONTOUR.fields]).alias("contour"))
    staged_root, cells_root, zones_root = f"{out_root}/staged_places", f"{out_root}/staged_cells", f"{out_root}/zones"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_places = batch.filter(F.col("place").isNotNull()).select("place.*")
        new_cells = batch.filter(F.col("contour").isNotNull()).select("contour.*")
        staged = history.upsert_staged(spark, staged_root, new_places, _run(batch_id), "places", buckets)
        cells_now = history.upsert_staged(spark, cells_root, new_cells, _run(batch_id), "cells", buckets)
        versioned.write_version(marts.zone_scores(marts.cell_kpis(staged), cells_now), zones_root, batch_id + 1)

    return _start(places.unionByName(cells), checkpoint, handle, available_now)


def ingest_responses_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    """Ingest landed responses into both raw logs and the quarantine, once each.

    Every micro-batch writes its own ``ingest_batch`` partition of each
    output with dynamic overwrite, so a replayed batch replaces what it
    wrote before instead of appending it again.  ids continue from the
    largest ids after the previous batch, kept as a one-row high-water mark
    per batch, so no batch re-reads the logs to number its rows; within a
    response they increase with array position.  Contours are written
    before places.
    """
    def write(df: DataFrame, path: str, batch_id: int) -> None:
        (df.withColumn("ingest_batch", F.lit(batch_id)).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 or not tables.path_exists(spark, f"{out_root}/_high_water/ingest_batch={batch_id - 1}"):
            base = spark.createDataFrame([(0, 0)], "sightings bigint, contours bigint")
        else:
            base = spark.read.parquet(f"{out_root}/_high_water").filter(F.col("ingest_batch") == batch_id - 1)
        s_base, c_base = base.first()[:2]
        load_time = ingest.load_time_now()
        elements = ingest.explode_places(batch).checkpoint(eager=True)
        contours = ingest.new_contours(elements, None, load_time).withColumn("id", F.col("id") + F.lit(c_base))
        places = ingest.new_sightings(elements, None, load_time).withColumn("id", F.col("id") + F.lit(s_base))
        write(ingest.fatal_responses(batch), f"{out_root}/quarantine/fatal_responses", batch_id)
        write(ingest.rejected_places(elements), f"{out_root}/quarantine/rejected_places", batch_id)
        write(contours, f"{out_root}/cell_contours", batch_id)
        write(places, f"{out_root}/place_sightings", batch_id)
        done_c = spark.read.parquet(f"{out_root}/cell_contours").filter(F.col("ingest_batch") == batch_id)
        done_s = spark.read.parquet(f"{out_root}/place_sightings").filter(F.col("ingest_batch") == batch_id)
        top = done_s.agg(F.max("id")).first()[0], done_c.agg(F.max("id")).first()[0]
        high = spark.createDataFrame([(top[0] or s_base, top[1] or c_base)], "sightings bigint, contours bigint")
        write(high, f"{out_root}/_high_water", batch_id)

    stream = read_log_stream(spark, source, tables.SEARCH_RESPONSES, max_files_per_trigger)
    return _start(stream, checkpoint, handle, available_now)


def await_run(query: StreamingQuery) -> None:
    """Wait for a query and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

