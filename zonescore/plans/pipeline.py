"""Whole runs: rebuilding the six marts, and a refresh that sweeps the study
areas, appends what it found to both raw logs and rebuilds.

Each mart is written, then read back for the marts built on it, so every
later step starts from a stored table instead of re-running the chain above
it.  A refresh first stores the rows it will append (with their ids and run
time) in a folder of its run; appending adds only rows the logs still lack, so
resuming a failed run appends nothing twice and reuses the stored rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.functions import grid
from zonescore.operators.relational import global_row_number
from zonescore.plans import marts, search
from zonescore.sources import tables

MART_TABLES = ["stg_restaurants_data", "stg_hex_data", "bayes_metrics", "hex_kpis",
               "restaurants_competitiveness", "restaurant_points"]


def rebuild_marts(spark: SparkSession, sightings: DataFrame, contours: DataFrame, out_root: str,
                  database: str | None = None) -> DataFrame:
    """Rebuild the six marts under ``out_root`` from the raw logs; (table_name, row_count) per mart.

    With ``database`` they go to a new folder there, and the tables of that
    catalog database show the new marts once all six are finished.  Until then,
    and after a stopped rebuild, they show the old ones.
    """
    counts = []
    root = out_root if database is None else f"{out_root}/{uuid.uuid4().hex}"

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        counts.append((name, tables.replace_table(df, path)))
        return spark.read.parquet(path)

    staged = store("stg_restaurants_data", marts.stage_places(sightings))
    cells = store("stg_hex_data", marts.stage_cells(contours))
    metrics = store("bayes_metrics", marts.place_metrics(staged))
    kpis = store("hex_kpis", marts.cell_kpis_from_metrics(metrics))
    zones = store("restaurants_competitiveness", marts.zone_scores(kpis, cells))
    store("restaurant_points", marts.place_points(staged, zones))
    if database is not None:
        for name, _ in counts:
            tables.point_table(spark, f"{database}.{name}", f"{root}/{name}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_time(sightings: DataFrame, contours: DataFrame) -> dt.datetime:
    """Now, or just after the newest stored load time if that is later."""
    latest = [r[0] for r in (sightings.agg(F.max("inserted_at")).first(),
                             contours.agg(F.max("inserted_at")).first()) if r[0] is not None]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return max([now] + [t + dt.timedelta(microseconds=1) for t in latest])


def _number_after(df: DataFrame, log: DataFrame) -> DataFrame:
    """id = the log's largest id + rank of (area_id, probe_hex_id, place_rank)."""
    order = [F.col("area_id").asc(), F.col("probe_hex_id").asc(), F.col("place_rank").asc()]
    buckets = [(F.col("area_id"), False), (F.substring("probe_hex_id", 1, 12), False)]
    ranked = global_row_number(df, order, buckets, "_rank")
    base = log.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))
    return ranked.crossJoin(F.broadcast(base)).withColumn("id", F.col("_base") + F.col("_rank"))


def sweep_rows(rings: DataFrame, catalogue: DataFrame, sightings: DataFrame, contours: DataFrame,
               run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The contour and sighting rows one sweep of the study areas appends."""
    found = search.sweep_area(rings, catalogue).join(
        catalogue.select("id_location", "latitude", "longitude", "rating", "userratingcount",
                         "place_name", "hasdelivery"), "id_location")
    cell = grid.point_to_axial("latitude", "longitude")
    found = (found.withColumn("_cell", cell)
             .withColumn("hex_id", grid.axial_to_id("_cell.q", "_cell.r")))
    at = F.lit(run_time).cast("timestamp_ntz").alias("inserted_at")
    new_contours = _number_after(found, contours).select(
        "id", "hex_id", grid.contour_json(grid.axial_corners("_cell.q", "_cell.r")).alias("hex_contour"), at)
    new_sightings = _number_after(found.filter(F.col("place_name").isNotNull()), sightings).select(
        "id", "id_location", "latitude", "longitude", "rating", "userratingcount", "place_name",
        F.coalesce("hasdelivery", F.lit(False)).alias("hasdelivery"), "hex_id", at)
    return new_contours, new_sightings


def area_refresh(spark: SparkSession, rings: DataFrame, catalogue: DataFrame, sightings_paths: Sequence[str],
                 contours_paths: Sequence[str], marts_root: str, run_id: str) -> DataFrame:
    """Sweep, append contours then sightings, rebuild the marts; returns the new zone table.

    Each raw log is the union of its ``*_paths``; new rows are appended to
    the last one, so stored history can stay read-only and is never copied.
    The rows to append are stored under ``<marts_root>/_refresh/<run_id>``
    first; calling again with the same ``run_id`` after a failure resumes
    from them, and a new ``run_id`` starts a new sweep.
    """
    pending = f"{marts_root}/_refresh/{run_id}"
    if not (tables.is_stored(spark, f"{pending}/sightings") and tables.is_stored(spark, f"{pending}/contours")):
        sightings = tables.read_log(spark, sightings_paths, tables.PLACE_SIGHTINGS)
        contours = tables.read_log(spark, contours_paths, tables.CELL_CONTOURS)
        new_contours, new_sightings = sweep_rows(rings, catalogue, sightings, contours,
                                                 run_time(sightings, contours))
        new_contours.write.mode("overwrite").parquet(f"{pending}/contours")
        new_sightings.write.mode("overwrite").parquet(f"{pending}/sightings")
    tables.append_missing(spark, f"{pending}/contours", contours_paths[-1], tables.CELL_CONTOURS, "hex_id")
    tables.append_missing(spark, f"{pending}/sightings", sightings_paths[-1], tables.PLACE_SIGHTINGS, "id_location")
    rebuild_marts(spark, tables.read_log(spark, sightings_paths, tables.PLACE_SIGHTINGS),
                  tables.read_log(spark, contours_paths, tables.CELL_CONTOURS), marts_root)
    return spark.read.parquet(f"{marts_root}/restaurants_competitiveness")
