"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables (``<data_dir>/<table>.parquet``) and returns the result DataFrame.

The jobs read the whole tables and leave planning to Catalyst; the
``DataFrame -> DataFrame`` operators they compose live in ``zonescore.plans``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators import polygons
from zonescore.plans import (adaptive, areas, audit, chains, foresight, history, ingest, listings, marts, neighbourhood,
                             periods, pipeline, reports, search, segments, sketches, upkeep)
from zonescore.session import ensure_checkpoint_dir, scratch_dir
from zonescore.sources import export
from zonescore.sources import responses as responses_source
from zonescore.sources import versioned
from zonescore.sources.tables import (CELL_CONTOURS, PLACE_SIGHTINGS, append_rows, is_stored, read_log, read_table,
                                      table_path)
from zonescore.streaming import runs


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stage_places(read_table(spark, data_dir, "place_sightings"))


def _stored_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged places, stored once for jobs that need them twice, so that the sighting log is read once."""
    ensure_checkpoint_dir(spark)
    return _staged(spark, data_dir).checkpoint()


def _staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.stage_cells(read_table(spark, data_dir, "cell_contours"))


def _kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cell_kpis(_staged(spark, data_dir))


def _zones(spark: SparkSession, data_dir: str, staged: DataFrame | None = None) -> DataFrame:
    kpis = _kpis(spark, data_dir) if staged is None else marts.cell_kpis(staged)
    return marts.zone_scores(kpis, _staged_cells(spark, data_dir))


def stage_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's newest sighting, with delivery as a 0/1 flag (the staged place table)."""
    return _staged(spark, data_dir)


def stage_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's oldest stored contour row (the staged cell table)."""
    return _staged_cells(spark, data_dir)


def place_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged places with their rating shrunk towards the global mean rating."""
    return marts.place_metrics(_staged(spark, data_dir))


def cell_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density, popularity, rating and delivery KPIs per occupied cell."""
    return _kpis(spark, data_dir)


def zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone table: every occupied cell with a contour, scored 0-100 for competitiveness."""
    return _zones(spark, data_dir)


def place_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged place with its zone label and scores, for point maps."""
    staged = _stored_places(spark, data_dir)
    return marts.place_points(staged, _zones(spark, data_dir, staged))


def rating_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global mean rating that place ratings are shrunk towards."""
    return marts.rating_prior(_staged(spark, data_dir))


def share_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean per-cell delivery share that cell shares are shrunk towards."""
    return marts.share_prior(_staged(spark, data_dir))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of the five scored features across cells."""
    return marts.feature_moments(_kpis(spark, data_dir))


def score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest raw score, which fix the 0-100 scale."""
    return marts.score_bounds(marts.score_cells(_kpis(spark, data_dir)))


def zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occupied cell numbered in id order, with its zone label."""
    return marts.zone_labels(_kpis(spark, data_dir))


def cell_rating_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interquartile range of staged ratings per cell."""
    return marts.cell_rating_iqr(_staged(spark, data_dir))


# Reports ------------------------------------------------------------------

DEFAULT_DRILLDOWN_LABELS = ("Zone_001", "Zone_010", "Zone_100")


def score_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, scaled score and contour of every zone, for the competitiveness map."""
    return reports.score_map(_zones(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most competitive zones."""
    return reports.top_zones(_zones(spark, data_dir), k)


def opportunity_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k least competitive zones, where a newcomer meets the weakest competition."""
    return reports.opportunity_zones(_zones(spark, data_dir), k)


def delivery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivering and non-delivering places and the delivery share per zone."""
    staged = _stored_places(spark, data_dir)
    return reports.delivery_coverage(staged, _zones(spark, data_dir, staged))


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's rating, review, delivery and density metrics as long rows for radar charts."""
    return reports.zone_profile(_zones(spark, data_dir))


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per zone, densest first, with a unique rank."""
    return reports.zone_density(_zones(spark, data_dir))


def top_places_in_zone(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The best k places of every zone by rating, then review count."""
    return reports.top_places_in_zone(place_points(spark, data_dir), k)


def zone_drilldown(spark: SparkSession, data_dir: str,
                   labels: tuple[str, ...] = DEFAULT_DRILLDOWN_LABELS) -> DataFrame:
    """Scores and KPIs of the zones picked by label."""
    return reports.zone_drilldown(_zones(spark, data_dir), labels)


# Response decoding and ingest ---------------------------------------------

def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged response bodies decoded into nested place lists with one fixed schema."""
    return responses_source.read_responses(read_table(spark, data_dir, "search_responses"))


def triage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search call classified as usable ('ok'), retryable ('skip') or 'fatal'."""
    return ingest.triage_responses(read_table(spark, data_dir, "search_responses"))


def explode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per place element of every usable response."""
    return ingest.explode_places(read_table(spark, data_dir, "search_responses"))


def rejected_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place elements that cannot become sightings, with the missing fields."""
    return ingest.rejected_places(explode_places(spark, data_dir))


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls per outcome and the place elements they returned."""
    return ingest.response_status_summary(read_table(spark, data_dir, "search_responses"))


def latest_response_per_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest usable response of each probe."""
    return ingest.latest_response_per_probe(read_table(spark, data_dir, "search_responses"))


def _ingested(spark: SparkSession, data_dir: str, work_root: str | None, run_id: str | None) -> str:
    """Ingest the whole response log; the folder with the rows of this run.

    The stored logs under ``data_dir`` stay read-only: new rows go to the
    append folders ``<work_root>/raw/<log>``, which count as part of the logs.
    """
    root, run_id = work_root or scratch_dir(spark, "ingest"), run_id or uuid.uuid4().hex
    new = {name: f"{root}/raw/{name}" for name in ("place_sightings", "cell_contours")}
    sightings, contours = (read_log(spark, [table_path(data_dir, name), new[name]], schema) for name, schema in
                           (("place_sightings", PLACE_SIGHTINGS), ("cell_contours", CELL_CONTOURS)))
    ingest.run_ingest(read_table(spark, data_dir, "search_responses"), new["place_sightings"], new["cell_contours"],
                      f"{root}/runs", pipeline.run_time(sightings, contours), sightings, contours, run_id)
    return f"{root}/runs/{run_id}"


def ingest_responses(spark: SparkSession, data_dir: str, work_root: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Append the response log's contours, then its places, to the raw logs; the sighting rows appended.

    Fatal responses and incomplete places go to the run's quarantine.  An
    earlier ``run_id`` under the same ``work_root`` resumes that run.
    """
    run = _ingested(spark, data_dir, work_root, run_id)
    return spark.read.schema(PLACE_SIGHTINGS).parquet(f"{run}/place_sightings")


def ingest_cell_contours(spark: SparkSession, data_dir: str, work_root: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """The contour rows that the same run as in ``ingest_responses`` appends."""
    run = _ingested(spark, data_dir, work_root, run_id)
    return spark.read.schema(CELL_CONTOURS).parquet(f"{run}/cell_contours")


# Audits -------------------------------------------------------------------

def raw_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: repeats, load times, cells visited and name variants in the sighting log."""
    return audit.raw_load_audit(read_table(spark, data_dir, "place_sightings"))


def contour_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells without a stored contour, which drop out of the zone table."""
    return audit.contour_coverage_gaps(_staged(spark, data_dir), read_table(spark, data_dir, "cell_contours"))


def orphan_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contours of cells where no staged place lies."""
    return audit.orphan_contours(read_table(spark, data_dir, "cell_contours"), _staged(spark, data_dir))


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw logs checked against their declared rules, failing rows counted per check."""
    return audit.validate_raw_tables(read_table(spark, data_dir, "place_sightings"),
                                     read_table(spark, data_dir, "cell_contours"))


# Grid and study areas -----------------------------------------------------

def _rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return polygons.build_polygons(read_table(spark, data_dir, "search_areas"))[0]


def build_polygons(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Study areas turned into vertex rings.

    Areas with a malformed coordinate list are appended to ``rejects_path``
    with the reason (a new folder in the shared work folder when not given).
    """
    rings, rejects = polygons.build_polygons(read_table(spark, data_dir, "search_areas"))
    append_rows(rejects, rejects_path or scratch_dir(spark, "rejected_areas"))
    return rings


def cover_polygons(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """The grid cells whose centre lies inside each study area.

    Areas that cover no cell are appended to ``rejects_path`` as in ``build_polygons``.
    """
    cells, rejects = polygons.cover_polygons(_rings(spark, data_dir))
    append_rows(rejects, rejects_path or scratch_dir(spark, "rejected_areas"))
    return cells


def rejected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study areas that no sweep can search, with the reason: null, empty, odd_length or empty_cover."""
    areas_table = read_table(spark, data_dir, "search_areas")
    rings, malformed = polygons.build_polygons(areas_table)
    rejected = malformed.unionByName(polygons.cover_polygons(rings)[1])
    return areas_table.select("area_id", "area_name").join(rejected, "area_id")


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre point of every occupied cell (the search circle centres)."""
    return areas.cell_centers(read_table(spark, data_dir, "place_sightings"))


def cell_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corner points of every occupied cell."""
    return areas.cell_boundaries(read_table(spark, data_dir, "place_sightings"))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue place binned into its grid cell by its own coordinates."""
    return areas.assign_cells(read_table(spark, data_dir, "place_catalogue"))


def place_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which study areas contain each staged place."""
    return areas.place_in_areas(_rings(spark, data_dir), _staged(spark, data_dir))


def unseen_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue restaurants inside a study area that no search has recorded."""
    return areas.unseen_places(_rings(spark, data_dir), read_table(spark, data_dir, "place_catalogue"),
                               read_table(spark, data_dir, "place_sightings"))


def area_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study area: how many scored zones it holds and how competitive they are."""
    return areas.area_zone_summary(read_table(spark, data_dir, "search_areas"), _rings(spark, data_dir),
                                   _zones(spark, data_dir))


def area_zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones scored separately within each study area, with the area's own priors and scale."""
    return areas.area_zone_scores(_rings(spark, data_dir), _staged(spark, data_dir),
                                  _staged_cells(spark, data_dir))


# Search -------------------------------------------------------------------

def nearby_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested probe, the nearest matching catalogue places within its radius, up to 20."""
    return search.nearby_search(read_table(spark, data_dir, "probe_requests"),
                                read_table(spark, data_dir, "place_catalogue"))


def search_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probes whose search hits the 20-result cap, with how many places they miss."""
    return search.search_saturation(read_table(spark, data_dir, "probe_requests"),
                                    read_table(spark, data_dir, "place_catalogue"))


def sweep_area(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """A search around every covering cell centre of every study area.

    Areas that can't be swept are appended to ``rejects_path`` as in ``build_polygons``.
    """
    append_rows(rejected_areas(spark, data_dir), rejects_path or scratch_dir(spark, "rejected_areas"))
    return search.sweep_area(_rings(spark, data_dir), read_table(spark, data_dir, "place_catalogue"))


def competitor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged place, the other staged places within 250 m and how many of them deliver."""
    return search.competitor_density(_staged(spark, data_dir))


def catalogue_zone_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones scored from the full catalogue instead of capped search results."""
    return search.catalogue_zone_scores(read_table(spark, data_dir, "place_catalogue"),
                                        _staged_cells(spark, data_dir))


# Scores through time, re-weighting, incremental merges ---------------------

def zone_scores_as_of(spark: SparkSession, data_dir: str,
                      moment: dt.datetime = history.AS_OF_DEFAULT) -> DataFrame:
    """The zone table as it stood at ``moment``, from the raw rows loaded by then."""
    return history.zone_scores_as_of(read_table(spark, data_dir, "place_sightings"),
                                     read_table(spark, data_dir, "cell_contours"), moment)


def zone_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone's score at the end of each month of the load history."""
    return history.zone_score_history(read_table(spark, data_dir, "place_sightings"),
                                      read_table(spark, data_dir, "cell_contours"))


def zone_score_changes(spark: SparkSession, data_dir: str,
                       moments: tuple[dt.datetime, dt.datetime] = history.CHANGES_DEFAULT) -> DataFrame:
    """Scaled scores at two moments, their difference, and new, gone or kept zones."""
    return history.zone_score_changes(read_table(spark, data_dir, "place_sightings"),
                                      read_table(spark, data_dir, "cell_contours"), *moments)


def rescore_with_weights(spark: SparkSession, data_dir: str, weights: dict[str, float] | None = None,
                         rating_strength: float = 54, share_strength: float = 11) -> DataFrame:
    """Zone scores under other feature weights and prior strengths."""
    return history.rescore_with_weights(_staged(spark, data_dir), _staged_cells(spark, data_dir), weights,
                                        rating_strength, share_strength)


def place_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating and review-count change between each place's first and latest sighting."""
    return history.place_rating_trend(read_table(spark, data_dir, "place_sightings"))


def _split_at(log: DataFrame, batch_after_id: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows up to the high-water mark, and the newer batch.  Without a mark the
    newest fifth of the id range is treated as the batch."""
    if batch_after_id is None:
        top = log.agg(F.max("id")).first()[0] or 0
        batch_after_id = int(top * 0.8)
    return log.filter(F.col("id") <= batch_after_id), log.filter(F.col("id") > batch_after_id)


def _merged(spark: SparkSession, log: DataFrame, batch_after_id: int | None, staged_root: str | None,
            run_id: str | None, kind: str) -> DataFrame:
    """Merge the newer rows of ``log`` into the staged table stored under ``staged_root``.

    Only a table that does not exist yet is first staged from the older rows.
    """
    root = staged_root or scratch_dir(spark, f"staged-{kind}")
    old, batch = _split_at(log, batch_after_id)
    if not is_stored(spark, root):
        history.upsert_staged(spark, root, old, "first", kind)
    return history.upsert_staged(spark, root, batch, run_id or uuid.uuid4().hex, kind)


def merge_staged_places(spark: SparkSession, data_dir: str, batch_after_id: int | None = None,
                        staged_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The stored staged place table after merging the sightings newer than ``batch_after_id`` into it.

    Only partitions that hold a place of the batch are rewritten.  An earlier
    ``run_id`` under the same ``staged_root`` finishes that run.
    """
    return _merged(spark, read_table(spark, data_dir, "place_sightings"), batch_after_id, staged_root, run_id, "places")


def merge_staged_cells(spark: SparkSession, data_dir: str, batch_after_id: int | None = None,
                       staged_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """The stored staged cell table after merging the contours newer than ``batch_after_id`` as for places."""
    return _merged(spark, read_table(spark, data_dir, "cell_contours"), batch_after_id, staged_root, run_id, "cells")


# Neighbourhoods, chains, sketches and export ---------------------------------

def zone_neighbourhood_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's scaled score averaged over itself and its adjacent zones."""
    return neighbourhood.zone_neighbourhood_score(_zones(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str,
                    threshold: float = neighbourhood.HOTSPOT_THRESHOLD) -> DataFrame:
    """Connected regions of adjacent zones scoring at least ``threshold``."""
    return neighbourhood.hotspot_regions(_zones(spark, data_dir), threshold)


def chain_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several staged places, with how many places and cells they cover."""
    return chains.chain_presence(_staged(spark, data_dir))


def approx_cell_rating_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles and their range per cell, from mergeable sketches."""
    return sketches.approx_cell_rating_iqr(_staged(spark, data_dir))


def approx_distinct_places_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct places ever sighted per cell."""
    return sketches.approx_distinct_places_per_cell(read_table(spark, data_dir, "place_sightings"))


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the scaled zone score, for map legends."""
    return sketches.approx_score_deciles(_zones(spark, data_dir))


def export_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the zone table as CSV under ``out_dir`` (a new folder in the
    shared work folder when not given) and return the rows read back from it."""
    out = out_dir or scratch_dir(spark, "export_csv")
    zones = _zones(spark, data_dir)
    export.write_csv(zones, out)
    return export.read_csv(spark, out, zones.schema)


# Whole runs -------------------------------------------------------------------

def rebuild_marts(spark: SparkSession, data_dir: str, out_root: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Rebuild the six marts from the whole raw logs under ``out_root`` (a new
    folder in the shared work folder when not given); row count per mart.
    With ``database``, its tables show the marts once all are finished."""
    return pipeline.rebuild_marts(spark, read_table(spark, data_dir, "place_sightings"),
                                  read_table(spark, data_dir, "cell_contours"),
                                  out_root or scratch_dir(spark, "marts"), database)


def area_refresh(spark: SparkSession, data_dir: str, work_root: str | None = None,
                 run_id: str | None = None) -> DataFrame:
    """Sweep the study areas, append what was found to both raw logs, rebuild the marts.

    Every call is a new sweep, unless ``run_id`` names an earlier one to resume.

    The stored logs under ``data_dir`` stay read-only: each log is read as
    the stored table plus an append folder under ``work_root`` (a new shared
    folder when not given), which receives the new rows.
    """
    root = work_root or scratch_dir(spark, "area_refresh")
    return pipeline.area_refresh(
        spark, _rings(spark, data_dir), read_table(spark, data_dir, "place_catalogue"),
        [table_path(data_dir, "place_sightings"), f"{root}/raw/place_sightings"],
        [table_path(data_dir, "cell_contours"), f"{root}/raw/cell_contours"],
        f"{root}/marts", run_id or uuid.uuid4().hex)


# Continuous jobs, run here until the stored logs are consumed ----------------

def _drained(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    latest = versioned.read_latest(spark, root)
    return empty if latest is None else latest


def stream_stage_places(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """The staged place table kept current by a stream over the sighting log."""
    root = work_root or scratch_dir(spark, "stream_stage_places")
    runs.await_run(runs.stage_places_stream(spark, table_path(data_dir, "place_sightings"), f"{root}/staged",
                                            f"{root}/checkpoint"))
    return history.read_staged(spark, f"{root}/staged")


def stream_cell_density(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Places per cell kept current by a stream, following places that move."""
    root = work_root or scratch_dir(spark, "stream_cell_density")
    runs.await_run(runs.stage_places_stream(spark, table_path(data_dir, "place_sightings"), f"{root}/staged",
                                            f"{root}/checkpoint", density_root=f"{root}/density"))
    return runs.read_density(spark, f"{root}/density")


def stream_response_outcomes_hourly(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Hourly search-call counts per outcome, kept by a stream."""
    root = work_root or scratch_dir(spark, "stream_response_outcomes_hourly")
    runs.await_run(runs.response_outcomes_hourly_stream(spark, table_path(data_dir, "search_responses"),
                                                        f"{root}/counts", f"{root}/checkpoint"))
    return _drained(spark, f"{root}/counts",
                    spark.createDataFrame([], "hour timestamp_ntz, outcome string, responses bigint"))


def stream_rejected_places(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Incomplete place elements quarantined by a stream over the response log."""
    root = work_root or scratch_dir(spark, "stream_rejected_places")
    runs.await_run(runs.rejected_places_stream(spark, table_path(data_dir, "search_responses"),
                                               f"{root}/quarantine", f"{root}/checkpoint"))
    return spark.read.schema("response_seq bigint, position int, reason string, contour_ok boolean") \
        .parquet(f"{root}/quarantine")


def stream_zone_scores(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """The zone table kept current while both raw logs stream in."""
    root = work_root or scratch_dir(spark, "stream_zone_scores")
    runs.await_run(runs.zone_scores_stream(spark, table_path(data_dir, "place_sightings"),
                                           table_path(data_dir, "cell_contours"), f"{root}/out",
                                           f"{root}/checkpoint"))
    return versioned.read_latest(spark, f"{root}/out/zones")


def ingest_responses_stream(spark: SparkSession, data_dir: str, work_root: str | None = None) -> DataFrame:
    """Responses ingested into both raw logs by a restartable stream; the place rows."""
    root = work_root or scratch_dir(spark, "ingest_responses_stream")
    runs.await_run(runs.ingest_responses_stream(spark, table_path(data_dir, "search_responses"),
                                                f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out/place_sightings").select(*ingest.SIGHTING_COLUMNS)


def adaptive_sweep(spark: SparkSession, data_dir: str, cap: int = 20) -> DataFrame:
    """Every restaurant in range of the sweep centres, re-searching saturated probes with smaller circles."""
    return adaptive.adaptive_sweep(_rings(spark, data_dir), read_table(spark, data_dir, "place_catalogue"), cap)


# Single steps of the marts and the ingest --------------------------------------

def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's newest raw sighting row, unchanged."""
    return marts.dedup_latest(read_table(spark, data_dir, "place_sightings"))


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places per cell."""
    return marts.cell_density(_staged(spark, data_dir))


def cell_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean review count per cell."""
    return marts.cell_popularity(_staged(spark, data_dir))


def cell_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw and mean shrunk rating per cell."""
    return marts.cell_ratings(_staged(spark, data_dir))


def cell_delivery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and shrunk delivery share per cell."""
    return marts.cell_delivery_share(_staged(spark, data_dir))


def flatten_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place elements with the stored field names and no language code."""
    return ingest.flatten_places(explode_places(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place elements that can become sightings."""
    return ingest.drop_incomplete(explode_places(spark, data_dir))


def zone_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, how its scaled score moved over the monthly history (least-squares slope)."""
    return history.zone_score_trend(zone_score_history(spark, data_dir))


def chain_self_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells where two or more branches of one chain compete with each other."""
    staged = _stored_places(spark, data_dir)
    return chains.chain_self_competition(staged, _zones(spark, data_dir, staged))


def sweep_reach_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue restaurants inside a study area that no sweep search can reach."""
    return search.sweep_reach_gaps(_rings(spark, data_dir), read_table(spark, data_dir, "place_catalogue"))


IMPACT_DEFAULT = history.IMPACT_DEFAULT


def new_place_impact(spark: SparkSession, data_dir: str, place: dict | None = None) -> DataFrame:
    """How every zone's scaled score would move if a place like ``place`` opened."""
    p = {**IMPACT_DEFAULT, **(place or {})}
    return history.new_place_impact(read_table(spark, data_dir, "place_sightings"),
                                    read_table(spark, data_dir, "cell_contours"), p["latitude"], p["longitude"],
                                    p["rating"], p["userratingcount"], p["hasdelivery"])


def delivery_gap_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with well-rated places but a low delivery share."""
    kpis = _kpis(spark, data_dir)
    return reports.delivery_gap_zones(marts.zone_scores(kpis, _staged_cells(spark, data_dir)), kpis)


# Listings, market types and change over time ------------------------------------

def duplicate_listings(spark: SparkSession, data_dir: str, distance_m: float = listings.SAME_PLACE_M) -> DataFrame:
    """Staged places that look like one business listed under several keys, as groups."""
    return listings.duplicate_listings(_staged(spark, data_dir), distance_m)


def zone_segments(spark: SparkSession, data_dir: str, k: int = segments.SEGMENTS) -> DataFrame:
    """Zones sorted into ``k`` market types with similar profiles."""
    return segments.zone_segments(_zones(spark, data_dir), k)


def place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each place's recorded values stayed the same."""
    return periods.place_history(read_table(spark, data_dir, "place_sightings"))


def sweep_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study area, how many searches a plain and an adaptive sweep take."""
    return adaptive.sweep_cost(_rings(spark, data_dir), read_table(spark, data_dir, "place_catalogue"))


def response_refresh(spark: SparkSession, data_dir: str, work_root: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """The regular run: load the logged responses into both raw logs, then rebuild all marts; the new zone table.

    New rows, marts and quarantine go under ``work_root`` as in
    ``ingest_responses``; an earlier ``run_id`` there resumes that run.
    """
    root = work_root or scratch_dir(spark, "response_refresh")
    _ingested(spark, data_dir, root, run_id)
    sightings, contours = (read_log(spark, [table_path(data_dir, name), f"{root}/raw/{name}"], schema) for name, schema in
                           (("place_sightings", PLACE_SIGHTINGS), ("cell_contours", CELL_CONTOURS)))
    pipeline.rebuild_marts(spark, sightings, contours, f"{root}/marts")
    return spark.read.parquet(f"{root}/marts/restaurants_competitiveness")


def unanswered_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested probes without a usable answer, to be searched again by the next run."""
    return ingest.unanswered_probes(read_table(spark, data_dir, "probe_requests"),
                                    read_table(spark, data_dir, "search_responses"))


# Upkeep of the collected data ----------------------------------------------------

def repair_contours(spark: SparkSession, data_dir: str, work_root: str | None = None,
                    run_id: str | None = None) -> DataFrame:
    """Give every occupied cell that has no contour a new one and rebuild the marts; the new zone table.

    The stored log stays read-only: new contours go to ``<work_root>/raw/cell_contours``,
    marts to ``<work_root>/marts``.  An earlier ``run_id`` there resumes that run.
    """
    root = work_root or scratch_dir(spark, "repair_contours")
    return upkeep.repair_contours(spark, read_table(spark, data_dir, "place_sightings"),
                                  [table_path(data_dir, "cell_contours"), f"{root}/raw/cell_contours"], root,
                                  run_id or uuid.uuid4().hex)


def vanished_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places that later complete searches around them no longer list."""
    return upkeep.vanished_places(read_table(spark, data_dir, "place_sightings"),
                                  read_table(spark, data_dir, "probe_requests"),
                                  read_table(spark, data_dir, "search_responses"))


def refresh_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell, how much news a new search would bring."""
    return upkeep.refresh_priorities(read_table(spark, data_dir, "place_sightings"))


# How far scores can be relied on ---------------------------------------------------

def score_backtest(spark: SparkSession, data_dir: str, moment: dt.datetime = history.AS_OF_DEFAULT) -> DataFrame:
    """How zones developed after ``moment``, by bands of their score at that time."""
    return foresight.score_backtest(read_table(spark, data_dir, "place_sightings"),
                                    read_table(spark, data_dir, "cell_contours"), moment)


def score_change_causes(spark: SparkSession, data_dir: str,
                        moments: tuple[dt.datetime, dt.datetime] = foresight.CAUSES_DEFAULT) -> DataFrame:
    """Each zone's score change between two moments, split into its own part and the market's."""
    return foresight.score_change_causes(read_table(spark, data_dir, "place_sightings"),
                                         read_table(spark, data_dir, "cell_contours"), *moments)
