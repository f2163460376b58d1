"""Scores through time, re-weighted scores, rating trends and incremental
merges into the stored staged tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.functions import grid, scoring
from zonescore.operators.relational import earliest_per_key, keep_first_per_key
from zonescore.plans import marts
from zonescore.session import ensure_checkpoint_dir
from zonescore.sources import keyed, tables

# Moments the registered as-of and comparison jobs use when none are given.
AS_OF_DEFAULT = dt.datetime(2026, 1, 1)
CHANGES_DEFAULT = (dt.datetime(2025, 7, 1), dt.datetime(2026, 7, 1))

STAGED_CELL_COLUMNS = ["id", "hex_id", "hex_contour", "inserted_at"]

# The hypothetical place the registered what-if job assesses when none is given.
IMPACT_DEFAULT = {"latitude": -12.0464, "longitude": -77.0428, "rating": 4.5, "userratingcount": 120,
                  "hasdelivery": True}


def loaded_by(df: DataFrame, moment: dt.datetime) -> DataFrame:
    """Rows loaded at or before ``moment``; rows with no load time are excluded."""
    return df.filter(F.col("inserted_at").isNotNull()
                     & (F.col("inserted_at") <= F.lit(moment).cast("timestamp_ntz")))


def zone_scores_as_of(sightings: DataFrame, contours: DataFrame, moment: dt.datetime) -> DataFrame:
    """The zone table recomputed from the raw rows loaded by ``moment``."""
    staged = marts.stage_places(loaded_by(sightings, moment))
    cells = marts.stage_cells(loaded_by(contours, moment))
    return marts.zone_scores(marts.cell_kpis(staged), cells)


def _months_between(df: DataFrame) -> DataFrame:
    """One row per calendar month from the earliest to the latest load month."""
    bounds = df.filter(F.col("inserted_at").isNotNull()).agg(
        F.trunc(F.min("inserted_at").cast("date"), "month").alias("_m0"),
        F.trunc(F.max("inserted_at").cast("date"), "month").alias("_m1"))
    return bounds.select(F.explode(F.sequence("_m0", "_m1", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def staged_by_month(sightings: DataFrame) -> DataFrame:
    """For every month M of the load history, each place's newest row loaded by the end of M.

    Rows are first cut to the newest per (place, load month), then each such
    row stands for every month until the place's next loaded month.  The
    place-sized data grows by at most the number of months, never by the
    number of sightings times months.
    """
    s = sightings.filter(F.col("inserted_at").isNotNull()) \
        .withColumn("_load_month", F.trunc(F.col("inserted_at").cast("date"), "month"))
    monthly = keep_first_per_key(s, ["id_location", "_load_month"],
                                 [F.col("inserted_at").desc(), F.col("id").desc()])
    last = s.agg(F.trunc(F.max("inserted_at").cast("date"), "month").alias("_last"))
    nxt = F.lead("_load_month").over(Window.partitionBy("id_location").orderBy("_load_month"))
    spans = (monthly.withColumn("_next", nxt).crossJoin(F.broadcast(last))
             .withColumn("_until", F.coalesce(F.add_months("_next", -1), F.col("_last"))))
    exploded = spans.withColumn("month", F.explode(F.sequence("_load_month", "_until",
                                                              F.expr("INTERVAL 1 MONTH"))))
    return (exploded.withColumn("hasdelivery", marts.delivery_flag("hasdelivery"))
            .select("month", *marts.STAGED_PLACE_COLUMNS))


def cells_by_month(contours: DataFrame, months: DataFrame) -> DataFrame:
    """For every month, each cell's oldest contour row loaded by the end of that month."""
    first = earliest_per_key(contours.filter(F.col("inserted_at").isNotNull()), "hex_id")
    first = first.withColumn("_m", F.trunc(F.col("inserted_at").cast("date"), "month"))
    return (first.join(F.broadcast(months), F.col("month") >= F.col("_m"))
            .select("month", "hex_id", "hex_contour"))


def zone_score_history(sightings: DataFrame, contours: DataFrame) -> DataFrame:
    """Monthly series of every zone's score, each month scored as of its last microsecond.

    All months are scored in one grouped plan: priors, moments, bounds and
    labels are computed per month.
    """
    months = _months_between(sightings)
    staged = staged_by_month(sightings)
    kpis = marts.cell_kpis(staged, by=["month"])
    zones = marts.zone_scores(kpis, cells_by_month(contours, months), by=["month"])
    return zones.select("month", "hex_id", "zone_label", "competitive_rating", "competitive_scaled_rating")


def zone_score_changes(sightings: DataFrame, contours: DataFrame, before: dt.datetime,
                       after: dt.datetime) -> DataFrame:
    """Scaled scores at two moments, their difference and whether a zone is new, gone or kept."""
    b = zone_scores_as_of(sightings, contours, before).select(
        "hex_id", F.col("competitive_scaled_rating").alias("score_before"), F.lit(True).alias("_b"))
    a = zone_scores_as_of(sightings, contours, after).select(
        "hex_id", F.col("competitive_scaled_rating").alias("score_after"), F.lit(True).alias("_a"))
    j = b.join(a, "hex_id", "full_outer")
    status = (F.when(F.col("_b").isNull(), F.lit("new"))
               .when(F.col("_a").isNull(), F.lit("gone")).otherwise(F.lit("kept")))
    return j.select("hex_id", "score_before", "score_after",
                    (F.col("score_after") - F.col("score_before")).alias("delta"), status.alias("status"))


def rescore_with_weights(staged: DataFrame, staged_cells: DataFrame,
                         weights: Mapping[str, float] | None = None,
                         rating_strength: float = scoring.RATING_PRIOR_STRENGTH,
                         share_strength: float = scoring.SHARE_PRIOR_STRENGTH) -> DataFrame:
    """Zone scores under other feature weights and prior strengths."""
    kpis = marts.cell_kpis(staged, rating_strength, share_strength)
    zones = marts.zone_scores(kpis, staged_cells, weights)
    return zones.select("hex_id", "zone_label", "competitive_rating", "competitive_scaled_rating")


def place_rating_trend(sightings: DataFrame) -> DataFrame:
    """Rating and review-count change between each place's first and latest timed sighting."""
    s = sightings.filter(F.col("inserted_at").isNotNull())
    order_key = F.struct("inserted_at", "id")
    snap = F.struct("rating", "userratingcount", "inserted_at")
    per = s.groupBy("id_location").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.min_by(snap, order_key).alias("_first"),
        F.max_by(snap, order_key).alias("_last"))
    micros = F.timestamp_diff("MICROSECOND", F.col("_first.inserted_at"), F.col("_last.inserted_at"))
    return (per.filter(F.col("sightings") >= 2)
            .select("id_location", "sightings",
                    F.col("_first.rating").alias("first_rating"), F.col("_last.rating").alias("last_rating"),
                    (F.col("_last.userratingcount").cast("long") - F.col("_first.userratingcount").cast("long"))
                    .alias("count_change"),
                    (micros / F.lit(86400e6)).alias("days_between")))


def _order_key(ts: Column, row_id: Column) -> Column:
    """(time is NULL, time, id) as one comparable struct without NULL fields."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.struct(ts.isNull().alias("n"), F.coalesce(ts, epoch).alias("t"), row_id.alias("i"))


def _merge(stored: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str],
           batch_is_newer: bool) -> DataFrame:
    """Untouched stored rows, plus for every batch key the winner of batch row vs stored row.

    The batch's keys split the stored table with a semi and an anti join
    (broadcast when the batch is small, so the stored table is not
    shuffled).  Each batch row then meets its one stored rival in a join on
    the key and the winner is picked by comparing (NULL time, time, id), so
    no window or union has to re-group rows by key.
    """
    ensure_checkpoint_dir(incoming.sparkSession)
    incoming = incoming.checkpoint()  # read three times below
    keys = incoming.select(F.col(key).alias("_key"))
    untouched = stored.join(keys, stored[key] == keys["_key"], "left_anti")
    rival = (stored.join(keys, stored[key] == keys["_key"], "left_semi")
             .select([F.col(c).alias(f"_s_{c}") for c in columns]))
    pair = incoming.join(rival, F.col(key) == F.col(f"_s_{key}"), "left_outer")
    mine = _order_key(F.col("inserted_at"), F.col("id"))
    theirs = _order_key(F.col("_s_inserted_at"), F.col("_s_id"))
    batch_wins = F.col(f"_s_{key}").isNull() | ((mine > theirs) if batch_is_newer else (mine < theirs))
    chosen = pair.select([F.when(batch_wins, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c)
                          for c in columns])
    return untouched.select(*columns).unionByName(chosen)


def merge_staged_places(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert raw sighting rows into a stored staged-place table.

    Only stored keys that the batch touches are re-decided; the rest pass
    through untouched.  A key's row is replaced only by a newer batch row
    (latest time, NULL latest, ties to the higher id), so late rows with old
    times never win, and merging the same batch again changes nothing.
    """
    return _merge(stored, marts.stage_places(batch), "id_location", marts.STAGED_PLACE_COLUMNS, True)


def merge_staged_cells(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert raw contour rows into a stored staged-cell table (earliest time wins, ties to lower id)."""
    return _merge(stored, marts.stage_cells(batch), "hex_id", STAGED_CELL_COLUMNS, False)


STAGED_PLACES = T.StructType([T.StructField(f.name, T.IntegerType()) if f.name == "hasdelivery" else f
                              for f in tables.PLACE_SIGHTINGS.fields])
# Per staged table: its key, its columns and how a raw batch is merged into it.
STAGED = {"places": ("id_location", STAGED_PLACES, merge_staged_places),
          "cells": ("hex_id", tables.CELL_CONTOURS, merge_staged_cells)}


def read_staged(spark: SparkSession, root: str, kind: str = "places") -> DataFrame:
    """The staged table ("places" or "cells") stored under ``root``."""
    return keyed.read_keyed(spark, root, STAGED[kind][1])


def prepare_staged(spark: SparkSession, root: str, batch: DataFrame, run: str, kind: str = "places",
                   buckets: int = keyed.BUCKETS) -> DataFrame:
    """Merge a raw batch with the stored partitions that hold its keys, without publishing the result yet."""
    key, schema, merge = STAGED[kind]
    return keyed.prepare(spark, root, run, batch, key, schema, merge, buckets)


def upsert_staged(spark: SparkSession, root: str, batch: DataFrame, run: str, kind: str = "places",
                  buckets: int = keyed.BUCKETS) -> DataFrame:
    """Merge a raw batch into the staged table stored under ``root``; the table afterwards.

    Only partitions that hold a key of the batch are read and rewritten.  A
    stopped run is finished by calling again with the same ``run``.
    """
    prepare_staged(spark, root, batch, run, kind, buckets)
    keyed.publish(spark, root, run, STAGED[kind][1])
    return read_staged(spark, root, kind)


def zone_score_trend(history_rows: DataFrame) -> DataFrame:
    """Per zone: months scored, first and last scaled score, and the least-squares
    slope of the scaled score per month (NULL with fewer than two scored months).

    ``history_rows`` is ``zone_score_history``'s output; months are counted
    from the history's first month, so gaps where a zone was not scored
    keep their true spacing.
    """
    start = history_rows.agg(F.min("month").alias("_m0"))
    x = F.months_between(F.col("month"), F.col("_m0")).cast("double")
    y = F.col("competitive_scaled_rating")
    scored = history_rows.crossJoin(F.broadcast(start)).filter(y.isNotNull()).withColumn("_x", x)
    return scored.groupBy("hex_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.min_by(y, F.col("month")).alias("first_score"),
        F.max_by(y, F.col("month")).alias("last_score"),
        F.regr_slope(y, F.col("_x")).alias("slope_per_month"))


def new_place_impact(sightings: DataFrame, contours: DataFrame, latitude: float, longitude: float,
                     rating: float | None, userratingcount: int | None, hasdelivery: bool,
                     name: str = "new place") -> DataFrame:
    """How every zone's scaled score would move if one more place opened at (latitude, longitude).

    The place joins the staged table as the newest sighting of a new key, and
    its cell gets a contour if it has none; priors, moments and bounds are
    recomputed, so zones far away can move too.  One row per zone in either
    table: score_before, score_after, delta and status ('new', 'gone', 'kept').
    """
    spark = sightings.sparkSession
    ensure_checkpoint_dir(spark)
    staged = marts.stage_places(sightings).checkpoint()
    cells = marts.stage_cells(contours).checkpoint()
    one = spark.createDataFrame([(latitude, longitude, rating, userratingcount, name, hasdelivery)],
                                "latitude double, longitude double, rating double, userratingcount int, "
                                "place_name string, hasdelivery boolean")
    cell = grid.point_to_axial("latitude", "longitude")
    newest = sightings.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    extra = (one.crossJoin(newest).withColumn("_cell", cell)
             .select((F.col("_top") + 1).cast("long").alias("id"),
                     F.concat(F.lit("hypothetical:"), F.col("_top").cast("string")).alias("id_location"),
                     "latitude", "longitude", "rating", "userratingcount", "place_name",
                     marts.delivery_flag("hasdelivery").alias("hasdelivery"),
                     grid.axial_to_id("_cell.q", "_cell.r").alias("hex_id"),
                     F.lit(None).cast("timestamp_ntz").alias("inserted_at"),
                     grid.contour_json(grid.axial_corners("_cell.q", "_cell.r")).alias("_contour")))
    staged_after = staged.unionByName(extra.drop("_contour"))
    new_cell = extra.select(F.lit(None).cast("long").alias("id"), "hex_id", F.col("_contour").alias("hex_contour"),
                            F.lit(None).cast("timestamp_ntz").alias("inserted_at")) \
        .join(cells.select("hex_id"), "hex_id", "left_anti")
    cells_after = cells.unionByName(new_cell.select(*cells.columns))
    before = marts.zone_scores(marts.cell_kpis(staged), cells).select(
        "hex_id", F.col("competitive_scaled_rating").alias("score_before"), F.lit(True).alias("_b"))
    after = marts.zone_scores(marts.cell_kpis(staged_after), cells_after).select(
        "hex_id", F.col("competitive_scaled_rating").alias("score_after"), F.lit(True).alias("_a"))
    status = (F.when(F.col("_b").isNull(), F.lit("new"))
               .when(F.col("_a").isNull(), F.lit("gone")).otherwise(F.lit("kept")))
    return before.join(after, "hex_id", "full_outer").select(
        "hex_id", "score_before", "score_after", (F.col("score_after") - F.col("score_before")).alias("delta"),
        status.alias("status"))
