"""Nearby search, saturation, area sweeps and competitor density."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions import grid
from zonescore.operators import polygons
from zonescore.operators import search as S
from zonescore.operators.boxes import count_within
from zonescore.plans import areas, marts
from zonescore.session import ensure_checkpoint_dir


def nearby_search(requests: DataFrame, catalogue: DataFrame, cap: int = S.RESULT_CAP,
                  prune: bool = True) -> DataFrame:
    """Per requested probe, the nearest matching catalogue places within its radius, up to ``cap``."""
    probes = S.prepare_probes(requests)
    return (S.nearest_places(probes, S.bin_places(catalogue), ["probe_id"], cap, prune)
            .select("probe_id", F.col("place_rank").cast("int"), "id_location", "distance_m"))


def search_saturation(requests: DataFrame, catalogue: DataFrame, cap: int = S.RESULT_CAP) -> DataFrame:
    """Probes with more matching places in range than the result cap returns.

    Boxes of places wholly in range count as one, so no probe meets each place.
    """
    counts = count_within(S.prepare_probes(requests), S.bin_places(catalogue), ["probe_id"])
    return (counts.filter(F.col("places") > cap).select("probe_id", F.col("places").alias("places_in_range"))
            .withColumn("missed", F.col("places_in_range") - F.lit(cap)))


def sweep_probes(rings: DataFrame) -> DataFrame:
    """One probe per (area, covering cell): the cell centre, 250 m, restaurants."""
    cover, _ = polygons.cover_polygons(rings)
    centres = areas.cell_centers(cover.select("hex_id"))
    return (cover.join(centres, "hex_id")
            .select("area_id", F.col("hex_id").alias("probe_hex_id"), "latitude", "longitude",
                    F.lit(S.DEFAULT_RADIUS_M).alias("radius_m"), F.lit(S.DEFAULT_PLACE_TYPE).alias("place_type")))


def sweep_area(rings: DataFrame, catalogue: DataFrame, cap: int = S.RESULT_CAP,
               prune: bool = True) -> DataFrame:
    """Search every covering cell centre of every valid area, as one join."""
    key = ["area_id", "probe_hex_id"]
    return (S.nearest_places(sweep_probes(rings), S.bin_places(catalogue), key, cap, prune)
            .select("area_id", "probe_hex_id", F.col("place_rank").cast("int"), "id_location", "distance_m"))


# Side of the square cells competitor counts are pre-aggregated in.
DENSITY_CELL_M = 25.0


def _stretch(lat: Column) -> Column:
    """Largest factor between true and projected distance at latitude ``lat``."""
    cos0 = math.cos(math.radians(grid.DEFAULT_PARALLEL_DEG))
    c = F.cos(F.radians(lat))
    return F.greatest(F.lit(cos0) / c, c / F.lit(cos0))


def competitor_density(staged: DataFrame, radius_m: float = S.DEFAULT_RADIUS_M,
                       cell_m: float = DENSITY_CELL_M) -> DataFrame:
    """For each staged place, the other staged places within ``radius_m`` and how many deliver.

    Places are collapsed to distinct coordinates (so places sharing a point
    cost one candidate) and gathered into ``cell_m`` squares of the grid's
    equal-area projection, each with its totals and the bounding box of its
    points.  Pairs of squares are found with the grid-cell equi-join and
    classified from their boxes, with distances bounded by the projection's
    stretch over the pair's latitudes: a square wholly within the radius of
    another adds its totals at once, one wholly outside adds nothing, and
    only pairs straddling the radius compare their points by haversine.  A
    dense cluster therefore costs work per square, not per pair of places.
    The distinct points feed four branches, so they are checkpointed once
    rather than re-staged for each.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    x, y = grid.project("latitude", "longitude")
    pts = (staged.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .groupBy("latitude", "longitude")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("hasdelivery").cast("long").alias("_nd"))
           .withColumn("_x", x).withColumn("_y", y)
           .withColumn("fx", F.floor(F.col("_x") / cell_m)).withColumn("fy", F.floor(F.col("_y") / cell_m))
           .checkpoint())
    boxes = pts.groupBy("fx", "fy").agg(
        F.sum("_n").alias("cn"), F.sum("_nd").alias("cnd"),
        F.min("_x").alias("x0"), F.max("_x").alias("x1"), F.min("_y").alias("y0"), F.max("_y").alias("y1"),
        F.min("latitude").alias("lat0"), F.max("latitude").alias("lat1"),
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    reach = float(radius_m) + cell_m * math.sqrt(2.0) + 1.0
    probes = boxes.select(*[F.col(c).alias(f"p_{c}") for c in ("fx", "fy", "x0", "x1", "y0", "y1", "lat0", "lat1")],
                          "latitude", "longitude", F.lit(reach).alias("radius_m"))
    turned, _ = grid.project("latitude", F.col("turn"))
    near = S.probe_cells(probes).withColumns({x: F.col(x) + turned for x in ("p_x0", "p_x1")}) \
        .drop("latitude", "longitude", "radius_m", "turn").join(S.bin_places(boxes, types=None), ["q", "r"])
    dx_min = F.greatest(F.lit(0.0), F.col("x0") - F.col("p_x1"), F.col("p_x0") - F.col("x1"))
    dy_min = F.greatest(F.lit(0.0), F.col("y0") - F.col("p_y1"), F.col("p_y0") - F.col("y1"))
    dx_max = F.greatest(F.col("x1") - F.col("p_x0"), F.col("p_x1") - F.col("x0"))
    dy_max = F.greatest(F.col("y1") - F.col("p_y0"), F.col("p_y1") - F.col("y0"))
    t = F.greatest(_stretch(F.least("lat0", "p_lat0")), _stretch(F.greatest("lat1", "p_lat1")))
    inside = F.hypot(dx_max, dy_max) * t * (1 + 1e-6) + 0.01 <= radius_m
    outside = F.hypot(dx_min, dy_min) / t * (1 - 1e-6) - 0.01 > radius_m
    classified = near.withColumn("_in", inside).filter(~outside)
    whole = (classified.filter("_in").groupBy("p_fx", "p_fy")
             .agg(F.sum("cn").alias("_wn"), F.sum("cnd").alias("_wnd")))
    straddle = classified.filter(~F.col("_in")).select("p_fx", "p_fy", "fx", "fy")
    mine = pts.select(F.col("fx").alias("p_fx"), F.col("fy").alias("p_fy"), F.col("latitude").alias("plat"),
                      F.col("longitude").alias("plon"))
    theirs = pts.select("fx", "fy", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "_n", "_nd")
    exact = (straddle.join(mine, ["p_fx", "p_fy"]).join(theirs, ["fx", "fy"])
             .filter(grid.haversine_m("plat", "plon", "_lat", "_lon") <= radius_m)
             .groupBy("plat", "plon").agg(F.sum("_n").alias("_en"), F.sum("_nd").alias("_end")))
    totals = (pts.join(whole, (pts["fx"] == whole["p_fx"]) & (pts["fy"] == whole["p_fy"]), "left")
              .join(exact, (pts["latitude"] == exact["plat"]) & (pts["longitude"] == exact["plon"]), "left")
              .select(F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"),
                      (F.coalesce("_wn", F.lit(0)) + F.coalesce("_en", F.lit(0))).alias("_in_range"),
                      (F.coalesce("_wnd", F.lit(0)) + F.coalesce("_end", F.lit(0))).alias("_deliv")))
    return (staged.join(totals, (staged["latitude"] == totals["_plat"]) & (staged["longitude"] == totals["_plon"]),
                        "left")
            .select("id_location",
                    (F.coalesce("_in_range", F.lit(1)) - 1).cast("long").alias("competitors"),
                    (F.coalesce("_deliv", F.col("hasdelivery").cast("long")) - F.col("hasdelivery"))
                    .cast("long").alias("delivering_competitors")))


def catalogue_zone_scores(catalogue: DataFrame, staged_cells: DataFrame) -> DataFrame:
    """Zone scores from every named catalogue restaurant instead of capped search results."""
    staged = (catalogue.filter(areas.is_restaurant() & F.col("place_name").isNotNull())
              .withColumn("hasdelivery", marts.delivery_flag("hasdelivery"))
              .join(areas.assign_cells(catalogue), "id_location"))
    return marts.zone_scores(marts.cell_kpis(staged), staged_cells)


def sweep_reach_gaps(rings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue restaurants inside a study area that no sweep search can reach.

    A place counts as reachable when it lies within the search radius of any
    of its area's covering cell centres, whatever the result cap; the rest
    sit in gaps between the circles (or in an area too small to cover) and a
    sweep can never find them.  One row per (area_id, id_location).
    """
    # The catalogue and the rings feed two branches each; deriving this branch's
    # columns gives them their own identities, which keeps Spark from binding a
    # join condition of one branch to the other's attributes.
    pts = catalogue.filter(areas.is_restaurant()).select(
        "id_location", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))
    inside = polygons.points_in_areas(pts, rings).select("area_id", "id_location")
    reached = S.within_radius(sweep_probes(rings), S.bin_places(catalogue), ["area_id", "probe_hex_id"]) \
        .select("area_id", "id_location")
    return inside.join(reached, ["area_id", "id_location"], "left_anti")
