"""Grid lookups and study-area jobs: cell centres and corners, cell
assignment, area covers, which places and zones lie in which areas, and
scoring zones separately within each area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.functions import grid
from zonescore.operators import polygons
from zonescore.plans import marts


def cell_centers(cells: DataFrame) -> DataFrame:
    """Centre point of every distinct ``hex_id``."""
    a = grid.id_to_axial("hex_id")
    c = grid.axial_center(a["q"], a["r"])
    return cells.select("hex_id").distinct().select("hex_id", c["latitude"].alias("latitude"),
                                                    c["longitude"].alias("longitude"))


def cell_boundaries(cells: DataFrame) -> DataFrame:
    """The six [lon, lat] corners of every distinct ``hex_id``."""
    a = grid.id_to_axial("hex_id")
    return cells.select("hex_id").distinct().select("hex_id", grid.axial_corners(a["q"], a["r"]).alias("corners"))


def assign_cells(places: DataFrame) -> DataFrame:
    """The cell of every place's own coordinates."""
    return places.select("id_location", grid.cell_id("latitude", "longitude").alias("hex_id"))


def place_in_areas(rings: DataFrame, staged: DataFrame) -> DataFrame:
    """(area_id, id_location) for every staged place inside a valid area."""
    pts = staged.select("id_location", "latitude", "longitude")
    return polygons.points_in_areas(pts, rings).select("area_id", "id_location")


def is_restaurant(types: str = "types", place_type: str = "restaurant") -> F.Column:
    return F.coalesce(F.array_contains(F.col(types), F.lit(place_type)), F.lit(False))


def unseen_places(rings: DataFrame, catalogue: DataFrame, sightings: DataFrame) -> DataFrame:
    """Catalogue restaurants inside an area that no sighting has recorded."""
    pts = catalogue.filter(is_restaurant()).select("id_location", "latitude", "longitude")
    inside = polygons.points_in_areas(pts, rings).select("area_id", "id_location")
    seen = sightings.select("id_location").distinct()
    return inside.join(seen, "id_location", "left_anti").select("area_id", "id_location")


def area_zone_summary(areas: DataFrame, rings: DataFrame, zones: DataFrame) -> DataFrame:
    """Per valid area: zones whose centre lies inside, their mean/max score and the best zone."""
    centres = cell_centers(zones).join(zones.select("hex_id", "competitive_scaled_rating"), "hex_id")
    inside = polygons.points_in_areas(centres, rings)
    score = F.col("competitive_scaled_rating")
    best_order = F.when(score.isNotNull(), F.struct((-score).alias("s"), F.col("hex_id").alias("h")))
    per_area = inside.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("zones"), F.avg(score).alias("mean_scaled"), F.max(score).alias("max_scaled"),
        F.min_by("hex_id", best_order).alias("best_hex_id"))
    return (rings.select("area_id").join(areas.select("area_id", "area_name"), "area_id")
            .join(per_area, "area_id", "left")
            .select("area_id", "area_name", F.coalesce("zones", F.lit(0)).cast("long").alias("zones"),
                    "mean_scaled", "max_scaled", "best_hex_id"))


def area_zone_scores(rings: DataFrame, staged: DataFrame, staged_cells: DataFrame) -> DataFrame:
    """Zone scores computed separately for the places inside each area.

    Priors, moments, bounds, index and labels are all per area: one grouped
    plan over (area_id, hex_id) rather than one job per area.
    """
    members = place_in_areas(rings, staged)
    in_area = staged.join(members, "id_location")
    kpis = marts.cell_kpis(in_area, by=["area_id"])
    return marts.zone_scores(kpis, staged_cells, by=["area_id"])
