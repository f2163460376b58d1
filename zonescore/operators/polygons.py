"""Study-area polygons: building rings, covering them with grid cells and
joining points to the areas that contain them.

Point-in-polygon uses the even-odd rule on (lat, lon) evaluated with
``aggregate`` over the ring's edges, so it stays a native expression.  A
point-area join never pairs every point with every area: areas are exploded
to the coarse lat/lon tiles their bounding box touches, points get their one
tile, and only the equi-joined candidates run the exact test.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions import grid

# Edge of the square lat/lon tiles used to pair points with candidate areas
# (about 1.1 km at the equator).
TILE_DEG = 0.01


def ring_from_flat(coords) -> Column:
    """Pair a flat [lat, lon, lat, lon, ...] list into struct(lat, lon) vertices."""
    c = F.col(coords) if isinstance(coords, str) else coords
    return F.transform(F.sequence(F.lit(0), (F.size(c) / 2).cast("int") - 1),
                       lambda i: F.struct(c[i * 2].alias("lat"), c[i * 2 + 1].alias("lon")))


def build_polygons(areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rings (area_id, vertices) and rejected areas (area_id, reason)."""
    c = F.col("coordinates")
    reason = (F.when(c.isNull(), F.lit("null"))
               .when(F.size(c) == 0, F.lit("empty"))
               .when(F.size(c) % 2 == 1, F.lit("odd_length")))
    tagged = areas.withColumn("reason", reason)
    valid = (tagged.filter(F.col("reason").isNull())
             .select("area_id", ring_from_flat(F.col("coordinates").cast("array<double>"))
                     .cast("array<struct<lat:double,lon:double>>").alias("vertices")))
    rejects = tagged.filter(F.col("reason").isNotNull()).select("area_id", "reason")
    return valid, rejects


def point_in_ring(lat, lon, vertices) -> Column:
    """Even-odd rule: a ray towards +lon crosses the ring an odd number of times."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    v = F.col(vertices) if isinstance(vertices, str) else vertices
    n = F.size(v)

    def step(acc, i):
        a = v[i]
        b = v[(i + 1) % n]
        straddles = (a["lat"] > lat) != (b["lat"] > lat)
        x_at = (b["lon"] - a["lon"]) * (lat - a["lat"]) / F.nullif(b["lat"] - a["lat"], F.lit(0.0)) + a["lon"]
        return acc + F.when(straddles & (lon < x_at), F.lit(1)).otherwise(F.lit(0))

    crossings = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), step)
    return F.when(n > 0, (crossings % 2) == 1).otherwise(F.lit(False))


def ring_bbox(vertices: str = "vertices") -> list[Column]:
    lats = F.transform(F.col(vertices), lambda p: p["lat"])
    lons = F.transform(F.col(vertices), lambda p: p["lon"])
    return [F.array_min(lats).alias("_lat0"), F.array_max(lats).alias("_lat1"),
            F.array_min(lons).alias("_lon0"), F.array_max(lons).alias("_lon1")]


def _tile(v: Column, tile_deg: float) -> Column:
    return F.floor(v / F.lit(tile_deg)).cast("long")


def points_in_areas(points: DataFrame, rings: DataFrame, lat: str = "latitude", lon: str = "longitude",
                    tile_deg: float = TILE_DEG) -> DataFrame:
    """Pairs of every point row with every ring (area_id, vertices) that contains it.

    Output: the point's columns plus ``area_id``.
    """
    tiles = (rings.select("area_id", "vertices", *ring_bbox())
             .withColumn("_ty", F.explode(F.sequence(_tile(F.col("_lat0"), tile_deg),
                                                     _tile(F.col("_lat1"), tile_deg))))
             .withColumn("_tx", F.explode(F.sequence(_tile(F.col("_lon0"), tile_deg),
                                                     _tile(F.col("_lon1"), tile_deg))))
             .select("area_id", "vertices", "_ty", "_tx"))
    pts = (points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .withColumn("_ty", _tile(F.col(lat), tile_deg))
           .withColumn("_tx", _tile(F.col(lon), tile_deg)))
    # As a filter, the test would become part of the join's condition, from which Spark can infer a
    # filter on the areas alone that reads columns they lack.  Behind a generator it stays where it is.
    inside = F.when(point_in_ring(F.col(lat), F.col(lon), F.col("vertices")), F.array(F.lit(True)))
    return (pts.join(tiles, ["_ty", "_tx"]).withColumn("_inside", F.explode_outer(inside))
            .filter("_inside").drop("_ty", "_tx", "vertices", "_inside"))


def cover_polygons(rings: DataFrame, edge_m: float = grid.DEFAULT_EDGE_M,
                   parallel_deg: float = grid.DEFAULT_PARALLEL_DEG,
                   partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Cells whose centre lies inside each ring, and the areas whose cover is empty.

    The bounding box is enumerated row by row (grid rows r), the rows are
    spread over tasks, and only then are the columns q exploded, so one large
    area does not land on a single task.
    """
    sqrt3 = math.sqrt(3.0)
    box = rings.select("area_id", "vertices", *ring_bbox())
    x0, y0 = grid.project(F.col("_lat0"), F.col("_lon0"), parallel_deg)
    x1, y1 = grid.project(F.col("_lat1"), F.col("_lon1"), parallel_deg)
    rows = (box.withColumn("_x0", x0).withColumn("_x1", x1)
               .withColumn("r", F.explode(F.sequence(F.floor(y0 / (1.5 * edge_m)).cast("long") - 1,
                                                    F.ceil(y1 / (1.5 * edge_m)).cast("long") + 1))))
    rows = rows.repartition(partitions, "area_id", "r") if partitions else rows.repartition("area_id", "r")
    q_lo = F.floor(F.col("_x0") / (edge_m * sqrt3) - F.col("r") / 2.0).cast("long") - 1
    q_hi = F.ceil(F.col("_x1") / (edge_m * sqrt3) - F.col("r") / 2.0).cast("long") + 1
    cells = rows.withColumn("q", F.explode(F.sequence(q_lo, q_hi)))
    centre = grid.axial_center("q", "r", edge_m, parallel_deg)
    inside = (cells.withColumn("_c", centre)
              .filter(point_in_ring(F.col("_c.latitude"), F.col("_c.longitude"), F.col("vertices")))
              .select("area_id", grid.axial_to_id("q", "r").alias("hex_id")))
    empty = (rings.select("area_id").join(inside.select("area_id").distinct(), "area_id", "left_anti")
             .withColumn("reason", F.lit("empty_cover")))
    return inside, empty
