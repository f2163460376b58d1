"""Reference SQL (DuckDB dialect) for the grid lookups and study-area jobs.

Point-in-area tests here pair every point with every area, which is fine
for a reference over small tables; the Spark jobs prune pairs with tiles.
"""

import math

from zonescore.functions.grid import DEFAULT_EDGE_M, DEFAULT_PARALLEL_DEG, EARTH_RADIUS_M
from zonescore.functions.grid_sql import (cell_id_sql, center_lat_sql, center_lon_sql, corners_sql,
                                          point_in_ring_sql)
from zonescore.plans.marts_sql import STAGED_PLACES, ZONE_SCORES_SQL, with_ctes

RINGS = """
SELECT area_id, list_transform(range(len(coordinates) // 2),
                               lambda i: {'lat': coordinates[2 * i + 1], 'lon': coordinates[2 * i + 2]}) AS vertices
FROM search_areas
WHERE coordinates IS NOT NULL AND len(coordinates) > 0 AND len(coordinates) % 2 = 0
"""

BUILD_POLYGONS_SQL = RINGS

_COS0 = math.cos(math.radians(DEFAULT_PARALLEL_DEG))
_S = DEFAULT_EDGE_M

CANDIDATE_CELLS = f"""
SELECT area_id, vertices, q, r FROM (
  SELECT area_id, vertices, r,
         unnest(range(CAST(floor(x0 / ({_S * math.sqrt(3)!r}) - r / 2.0) AS BIGINT) - 2,
                      CAST(ceil(x1 / ({_S * math.sqrt(3)!r}) - r / 2.0) AS BIGINT) + 3)) AS q
  FROM (
    SELECT area_id, vertices, x0, x1,
           unnest(range(CAST(floor(y0 / {1.5 * _S!r}) AS BIGINT) - 2, CAST(ceil(y1 / {1.5 * _S!r}) AS BIGINT) + 3)) AS r
    FROM (SELECT area_id, vertices,
                 radians(list_min(list_transform(vertices, lambda v: v.lon))) * {EARTH_RADIUS_M * _COS0!r} AS x0,
                 radians(list_max(list_transform(vertices, lambda v: v.lon))) * {EARTH_RADIUS_M * _COS0!r} AS x1,
                 sin(radians(list_min(list_transform(vertices, lambda v: v.lat)))) * {EARTH_RADIUS_M / _COS0!r} AS y0,
                 sin(radians(list_max(list_transform(vertices, lambda v: v.lat)))) * {EARTH_RADIUS_M / _COS0!r} AS y1
          FROM rings) b) rr) qq
"""

COVER_POLYGONS_SQL = with_ctes(
    f"""SELECT DISTINCT area_id, hex_id FROM (
          SELECT area_id, vertices, printf('%08x%08x', q + 2147483648, r + 2147483648) AS hex_id,
                 degrees(asin(r * {1.5 * _S!r} * {_COS0 / EARTH_RADIUS_M!r})) AS clat,
                 degrees((q + r / 2.0) * {_S * math.sqrt(3)!r} / {EARTH_RADIUS_M * _COS0!r}) AS clon
          FROM cand) t
        WHERE {point_in_ring_sql('clat', 'clon', 'vertices')}""",
    rings=RINGS, cand=CANDIDATE_CELLS)

CELL_CENTERS_SQL = f"""
SELECT hex_id, {center_lat_sql('hex_id')} AS latitude, {center_lon_sql('hex_id')} AS longitude
FROM (SELECT DISTINCT hex_id FROM place_sightings) t
"""

CELL_BOUNDARIES_SQL = f"""
SELECT hex_id, {corners_sql('hex_id')} AS corners FROM (SELECT DISTINCT hex_id FROM place_sightings) t
"""

ASSIGN_CELLS_SQL = f"SELECT id_location, {cell_id_sql('latitude', 'longitude')} AS hex_id FROM place_catalogue"

PLACE_IN_AREAS_SQL = with_ctes(
    f"""SELECT r.area_id, s.id_location FROM staged s, rings r
        WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
          AND {point_in_ring_sql('s.latitude', 's.longitude', 'r.vertices')}""",
    staged=STAGED_PLACES, rings=RINGS)

UNSEEN_PLACES_SQL = with_ctes(
    f"""SELECT r.area_id, c.id_location FROM place_catalogue c, rings r
        WHERE coalesce(list_contains(c.types, 'restaurant'), false)
          AND {point_in_ring_sql('c.latitude', 'c.longitude', 'r.vertices')}
          AND c.id_location NOT IN (SELECT id_location FROM place_sightings WHERE id_location IS NOT NULL)""",
    rings=RINGS)

AREA_ZONE_SUMMARY_SQL = with_ctes(
    f"""SELECT r.area_id, a.area_name, count(z.hex_id) AS zones, avg(z.competitive_scaled_rating) AS mean_scaled,
               max(z.competitive_scaled_rating) AS max_scaled,
               arg_min(z.hex_id, (-z.competitive_scaled_rating, z.hex_id))
                 FILTER (WHERE z.competitive_scaled_rating IS NOT NULL) AS best_hex_id
        FROM rings r JOIN search_areas a ON a.area_id = r.area_id
        LEFT JOIN (SELECT *, {center_lat_sql('hex_id')} AS clat, {center_lon_sql('hex_id')} AS clon FROM zones) z
          ON {point_in_ring_sql('z.clat', 'z.clon', 'r.vertices')}
        GROUP BY r.area_id, a.area_name""",
    rings=RINGS, zones=ZONE_SCORES_SQL)
