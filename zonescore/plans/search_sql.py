"""Reference SQL (DuckDB dialect) for the search jobs: brute-force distance
over every (probe, place) pair, which the Spark jobs prune with cells."""

from zonescore.functions.grid_sql import (cell_id_sql, center_lat_sql, center_lon_sql, haversine_sql,
                                         point_in_ring_sql)
from zonescore.plans.areas_sql import COVER_POLYGONS_SQL, RINGS
from zonescore.plans.marts_sql import (KPIS_FROM_METRICS, PLACE_METRICS_FROM_STAGED, SCORED_FROM_KPIS,
                                       STAGED_CELLS, STAGED_PLACES, with_ctes)

PROBES = """
SELECT DISTINCT probe_id, latitude, longitude, coalesce(radius_m, 250e0) AS radius_m,
       coalesce(place_type, 'restaurant') AS place_type
FROM probe_requests WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

IN_RANGE = f"""
SELECT p.probe_id, c.id_location, {haversine_sql('p.latitude', 'p.longitude', 'c.latitude', 'c.longitude')} AS distance_m,
       p.radius_m
FROM probes p JOIN place_catalogue c ON list_contains(c.types, p.place_type)
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
"""

NEARBY_SEARCH_SQL = with_ctes(
    """SELECT probe_id, place_rank, id_location, distance_m FROM (
         SELECT *, CAST(row_number() OVER (PARTITION BY probe_id ORDER BY distance_m, id_location) AS INTEGER)
                AS place_rank FROM pairs WHERE distance_m <= radius_m) t
       WHERE place_rank <= 20""", probes=PROBES, pairs=IN_RANGE)

SEARCH_SATURATION_SQL = with_ctes(
    """SELECT probe_id, count(*) AS places_in_range, count(*) - 20 AS missed
       FROM pairs WHERE distance_m <= radius_m GROUP BY probe_id HAVING count(*) > 20""",
    probes=PROBES, pairs=IN_RANGE)

SWEEP_AREA_SQL = f"""
WITH cover AS ({COVER_POLYGONS_SQL}),
pr AS (SELECT area_id, hex_id AS probe_hex_id, {center_lat_sql('hex_id')} AS latitude,
              {center_lon_sql('hex_id')} AS longitude FROM cover),
pairs AS (
  SELECT pr.area_id, pr.probe_hex_id, c.id_location,
         {haversine_sql('pr.latitude', 'pr.longitude', 'c.latitude', 'c.longitude')} AS distance_m
  FROM pr JOIN place_catalogue c ON list_contains(c.types, 'restaurant')
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL)
SELECT area_id, probe_hex_id, place_rank, id_location, distance_m FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_id, probe_hex_id ORDER BY distance_m, id_location) AS INTEGER)
         AS place_rank FROM pairs WHERE distance_m <= 250) t
WHERE place_rank <= 20
"""

COMPETITOR_DENSITY_SQL = with_ctes(
    f"""SELECT a.id_location,
               count(b.id_location) AS competitors,
               count(b.id_location) FILTER (WHERE b.hasdelivery = 1) AS delivering_competitors
        FROM staged a LEFT JOIN staged b
          ON a.id_location <> b.id_location
         AND {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 250
        GROUP BY a.id_location""", staged=STAGED_PLACES)

CATALOGUE_STAGED = f"""
SELECT id_location, latitude, longitude, rating, userratingcount, place_name,
       coalesce(CAST(hasdelivery AS INTEGER), 0) AS hasdelivery, {cell_id_sql('latitude', 'longitude')} AS hex_id
FROM place_catalogue
WHERE coalesce(list_contains(types, 'restaurant'), false) AND place_name IS NOT NULL
"""

CATALOGUE_ZONE_SCORES_SQL = with_ctes(
    "SELECT s.*, c.hex_contour FROM scored s JOIN cells c ON s.hex_id = c.hex_id",
    staged=CATALOGUE_STAGED, metrics=PLACE_METRICS_FROM_STAGED, kpis=KPIS_FROM_METRICS,
    scored=SCORED_FROM_KPIS, cells=STAGED_CELLS)

# Every (probe, place) pair within 250 m of a sweep centre, without the 20-result cap.
UNCAPPED_PAIRS = SWEEP_AREA_SQL.replace("WHERE place_rank <= 20", "")

# Restaurants inside an area (brute-force point-in-ring) with no covering centre within 250 m.
SWEEP_REACH_GAPS_SQL = with_ctes(
    f"""SELECT r.area_id, c.id_location FROM place_catalogue c, rings r
        WHERE coalesce(list_contains(c.types, 'restaurant'), false)
          AND {point_in_ring_sql('c.latitude', 'c.longitude', 'r.vertices')}
          AND NOT EXISTS (
            SELECT 1 FROM ({UNCAPPED_PAIRS}) p WHERE p.area_id = r.area_id AND p.id_location = c.id_location)""",
    rings=RINGS)
