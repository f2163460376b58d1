"""Reference SQL (DuckDB dialect) for whole runs: mart row counts, and the
zone table after a sweep's rows are added to both raw logs.  The sweep's
new rows are given a load time after every stored one, which is all the
zone table depends on (ids and the exact time only order rows)."""

from zonescore.functions.grid_sql import cell_id_sql, corners_sql
from zonescore.plans.marts_sql import _BASE, ZONE_SCORES_SQL, with_ctes
from zonescore.plans.search_sql import SWEEP_AREA_SQL

REBUILD_MARTS_SQL = with_ctes(
    """SELECT 'stg_restaurants_data' AS table_name, count(*) AS row_count FROM staged
       UNION ALL SELECT 'stg_hex_data', count(*) FROM cells
       UNION ALL SELECT 'bayes_metrics', count(*) FROM metrics
       UNION ALL SELECT 'hex_kpis', count(*) FROM kpis
       UNION ALL SELECT 'restaurants_competitiveness', count(*) FROM scored s JOIN cells c USING (hex_id)
       UNION ALL SELECT 'restaurant_points', count(*) FROM staged""", **_BASE)

_FOUND = f"""
SELECT s.area_id, s.probe_hex_id, s.place_rank, c.id_location, c.latitude, c.longitude, c.rating,
       c.userratingcount, c.place_name, coalesce(c.hasdelivery, false) AS hasdelivery,
       {cell_id_sql('c.latitude', 'c.longitude')} AS hex_id
FROM ({SWEEP_AREA_SQL}) s JOIN place_catalogue c USING (id_location)
"""

_NEW_SIGHTINGS = """
SELECT (SELECT coalesce(max(id), 0) FROM place_sightings)
         + row_number() OVER (ORDER BY area_id, probe_hex_id, place_rank) AS id,
       id_location, latitude, longitude, rating, userratingcount, place_name, hasdelivery, hex_id,
       TIMESTAMP '9999-01-01' AS inserted_at
FROM found WHERE place_name IS NOT NULL
"""

_NEW_CONTOURS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM cell_contours)
         + row_number() OVER (ORDER BY area_id, probe_hex_id, place_rank) AS id,
       hex_id, CAST(to_json({corners_sql('hex_id')}) AS VARCHAR) AS hex_contour,
       TIMESTAMP '9999-01-01' AS inserted_at
FROM found
"""


def _after_sweep(sql: str) -> str:
    for table, new in (("place_sightings", "new_sightings"), ("cell_contours", "new_contours")):
        sql = sql.replace(f"FROM {table})",
                          f"FROM (SELECT * FROM {table} UNION ALL BY NAME SELECT * FROM {new}) {table})")
    assert sql.startswith("WITH ")
    return (f"WITH found AS ({_FOUND}), new_sightings AS ({_NEW_SIGHTINGS}), "
            f"new_contours AS ({_NEW_CONTOURS}),\n" + sql[len("WITH "):])


AREA_REFRESH_SQL = _after_sweep(ZONE_SCORES_SQL)
