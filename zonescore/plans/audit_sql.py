"""Reference SQL (DuckDB dialect) for the raw-log audits."""

from zonescore.plans.marts_sql import STAGED_PLACES, with_ctes

RAW_LOAD_AUDIT_SQL = """
SELECT id_location, count(*) AS sightings, count(*) FILTER (WHERE inserted_at IS NULL) AS null_time_rows,
       min(inserted_at) AS first_loaded, max(inserted_at) AS last_loaded,
       count(DISTINCT hex_id) AS cells, count(DISTINCT place_name) AS name_variants
FROM place_sightings GROUP BY id_location
"""

CONTOUR_COVERAGE_GAPS_SQL = with_ctes(
    """SELECT hex_id, count(*) AS places FROM staged
       WHERE hex_id NOT IN (SELECT hex_id FROM cell_contours WHERE hex_id IS NOT NULL)
       GROUP BY hex_id""", staged=STAGED_PLACES)

ORPHAN_CONTOURS_SQL = with_ctes(
    """SELECT hex_id, count(*) AS contour_rows FROM cell_contours
       WHERE hex_id NOT IN (SELECT hex_id FROM staged WHERE hex_id IS NOT NULL)
       GROUP BY hex_id""", staged=STAGED_PLACES)

_PAIR_OK = ("json_type(hex_contour::JSON, '$[' || i || ']') = 'ARRAY' "
            "AND json_array_length(hex_contour::JSON, '$[' || i || ']') = 2 "
            "AND json_type(hex_contour::JSON, '$[' || i || '][0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            "AND json_type(hex_contour::JSON, '$[' || i || '][1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')")

VALIDATE_RAW_TABLES_SQL = f"""
WITH p AS (SELECT * FROM place_sightings), c AS (SELECT * FROM cell_contours),
pd AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT count(*) AS n FROM p WHERE id IS NOT NULL
                                              GROUP BY id HAVING count(*) > 1)),
cd AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT count(*) AS n FROM c WHERE id IS NOT NULL
                                              GROUP BY id HAVING count(*) > 1)),
cv AS (SELECT hex_contour IS NOT NULL AND json_valid(hex_contour)
              AND json_type(hex_contour::JSON) = 'ARRAY' AND json_array_length(hex_contour::JSON) = 6
              AND list_bool_and(list_transform(range(6), lambda i: {_PAIR_OK})) AS ok
       FROM c)
SELECT 'place_sightings' AS table_name, 'id_null' AS "check", (SELECT count(*) FROM p WHERE id IS NULL) AS failing_rows
UNION ALL SELECT 'place_sightings', 'id_duplicate', (SELECT CAST(n AS BIGINT) FROM pd)
UNION ALL SELECT 'place_sightings', 'id_location_null', (SELECT count(*) FROM p WHERE id_location IS NULL)
UNION ALL SELECT 'place_sightings', 'coordinates_null', (SELECT count(*) FROM p WHERE latitude IS NULL OR longitude IS NULL)
UNION ALL SELECT 'place_sightings', 'name_null', (SELECT count(*) FROM p WHERE place_name IS NULL)
UNION ALL SELECT 'place_sightings', 'hex_id_format', (SELECT count(*) FROM p WHERE hex_id IS NULL OR NOT regexp_full_match(hex_id, '[0-9a-f]{{16}}'))
UNION ALL SELECT 'place_sightings', 'rating_range', (SELECT count(*) FROM p WHERE rating < 1 OR rating > 5)
UNION ALL SELECT 'place_sightings', 'count_negative', (SELECT count(*) FROM p WHERE userratingcount < 0)
UNION ALL SELECT 'cell_contours', 'id_null', (SELECT count(*) FROM c WHERE id IS NULL)
UNION ALL SELECT 'cell_contours', 'id_duplicate', (SELECT CAST(n AS BIGINT) FROM cd)
UNION ALL SELECT 'cell_contours', 'hex_id_format', (SELECT count(*) FROM c WHERE hex_id IS NULL OR NOT regexp_full_match(hex_id, '[0-9a-f]{{16}}'))
UNION ALL SELECT 'cell_contours', 'contour_invalid', (SELECT count(*) FROM cv WHERE NOT coalesce(ok, false))
"""
