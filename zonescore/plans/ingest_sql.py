"""Reference SQL (DuckDB dialect) for response decoding, triage and ingest."""

from zonescore.functions.grid_sql import cell_id_sql
from zonescore.plans.marts_sql import with_ctes

PLACE_TYPE = ('[{"id":"VARCHAR","location":{"latitude":"DOUBLE","longitude":"DOUBLE"},"rating":"DOUBLE",'
              '"userRatingCount":"INTEGER","displayName":{"text":"VARCHAR","languageCode":"VARCHAR"},'
              '"delivery":"BOOLEAN"}]')

OUTCOME = """CASE WHEN status BETWEEN 200 AND 399 THEN 'ok'
          WHEN status = 429 THEN 'skip'
          WHEN status IS NULL AND error IN ('timeout', 'connection') THEN 'skip'
          ELSE 'fatal' END"""

DECODED = f"""
SELECT response_seq, probe_id, requested_at, status, error, {OUTCOME} AS outcome,
  CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
            AND json_type(body::JSON, '$.places') = 'ARRAY'
       THEN json_transform(json_extract(body, '$.places'), '{PLACE_TYPE}') END AS places
FROM search_responses
"""

ELEMENTS = """
SELECT response_seq, CAST(position AS INTEGER) AS position, p.id AS id_location,
       p.location.latitude AS latitude, p.location.longitude AS longitude, p.rating AS rating,
       p.userRatingCount AS userratingcount, p.displayName.text AS place_name,
       p.displayName.languageCode AS language, coalesce(p.delivery, false) AS hasdelivery
FROM (SELECT response_seq, generate_subscripts(places, 1) - 1 AS position, unnest(places) AS p
      FROM decoded WHERE outcome = 'ok' AND len(places) > 0) t
"""

READ_RESPONSES_SQL = with_ctes("SELECT response_seq, probe_id, status, error, places FROM decoded",
                               decoded=DECODED)
TRIAGE_RESPONSES_SQL = f"SELECT response_seq, status, error, {OUTCOME} AS outcome FROM search_responses"
EXPLODE_PLACES_SQL = with_ctes("SELECT * FROM elements", decoded=DECODED, elements=ELEMENTS)
REJECTED_PLACES_SQL = with_ctes(
    """SELECT response_seq, position,
              concat_ws(',', CASE WHEN id_location IS NULL THEN 'id_location' END,
                             CASE WHEN latitude IS NULL THEN 'latitude' END,
                             CASE WHEN longitude IS NULL THEN 'longitude' END,
                             CASE WHEN place_name IS NULL THEN 'place_name' END) AS reason,
              latitude IS NOT NULL AND longitude IS NOT NULL AS contour_ok
       FROM elements
       WHERE id_location IS NULL OR latitude IS NULL OR longitude IS NULL OR place_name IS NULL""",
    decoded=DECODED, elements=ELEMENTS)
RESPONSE_STATUS_SUMMARY_SQL = with_ctes(
    """SELECT CAST(requested_at AS DATE) AS day, outcome, count(*) AS responses,
              CAST(sum(CASE WHEN outcome = 'ok' THEN coalesce(len(places), 0) ELSE 0 END) AS BIGINT) AS places
       FROM decoded GROUP BY ALL""", decoded=DECODED)
LATEST_RESPONSE_PER_PROBE_SQL = with_ctes(
    """SELECT probe_id, response_seq, requested_at, CAST(coalesce(len(places), 0) AS INTEGER) AS places
       FROM (SELECT *, row_number() OVER (PARTITION BY probe_id
                                          ORDER BY requested_at DESC, response_seq DESC) AS rn
             FROM decoded WHERE outcome = 'ok') t WHERE rn = 1""", decoded=DECODED)

# The ingest runs' rows without their load time, which each run sets itself.
INGEST_RESPONSES_SQL = with_ctes(
    f"""SELECT (SELECT coalesce(max(id), 0) FROM place_sightings)
               + row_number() OVER (ORDER BY response_seq, position) AS id,
              id_location, latitude, longitude, rating, userratingcount, place_name, hasdelivery,
              {cell_id_sql('latitude', 'longitude')} AS hex_id
       FROM elements
       WHERE id_location IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
         AND place_name IS NOT NULL""", decoded=DECODED, elements=ELEMENTS)
INGEST_CELL_CONTOURS_SQL = with_ctes(
    f"""SELECT (SELECT coalesce(max(id), 0) FROM cell_contours)
               + row_number() OVER (ORDER BY response_seq, position) AS id,
              {cell_id_sql('latitude', 'longitude')} AS hex_id
       FROM elements WHERE latitude IS NOT NULL AND longitude IS NOT NULL""",
    decoded=DECODED, elements=ELEMENTS)

_FLAT = ("SELECT response_seq, position, id_location, latitude, longitude, rating, userratingcount, "
         "place_name, hasdelivery FROM elements")
FLATTEN_PLACES_SQL = with_ctes(_FLAT, decoded=DECODED, elements=ELEMENTS)
DROP_INCOMPLETE_SQL = with_ctes(
    _FLAT + " WHERE id_location IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
            " AND place_name IS NOT NULL", decoded=DECODED, elements=ELEMENTS)
