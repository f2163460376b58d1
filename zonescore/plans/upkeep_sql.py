"""Reference statements for the upkeep jobs."""

from zonescore.plans.periods import PLACE_HISTORY_SQL

REFRESH_PRIORITIES_SQL = f"""
WITH history AS ({PLACE_HISTORY_SQL}),
timed AS (SELECT * FROM place_sightings WHERE inserted_at IS NOT NULL),
cells AS (SELECT hex_id, min(inserted_at) AS a, max(inserted_at) AS b FROM timed GROUP BY hex_id)
SELECT cells.hex_id, b AS last_searched, count(valid_from) AS news,
       CASE WHEN a < b THEN count(valid_from) * ((epoch_us(log_end) - epoch_us(b)) / (epoch_us(log_end) - epoch_us(a))) END AS expected_news
FROM cells CROSS JOIN (SELECT max(inserted_at) AS log_end FROM timed)
LEFT JOIN history ON history.hex_id = cells.hex_id AND valid_from > a
GROUP BY cells.hex_id, a, b, log_end
"""

# Every search against every place.
VANISHED_PLACES_SQL = """
WITH ok AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM search_responses WHERE status BETWEEN 200 AND 399
), seen AS (
  SELECT id_location, max(seen_at) AS last_seen FROM (
    SELECT id_location, inserted_at AS seen_at FROM place_sightings
    UNION ALL SELECT unnest(json_extract_string(doc, '$.places[*].id')), requested_at FROM ok)
  GROUP BY id_location HAVING max(seen_at) IS NOT NULL
), staged AS (
  SELECT id_location, latitude AS lat, longitude AS lon FROM place_sightings
  QUALIFY row_number() OVER (PARTITION BY id_location ORDER BY inserted_at DESC NULLS FIRST, id DESC) = 1
), probes AS (
  SELECT DISTINCT probe_id, latitude, longitude, coalesce(radius_m, 250) AS radius_m FROM probe_requests
  WHERE coalesce(place_type, 'restaurant') = 'restaurant'
), searches AS (
  SELECT probes.*, ok.requested_at FROM ok JOIN probes USING (probe_id)
  WHERE json_type(doc) = 'OBJECT' AND coalesce(json_array_length(doc, '$.places'), 0) < 20
)
SELECT id_location, last_seen, count(*) AS missed_searches, min(requested_at) AS first_missed
FROM staged JOIN seen USING (id_location) JOIN searches ON requested_at > last_seen
WHERE 2 * 6371008.8 * asin(sqrt(sin(radians(lat - latitude) / 2) ** 2
      + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2)) <= radius_m
GROUP BY id_location, last_seen
"""
