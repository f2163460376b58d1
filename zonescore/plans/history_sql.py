"""Reference SQL (DuckDB dialect) for the history jobs: the zone-table
statement re-run over the raw rows loaded by a moment, and direct
restatements of the trend and merge results."""

from __future__ import annotations

import datetime as dt

from zonescore.functions.grid_sql import cell_id_sql, corners_sql
from zonescore.plans.history import AS_OF_DEFAULT, CHANGES_DEFAULT, IMPACT_DEFAULT
from zonescore.plans.marts_sql import STAGED_CELLS, STAGED_PLACES, ZONE_SCORES_SQL


def zone_scores_as_of_sql(moment: dt.datetime) -> str:
    """The zone-table statement over the rows with inserted_at <= moment."""
    ts = f"TIMESTAMP '{moment.isoformat(sep=' ')}'"
    sql = ZONE_SCORES_SQL
    for table in ("place_sightings", "cell_contours"):
        sql = sql.replace(f"FROM {table})",
                          f"FROM (SELECT * FROM {table} WHERE inserted_at <= {ts}) {table})")
    return sql


def zone_score_changes_sql(before: dt.datetime, after: dt.datetime) -> str:
    return f"""
WITH b AS ({zone_scores_as_of_sql(before)}), a AS ({zone_scores_as_of_sql(after)})
SELECT coalesce(b.hex_id, a.hex_id) AS hex_id,
       b.competitive_scaled_rating AS score_before, a.competitive_scaled_rating AS score_after,
       a.competitive_scaled_rating - b.competitive_scaled_rating AS delta,
       CASE WHEN b.hex_id IS NULL THEN 'new' WHEN a.hex_id IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM b FULL OUTER JOIN a ON b.hex_id = a.hex_id
"""


ZONE_SCORES_AS_OF_SQL = zone_scores_as_of_sql(AS_OF_DEFAULT)
ZONE_SCORE_CHANGES_SQL = zone_score_changes_sql(*CHANGES_DEFAULT)
RESCORE_WITH_WEIGHTS_SQL = f"""
SELECT hex_id, zone_label, competitive_rating, competitive_scaled_rating FROM ({ZONE_SCORES_SQL}) z
"""

PLACE_RATING_TREND_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY id_location ORDER BY inserted_at, id) AS first_rn,
            row_number() OVER (PARTITION BY id_location ORDER BY inserted_at DESC, id DESC) AS last_rn,
            count(*) OVER (PARTITION BY id_location) AS n
  FROM place_sightings WHERE inserted_at IS NOT NULL
)
SELECT f.id_location, f.n AS sightings, f.rating AS first_rating, l.rating AS last_rating,
       CAST(l.userratingcount AS BIGINT) - CAST(f.userratingcount AS BIGINT) AS count_change,
       date_diff('microsecond', f.inserted_at, l.inserted_at) / 86400e6 AS days_between
FROM s f JOIN s l ON f.id_location = l.id_location AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.n >= 2
"""

MERGE_STAGED_PLACES_SQL = STAGED_PLACES
MERGE_STAGED_CELLS_SQL = STAGED_CELLS


def new_place_impact_sql(latitude: float, longitude: float, rating: float | None, userratingcount: int | None,
                         hasdelivery: bool, name: str = "new place") -> str:
    """Zone table before and after one hypothetical place (newest row of a new key) is added."""
    def val(v):
        return "NULL" if v is None else repr(v)

    one = (f"SELECT (SELECT coalesce(max(id), 0) FROM place_sightings) + 1 AS id, "
           f"'hypothetical:' || (SELECT coalesce(max(id), 0) FROM place_sightings) AS id_location, "
           f"{latitude!r} AS latitude, {longitude!r} AS longitude, CAST({val(rating)} AS DOUBLE) AS rating, "
           f"CAST({val(userratingcount)} AS INTEGER) AS userratingcount, '{name}' AS place_name, "
           f"{str(bool(hasdelivery)).lower()} AS hasdelivery, "
           f"{cell_id_sql(repr(latitude), repr(longitude))} AS hex_id, CAST(NULL AS TIMESTAMP) AS inserted_at")
    contour = (f"SELECT CAST(NULL AS BIGINT) AS id, hex_id, CAST(to_json({corners_sql('hex_id')}) AS VARCHAR) "
               f"AS hex_contour, CAST(NULL AS TIMESTAMP) AS inserted_at FROM ({one})")
    after = ZONE_SCORES_SQL
    for table, extra in (("place_sightings", one), ("cell_contours", contour)):
        after = after.replace(f"FROM {table})",
                              f"FROM (SELECT * FROM {table} UNION ALL BY NAME {extra}) {table})")
    return f"""
WITH b AS ({ZONE_SCORES_SQL}), a AS ({after})
SELECT coalesce(b.hex_id, a.hex_id) AS hex_id,
       b.competitive_scaled_rating AS score_before, a.competitive_scaled_rating AS score_after,
       a.competitive_scaled_rating - b.competitive_scaled_rating AS delta,
       CASE WHEN b.hex_id IS NULL THEN 'new' WHEN a.hex_id IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM b FULL OUTER JOIN a ON b.hex_id = a.hex_id
"""


NEW_PLACE_IMPACT_SQL = new_place_impact_sql(**IMPACT_DEFAULT)
