"""Reference SQL (DuckDB dialect) for the continuous jobs: once every row
has arrived, each stream's table equals a statement over the whole log."""

from zonescore.plans.ingest_sql import OUTCOME, REJECTED_PLACES_SQL
from zonescore.plans.marts_sql import STAGED_PLACES, ZONE_SCORES_SQL, with_ctes

STREAM_STAGE_PLACES_SQL = STAGED_PLACES
STREAM_CELL_DENSITY_SQL = with_ctes("SELECT hex_id, count(*) AS count_places FROM staged GROUP BY hex_id",
                                    staged=STAGED_PLACES)
STREAM_RESPONSE_OUTCOMES_HOURLY_SQL = f"""
SELECT date_trunc('hour', requested_at) AS hour, {OUTCOME} AS outcome, count(*) AS responses
FROM search_responses GROUP BY 1, 2
"""
STREAM_REJECTED_PLACES_SQL = REJECTED_PLACES_SQL
STREAM_ZONE_SCORES_SQL = ZONE_SCORES_SQL
