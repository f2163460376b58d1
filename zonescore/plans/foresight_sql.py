"""Reference statement for the backtest of scores."""

from zonescore.plans.history import AS_OF_DEFAULT
from zonescore.plans.history_sql import zone_scores_as_of_sql

SCORE_BACKTEST_SQL = f"""
WITH zones AS (
  SELECT hex_id, competitive_scaled_rating AS score,
         ntile(5) OVER (ORDER BY competitive_scaled_rating, hex_id) AS band
  FROM ({zone_scores_as_of_sql(AS_OF_DEFAULT)}) WHERE competitive_scaled_rating IS NOT NULL
), timed AS (SELECT *, inserted_at > TIMESTAMP '{AS_OF_DEFAULT}' AS late FROM place_sightings WHERE inserted_at IS NOT NULL),
now_staged AS (SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY id_location ORDER BY inserted_at DESC, id DESC) = 1),
then_staged AS (SELECT * FROM timed WHERE NOT late
                QUALIFY row_number() OVER (PARTITION BY id_location ORDER BY inserted_at DESC, id DESC) = 1),
kept AS (
  SELECT band, count(*) AS places, avg(n.userratingcount - t.userratingcount) AS review_gain
  FROM then_staged t JOIN now_staged n USING (id_location) JOIN zones ON zones.hex_id = t.hex_id WHERE n.late GROUP BY band
), opened AS (
  SELECT band, count(*) AS new_places FROM now_staged JOIN zones USING (hex_id)
  WHERE id_location NOT IN (SELECT id_location FROM then_staged) GROUP BY band
)
SELECT CAST(band AS INTEGER) AS band, count(*) AS zones, avg(score) AS mean_score, coalesce(any_value(places), 0) AS places,
       any_value(review_gain) AS review_gain, coalesce(any_value(new_places), 0) AS new_places
FROM zones LEFT JOIN kept USING (band) LEFT JOIN opened USING (band) GROUP BY band
"""
