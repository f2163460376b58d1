"""Reference SQL (DuckDB dialect) for chain presence.  DuckDB has no full
case folding, so ``lower`` stands in for it; the two agree on every name
without characters such as 'ß' whose folded form differs."""

from zonescore.plans.marts_sql import _BASE, STAGED_PLACES, with_ctes

CHAIN_PRESENCE_SQL = with_ctes(
    """SELECT name_key, count(DISTINCT id_location) AS places, count(DISTINCT hex_id) AS cells,
              avg(rating) AS mean_rating
       FROM (SELECT nullif(lower(regexp_replace(trim(nfc_normalize(place_name)), '\\s+', ' ', 'g')), '')
                    AS name_key, id_location, hex_id, rating FROM staged) k
       WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(DISTINCT id_location) >= 2""",
    staged=STAGED_PLACES)

CHAIN_SELF_COMPETITION_SQL = with_ctes(
    """SELECT k.name_key, k.hex_id, k.branches, z.zone_label, z.competitive_scaled_rating
       FROM (SELECT name_key, hex_id, count(*) AS branches
             FROM (SELECT nullif(lower(regexp_replace(trim(nfc_normalize(place_name)), '\\s+', ' ', 'g')), '')
                          AS name_key, hex_id FROM staged) n
             WHERE name_key IS NOT NULL GROUP BY name_key, hex_id HAVING count(*) >= 2) k
       LEFT JOIN (SELECT s.* FROM scored s JOIN cells c ON s.hex_id = c.hex_id) z ON k.hex_id = z.hex_id""",
    **_BASE)
