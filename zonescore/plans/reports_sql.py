"""Reference SQL (DuckDB dialect) for the dashboard reports."""

from zonescore.plans.marts_sql import _BASE, PLACE_POINTS_SQL, ZONE_SCORES_SQL, with_ctes

SCORE_MAP_SQL = with_ctes("SELECT hex_id, zone_label, competitive_scaled_rating, hex_contour FROM zones",
                          zones=ZONE_SCORES_SQL)

TOP_ZONES_SQL = with_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY competitive_scaled_rating DESC NULLS LAST, hex_id) AS INTEGER)
                AS zone_rank, hex_id, zone_label, competitive_scaled_rating, competitive_rating
       FROM zones ORDER BY competitive_scaled_rating DESC NULLS LAST, hex_id LIMIT 10""",
    zones=ZONE_SCORES_SQL)

OPPORTUNITY_ZONES_SQL = with_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY competitive_scaled_rating ASC NULLS LAST, hex_id) AS INTEGER)
                AS zone_rank, hex_id, zone_label, competitive_scaled_rating, competitive_rating
       FROM zones ORDER BY competitive_scaled_rating ASC NULLS LAST, hex_id LIMIT 10""",
    zones=ZONE_SCORES_SQL)

DELIVERY_COVERAGE_SQL = with_ctes(
    """SELECT hex_id, zone_label, count(*) FILTER (WHERE hasdelivery = 1) AS delivering,
              count(*) FILTER (WHERE hasdelivery = 0) AS not_delivering,
              count(*) FILTER (WHERE hasdelivery = 1) / count(*)::DOUBLE AS share_delivery
       FROM points WHERE zone_label IS NOT NULL GROUP BY hex_id, zone_label""",
    points=PLACE_POINTS_SQL)

ZONE_PROFILE_SQL = with_ctes(
    """SELECT hex_id, zone_label, metric, value FROM (
         SELECT hex_id, zone_label, 'count_places' AS metric, CAST(count_places AS DOUBLE) AS value FROM zones
         UNION ALL SELECT hex_id, zone_label, 'sum_user_ratings', CAST(sum_user_ratings AS DOUBLE) FROM zones
         UNION ALL SELECT hex_id, zone_label, 'avg_votes_place', avg_votes_place FROM zones
         UNION ALL SELECT hex_id, zone_label, 'avg_rating', avg_rating FROM zones
         UNION ALL SELECT hex_id, zone_label, 'bayesian_avg_rating', bayesian_avg_rating FROM zones
         UNION ALL SELECT hex_id, zone_label, 'share_delivery', share_delivery FROM zones
         UNION ALL SELECT hex_id, zone_label, 'bayesian_share_delivery', bayesian_share_delivery FROM zones)""",
    zones=ZONE_SCORES_SQL)

ZONE_DENSITY_SQL = with_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY count_places DESC, hex_id) AS INTEGER) AS density_rank,
              hex_id, zone_label, count_places FROM zones""",
    zones=ZONE_SCORES_SQL)

TOP_PLACES_IN_ZONE_SQL = with_ctes(
    """SELECT hex_id, zone_label, place_rank, id, place_name, rating, userratingcount FROM (
         SELECT *, CAST(row_number() OVER (PARTITION BY hex_id ORDER BY rating DESC NULLS LAST,
                        userratingcount DESC NULLS LAST, id) AS INTEGER) AS place_rank
         FROM points WHERE zone_label IS NOT NULL) t WHERE place_rank <= 10""",
    points=PLACE_POINTS_SQL)

ZONE_DRILLDOWN_SQL = with_ctes(
    "SELECT * FROM zones WHERE zone_label IN ('Zone_001', 'Zone_010', 'Zone_100')",
    zones=ZONE_SCORES_SQL)

DELIVERY_GAP_ZONES_SQL = with_ctes(
    """SELECT s.hex_id, s.zone_label, s.count_places, s.bayesian_avg_rating, s.bayesian_share_delivery,
              p.prior - s.bayesian_share_delivery AS delivery_gap
       FROM scored s JOIN cells c ON s.hex_id = c.hex_id
       CROSS JOIN (SELECT avg(share_delivery) AS prior FROM kpis) p
       WHERE s.count_places >= 3 AND s.z_br > 0 AND s.bayesian_share_delivery < p.prior""", **_BASE)
