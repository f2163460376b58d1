"""Reference SQL (DuckDB dialect) for neighbourhood scores and hotspot regions.

Hotspot regions are restated as plain reachability with a recursive query
(every zone paired with every zone it can reach), which is quadratic per
region but independent of the star-contraction rounds the Spark job uses.
"""

from zonescore.functions.grid_sql import cell_q_sql, cell_r_sql
from zonescore.plans.marts_sql import ZONE_SCORES_SQL

_CELLS = f"""SELECT hex_id, competitive_scaled_rating AS s,
       {cell_q_sql('hex_id')} AS q, {cell_r_sql('hex_id')} AS r FROM zones"""

_ADJACENT = """((b.q - a.q, b.r - a.r) IN ((1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)))"""

ZONE_NEIGHBOURHOOD_SCORE_SQL = f"""
WITH zones AS ({ZONE_SCORES_SQL}), c AS ({_CELLS})
SELECT a.hex_id, count(b.hex_id) AS neighbours,
       (coalesce(a.s, 0) + coalesce(sum(b.s), 0))
       / nullif((CASE WHEN a.s IS NULL THEN 0 ELSE 1 END) + count(b.s), 0) AS ring_mean_scaled
FROM c a LEFT JOIN c b ON {_ADJACENT}
GROUP BY a.hex_id, a.s
"""


def hotspot_regions_sql(threshold: float = 75.0) -> str:
    return f"""
WITH RECURSIVE zones AS ({ZONE_SCORES_SQL}),
hot AS (SELECT * FROM ({_CELLS}) WHERE s >= {threshold!r}),
adj AS (SELECT a.hex_id AS x, b.hex_id AS y FROM hot a JOIN hot b ON {_ADJACENT}),
reach(x, y) AS (SELECT hex_id, hex_id FROM hot
                UNION SELECT reach.x, adj.y FROM reach JOIN adj ON reach.y = adj.x)
SELECT x AS hex_id, min(y) AS region_id, count(*) AS region_cells FROM reach GROUP BY x
"""


HOTSPOT_REGIONS_SQL = hotspot_regions_sql()
