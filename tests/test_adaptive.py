"""The adaptive sweep finds every restaurant in range of the sweep centres, whatever the cap."""

import pytest

from zonescore import jobs
from zonescore.plans import search_sql
from zonescore.sources.tables import PLACE_CATALOGUE

UNCAPPED_SWEEP = search_sql.SWEEP_AREA_SQL.replace("WHERE place_rank <= 20", "")


@pytest.mark.parametrize("cap", [20, 4, 2])
def test_finds_all_places_in_range(spark, sf_dir, duck, cap):
    want = set(duck.sql(f"SELECT DISTINCT area_id, id_location FROM ({UNCAPPED_SWEEP})").fetchall())
    rows = jobs.adaptive_sweep(spark, sf_dir, cap).collect()
    assert len(rows) == len({(r["area_id"], r["id_location"]) for r in rows})
    assert {(r["area_id"], r["id_location"]) for r in rows} == want
    if cap < 20:
        assert max(r["level"] for r in rows) >= 1
        assert all(r["radius_m"] < 250 for r in rows if r["level"] > 0)


def _catalogue(spark, points):
    rows = [(f"p{i:04}", lat, lon, None, None, "x", None, ["restaurant"], None) for i, (lat, lon) in enumerate(points)]
    return spark.createDataFrame(rows, PLACE_CATALOGUE)


def test_cost_of_stored_areas(spark, sf_dir, duck):
    """Never below the plain sweep, and equal to it just where no centre has 20 places in range."""
    rows = {r["area_id"]: r for r in jobs.sweep_cost(spark, sf_dir).collect()}
    covers = {r["area_id"]: r["count"] for r in jobs.cover_polygons(spark, sf_dir).groupBy("area_id").count().collect()}
    assert {a: r["plain_searches"] for a, r in rows.items()} == covers
    crowded = {r[0] for r in duck.sql(f"""SELECT DISTINCT area_id FROM (SELECT area_id, probe_hex_id FROM ({UNCAPPED_SWEEP})
                                          GROUP BY ALL HAVING count(*) >= 20)""").fetchall()}
    assert {a for a, r in rows.items() if r["adaptive_searches"] > r["plain_searches"]} == crowded
