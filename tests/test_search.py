"""Distance search against brute force, with a case where the cap binds."""

import math

import pytest

from tests.compare import assert_same_rows
from zonescore import jobs
from zonescore.plans import search, search_sql

CASES = [
    ("nearby_search", jobs.nearby_search, search_sql.NEARBY_SEARCH_SQL),
    ("search_saturation", jobs.search_saturation, search_sql.SEARCH_SATURATION_SQL),
    ("sweep_area", jobs.sweep_area, search_sql.SWEEP_AREA_SQL),
    ("competitor_density", jobs.competitor_density, search_sql.COMPETITOR_DENSITY_SQL),
    ("catalogue_zone_scores", jobs.catalogue_zone_scores, search_sql.CATALOGUE_ZONE_SCORES_SQL),
    ("sweep_reach_gaps", jobs.sweep_reach_gaps, search_sql.SWEEP_REACH_GAPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_brute_force(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df(), tol=1e-9)


def _offset(lat, lon, metres, bearing_deg):
    r = 6371008.8
    b = math.radians(bearing_deg)
    dlat = metres * math.cos(b) / r
    dlon = metres * math.sin(b) / (r * math.cos(math.radians(lat)))
    return lat + math.degrees(dlat), lon + math.degrees(dlon)


def test_cap_binds_and_edges(spark):
    # made-up catalogue: 25 restaurants within range, one at 251 m, one cafe at 10 m
    lat0, lon0 = -12.05, -77.03
    rows = []
    for i in range(25):
        la, lo = _offset(lat0, lon0, 5.0 + 9.0 * i, 37.0 * i)
        rows.append((f"r{i:02d}", la, lo, ["restaurant"]))
    la, lo = _offset(lat0, lon0, 251.0, 90.0)
    rows.append(("far", la, lo, ["restaurant"]))
    la, lo = _offset(lat0, lon0, 10.0, 180.0)
    rows.append(("cafe", la, lo, ["cafe"]))
    cat = spark.createDataFrame(rows, "id_location string, latitude double, longitude double, types array<string>")
    probes = spark.createDataFrame([(1, lat0, lon0, None, None), (1, lat0, lon0, None, None),
                                    (2, None, None, None, None)],
                                   "probe_id long, latitude double, longitude double, radius_m double, "
                                   "place_type string")
    got = search.nearby_search(probes, cat).orderBy("place_rank").collect()
    assert [r["id_location"] for r in got] == [f"r{i:02d}" for i in range(20)]
    assert [r["place_rank"] for r in got] == list(range(1, 21))
    sat = search.search_saturation(probes, cat).collect()
    assert [(r["probe_id"], r["places_in_range"], r["missed"]) for r in sat] == [(1, 25, 5)]


def test_competitor_density_on_a_dense_cluster(spark):
    """A made-up cluster of places packed into a few metres, a ring of places near the radius
    and scattered ones, against an all-pairs haversine count."""
    import numpy as np
    from zonescore.plans import search
    rng = np.random.default_rng(11)
    lat0, lon0 = -12.05, -77.03
    rows = []
    for i in range(1500):           # a food court: 1500 places within about 10 m
        rows.append((lat0 + rng.uniform(-5e-5, 5e-5), lon0 + rng.uniform(-5e-5, 5e-5)))
    for i in range(300):            # places around 250 m away, both sides of the radius
        a = rng.uniform(0, 2 * np.pi)
        d = rng.uniform(245, 255) / 6371008.8
        rows.append((lat0 + np.degrees(d * np.cos(a)), lon0 + np.degrees(d * np.sin(a)) / np.cos(np.radians(lat0))))
    for i in range(300):            # scattered over a few kilometres
        rows.append((lat0 + rng.uniform(-0.02, 0.02), lon0 + rng.uniform(-0.02, 0.02)))
    rows += rows[:50]               # repeated coordinates
    data = [(f"p{i}", float(la), float(lo), int(rng.integers(0, 2))) for i, (la, lo) in enumerate(rows)]
    staged = spark.createDataFrame(data, "id_location string, latitude double, longitude double, hasdelivery int")
    got = {r["id_location"]: (r["competitors"], r["delivering_competitors"])
           for r in search.competitor_density(staged).collect()}
    lat = np.radians([d[1] for d in data])
    lon = np.radians([d[2] for d in data])
    dl = np.array([d[3] for d in data])
    a = (np.sin((lat[:, None] - lat[None, :]) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(lat[None, :]) * np.sin((lon[:, None] - lon[None, :]) / 2) ** 2)
    near = 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(1.0, a))) <= 250.0
    np.fill_diagonal(near, False)
    want = {d[0]: (int(near[i].sum()), int((near[i] * dl).sum())) for i, d in enumerate(data)}
    assert got == want


def test_search_strategies_agree(spark, sf_dir):
    from zonescore.plans import search
    from zonescore.sources.tables import read_table
    req, cat = read_table(spark, sf_dir, "probe_requests"), read_table(spark, sf_dir, "place_catalogue")
    plain = search.nearby_search(req, cat, prune=False).collect()
    pruned = search.nearby_search(req, cat, prune=True).collect()
    assert sorted(plain) == sorted(pruned) and len(plain) > 0


@pytest.mark.parametrize("prune", [True, False])
def test_places_across_the_180th_meridian(spark, prune):
    """Two places 111 m apart, on either side; each finds the other."""
    catalogue = spark.createDataFrame([("a", 0.0, 179.9995, ["restaurant"]), ("b", 0.0, -179.9995, ["restaurant"])],
                                      "id_location string, latitude double, longitude double, types array<string>")
    requests = catalogue.selectExpr("ascii(id_location) AS probe_id", "latitude", "longitude", "250D AS radius_m",
                                    "'restaurant' AS place_type")
    found = search.nearby_search(requests, catalogue, prune=prune).collect()
    assert {(r["probe_id"], r["id_location"]) for r in found} == {(97, "a"), (97, "b"), (98, "a"), (98, "b")}
    density = search.competitor_density(catalogue.selectExpr("*", "1 AS hasdelivery")).collect()
    assert [(r["competitors"], r["delivering_competitors"]) for r in density] == [(1, 1), (1, 1)]
