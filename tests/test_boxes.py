"""Counting and linking by boxes against every pair of points."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from zonescore import jobs
from zonescore.functions.text import fold_name
from zonescore.plans import listings


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, x) for x in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def groups_by_pairs(places, distance):
    """{id: (smallest id, size)} of groups with two or more, from all pairs; places are (id, name, lat, lon)."""
    parent = {p[0]: p[0] for p in places}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(places):
        for b in places[:i]:
            if a[1] == b[1] and metres(a[2:], b[2:]) <= distance:
                x, y = sorted((top(a[0]), top(b[0])))
                parent[y] = x
    tops = {p[0]: top(p[0]) for p in places}
    size = {t: list(tops.values()).count(t) for t in tops.values()}
    return {x: (t, size[t]) for x, t in tops.items() if size[t] > 1}


def cloud(rng, n, lat, lon, spread_m):
    step = math.degrees(spread_m / 6371008.8)
    wrap = lambda x: (x + 180) % 360 - 180
    return [(lat + rng.gauss(0, step), wrap(lon + rng.gauss(0, step) / math.cos(math.radians(lat)))) for _ in range(n)]


def test_stored_duplicate_listings(spark, small_dir):
    staged = jobs.stage_places(spark, small_dir).collect()
    places = [(r["id_location"], fold_name(r["place_name"]), r["latitude"], r["longitude"]) for r in staged]
    want = groups_by_pairs([p for p in places if p[1]], 50.0)
    assert {r[0]: (r[1], r[2]) for r in jobs.duplicate_listings(spark, small_dir).collect()} == want


def test_names_fold_and_a_larger_distance_never_splits(spark, small_dir):
    rows = [("a", " Café  Uno", -12.0, -77.0), ("b", "CAFÉ UNO ", -12.0, -77.0), ("c", "", -12.0, -77.0), ("d", "", -12.0, -77.0),
            ("e", None, -12.0, -77.0), ("f", "café uno", None, None)]
    frame = spark.createDataFrame(rows, "id_location string, place_name string, latitude double, longitude double")
    assert sorted(map(tuple, listings.duplicate_listings(frame).collect())) == [("a", "a", 2), ("b", "a", 2)]
    staged = jobs.stage_places(spark, small_dir)
    near, far = ({r[0]: r[1] for r in listings.duplicate_listings(staged, d).collect()} for d in (50.0, 400.0))
    merged = {}
    assert all(merged.setdefault(group, far[place]) == far[place] for place, group in near.items())
    assert listings.duplicate_listings(staged.limit(0)).count() == 0


def test_a_crowd_under_one_name_costs_no_pairs(spark):
    """20,000 listings around two corners, 48 m apart: all pairs would be 400 million."""
    step = math.degrees(1 / 6371008.8)
    crowd = spark.range(20_000).select(
        F.concat(F.lit("p"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("id_location"), F.lit("x").alias("place_name"),
        (F.rand(1) * step + (F.col("id") % 2) * 47 * step).alias("latitude"), (F.rand(2) * step).alias("longitude"))
    groups = listings.duplicate_listings(crowd).groupBy("group_id", "group_size").count().collect()
    assert rows_of(spark.createDataFrame(groups).toPandas()) == [("p00000", 20_000, 20_000)]
