"""Ring smoothing, hotspot regions, chains, sketches and CSV export."""

import csv
import glob
import math
import os
import random
import tempfile

import pytest

from tests.compare import assert_same_rows
from zonescore import jobs
from zonescore.functions.text import fold_name
from zonescore.operators.components import connected_components
from zonescore.plans import chains_sql, marts, neighbourhood_sql
from zonescore.sources import export

CASES = [
    ("zone_neighbourhood_score", jobs.zone_neighbourhood_score, neighbourhood_sql.ZONE_NEIGHBOURHOOD_SCORE_SQL),
    ("hotspot_regions", jobs.hotspot_regions, neighbourhood_sql.HOTSPOT_REGIONS_SQL),
    ("chain_presence", jobs.chain_presence, chains_sql.CHAIN_PRESENCE_SQL),
    ("chain_self_competition", jobs.chain_self_competition, chains_sql.CHAIN_SELF_COMPETITION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df(), tol=1e-9)


def test_hotspots_at_a_low_threshold(spark, sf_dir, duck):
    """A lower threshold gives larger regions to check the grouping on."""
    got = jobs.hotspot_regions(spark, sf_dir, threshold=25.0)
    want = duck.sql(neighbourhood_sql.hotspot_regions_sql(25.0)).df()
    assert want["region_cells"].max() > 2
    assert_same_rows(got, want)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(400))
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(1000, 1120)]          # a long path, far wider than few rounds
    edges += [(5, 5), (6, 7), (7, 6), (6, 7)]                 # self-loop, both directions, repeats
    nodes += list(range(1000, 1121))
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    want = _union_find(nodes, [(a, b) for a, b in edges if a != b])
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_fold_name_laws():
    assert fold_name("  Pollería  EL   Sol ") == fold_name("pollería el sol") == "pollería el sol"
    assert fold_name("Straße") == fold_name("STRASSE") == "strasse"
    assert fold_name("Café Lima") == fold_name("Café Lima")   # decomposed accent
    assert fold_name("   ") is None and fold_name(None) is None


def _rank_bounds(values, p):
    s = sorted(values)
    n = len(s)
    lo = min(max(math.floor(p * n - 0.01 * n), 1), n)
    hi = min(max(math.ceil(p * n + 0.01 * n) + 1, 1), n)
    return s[lo - 1], s[hi - 1]


def test_approx_rating_iqr_within_rank_bounds(spark, sf_dir):
    got = {r["hex_id"]: r for r in jobs.approx_cell_rating_iqr(spark, sf_dir).collect()}
    ratings = {}
    for r in marts.place_metrics(jobs.stage_places(spark, sf_dir)).filter("rating IS NOT NULL").collect():
        ratings.setdefault(r["hex_id"], []).append(r["rating"])
    assert set(got) == set(ratings)
    for cell, vals in ratings.items():
        for p, col in ((0.25, "q25"), (0.75, "q75")):
            lo, hi = _rank_bounds(vals, p)
            assert lo <= got[cell][col] <= hi
        assert got[cell]["iqr"] == got[cell]["q75"] - got[cell]["q25"]


def test_approx_distinct_within_five_percent(spark, sf_dir, duck):
    got = {r["hex_id"]: r["approx_places"] for r in jobs.approx_distinct_places_per_cell(spark, sf_dir).collect()}
    exact = dict(duck.sql("SELECT hex_id, count(DISTINCT id_location) FROM place_sightings GROUP BY hex_id")
                 .fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approx_deciles_within_rank_bounds(spark, sf_dir):
    got = jobs.approx_score_deciles(spark, sf_dir).orderBy("decile").collect()
    vals = [r["competitive_scaled_rating"] for r in jobs.zone_scores(spark, sf_dir).collect()
            if r["competitive_scaled_rating"] is not None]
    assert [r["decile"] for r in got] == list(range(1, 10))
    assert all(a["value"] <= b["value"] for a, b in zip(got, got[1:]))
    for r in got:
        lo, hi = _rank_bounds(vals, r["decile"] / 10)
        assert lo <= r["value"] <= hi


def test_export_dialect_on_awkward_fields(spark):
    # Made-up text values that exercise quoting, not real place data.
    rows = [(1, 'a,b'), (2, 'say "hi"'), (3, "two\nlines"), (4, "  padded  "), (5, ""), (6, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    out = os.path.join(tempfile.mkdtemp(), "t")
    export.write_csv(df.coalesce(1), out)
    (part,) = glob.glob(os.path.join(out, "part-*"))
    with open(part, encoding="utf-8", newline="") as fh:
        text = fh.read()
    assert text.splitlines()[0] == "k,v"
    assert '"say ""hi"""' in text and '"a,b"' in text and "4,  padded  \n" in text
    assert "5,\"\"\n" in text and "6,\n" in text
    parsed = list(csv.reader(text.splitlines(keepends=True)))[1:]
    assert {int(k): v for k, v in parsed} == {1: "a,b", 2: 'say "hi"', 3: "two\nlines", 4: "  padded  ",
                                              5: "", 6: ""}
    back = {r["k"]: r["v"] for r in export.read_csv(spark, out, df.schema).collect()}
    assert back == dict(rows)
