"""Scores through time, re-weighting, rating trends and incremental merges."""

import calendar
import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.plain_scores import plain_scores
from zonescore import jobs
from zonescore.plans import history, history_sql, marts
from zonescore.sources.tables import read_table

CASES = [
    ("zone_scores_as_of", jobs.zone_scores_as_of, history_sql.ZONE_SCORES_AS_OF_SQL),
    ("zone_score_changes", jobs.zone_score_changes, history_sql.ZONE_SCORE_CHANGES_SQL),
    ("rescore_with_weights", jobs.rescore_with_weights, history_sql.RESCORE_WITH_WEIGHTS_SQL),
    ("place_rating_trend", jobs.place_rating_trend, history_sql.PLACE_RATING_TREND_SQL),
    ("merge_staged_places", jobs.merge_staged_places, history_sql.MERGE_STAGED_PLACES_SQL),
    ("merge_staged_cells", jobs.merge_staged_cells, history_sql.MERGE_STAGED_CELLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df(), tol=1e-9)


def test_rescore_with_other_weights(spark, sf_dir):
    weights = {"z_br": 5.0, "z_lv": 0.0, "z_cp": 40.0, "z_avp": 1.0, "z_shd": 20.0}
    kpis = marts.cell_kpis(jobs.stage_places(spark, sf_dir), rating_strength=10, share_strength=3).collect()
    want = {r["hex_id"]: r for r in plain_scores([k.asDict() for k in kpis], list(weights.values()))}
    got = jobs.rescore_with_weights(spark, sf_dir, weights, rating_strength=10, share_strength=3).collect()
    assert got and len(got) == jobs.zone_scores(spark, sf_dir).count()
    for r in got:
        assert r["zone_label"] == want[r["hex_id"]]["zone_label"]
        assert r["competitive_rating"] == pytest.approx(want[r["hex_id"]]["competitive_rating"], abs=1e-9)
        assert r["competitive_scaled_rating"] == pytest.approx(want[r["hex_id"]]["competitive_scaled_rating"], abs=0.011)


def test_rescore_defaults_equal_zone_scores(spark, sf_dir):
    cols = ["hex_id", "zone_label", "competitive_rating", "competitive_scaled_rating"]
    assert_same_rows(jobs.rescore_with_weights(spark, sf_dir),
                     jobs.zone_scores(spark, sf_dir).select(*cols).toPandas(), tol=1e-12)


def test_history_equals_as_of_each_month_end(spark, small_dir):
    """Every month of the one-plan series equals a separate as-of run at that month's last microsecond."""
    got = jobs.zone_score_history(spark, small_dir).toPandas()
    months = sorted(set(got["month"]))
    sightings = read_table(spark, small_dir, "place_sightings")
    contours = read_table(spark, small_dir, "cell_contours")
    first, last = sightings.agg(F.min("inserted_at"), F.max("inserted_at")).first()
    expected_months = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        expected_months.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    assert [dt.date.fromisoformat(str(x)[:10]) for x in months] == expected_months
    for month in expected_months:
        end = dt.datetime(month.year, month.month, calendar.monthrange(month.year, month.month)[1],
                          23, 59, 59, 999999)
        want = history.zone_scores_as_of(sightings, contours, end).select(
            "hex_id", "zone_label", "competitive_rating", "competitive_scaled_rating").toPandas()
        part = got[got["month"].astype(str).str[:10] == month.isoformat()].drop(columns=["month"])
        assert_same_rows(spark.createDataFrame(part) if len(part) else spark.createDataFrame(
            [], "hex_id string, zone_label string, competitive_rating double, competitive_scaled_rating double"),
            want, tol=1e-9)


def test_merge_is_idempotent_and_ignores_late_rows(spark):
    t = dt.datetime
    schema = ("id long, id_location string, latitude double, longitude double, rating double, "
              "userratingcount int, place_name string, hasdelivery boolean, hex_id string, "
              "inserted_at timestamp_ntz")
    old = spark.createDataFrame([
        (1, "a", 0.0, 0.0, 4.0, 10, "A", True, "c1", t(2025, 5, 1)),
        (2, "b", 0.0, 0.0, 3.0, 5, "B", None, "c1", t(2025, 5, 1)),
        (3, "c", 0.0, 0.0, 2.0, 1, "C", False, "c2", None),
    ], schema)
    batch = spark.createDataFrame([
        (4, "a", 0.0, 0.0, 1.0, 11, "A", False, "c2", t(2025, 4, 1)),   # late row with an old time
        (5, "b", 0.0, 0.0, 5.0, 6, "B", True, "c3", t(2025, 6, 1)),     # newer: replaces
        (6, "c", 0.0, 0.0, 5.0, 6, "C", True, "c3", t(2025, 6, 1)),     # stored NULL time stays newest
        (7, "d", 0.0, 0.0, None, None, "D", None, "c3", t(2025, 6, 1)),  # new key
    ], schema)
    with tempfile.TemporaryDirectory() as root:
        history.upsert_staged(spark, root, old, "first")
        once = {r["id_location"]: r["id"] for r in history.upsert_staged(spark, root, batch, "second").collect()}
        twice = {r["id_location"]: r["id"] for r in history.upsert_staged(spark, root, batch, "third").collect()}
    assert once == twice == {"a": 1, "b": 5, "c": 3, "d": 7}
    full = marts.stage_places(old.unionByName(batch)).select("id_location", "id").collect()
    assert {r["id_location"]: r["id"] for r in full} == once


def test_merge_cells_keeps_earliest(spark, sf_dir):
    contours = read_table(spark, sf_dir, "cell_contours")
    top = contours.agg(F.max("id")).first()[0]
    for cut in (0, top // 3, top):
        old = contours.filter(F.col("id") <= cut)
        batch = contours.filter(F.col("id") > cut)
        merged = history.merge_staged_cells(marts.stage_cells(old), batch)
        again = history.merge_staged_cells(merged, batch)
        assert_same_rows(again, marts.stage_cells(contours).toPandas())


def test_zone_score_trend_matches_least_squares(spark, small_dir):
    import numpy as np
    hist = jobs.zone_score_history(spark, small_dir).toPandas()
    got = {r["hex_id"]: r for r in history.zone_score_trend(spark.createDataFrame(hist)).collect()}
    hist = hist[hist["competitive_scaled_rating"].notna()].copy()
    m0 = min(hist["month"])
    hist["x"] = [(m.year - m0.year) * 12 + (m.month - m0.month) for m in hist["month"]]
    assert set(got) == set(hist["hex_id"])
    for hex_id, g in hist.groupby("hex_id"):
        g = g.sort_values("x")
        r = got[hex_id]
        assert r["months"] == len(g)
        assert r["first_score"] == g["competitive_scaled_rating"].iloc[0]
        assert r["last_score"] == g["competitive_scaled_rating"].iloc[-1]
        if len(g) >= 2 and g["x"].nunique() > 1:
            want = np.polyfit(g["x"], g["competitive_scaled_rating"], 1)[0]
            assert abs(r["slope_per_month"] - want) <= 1e-9 * max(1.0, abs(want))
        else:
            assert r["slope_per_month"] is None


@pytest.mark.parametrize("place", [
    {},                                                              # inside an existing zone
    {"latitude": -11.5, "longitude": -76.5, "rating": None, "userratingcount": None, "hasdelivery": False},
])
def test_new_place_impact_matches_reference_sql(spark, sf_dir, duck, place):
    p = {**jobs.IMPACT_DEFAULT, **place}
    want = duck.sql(history_sql.new_place_impact_sql(p["latitude"], p["longitude"], p["rating"],
                                                     p["userratingcount"], p["hasdelivery"])).df()
    assert_same_rows(jobs.new_place_impact(spark, sf_dir, place), want, tol=1e-9)


@pytest.mark.parametrize("job", [jobs.merge_staged_places, jobs.merge_staged_cells])
def test_merging_a_batch_again_leaves_the_stored_table_unchanged(spark, small_dir, tmp_path, job):
    once = job(spark, small_dir, staged_root=str(tmp_path)).toPandas()
    assert len(once) > 0
    assert_same_rows(job(spark, small_dir, staged_root=str(tmp_path)), once)


def _files(root):
    return {p.relative_to(root).as_posix(): p.stat().st_mtime_ns for p in root.glob("bucket=*/*.parquet")}


def test_a_small_batch_rewrites_only_the_partitions_of_its_places(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "place_sightings")
    history.upsert_staged(spark, str(tmp_path), log, "first", buckets=32)
    before = _files(tmp_path)
    batch = log.orderBy("id").limit(1).withColumn("id", F.lit(10**12)).withColumn("inserted_at", F.lit(None).cast("timestamp_ntz"))
    after = history.upsert_staged(spark, str(tmp_path), batch, "second", buckets=32)
    assert_same_rows(after, marts.stage_places(log.unionByName(batch)).toPandas())
    changed = {name.split("/")[0] for name, _ in set(before.items()) ^ set(_files(tmp_path).items())}
    assert len(changed) == 1 and len(before) > 20


def test_a_run_stopped_while_replacing_partitions_is_finished_by_its_name(spark, small_dir, tmp_path):
    log = read_table(spark, small_dir, "place_sightings")
    old, batch = log.filter("id % 2 = 0"), log.filter("id % 2 = 1")
    history.upsert_staged(spark, str(tmp_path), old, "first", buckets=4)
    history.prepare_staged(spark, str(tmp_path), batch, "second", buckets=4)
    shutil.rmtree(tmp_path / "bucket=1")  # the old partition is gone and the new one not there yet
    assert_same_rows(history.upsert_staged(spark, str(tmp_path), batch, "second", buckets=4),
                     marts.stage_places(log).toPandas())
