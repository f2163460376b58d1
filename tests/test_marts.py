"""The marts against their reference SQL at sf0.01, plus properties."""

import pytest
from pyspark.sql import functions as F
from zonescore import jobs
from zonescore.plans import marts


def test_dedup_is_idempotent(spark, sf_dir):
    from zonescore.plans.marts import stage_places
    from zonescore.sources.tables import read_table
    once = stage_places(read_table(spark, sf_dir, "place_sightings"))
    twice = stage_places(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_scaled_scores_within_bounds(spark, sf_dir):
    z = jobs.zone_scores(spark, sf_dir)
    row = z.agg(F.min("competitive_scaled_rating"), F.max("competitive_scaled_rating")).first()
    assert 0.0 <= row[0] <= row[1] <= 100.0


def test_shrunk_rating_between_rating_and_prior(spark, sf_dir):
    m = jobs.place_metrics(spark, sf_dir)
    prior = jobs.rating_prior(spark, sf_dir).first()["rating_prior"]
    bad = m.filter(F.col("br_place").isNotNull()).filter(
        (F.col("br_place") < F.least("rating", F.lit(prior)) - 1e-9)
        | (F.col("br_place") > F.greatest("rating", F.lit(prior)) + 1e-9)).count()
    assert bad == 0


def test_scores_of_a_hand_computed_example(spark):
    """Five cells whose scores were worked out by hand from the formulas; D and E lack ratings."""
    places = [("A", 4.0, 46, True), ("A", 5.0, 54, True), ("A", 3.0, 0, False), ("B", 4.5, 162, True),
              ("B", None, None, False), ("C", 3.5, 6, False), ("D", None, None, False), ("E", None, None, True),
              ("E", None, None, True), ("E", None, None, True), ("E", None, None, False)]
    staged = spark.createDataFrame(places, "hex_id string, rating double, userratingcount int, hasdelivery boolean")
    got = {r["hex_id"]: r for r in marts.score_cells(marts.cell_kpis(staged)).collect()}
    want = {"A": (33.315577, 81.69), "B": (67.091688, 100.0), "C": (-117.339433, 0.0), "D": (-103.923147, 7.27),
            "E": (53.305270, 92.52)}
    assert {k: r["zone_label"] for k, r in got.items()} == {k: f"Zone_00{i}" for i, k in enumerate("ABCDE", 1)}
    for cell, (score, scaled) in want.items():
        assert got[cell]["competitive_rating"] == pytest.approx(score, abs=1e-6)
        assert got[cell]["competitive_scaled_rating"] == pytest.approx(scaled, abs=1e-9)
