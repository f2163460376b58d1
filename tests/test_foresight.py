"""What past scores foretold, and why scores changed."""

import datetime as dt
from collections import defaultdict
from statistics import fmean

import pytest

from tests.compare import assert_same_rows
from tests.plain_scores import plain_scores
from zonescore import jobs
from zonescore.functions import scoring
from zonescore.plans import foresight, foresight_sql, history, marts
from zonescore.sources.tables import read_table


def test_backtest_matches_reference_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.score_backtest(spark, sf_dir), duck.sql(foresight_sql.SCORE_BACKTEST_SQL).df(), tol=1e-9)


@pytest.mark.parametrize("zones,sizes", [(0, []), (3, [1, 1, 1]), (5, [1] * 5), (13, [3, 3, 3, 2, 2])])
def test_bands_differ_by_one_zone_at_most(spark, zones, sizes):
    """Made-up zones of which many share a score, and one has none."""
    rows = [(f"{i:016x}", float(i // 4)) for i in range(zones)] + [("f" * 16, None)]
    got = foresight.score_bands(spark.createDataFrame(rows, "hex_id string, competitive_scaled_rating double")).collect()
    bands = [r["band"] for r in sorted(got, key=lambda r: r["hex_id"])]
    assert bands == [band for band, size in enumerate(sizes, 1) for _ in range(size)]


def _held_kpis(places, rating_prior, share_prior):
    """KPIs of staged places under given priors, in plain Python."""
    cells = defaultdict(list)
    for p in places:
        cells[p["hex_id"]].append(p)
    mean = lambda values: fmean(values) if values else None
    for hex_id, inside in cells.items():
        votes = [p["userratingcount"] for p in inside if p["userratingcount"] is not None]
        shrunk = [(p["userratingcount"] * p["rating"] + 54 * rating_prior) / (p["userratingcount"] + 54)
                  for p in inside if p["userratingcount"] is not None and p["rating"] is not None]
        delivering = sum(p["hasdelivery"] for p in inside)
        yield {"hex_id": hex_id, "count_places": len(inside), "sum_user_ratings": sum(votes) if votes else None,
               "avg_votes_place": mean(votes), "avg_rating": None, "bayesian_avg_rating": mean(shrunk), "iqr_rating": None,
               "share_delivery": None, "bayesian_share_delivery": (delivering + 11 * share_prior) / (len(inside) + 11)}


def test_causes_add_up_and_match_plain_python(spark, sf_dir):
    before, after = foresight.CAUSES_DEFAULT
    got = {r["hex_id"]: r for r in jobs.score_change_causes(spark, sf_dir).collect()}
    ends = {r["hex_id"]: r for r in jobs.zone_score_changes(spark, sf_dir, (before, after)).filter("status = 'kept'").collect()}
    assert set(got) == set(ends) and got
    sightings = read_table(spark, sf_dir, "place_sightings")
    old, new = (marts.stage_places(history.loaded_by(sightings, t)) for t in (before, after))
    market = [r.asDict() for r in marts.cell_kpis(old).collect()]
    held = _held_kpis(new.collect(), marts.rating_prior(old).first()["rating_prior"], fmean(c["share_delivery"] for c in market))
    want = {r["hex_id"]: r["competitive_scaled_rating"]
            for r in plain_scores(list(held), list(scoring.DEFAULT_WEIGHTS.values()), market)}
    for hex_id, r in got.items():
        assert (r["score_before"], r["score_after"]) == (ends[hex_id]["score_before"], ends[hex_id]["score_after"])
        assert r["score_held"] == (None if want[hex_id] is None else pytest.approx(want[hex_id], abs=0.011))
        if None not in (r["own_effect"], r["market_effect"]):
            assert r["own_effect"] + r["market_effect"] == pytest.approx(r["score_after"] - r["score_before"], abs=1e-6)


def test_unchanged_places_have_no_effect_of_their_own(spark, small_dir):
    day = dt.datetime(2026, 3, 1)
    rows = jobs.score_change_causes(spark, small_dir, (day, day)).collect()
    assert rows and {r["own_effect"] for r in rows} | {r["market_effect"] for r in rows} <= {0.0, None}
