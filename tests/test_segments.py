"""Laws of the market types."""

import numpy as np
import pytest

from zonescore import jobs
from zonescore.functions.scoring import FEATURES
from zonescore.plans import segments


def _profiles(zones):
    return np.array([[r[z] or 0.0 for z in FEATURES] for r in zones])


@pytest.mark.parametrize("k", [1, 4, 7])
def test_segments_are_tight_and_settled(spark, sf_dir, k):
    zones = jobs.zone_scores(spark, sf_dir).checkpoint()
    rows = sorted(zones.collect(), key=lambda r: r["hex_id"])
    found = {r["hex_id"]: r for r in segments.zone_segments(zones, k).collect()}
    assert len(found) == len(rows) and all(found[r["hex_id"]]["zone_label"] == r["zone_label"] for r in rows)
    profiles, of = _profiles(rows), np.array([found[r["hex_id"]]["segment"] for r in rows])
    assert set(of) == set(range(1, k + 1))
    centres = np.array([profiles[of == s].mean(0) for s in range(1, k + 1)])
    squares = ((profiles[:, None] - centres) ** 2).sum(2)
    own = squares[np.arange(len(of)), of - 1]
    assert (squares.min(1) < own - 1e-9).mean() <= 0.01
    bands = np.array_split(np.argsort([-np.inf if r["competitive_rating"] is None else r["competitive_rating"] for r in rows]), k)
    by_band = sum(((profiles[b] - profiles[b].mean(0)) ** 2).sum() for b in bands)
    assert own.sum() < by_band or k == 1
    means = [np.mean([r["competitive_scaled_rating"] for r, s in zip(rows, of) if s == n and r["competitive_scaled_rating"] is not None])
             for n in range(1, k + 1)]
    assert means == sorted(means, reverse=True)


def _zones(spark, profiles):
    rows = [(f"c{i:03}", f"Zone_{i}", float(i), *p) for i, p in enumerate(profiles)]
    return spark.createDataFrame(rows, "hex_id string, zone_label string, competitive_scaled_rating double, "
                                       + ", ".join(f"{z} double" for z in FEATURES))


def test_equal_profiles_share_a_segment_and_none_is_empty(spark):
    kinds = [(0.0,) * 5, (None,) * 5, (1.0, 0.0, 0.0, 0.0, 0.0), (1.0, None, 0.0, 0.0, 0.0), (50.0,) * 5, (50.1,) * 5]
    got = [r["segment"] for r in segments.zone_segments(_zones(spark, kinds * 20)).orderBy("hex_id").collect()]
    assert set(got) == {1, 2, 3, 4}
    assert len({(tuple(x or 0.0 for x in kinds[i % 6]), s) for i, s in enumerate(got)}) == 4


@pytest.mark.parametrize("profiles", [[], [(None,) * 5] * 3, [(0.0,) * 5, (1.0,) * 5]])
def test_fewer_profiles_than_segments(spark, profiles):
    got = segments.zone_segments(_zones(spark, profiles)).collect()
    assert len(got) == len(profiles) and {r["segment"] for r in got} == set(range(1, len(set(profiles)) + 1))
