"""Market types: zones with similar profiles, found by distributed k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescore.functions.scoring import FEATURES
from zonescore.session import ensure_checkpoint_dir

SEGMENTS = 4
#: Starts from different zones; the tightest result is taken.
STARTS = 4
MOST_ROUNDS = 100
Centre = tuple[float, ...]


def _nearest(profile: Column, starts: list[list[Centre]]) -> Column:
    """For every start, struct(distance, segment) of the nearest of its centres; the first of equally near ones.

    Centres are one array constant, so each round runs the code compiled for the first.
    """
    def square(centre: Column) -> Column:
        return F.aggregate(F.zip_with(profile, centre, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, x: a + x)

    return F.transform(F.lit([[list(c) for c in centres] for centres in starts]), lambda centres: F.array_min(
        F.transform(centres, lambda c, i: F.struct(square(c).alias("distance"), i.alias("segment")))))


def _settled(profiles: DataFrame, starts: list[list[Centre]]) -> list[Centre]:
    """The tightest of the segmentations that ``starts`` lead to, by its centres.

    All starts move together, a round each, until every centre is the mean of
    the profiles nearest to it.  Profiles are averaged where they are; only the
    centres come back.  A centre that no profile is nearest to moves to the
    profile farthest from its own centre.
    """
    width, k = len(FEATURES), len(starts[0])
    for _ in range(MOST_ROUNDS):
        near = _nearest(F.col("profile"), starts)
        means = (profiles.select("profile", F.posexplode(near).alias("start", "near")).groupBy("start", "near.segment")
                 .agg(*[F.avg(F.get("profile", F.lit(i))) for i in range(width)], F.sum("near.distance").alias("squares"),
                      F.max(F.struct("near.distance", "profile")).alias("far")).collect())
        squares, moved = [], []
        for start in range(len(starts)):
            own = sorted((r for r in means if r["start"] == start), key=lambda r: r["segment"])
            centres = [tuple(r[2:width + 2]) for r in own]
            if len(centres) < k:
                centres.append(tuple(max((r["far"] for r in own), key=lambda x: x["distance"])["profile"]))
            moved.append(centres)
            squares.append(sum(r["squares"] for r in own))
        if all(len(a) == len(b) and np.allclose(a, b, rtol=0, atol=1e-9) for a, b in zip(moved, starts)):
            break
        starts = moved
    return starts[int(np.argmin(squares))]


def zone_segments(zones: DataFrame, k: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """Every zone's market type from 1 to ``k``, by its z-scores of quality, popularity, density and delivery.

    A missing z-score counts as 0, the average.  Zones with equal profiles share
    a segment.  Segment 1 has the highest mean scaled score.
    """
    if k < 1:
        raise ValueError("there must be at least one segment")
    ensure_checkpoint_dir(zones.sparkSession)
    profile = F.array(*[F.coalesce(z, F.lit(0.0)) for z in FEATURES])
    profiles = zones.select("hex_id", "zone_label", "competitive_scaled_rating", profile.alias("profile")).checkpoint()
    distinct = profiles.select("profile").distinct()
    starts = [[tuple(r[0]) for r in distinct.orderBy(F.xxhash64("profile", F.lit(seed + i)), "profile").limit(k).collect()]
              for i in range(STARTS)]
    if not starts[0]:
        return zones.select("hex_id", "zone_label", F.lit(1).alias("segment"))
    centres = _settled(profiles, starts)
    placed = profiles.withColumn("found", _nearest(F.col("profile"), [centres])[0]["segment"])
    scores = {r[0]: r[1] for r in placed.groupBy("found").agg(F.avg("competitive_scaled_rating")).collect()}
    order = sorted(scores, key=lambda s: (scores[s] is None, -(scores[s] or 0.0), s))
    number = F.array_position(F.lit(order), F.col("found")).cast("int")
    return placed.select("hex_id", "zone_label", number.alias("segment"))
