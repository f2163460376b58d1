"""How far scores can be relied on: what they foretold, and why they changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.operators.relational import attach_row, global_row_number
from zonescore.plans import history, marts
from zonescore.session import ensure_checkpoint_dir

BANDS = 5
# Moments between which the registered job explains changes when none are given.
CAUSES_DEFAULT = (dt.datetime(2026, 1, 1), dt.datetime(2026, 7, 1))


def score_bands(zones: DataFrame, bands: int = BANDS) -> DataFrame:
    """Scored zones in ``bands`` of equal size by rising score, the first ones taking what is left over."""
    score = F.col("competitive_scaled_rating")
    scored = zones.filter(score.isNotNull()).select("hex_id", score.alias("score"))
    ranked = global_row_number(scored, [F.col("score").asc(), F.col("hex_id").asc()],
                               [(F.col("score"), False), (F.substring("hex_id", 1, 7), False)], "_rank")
    size, rest = F.floor(F.col("_n") / bands), F.col("_n") % bands
    larger = rest * (size + 1)  # zones in the bands that hold one more
    band = F.when(F.col("_rank") <= larger, F.ceil(F.col("_rank") / (size + 1))) \
            .otherwise(rest + F.ceil((F.col("_rank") - larger) / F.nullif(size, F.lit(0))))
    return attach_row(ranked, scored.agg(F.count("*").alias("_n"))).select("hex_id", "score", band.cast("int").alias("band"))


def score_backtest(sightings: DataFrame, contours: DataFrame, moment: dt.datetime) -> DataFrame:
    """How zones developed after ``moment``, by bands of their score at that time.

    Places that were in a band's zones then and were seen again give the mean
    gain in reviews; places first seen later count where they are now.
    """
    ensure_checkpoint_dir(sightings.sparkSession)
    bands = score_bands(history.zone_scores_as_of(sightings, contours, moment).checkpoint())
    at = F.lit(moment).cast("timestamp_ntz")
    state, order = F.struct("hex_id", "userratingcount"), F.struct("inserted_at", "id")
    early = F.col("inserted_at") <= at
    places = sightings.filter("inserted_at is not null").groupBy("id_location").agg(
        F.max_by(F.when(early, state), F.when(early, order)).alias("then"), F.max_by(state, order).alias("now"),
        F.max("inserted_at").alias("last"))
    new = F.col("then").isNull()
    per_zone = (places.filter(F.col("last") > at)
                .select(F.when(new, F.col("now.hex_id")).otherwise(F.col("then.hex_id")).alias("hex_id"), new.cast("long").alias("new"),
                        F.when(~new, F.col("now.userratingcount").cast("long") - F.col("then.userratingcount")).alias("gain"))
                .groupBy("hex_id").agg(F.sum(1 - F.col("new")).alias("places"), F.sum("new").alias("new_places"),
                                       F.sum("gain").alias("gain"), F.count("gain").alias("gains")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return bands.join(per_zone, "hex_id", "left").groupBy("band").agg(
        F.count("*").alias("zones"), F.avg("score").alias("mean_score"), total("places").alias("places"),
        (F.sum("gain") / F.nullif(F.sum("gains"), F.lit(0))).alias("review_gain"), total("new_places").alias("new_places"))


def score_change_causes(sightings: DataFrame, contours: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Each zone's score change between two moments, split into its own part and the market's.

    ``score_held`` measures the zone's later places against the earlier market:
    its priors, moments and bounds.  It may leave the range of 0 to 100.
    """
    ensure_checkpoint_dir(sightings.sparkSession)
    old, new = (marts.stage_places(history.loaded_by(sightings, t)).checkpoint() for t in (before, after))
    old_cells, new_cells = (marts.stage_cells(history.loaded_by(contours, t)) for t in (before, after))
    market = marts.cell_kpis(old)
    priors = marts.rating_prior(old).select("rating_prior").crossJoin(market.agg(F.avg("share_delivery").alias("share_prior")))
    score = lambda zones, name: zones.select("hex_id", F.col("competitive_scaled_rating").alias(name))
    scores = (score(marts.zone_scores(market, old_cells), "score_before")
              .join(score(marts.score_cells(marts.cell_kpis(new, priors=priors), market=market), "score_held"), "hex_id")
              .join(score(marts.zone_scores(marts.cell_kpis(new), new_cells), "score_after"), "hex_id"))
    return scores.select("hex_id", "score_before", "score_held", "score_after",
                         F.round(F.col("score_held") - F.col("score_before"), 2).alias("own_effect"),
                         F.round(F.col("score_after") - F.col("score_held"), 2).alias("market_effect"))
