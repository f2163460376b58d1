"""The six derived tables and the global statistics behind them.

    place_sightings --latest per place--> stage_places --shrink rating--> place_metrics
          cell_contours --earliest per cell--> stage_cells                |
                                                     cell_kpis <--by cell--+
                                                         | label, z-score, weight, rescale
                                 zone_scores <--inner join stage_cells
                                     | left join
                        place_points

Global statistics (the rating prior, the share prior, the feature moments
and the score bounds) are one-row aggregates attached to every row with a
broadcast cross join; every score depends on all of them, so the marts are
rebuilt in full rather than incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.functions import scoring
from zonescore.operators.relational import (attach_row, attach_stats, dense_index, earliest_per_key,
                                            latest_per_key)
from zonescore.session import ensure_checkpoint_dir

STAGED_PLACE_COLUMNS = ["id", "id_location", "latitude", "longitude", "rating", "userratingcount",
                        "place_name", "hasdelivery", "hex_id", "inserted_at"]
KPI_COLUMNS = ["hex_id", "count_places", "sum_user_ratings", "avg_votes_place", "avg_rating",
               "bayesian_avg_rating", "iqr_rating", "share_delivery", "bayesian_share_delivery"]
ZONE_COLUMNS = KPI_COLUMNS + ["hex_index", "zone_label", "log_votes", "z_br", "z_lv", "z_cp", "z_avp",
                              "z_shd", "competitive_rating", "competitive_scaled_rating", "hex_contour"]
POINT_COLUMNS = ["id", "place_name", "rating", "userratingcount", "latitude", "longitude",
                 "hasdelivery", "hex_id", "zone_label", "competitive_rating",
                 "competitive_scaled_rating"]


def delivery_flag(c) -> F.Column:
    """Nullable boolean to 0/1, unknown counting as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("int"), F.lit(0))


def stage_places(sightings: DataFrame) -> DataFrame:
    """Each place's newest sighting (NULL time newest, ties to the highest id),
    with ``hasdelivery`` as 0/1."""
    latest = latest_per_key(sightings.select(*STAGED_PLACE_COLUMNS), "id_location")
    return latest.withColumn("hasdelivery", delivery_flag("hasdelivery")).select(*STAGED_PLACE_COLUMNS)


def dedup_latest(sightings: DataFrame) -> DataFrame:
    """Each place's newest raw row, unchanged (NULL time newest, ties to the highest id)."""
    return latest_per_key(sightings, "id_location")


def stage_cells(contours: DataFrame) -> DataFrame:
    """Each cell's oldest contour row (NULL time newest, ties to the lowest id)."""
    return earliest_per_key(contours.select("id", "hex_id", "hex_contour", "inserted_at"), "hex_id") \
        .select("id", "hex_id", "hex_contour", "inserted_at")


def rating_prior(staged: DataFrame) -> DataFrame:
    """One row: places, rated places and their unweighted mean rating."""
    return staged.agg(F.count(F.lit(1)).alias("places"),
                      F.count("rating").alias("rated_places"),
                      F.avg("rating").alias("rating_prior"))


def place_metrics(staged: DataFrame, strength: float = scoring.RATING_PRIOR_STRENGTH) -> DataFrame:
    """Staged places plus ``br_place``, the rating shrunk towards the global mean."""
    prior = staged.agg(F.avg("rating").alias("_prior"))
    return (attach_row(staged, prior)
            .withColumn("br_place", scoring.shrink("rating", "userratingcount", "_prior", strength))
            .drop("_prior"))


# The per-cell aggregates behind each KPI that is not itself one.
KPI_PARTS = {"bayesian_avg_rating": ["_rating_sum", "_rating_n", "_data_part", "_prior_part", "_shrunk_n"],
             "iqr_rating": ["_quartiles"], "bayesian_share_delivery": ["share_delivery", "count_places"]}


def cell_kpis(staged: DataFrame, rating_strength: float = scoring.RATING_PRIOR_STRENGTH,
              share_strength: float = scoring.SHARE_PRIOR_STRENGTH, materialize: bool = True,
              by: Sequence[str] = (), columns: Sequence[str] = tuple(KPI_COLUMNS),
              priors: DataFrame | None = None) -> DataFrame:
    """Density, popularity, rating and delivery KPIs per cell of staged places.

    The mean shrunk rating of a cell is linear in the global prior p:
    mean(br) = (sum(n*x/(n+m)) + p*sum(m/(n+m))) / count, over places with a
    rating and a review count.  So places are aggregated by cell in a single
    pass, with map-side partial aggregation, and both priors are then taken
    from the small per-cell table: the place-sized data is never read twice.

    With ``materialize`` the per-cell table is checkpointed to the session's
    checkpoint folder, so the priors, moments, bounds and index computed from
    it later read that small table instead of re-running the place pipeline.
    With ``by`` every group of those columns is an independent population
    with its own priors, and the groups lead the output columns.  Only what
    ``columns`` need is aggregated.  ``priors``, one row with ``rating_prior``
    and ``share_prior``, replaces the population's own.
    """
    by = list(by)
    m = float(rating_strength)
    x = F.col("rating")
    n = F.col("userratingcount").cast("double")
    both = x.isNotNull() & n.isNotNull()
    denom = F.nullif(n + F.lit(m), F.lit(0.0))
    per_cell = staged.groupBy(*by, "hex_id").agg(
        F.count(F.lit(1)).alias("count_places"),
        F.sum(F.col("userratingcount").cast("long")).alias("sum_user_ratings"),
        F.avg("userratingcount").alias("avg_votes_place"),
        F.avg("rating").alias("avg_rating"),
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.75))).alias("_quartiles"),
        F.avg(delivery_flag("hasdelivery")).alias("share_delivery"),
        F.sum("rating").alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
        F.sum(F.when(both, n * x / denom)).alias("_data_part"),
        F.sum(F.when(both, F.lit(m) / denom)).alias("_prior_part"),
        F.count(F.when(both & denom.isNotNull(), F.lit(1))).alias("_shrunk_n"),
    )
    parts = dict.fromkeys(part for c in columns for part in KPI_PARTS.get(c, [c]))
    per_cell = per_cell.select(*by, *dict.fromkeys(["hex_id", *parts]))
    if materialize:
        ensure_checkpoint_dir(per_cell.sparkSession)
        per_cell = per_cell.checkpoint(eager=True)
    own = {"bayesian_avg_rating": (F.sum("_rating_sum") / F.sum("_rating_n")).alias("rating_prior"),
           "bayesian_share_delivery": F.avg("share_delivery").alias("share_prior")}
    wanted = [own[c] for c in own if c in columns]
    if priors is None and wanted:
        priors = per_cell.groupBy(*by).agg(*wanted)
    derived = {
        "bayesian_avg_rating": F.when(
            F.col("_shrunk_n") > 0,
            (F.col("_data_part") + F.col("rating_prior") * F.col("_prior_part")) / F.col("_shrunk_n")),
        "iqr_rating": F.col("_quartiles")[1] - F.col("_quartiles")[0],
        "bayesian_share_delivery": scoring.shrink("share_delivery", "count_places", "share_prior", share_strength)}
    out = attach_stats(per_cell, priors, by) if wanted else per_cell
    return out.select(*by, *[derived[c].alias(c) if c in derived else c for c in columns])


def cell_kpis_from_metrics(metrics: DataFrame, share_strength: float = scoring.SHARE_PRIOR_STRENGTH,
                           materialize: bool = True) -> DataFrame:
    """The same KPIs from a table that already carries ``br_place`` per place."""
    per_cell = metrics.groupBy("hex_id").agg(
        F.count(F.lit(1)).alias("count_places"),
        F.sum(F.col("userratingcount").cast("long")).alias("sum_user_ratings"),
        F.avg("userratingcount").alias("avg_votes_place"),
        F.avg("rating").alias("avg_rating"),
        F.avg("br_place").alias("bayesian_avg_rating"),
        F.percentile("rating", F.array(F.lit(0.25), F.lit(0.75))).alias("_quartiles"),
        F.avg(delivery_flag("hasdelivery")).alias("share_delivery"))
    if materialize:
        ensure_checkpoint_dir(per_cell.sparkSession)
        per_cell = per_cell.checkpoint(eager=True)
    prior = per_cell.agg(F.avg("share_delivery").alias("_share_prior"))
    return (attach_row(per_cell, prior)
            .withColumn("iqr_rating", F.col("_quartiles")[1] - F.col("_quartiles")[0])
            .withColumn("bayesian_share_delivery",
                        scoring.shrink("share_delivery", "count_places", "_share_prior", share_strength))
            .select(*KPI_COLUMNS))


def cell_density(staged: DataFrame) -> DataFrame:
    """Places per cell, unrated ones included."""
    return cell_kpis(staged, materialize=False, columns=["hex_id", "count_places"])


def cell_popularity(staged: DataFrame) -> DataFrame:
    """Total and mean review count per cell."""
    return cell_kpis(staged, materialize=False, columns=["hex_id", "sum_user_ratings", "avg_votes_place"])


def cell_ratings(staged: DataFrame) -> DataFrame:
    """Mean raw rating and mean shrunk rating per cell."""
    return cell_kpis(staged, columns=["hex_id", "avg_rating", "bayesian_avg_rating"])


def cell_delivery_share(staged: DataFrame) -> DataFrame:
    """Share of a cell's places that deliver (unknown counts as no), raw and shrunk."""
    return cell_kpis(staged, columns=["hex_id", "share_delivery", "bayesian_share_delivery"])


def share_prior(staged: DataFrame) -> DataFrame:
    """One row: number of cells and the mean per-cell delivery share."""
    return cell_kpis(staged, materialize=False, columns=["share_delivery"]).agg(
        F.count(F.lit(1)).alias("cells"), F.avg("share_delivery").alias("share_prior"))


def with_log_votes(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("log_votes", F.log(F.lit(1.0) + F.col("sum_user_ratings").cast("double")))


def feature_moments(kpis: DataFrame) -> DataFrame:
    """One row: mean and population deviation of the five scored features."""
    k = with_log_votes(kpis)
    names = {"br": "bayesian_avg_rating", "lv": "log_votes", "cp": "count_places",
             "avp": "avg_votes_place", "shd": "bayesian_share_delivery"}
    aggs = []
    for short, col in names.items():
        v = F.col(col).cast("double")
        aggs += [F.avg(v).alias(f"mu_{short}"), F.stddev_pop(v).alias(f"sd_{short}")]
    return k.agg(*aggs)


def zone_labels(kpis: DataFrame, prefix: str = "Zone_", width: int = 3,
                prefix_len: int = 7) -> DataFrame:
    """hex_index = position of hex_id in ascending order, and its zone label."""
    idx = dense_index(kpis.select("hex_id"), "hex_id", "hex_index", prefix_len)
    return idx.withColumn("zone_label", scoring.zone_label("hex_index", prefix, width)) \
        .select("hex_id", "hex_index", "zone_label")


def _with_composite(kpis: DataFrame, moments: DataFrame, weights: Mapping[str, float], by: Sequence[str]) -> DataFrame:
    k = attach_stats(kpis, moments, by)
    for z, feature in scoring.FEATURES.items():
        k = k.withColumn(z, scoring.zscore(F.col(feature).cast("double"), f"_mu_{z}", f"_sd_{z}"))
    return k.withColumn("competitive_rating", scoring.composite(weights)) \
        .drop(*[f"_{m}_{z}" for z in scoring.FEATURES for m in ("mu", "sd")])


def score_cells(kpis: DataFrame, weights: Mapping[str, float] | None = None,
                prefix: str = "Zone_", width: int = 3, by: Sequence[str] = (), market: DataFrame | None = None) -> DataFrame:
    """Index, label, z-scores, composite and scaled score of every KPI row.

    Moments and bounds are taken over all cells given (per ``by`` group),
    whether or not a contour is stored for them later, or over the KPI rows
    ``market`` instead, against which the cells are then measured.
    """
    by = list(by)
    weights = dict(scoring.DEFAULT_WEIGHTS if weights is None else weights)
    k = with_log_votes(kpis)
    measure = k if market is None else with_log_votes(market)
    aggs = []
    for z, feature in scoring.FEATURES.items():
        v = F.col(feature).cast("double")
        aggs += [F.avg(v).alias(f"_mu_{z}"), F.stddev_pop(v).alias(f"_sd_{z}")]
    moments = measure.groupBy(*by).agg(*aggs)
    k = _with_composite(k, moments, weights, by)
    bounds = (k if market is None else _with_composite(measure, moments, weights, by)).groupBy(*by).agg(
        F.min("competitive_rating").alias("_lo"), F.max("competitive_rating").alias("_hi"))
    k = (attach_stats(k, bounds, by)
         .withColumn("competitive_scaled_rating", scoring.scale_0_100("competitive_rating", "_lo", "_hi"))
         .drop("_lo", "_hi"))
    k = dense_index(k, "hex_id", "hex_index", within=by)
    k = k.withColumn("zone_label", scoring.zone_label("hex_index", prefix, width))
    return k.select(*by, *ZONE_COLUMNS[:-1])


def score_bounds(scored: DataFrame) -> DataFrame:
    """One row: lowest and highest raw score over all scored cells."""
    return scored.agg(F.min("competitive_rating").alias("min_rating"),
                      F.max("competitive_rating").alias("max_rating"))


def zone_scores(kpis: DataFrame, staged_cells: DataFrame, weights: Mapping[str, float] | None = None,
                prefix: str = "Zone_", width: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """The zone table: scored cells that have a stored contour, with the contour.

    ``staged_cells`` is joined on ``hex_id`` plus those ``by`` columns it
    carries, so contours may be shared by all groups or given per group.
    """
    scored = score_cells(kpis, weights, prefix, width, by)
    contour_keys = [c for c in by if c in staged_cells.columns] + ["hex_id"]
    return scored.join(staged_cells.select(*contour_keys, "hex_contour"), contour_keys, "inner") \
        .select(*by, *ZONE_COLUMNS)


def place_points(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Every staged place with its zone's label and scores, or NULLs."""
    z = zones.select("hex_id", "zone_label", "competitive_rating", "competitive_scaled_rating")
    return staged.join(z, "hex_id", "left").select(*POINT_COLUMNS)


def cell_rating_iqr(staged: DataFrame) -> DataFrame:
    """Exact interpolated 75th minus 25th percentile of ratings per cell."""
    q = F.percentile("rating", F.array(F.lit(0.25), F.lit(0.75)))
    return staged.groupBy("hex_id").agg(q.alias("_q")) \
        .select("hex_id", (F.col("_q")[1] - F.col("_q")[0]).alias("iqr_rating"))
