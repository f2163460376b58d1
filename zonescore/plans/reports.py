"""Dashboard reports over the zone table and the staged places.

Each report is a DataFrame; ranking reports compute their ranks with
distributed operators (a per-partition top-k, or bucketed global numbering),
never by collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescore.operators.relational import global_row_number

PROFILE_METRICS = ["count_places", "sum_user_ratings", "avg_votes_place", "avg_rating",
                   "bayesian_avg_rating", "share_delivery", "bayesian_share_delivery"]


def score_map(zones: DataFrame) -> DataFrame:
    """Label, scaled score and contour of every zone."""
    return zones.select("hex_id", "zone_label", "competitive_scaled_rating", "hex_contour")


def _ranked_zones(zones: DataFrame, k: int, descending: bool) -> DataFrame:
    score = F.col("competitive_scaled_rating")
    order = [score.desc_nulls_last() if descending else score.asc_nulls_last(), F.col("hex_id").asc()]
    top = zones.orderBy(*order).limit(k)  # planned as a distributed top-k
    return (top.withColumn("zone_rank", F.row_number().over(Window.orderBy(*order)))
               .select("zone_rank", "hex_id", "zone_label", "competitive_scaled_rating",
                       "competitive_rating"))


def top_zones(zones: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the highest scaled score (NULLs last, ties by hex_id)."""
    return _ranked_zones(zones, k, descending=True)


def opportunity_zones(zones: DataFrame, k: int = 10) -> DataFrame:
    """The k zones with the lowest scaled score (NULLs last, ties by hex_id)."""
    return _ranked_zones(zones, k, descending=False)


def delivery_coverage(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Delivering and non-delivering places and the delivery share per zone.

    Places are counted per cell first (partial aggregation), so only the
    cells-sized counts meet the zone table.
    """
    per_cell = staged.groupBy("hex_id").agg(
        F.count(F.when(F.col("hasdelivery") == 1, F.lit(1))).alias("delivering"),
        F.count(F.when(F.col("hasdelivery") == 0, F.lit(1))).alias("not_delivering"))
    return (per_cell.join(zones.select("hex_id", "zone_label"), "hex_id")
            .withColumn("share_delivery",
                        F.col("delivering") / F.nullif(F.col("delivering") + F.col("not_delivering"), F.lit(0)))
            .select("hex_id", "zone_label", "delivering", "not_delivering", "share_delivery"))


def zone_profile(zones: DataFrame) -> DataFrame:
    """Long-form (zone, metric, value) rows of seven KPIs, NULLs kept."""
    wide = zones.select("hex_id", "zone_label", *[F.col(m).cast("double").alias(m) for m in PROFILE_METRICS])
    return wide.unpivot(["hex_id", "zone_label"], PROFILE_METRICS, "metric", "value")


def zone_density(zones: DataFrame) -> DataFrame:
    """Places per zone with a unique rank, densest first, ties by hex_id."""
    order = [F.col("count_places").desc(), F.col("hex_id").asc()]
    buckets = [(F.col("count_places"), True), (F.substring("hex_id", 1, 7), False)]
    ranked = global_row_number(zones.select("hex_id", "zone_label", "count_places"), order, buckets,
                               "density_rank")
    return ranked.select(F.col("density_rank").cast("int"), "hex_id", "zone_label", "count_places")


def top_places_in_zone(points: DataFrame, k: int = 10) -> DataFrame:
    """The best k places of every zone: rating, then review count (NULLs last), then id."""
    w = Window.partitionBy("hex_id").orderBy(F.col("rating").desc_nulls_last(),
                                             F.col("userratingcount").desc_nulls_last(),
                                             F.col("id").asc())
    return (points.filter(F.col("zone_label").isNotNull())
            .withColumn("place_rank", F.row_number().over(w))
            .filter(F.col("place_rank") <= k)
            .select("hex_id", "zone_label", "place_rank", "id", "place_name", "rating", "userratingcount"))


def zone_drilldown(zones: DataFrame, labels: Sequence[str]) -> DataFrame:
    """The zone rows whose label equals one of ``labels`` exactly."""
    return zones.filter(F.col("zone_label").isin(list(dict.fromkeys(labels))))


def delivery_gap_zones(zones: DataFrame, kpis: DataFrame, min_places: int = 3) -> DataFrame:
    """Zones where well-rated places seldom deliver: a delivery-first newcomer's openings.

    A zone qualifies with at least ``min_places`` places, a shrunk rating
    above the mean over zones (z_br > 0) and a shrunk delivery share below
    the share prior (the mean per-cell delivery share).  delivery_gap is
    how far below the prior its share lies.
    """
    prior = kpis.agg(F.avg("share_delivery").alias("_prior"))
    return (zones.crossJoin(F.broadcast(prior))
            .filter((F.col("count_places") >= min_places) & (F.col("z_br") > 0)
                    & (F.col("bayesian_share_delivery") < F.col("_prior")))
            .select("hex_id", "zone_label", "count_places", "bayesian_avg_rating", "bayesian_share_delivery",
                    (F.col("_prior") - F.col("bayesian_share_delivery")).alias("delivery_gap")))
