"""Chains: names shared by several staged places, and how far they spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.functions.text import name_key


def chain_presence(staged: DataFrame, min_places: int = 2) -> DataFrame:
    """Per folded name held by at least ``min_places`` places: places, cells and mean rating.

    Names are compared after NFC normalisation, trimming, collapsing inner
    white space and full case folding.  The grouping aggregates partially
    before the shuffle, so a very common name costs one partial row per
    partition, not one task holding all its places.  Staged places are
    unique per id_location, so counting rows counts places.
    """
    keyed = staged.select(name_key(F.col("place_name")).alias("name_key"), "id_location", "hex_id", "rating")
    return (keyed.filter(F.col("name_key").isNotNull()).groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("places"), F.count_distinct("hex_id").alias("cells"),
                 F.avg("rating").alias("mean_rating"))
            .filter(F.col("places") >= min_places))


def chain_self_competition(staged: DataFrame, zones: DataFrame, min_branches: int = 2) -> DataFrame:
    """Cells where at least ``min_branches`` places of one chain (same folded name) compete.

    One row per (name_key, hex_id) with the number of branches there, and
    the cell's zone label and scaled score (NULL when the cell has no zone).
    Grouping is by (name, cell), so even a very common name spreads over
    as many groups as cells it occupies.
    """
    keyed = staged.select(name_key(F.col("place_name")).alias("name_key"), "hex_id")
    shared = (keyed.filter(F.col("name_key").isNotNull()).groupBy("name_key", "hex_id")
              .agg(F.count(F.lit(1)).alias("branches"))
              .filter(F.col("branches") >= min_branches))
    return shared.join(zones.select("hex_id", "zone_label", "competitive_scaled_rating"), "hex_id", "left") \
        .select("name_key", "hex_id", "branches", "zone_label", "competitive_scaled_rating")
