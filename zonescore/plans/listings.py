"""Listings that look like one business under several keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.functions.text import name_key
from zonescore.operators.boxes import linked_points

SAME_PLACE_M = 50.0


def duplicate_listings(staged: DataFrame, distance_m: float = SAME_PLACE_M) -> DataFrame:
    """Places whose folded names are equal and which lie within ``distance_m`` of each other, as groups.

    Links chain, so a group may be wider than ``distance_m``.  One row per
    place in a group of at least two: ``group_id`` is the group's smallest
    id_location and ``group_size`` its number of places.
    """
    named = staged.select("id_location", name_key(F.col("place_name")).alias("name_key"), "latitude", "longitude")
    groups = linked_points(named, "name_key", "id_location", distance_m).withColumnRenamed("component", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size")).filter("group_size > 1")
    return groups.join(sizes, "group_id").select("id_location", "group_id", "group_size")
