"""Zones and their six adjacent cells: ring-smoothed scores and hotspot regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.functions import grid
from zonescore.operators.components import connected_components
from zonescore.session import ensure_checkpoint_dir

HOTSPOT_THRESHOLD = 75.0


def neighbour_pairs(cells: DataFrame) -> DataFrame:
    """(hex_id, neighbour) for each of a cell's six adjacent cells (present or not)."""
    a = grid.id_to_axial("hex_id")
    n = F.explode(grid.axial_neighbours(a["q"], a["r"])).alias("n")
    return cells.select("hex_id", n).select("hex_id", grid.axial_to_id(F.col("n.q"), F.col("n.r"))
                                            .alias("neighbour"))


def zone_neighbourhood_score(zones: DataFrame) -> DataFrame:
    """Per zone: how many of its six neighbours are zones, and the mean scaled
    score over the zone and those neighbours (NULL scores ignored).

    One pass: every zone sends its score to itself and to its six
    neighbouring cells, and the messages are grouped by receiving cell;
    cells that are not zones themselves are dropped.  A receiving cell gets
    at most seven messages, so no group grows with the data.
    """
    a = grid.id_to_axial("hex_id")
    q, r = a["q"], a["r"]
    own = F.struct(F.col("hex_id").alias("to"), F.lit(True).alias("self"))
    others = F.transform(grid.axial_neighbours(q, r),
                         lambda n: F.struct(grid.axial_to_id(n["q"], n["r"]).alias("to"), F.lit(False).alias("self")))
    msgs = zones.select(F.col("competitive_scaled_rating").alias("s"),
                        F.explode(F.concat(F.array(own), others)).alias("m"))
    return (msgs.groupBy(F.col("m.to").alias("hex_id"))
            .agg(F.max(F.col("m.self").cast("int")).alias("_zone"),
                 F.count(F.when(~F.col("m.self"), F.lit(1))).alias("neighbours"),
                 F.avg("s").alias("ring_mean_scaled"))
            .filter(F.col("_zone") == 1)
            .select("hex_id", F.col("neighbours").cast("long"), "ring_mean_scaled"))


def hotspot_regions(zones: DataFrame, threshold: float = HOTSPOT_THRESHOLD) -> DataFrame:
    """Zones scoring at least ``threshold``, grouped into connected sets of adjacent ones.

    region_id is the smallest hex_id of the set and region_cells its size.
    """
    ensure_checkpoint_dir(zones.sparkSession)
    hot = zones.filter(F.col("competitive_scaled_rating") >= threshold).select("hex_id").checkpoint()
    edges = neighbour_pairs(hot).join(hot.select(F.col("hex_id").alias("neighbour")), "neighbour") \
        .select(F.col("hex_id").alias("src"), F.col("neighbour").alias("dst"))
    comp = connected_components(hot.select(F.col("hex_id").alias("node")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("region_cells"))
    return comp.join(sizes, "component").select(F.col("node").alias("hex_id"),
                                                F.col("component").alias("region_id"), "region_cells")
