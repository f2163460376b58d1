"""Validity periods of what the sighting log says about each place."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonescore.plans.marts import delivery_flag

#: Places with more sightings than this are spread over tasks by day; the others stay whole.
CROWDED = 100_000
VALUES = ["latitude", "longitude", "rating", "userratingcount", "place_name", "hasdelivery", "hex_id"]


def _beside(rows: DataFrame, value: str, order: str, out: str, step: int) -> DataFrame:
    """Add the ``value`` of the place's previous (step -1) or next (step 1) row in ``order``, null at the end."""
    return rows.withColumn(out, F.lag(value, -step).over(Window.partitionBy("id_location").orderBy(order)))


def _across_days(rows: DataFrame, value: str, order: str, out: str, step: int) -> DataFrame:
    """The same as ``_beside`` for places that hold a large share of the log.

    Rows are ordered within a place's day, and days pass on their last or first
    value, so a place that holds a large share of the log is spread over as many
    tasks as it has days.
    """
    within = Window.partitionBy("id_location", "day").orderBy(order)
    days = Window.partitionBy("id_location").orderBy("day")
    edge = F.max_by if step < 0 else F.min_by
    other = (rows.groupBy("id_location", "day").agg(edge(F.struct(value), F.col(order)).alias("_edge"))
             .select("id_location", "day", F.lag("_edge", -step).over(days).alias("_edge")))
    near = F.lag(F.struct(value), -step).over(within)
    return (rows.withColumn("_near", near).join(other, ["id_location", "day"])
            .withColumn(out, F.coalesce("_near", "_edge")[value]).drop("_near", "_edge"))


def _periods(rows: DataFrame, beside: Callable[..., DataFrame]) -> DataFrame:
    """Periods of equal state; ``beside`` adds a value of the row before or after."""
    states = (rows.groupBy("id_location", "inserted_at").agg(F.max_by("state", F.col("id")).alias("state"))
              .withColumn("day", F.to_date("inserted_at")))
    known = beside(states, "state", "inserted_at", "before", -1)
    changes = known.filter(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    periods = beside(changes.withColumn("valid_from", F.col("inserted_at")), "valid_from", "inserted_at", "valid_to", 1)
    return periods.select("id_location", "valid_from", "valid_to", "state.*")


def place_history(sightings: DataFrame, crowded: int = CROWDED, columns: Sequence[str] = VALUES) -> DataFrame:
    """One row per place and period in which its recorded values stayed the same.

    Of rows with equal load time the highest id counts; rows without a load
    time are left out.  ``valid_to`` is the start of the place's next period and
    null for the last.  The values at any moment are in the period with
    valid_from <= moment and a later or no valid_to.

    The log is shuffled once, by place.  Only places with more than ``crowded``
    sightings, of which there can't be many, take the longer way by days.
    ``columns`` names the values to return; the others still start periods,
    but only their common hash is moved.
    """
    value = {c: delivery_flag(c).alias(c) if c == "hasdelivery" else F.col(c) for c in VALUES}
    others = [x for c, x in value.items() if c not in columns]
    # Hashes pass over nulls, so it also takes which values are null.
    digest = [F.xxhash64(*others, *[x.isNull() for x in others]).alias("_others")] if others else []
    values = F.struct(*[value[c] for c in columns], *digest)
    rows = (sightings.filter("inserted_at is not null and id_location is not null")
            .select("id_location", "inserted_at", "id", values.alias("state")))
    large = F.broadcast(rows.groupBy("id_location").count().filter(F.col("count") > crowded).select("id_location"))
    usual = rows.join(large, "id_location", "left_anti").repartition("id_location")
    return (_periods(usual, _beside).unionByName(_periods(rows.join(large, "id_location", "left_semi"), _across_days))
            .drop("_others"))


PLACE_HISTORY_SQL = """
WITH states AS (
  SELECT id_location, inserted_at, latitude, longitude, rating, userratingcount, place_name,
         CASE WHEN hasdelivery THEN 1 ELSE 0 END AS hasdelivery, hex_id
  FROM place_sightings WHERE inserted_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_location, inserted_at ORDER BY id DESC) = 1
), marked AS (
  SELECT *, row(latitude, longitude, rating, userratingcount, place_name, hasdelivery, hex_id) AS state,
         lag(state) OVER place AS before, row_number() OVER place AS n
  FROM states WINDOW place AS (PARTITION BY id_location ORDER BY inserted_at)
)
SELECT id_location, inserted_at AS valid_from,
       lead(inserted_at) OVER (PARTITION BY id_location ORDER BY inserted_at) AS valid_to,
       latitude, longitude, rating, userratingcount, place_name, hasdelivery, hex_id
FROM marked WHERE n = 1 OR state IS DISTINCT FROM before
"""
