"""Audits of the raw logs: per-place load history, contour coverage and rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_ID_PATTERN = r"\A[0-9a-f]{16}\z"


def raw_load_audit(sightings: DataFrame) -> DataFrame:
    """Per place: repeats, NULL load times, first/last load, cells visited, name variants."""
    return sightings.groupBy("id_location").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count(F.when(F.col("inserted_at").isNull(), F.lit(1))).alias("null_time_rows"),
        F.min("inserted_at").alias("first_loaded"),
        F.max("inserted_at").alias("last_loaded"),
        F.countDistinct("hex_id").alias("cells"),
        F.countDistinct("place_name").alias("name_variants"))


def contour_coverage_gaps(staged: DataFrame, contours: DataFrame) -> DataFrame:
    """Occupied cells with no stored contour, and how many staged places they hold."""
    per_cell = staged.groupBy("hex_id").agg(F.count(F.lit(1)).alias("places"))
    covered = contours.select("hex_id").distinct()
    return per_cell.join(covered, "hex_id", "left_anti")


def orphan_contours(contours: DataFrame, staged: DataFrame) -> DataFrame:
    """Contoured cells where no staged place lies, with their number of contour rows."""
    per_cell = contours.groupBy("hex_id").agg(F.count(F.lit(1)).alias("contour_rows"))
    occupied = staged.select("hex_id").distinct()
    return per_cell.join(occupied, "hex_id", "left_anti")


def _bad_hex(c: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).rlike(HEX_ID_PATTERN)


def contour_is_valid(c: str = "hex_contour") -> Column:
    """A JSON array of exactly six [number, number] pairs."""
    pairs = F.from_json(F.col(c), "array<array<double>>")
    return (pairs.isNotNull() & (F.size(pairs) == 6)
            & F.forall(pairs, lambda p: p.isNotNull() & (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull()))


def _checks(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    dup = (df.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("id_duplicate")))
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()])
    wide = counts.crossJoin(dup)
    names = ["id_null", "id_duplicate"] + [n for n in checks if n != "id_null"]
    return (wide.select(*[F.col(n).cast("long").alias(n) for n in names])
                .unpivot([], names, "check", "failing_rows")
                .select(F.lit(table).alias("table_name"), "check", "failing_rows"))


def validate_raw_tables(sightings: DataFrame, contours: DataFrame) -> DataFrame:
    """Failing rows per declared rule of both raw logs, zero counts included."""
    place_checks = {
        "id_null": F.col("id").isNull(),
        "id_location_null": F.col("id_location").isNull(),
        "coordinates_null": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "name_null": F.col("place_name").isNull(),
        "hex_id_format": _bad_hex("hex_id"),
        "rating_range": F.col("rating").isNotNull() & ((F.col("rating") < 1) | (F.col("rating") > 5)),
        "count_negative": F.col("userratingcount") < 0,
    }
    contour_checks = {
        "id_null": F.col("id").isNull(),
        "hex_id_format": _bad_hex("hex_id"),
        "contour_invalid": ~contour_is_valid(),
    }
    return _checks(sightings, "place_sightings", place_checks).unionByName(
        _checks(contours, "cell_contours", contour_checks))
