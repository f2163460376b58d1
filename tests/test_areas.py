"""Grid lookups and study-area jobs against reference SQL, plus geometry checks."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zonescore import jobs
from zonescore.functions import grid
from zonescore.operators import polygons
from zonescore.plans import areas, areas_sql, marts
from zonescore.sources.tables import PLACE_CATALOGUE, PLACE_SIGHTINGS

CASES = [
    ("build_polygons", jobs.build_polygons, areas_sql.BUILD_POLYGONS_SQL),
    ("cover_polygons", jobs.cover_polygons, areas_sql.COVER_POLYGONS_SQL),
    ("cell_centers", jobs.cell_centers, areas_sql.CELL_CENTERS_SQL),
    ("cell_boundaries", jobs.cell_boundaries, areas_sql.CELL_BOUNDARIES_SQL),
    ("assign_cells", jobs.assign_cells, areas_sql.ASSIGN_CELLS_SQL),
    ("place_in_areas", jobs.place_in_areas, areas_sql.PLACE_IN_AREAS_SQL),
    ("unseen_places", jobs.unseen_places, areas_sql.UNSEEN_PLACES_SQL),
    ("area_zone_summary", jobs.area_zone_summary, areas_sql.AREA_ZONE_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df(), tol=1e-9)


def test_malformed_areas_are_rejected(spark):
    rows = [(1, [0.0, 0.0, 0.0, 1.0, 1.0, 1.0]), (2, []), (3, None), (4, [0.0, 1.0, 2.0])]
    df = spark.createDataFrame(rows, "area_id long, coordinates array<double>")
    valid, rejects = polygons.build_polygons(df)
    assert [r["area_id"] for r in valid.collect()] == [1]
    assert {r["area_id"]: r["reason"] for r in rejects.collect()} == {2: "empty", 3: "null", 4: "odd_length"}


def test_tiny_area_has_empty_cover(spark, sf_dir):
    rings = jobs.build_polygons(spark, sf_dir)
    inside, empty = polygons.cover_polygons(rings)
    covered = {r["area_id"] for r in inside.select("area_id").distinct().collect()}
    empties = {r["area_id"] for r in empty.collect()}
    assert covered.isdisjoint(empties) and covered | empties == {r["area_id"] for r in rings.collect()}
    assert empties  # the fixture has an area smaller than a cell


def test_point_gets_nearest_centre(spark, sf_dir):
    """A place's cell centre is at least as close as the centres of all six neighbours."""
    pts = jobs.stage_places(spark, sf_dir).select("latitude", "longitude")
    a = grid.point_to_axial("latitude", "longitude")
    df = pts.withColumn("a", a)
    x, y = grid.project("latitude", "longitude")
    df = df.withColumn("x", x).withColumn("y", y)
    cx, cy = grid.axial_center_xy(F.col("a.q"), F.col("a.r"))
    df = df.withColumn("d0", F.hypot(F.col("x") - cx, F.col("y") - cy))
    df = df.withColumn("n", F.explode(grid.axial_neighbours(F.col("a.q"), F.col("a.r"))))
    nx, ny = grid.axial_center_xy(F.col("n.q"), F.col("n.r"))
    bad = df.filter(F.hypot(F.col("x") - nx, F.col("y") - ny) < F.col("d0") - 1e-6).count()
    assert bad == 0


def test_concave_ring(spark):
    # an L-shaped ring: the notch point is outside, the arm point inside
    ring = [(0.0, 0.0), (0.0, 2.0), (1.0, 2.0), (1.0, 1.0), (2.0, 1.0), (2.0, 0.0)]
    flat = [v for p in ring for v in p]
    rings, _ = polygons.build_polygons(spark.createDataFrame([(1, flat)], "area_id long, coordinates array<double>"))
    pts = spark.createDataFrame([("in", 0.5, 1.5), ("notch", 1.5, 1.5), ("far", 5.0, 5.0)],
                                "id_location string, latitude double, longitude double")
    got = {r["id_location"] for r in polygons.points_in_areas(pts, rings).collect()}
    assert got == {"in"}


def test_jobs_report_rejected_areas(spark, tmp_path):
    tiny = [-12.0, -77.0, -12.0, -77.0000001, -12.0000001, -77.0]
    large = [-12.0, -77.0, -12.0, -77.02, -12.02, -77.02, -12.02, -77.0]
    rows = [(1, " a ", large), (2, " b ", []), (3, "", None), (4, "d", [0.0, 1.0, 2.0]), (5, "e", tiny)]
    spark.createDataFrame(rows, "area_id long, area_name string, coordinates array<double>").write.parquet(
        str(tmp_path / "search_areas.parquet"))
    want = {2: "empty", 3: "null", 4: "odd_length", 5: "empty_cover"}
    named = {(i, name, want[i]) for i, name, _ in rows if i in want}
    assert set(map(tuple, jobs.rejected_areas(spark, str(tmp_path)).collect())) == named
    spark.createDataFrame([], PLACE_CATALOGUE).write.parquet(str(tmp_path / "place_catalogue.parquet"))
    assert jobs.sweep_area(spark, str(tmp_path), str(tmp_path / "sweep")).count() == 0
    assert set(map(tuple, spark.read.parquet(str(tmp_path / "sweep")).collect())) == named
    path = str(tmp_path / "rejects")
    assert {r[0] for r in jobs.build_polygons(spark, str(tmp_path), path).select("area_id").collect()} == {1, 5}
    assert {r[0] for r in jobs.cover_polygons(spark, str(tmp_path), path).select("area_id").collect()} == {1}
    assert dict(map(tuple, spark.read.parquet(path).collect())) == want


def test_each_area_is_scored_like_a_population_of_its_own(spark, small_dir):
    """Scoring the places of one area alone gives that area's rows."""
    columns = ["hex_id", "zone_label", "competitive_rating", "competitive_scaled_rating"]
    every = jobs.area_zone_scores(spark, small_dir).select("area_id", *columns).toPandas()
    staged, cells = jobs.stage_places(spark, small_dir), jobs.stage_cells(spark, small_dir)
    members = jobs.place_in_areas(spark, small_dir)
    area = every["area_id"].value_counts().index[0]
    alone = marts.zone_scores(marts.cell_kpis(staged.join(members.filter(F.col("area_id") == int(area)), "id_location")),
                              cells)
    assert_same_rows(alone.select(*columns), every.loc[every["area_id"] == area, columns], tol=1e-9)


def test_ring_test_stays_out_of_join_conditions(spark):
    """Spark may infer a filter on the areas alone from a condition that also reads the points."""
    corners = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)]
    rings = spark.createDataFrame([(1, corners)], "area_id long, vertices array<struct<lat:double,lon:double>>")
    places = [(i, lat, 0.5, None, None, "x", None, ["restaurant"], None) for i, lat in (("in", 0.5), ("seen", 0.6), ("out", 2.0))]
    seen = spark.createDataFrame([(1, "seen", 0.6, 0.5, None, None, "x", None, "h", None)], PLACE_SIGHTINGS)
    found = areas.unseen_places(rings, spark.createDataFrame(places, PLACE_CATALOGUE), seen)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert len(joins) == 2 and not any("aggregate(" in line for line in joins)
    assert [tuple(r) for r in found.collect()] == [(1, "in")]
