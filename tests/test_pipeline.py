"""Mart rebuilds and the sweep-ingest-rebuild refresh."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zonescore import jobs
from zonescore.plans import marts, pipeline, pipeline_sql
from zonescore.sources import tables


def test_rebuild_matches_reference_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.rebuild_marts(spark, sf_dir, tempfile.mkdtemp() + "/m"),
                     duck.sql(pipeline_sql.REBUILD_MARTS_SQL).df())


def test_rebuild_twice_gives_identical_tables(spark, small_dir):
    root = tempfile.mkdtemp() + "/m"
    jobs.rebuild_marts(spark, small_dir, root)
    first = {t: spark.read.parquet(f"{root}/{t}").toPandas() for t in pipeline.MART_TABLES}
    counts = {r["table_name"]: r["row_count"] for r in jobs.rebuild_marts(spark, small_dir, root).collect()}
    for t in pipeline.MART_TABLES:
        again = spark.read.parquet(f"{root}/{t}")
        assert counts[t] == len(first[t])
        assert_same_rows(again, first[t], tol=0)


def test_rebuild_from_empty_logs(spark):
    root = tempfile.mkdtemp() + "/m"
    out = pipeline.rebuild_marts(spark, tables.empty_table(spark, tables.PLACE_SIGHTINGS),
                                 tables.empty_table(spark, tables.CELL_CONTOURS), root)
    assert {r["table_name"]: r["row_count"] for r in out.collect()} == {t: 0 for t in pipeline.MART_TABLES}
    zones = spark.read.parquet(f"{root}/restaurants_competitiveness")
    assert zones.columns[0] == "hex_id" and len(zones.columns) == 20


def test_refresh_matches_reference_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.area_refresh(spark, sf_dir, tempfile.mkdtemp()),
                     duck.sql(pipeline_sql.AREA_REFRESH_SQL).df(), tol=1e-9)


def test_resumed_refresh_appends_once(spark, small_dir):
    work = tempfile.mkdtemp()
    stored = os.path.join(small_dir, "place_sightings.parquet")
    before = spark.read.parquet(stored).count()

    def log_rows():
        return tables.read_log(spark, [stored, f"{work}/raw/place_sightings"], tables.PLACE_SIGHTINGS).count()

    jobs.area_refresh(spark, small_dir, work, run_id="r1")
    once = log_rows()
    jobs.area_refresh(spark, small_dir, work, run_id="r1")      # resuming the same run
    assert log_rows() == once > before
    jobs.area_refresh(spark, small_dir, work, run_id="r2")      # a new run sweeps again
    assert log_rows() == 2 * once - before
    assert spark.read.parquet(stored).count() == before         # stored history untouched


def test_append_completes_beside_other_writers(spark, tmp_path):
    """Rows of another writer or a partly finished append do not hide rows that are missing."""
    schema = tables.CELL_CONTOURS
    at = dt.datetime(2026, 1, 1)
    rows = [(i, f"{i:016x}", "[]", at) for i in range(1, 6)]
    pending, log = f"{tmp_path}/pending", f"{tmp_path}/log"
    spark.createDataFrame(rows, schema).write.parquet(pending)
    spark.createDataFrame([rows[1], (99, "f" * 16, "[]", at)], schema).write.parquet(log)
    for _ in range(2):
        tables.append_missing(spark, pending, log, schema, "hex_id")
    assert sorted(r["id"] for r in spark.read.parquet(log).collect()) == [1, 2, 3, 4, 5, 99]


def test_response_refresh_scores_the_grown_logs(spark, small_dir, tmp_path):
    """Equal to scoring the stored rows plus the appended ones; loading the same responses again changes no score."""
    root = str(tmp_path)
    zones = jobs.response_refresh(spark, small_dir, root, "first").toPandas()
    sightings, contours = (tables.read_table(spark, small_dir, name).unionByName(spark.read.parquet(f"{root}/runs/first/{name}"))
                           for name in ("place_sightings", "cell_contours"))
    want = marts.zone_scores(marts.cell_kpis(marts.stage_places(sightings)), marts.stage_cells(contours)).toPandas()
    assert_same_rows(spark.createDataFrame(zones), want, tol=1e-9)
    assert len(spark.read.parquet(f"{root}/raw/place_sightings").take(1)) == 1
    again = jobs.response_refresh(spark, small_dir, root, "second")
    assert_same_rows(again, want, tol=1e-9)


def test_catalog_tables_show_only_finished_rebuilds(spark, small_dir, tmp_path):
    sightings, contours = (tables.read_table(spark, small_dir, name) for name in ("place_sightings", "cell_contours"))
    half = sightings.filter("id % 2 = 0")
    pipeline.rebuild_marts(spark, half, contours, str(tmp_path), "default")
    shown = lambda name: spark.table(f"default.{name}").toPandas()
    old = {name: shown(name) for name in pipeline.MART_TABLES}
    assert_same_rows(spark.table("default.stg_restaurants_data"), marts.stage_places(half).toPandas())
    # A made-up failure after the staged places were written.
    broken = contours.withColumn("hex_contour", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        pipeline.rebuild_marts(spark, sightings, broken, str(tmp_path), "default")
    for name in pipeline.MART_TABLES:
        assert_same_rows(spark.table(f"default.{name}"), old[name])
    counts = {r["table_name"]: r["row_count"] for r in
              pipeline.rebuild_marts(spark, sightings, contours, str(tmp_path), "default").collect()}
    assert counts == {name: len(shown(name)) for name in pipeline.MART_TABLES}
    assert counts["stg_restaurants_data"] > len(old["stg_restaurants_data"])
    for name in pipeline.MART_TABLES:
        spark.sql(f"DROP TABLE default.{name}")
