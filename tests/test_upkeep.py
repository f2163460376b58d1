"""Upkeep jobs against reference SQL, and repairs that are stopped or run again."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from zonescore import jobs
from zonescore.plans import upkeep_sql
from zonescore.sources.tables import append_rows, read_table

CASES = [("vanished_places", jobs.vanished_places, upkeep_sql.VANISHED_PLACES_SQL),
         ("refresh_priorities", jobs.refresh_priorities, upkeep_sql.REFRESH_PRIORITIES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    with duck_for(f"{data_root}/{folder}") as con:
        want = con.sql(sql).df()
        assert folder == "odd" or len(want)
        assert_same_rows(job(spark, f"{data_root}/{folder}"), want, tol=1e-9)


def test_repair_covers_every_cell_once_and_keeps_other_zones(spark, sf_dir, tmp_path):
    before = jobs.zone_scores(spark, sf_dir).toPandas()
    gaps = {r["hex_id"] for r in jobs.contour_coverage_gaps(spark, sf_dir).collect()}
    after = jobs.repair_contours(spark, sf_dir, str(tmp_path), "one")
    assert gaps and {r["hex_id"] for r in after.select("hex_id").collect()} == gaps | set(before["hex_id"])
    assert_same_rows(after.filter(~F.col("hex_id").isin(list(gaps))), before, tol=1e-9)
    corners = {r["hex_id"]: r["corners"] for r in jobs.cell_boundaries(spark, sf_dir).collect()}
    for row in after.filter(F.col("hex_id").isin(list(gaps))).collect():
        for got, want in zip(json.loads(row["hex_contour"]), corners[row["hex_id"]], strict=True):
            assert got == pytest.approx(list(want), abs=1e-9)
    stored = read_table(spark, sf_dir, "cell_contours").agg(F.max("id")).first()[0]
    for run in ("one", "two"):  # resumed, and run anew
        jobs.repair_contours(spark, sf_dir, str(tmp_path), run)
        ids = [r["id"] for r in spark.read.parquet(f"{tmp_path}/raw/cell_contours").collect()]
        assert sorted(ids) == list(range(stored + 1, stored + 1 + len(gaps)))
