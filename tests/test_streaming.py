"""Continuous jobs: files land in random order over several micro-batches,
the query is stopped and restarted, and a half-finished batch is replayed;
the final tables must equal the batch results over the whole logs."""

import glob
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from zonescore.plans import history, ingest_sql
from zonescore.sources import versioned
from zonescore.streaming import runs, runs_sql


def _land(rows, folder, start, stop, parts):
    """Write rows [start, stop) of the shuffled table as ``parts`` files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    chunk = rows.slice(start, stop - start)
    size = -(-chunk.num_rows // parts)
    for i in range(parts):
        piece = chunk.slice(i * size, size)
        if piece.num_rows:
            pq.write_table(piece, os.path.join(folder, f"part-{start}-{i}.parquet"))


def _shuffled(data_dir, table, seed=3):
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    return t.take(order)


def _run_in_two_goes(start_query, rows, land_dir, checkpoint, replay_last=True):
    """Land half, drain, land the rest, drain again; then undo the last commit and drain once more."""
    half = rows.num_rows // 2
    _land(rows, land_dir, 0, half, 3)
    runs.await_run(start_query())
    _land(rows, land_dir, half, rows.num_rows, 3)
    runs.await_run(start_query())
    if replay_last:
        commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")),
                         key=lambda p: int(os.path.basename(p)))
        last = commits[-1]           # as if the query died after writing but before committing
        os.remove(last)
        crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
        if os.path.exists(crc):
            os.remove(crc)
        runs.await_run(start_query())


@pytest.fixture()
def work():
    return tempfile.mkdtemp()


def test_stage_places_and_density(spark, sf_dir, duck, work):
    rows = _shuffled(sf_dir, "place_sightings")
    land, ck = f"{work}/in", f"{work}/ck"

    def start():
        return runs.stage_places_stream(spark, land, f"{work}/staged", ck, density_root=f"{work}/density",
                                        max_files_per_trigger=1, buckets=8)

    _run_in_two_goes(start, rows, land, ck)
    assert len(glob.glob(f"{work}/staged/_runs/*")) >= 6
    assert_same_rows(history.read_staged(spark, f"{work}/staged"),
                     duck.sql(runs_sql.STREAM_STAGE_PLACES_SQL).df())
    assert_same_rows(runs.read_density(spark, f"{work}/density"),
                     duck.sql(runs_sql.STREAM_CELL_DENSITY_SQL).df())


def test_outcomes_and_quarantine(spark, sf_dir, duck, work):
    rows = _shuffled(sf_dir, "search_responses")
    land = f"{work}/in"

    def counts():
        return runs.response_outcomes_hourly_stream(spark, land, f"{work}/counts", f"{work}/ck1",
                                                    max_files_per_trigger=1)

    _run_in_two_goes(counts, rows, land, f"{work}/ck1")
    assert_same_rows(versioned.read_latest(spark, f"{work}/counts"),
                     duck.sql(runs_sql.STREAM_RESPONSE_OUTCOMES_HOURLY_SQL).df())
    runs.await_run(runs.rejected_places_stream(spark, land, f"{work}/q", f"{work}/ck2", max_files_per_trigger=2))
    runs.await_run(runs.rejected_places_stream(spark, land, f"{work}/q", f"{work}/ck2"))
    assert_same_rows(spark.read.parquet(f"{work}/q"), duck.sql(runs_sql.STREAM_REJECTED_PLACES_SQL).df())


def test_zone_scores_stream(spark, small_dir, work):
    from tests.conftest import duck_for
    con = duck_for(small_dir)
    s_rows, c_rows = _shuffled(small_dir, "place_sightings"), _shuffled(small_dir, "cell_contours")
    _land(s_rows, f"{work}/s", 0, s_rows.num_rows // 2, 2)
    _land(c_rows, f"{work}/c", 0, c_rows.num_rows, 2)

    def start():
        return runs.zone_scores_stream(spark, f"{work}/s", f"{work}/c", f"{work}/out", f"{work}/ck",
                                       max_files_per_trigger=1, buckets=8)

    runs.await_run(start())
    _land(s_rows, f"{work}/s", s_rows.num_rows // 2, s_rows.num_rows, 2)
    runs.await_run(start())
    assert_same_rows(versioned.read_latest(spark, f"{work}/out/zones"),
                     con.sql(runs_sql.STREAM_ZONE_SCORES_SQL).df(), tol=1e-9)


def test_ingest_stream_matches_batch_ingest(spark, sf_dir, duck, work):
    rows = _shuffled(sf_dir, "search_responses")
    land, ck = f"{work}/in", f"{work}/ck"

    def start():
        return runs.ingest_responses_stream(spark, land, f"{work}/out", ck, max_files_per_trigger=1)

    _run_in_two_goes(start, rows, land, ck)
    got = spark.read.parquet(f"{work}/out/place_sightings")
    assert got.select("id").distinct().count() == got.count()
    cols = ["id_location", "latitude", "longitude", "rating", "userratingcount", "place_name", "hasdelivery",
            "hex_id"]
    want = duck.sql(ingest_sql.INGEST_RESPONSES_SQL).df()[cols]
    assert_same_rows(got.select(*cols), want)
    contours = spark.read.parquet(f"{work}/out/cell_contours")
    assert contours.count() == duck.sql(ingest_sql.INGEST_CELL_CONTOURS_SQL).df().shape[0]
    rejected = spark.read.parquet(f"{work}/out/quarantine/rejected_places").drop("ingest_batch")
    assert_same_rows(rejected, duck.sql(runs_sql.STREAM_REJECTED_PLACES_SQL).df())
    assert got.filter(F.col("inserted_at").isNull()).count() == 0


def test_zone_stream_starting_with_contours_only(spark, small_dir, work):
    """The first micro-batches bring contours but no places, so the zone table starts empty."""
    from tests.conftest import duck_for
    con = duck_for(small_dir)
    s_rows, c_rows = _shuffled(small_dir, "place_sightings", 9), _shuffled(small_dir, "cell_contours", 9)
    os.makedirs(f"{work}/s")
    _land(c_rows, f"{work}/c", 0, c_rows.num_rows, 2)

    def start():
        return runs.zone_scores_stream(spark, f"{work}/s", f"{work}/c", f"{work}/out", f"{work}/ck",
                                       max_files_per_trigger=1, buckets=8)

    runs.await_run(start())
    assert versioned.read_latest(spark, f"{work}/out/zones").count() == 0
    _land(s_rows, f"{work}/s", 0, s_rows.num_rows, 3)
    runs.await_run(start())
    assert_same_rows(versioned.read_latest(spark, f"{work}/out/zones"),
                     con.sql(runs_sql.STREAM_ZONE_SCORES_SQL).df(), tol=1e-9)
