"""Response decoding, triage and ingest against reference SQL, and edge cases."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same_rows
from zonescore import jobs
from zonescore.plans import ingest, ingest_sql
from zonescore.sources import tables

CASES = [
    ("read_responses", jobs.read_responses, ingest_sql.READ_RESPONSES_SQL),
    ("triage_responses", jobs.triage_responses, ingest_sql.TRIAGE_RESPONSES_SQL),
    ("explode_places", jobs.explode_places, ingest_sql.EXPLODE_PLACES_SQL),
    ("rejected_places", jobs.rejected_places, ingest_sql.REJECTED_PLACES_SQL),
    ("response_status_summary", jobs.response_status_summary, ingest_sql.RESPONSE_STATUS_SUMMARY_SQL),
    ("latest_response_per_probe", jobs.latest_response_per_probe, ingest_sql.LATEST_RESPONSE_PER_PROBE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_ingest_rows_match_reference_sql(spark, sf_dir, duck):
    got = jobs.ingest_responses(spark, sf_dir)
    assert got.select("inserted_at").distinct().count() == 1
    assert_same_rows(got.drop("inserted_at"), duck.sql(ingest_sql.INGEST_RESPONSES_SQL).df())


def test_ingest_contours_match_reference_sql(spark, sf_dir, duck):
    got = jobs.ingest_cell_contours(spark, sf_dir)
    assert_same_rows(got.select("id", "hex_id"), duck.sql(ingest_sql.INGEST_CELL_CONTOURS_SQL).df())
    # each contour parses to six [lon, lat] pairs around its cell
    sample = got.limit(50).collect()
    for row in sample:
        corners = json.loads(row["hex_contour"])
        assert len(corners) == 6 and all(len(c) == 2 for c in corners)


def test_triage_edge_statuses(spark):
    rows = [(1, 200, None), (2, 429, None), (3, None, "timeout"), (4, None, "connection"),
            (5, 400, None), (6, 403, None), (7, 500, None), (8, None, "other"), (9, None, None)]
    df = spark.createDataFrame(rows, "response_seq long, status int, error string")
    got = {r["response_seq"]: r["outcome"] for r in ingest.triage_responses(df).collect()}
    assert got == {1: "ok", 2: "skip", 3: "skip", 4: "skip", 5: "fatal", 6: "fatal", 7: "fatal",
                   8: "fatal", 9: "fatal"}


def _responses(spark, bodies):
    rows = [(i + 1, 1, dt.datetime(2025, 1, 1), 200, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, tables.SEARCH_RESPONSES)


def test_bad_bodies_give_no_rows(spark):
    # made-up bodies for the test: NULL, empty object, empty list, non-object, truncated
    df = _responses(spark, [None, "{}", '{"places": []}', "[1]", '{"places": [{"id": "a"'])
    assert ingest.explode_places(df).count() == 0


def test_incomplete_element_is_rejected_but_keeps_its_contour(spark, tmp_path):
    # made-up response: one place without a name, one complete place
    body = json.dumps({"places": [
        {"id": "x", "location": {"latitude": -12.05, "longitude": -77.03}},
        {"id": "y", "location": {"latitude": -12.06, "longitude": -77.02}, "rating": 4,
         "displayName": {"text": "  Café é "}, "delivery": None}]})
    df = _responses(spark, [body])
    el = ingest.explode_places(df)
    rej = ingest.rejected_places(el).collect()
    assert [(r["position"], r["reason"], r["contour_ok"]) for r in rej] == [(0, "place_name", True)]
    t = dt.datetime(2026, 1, 1)
    counts = ingest.run_ingest(df, str(tmp_path / "s"), str(tmp_path / "c"), str(tmp_path / "q"), t)
    assert counts == {"cell_contours": 2, "place_sightings": 1}
    s = spark.read.parquet(str(tmp_path / "s")).first()
    assert s["place_name"] == "  Café é " and s["rating"] == 4.0 and s["hasdelivery"] is False
    assert s["id"] == 1 and s["inserted_at"] == t


def test_ingesting_twice_leaves_scores_unchanged(spark, small_dir, tmp_path):
    from zonescore.plans import marts
    resp = tables.read_table(spark, small_dir, "search_responses")
    s_path, c_path, q_path = str(tmp_path / "s"), str(tmp_path / "c"), str(tmp_path / "q")
    ingest.run_ingest(resp, s_path, c_path, q_path, dt.datetime(2026, 1, 1))

    def scores():
        s = spark.read.schema(tables.PLACE_SIGHTINGS).parquet(s_path)
        c = spark.read.schema(tables.CELL_CONTOURS).parquet(c_path)
        return marts.zone_scores(marts.cell_kpis(marts.stage_places(s)), marts.stage_cells(c)) \
            .select("hex_id", "competitive_scaled_rating").collect()
    first = sorted(scores())
    ingest.run_ingest(resp, s_path, c_path, q_path, dt.datetime(2026, 1, 2),
                      spark.read.parquet(s_path), spark.read.parquet(c_path))
    assert sorted(scores()) == first


def test_counts_of_calls_without_places_are_not_negative(spark):
    row = (1, 1, dt.datetime(2026, 1, 1), 200, None, None)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([row], "response_seq long, probe_id long, requested_at timestamp_ntz, status int, "
                                          "error string, body string")
        assert ingest.response_status_summary(df).first()["places"] == 0
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_interrupted_ingest_resumes_without_lost_or_repeated_rows(spark, small_dir, tmp_path, monkeypatch):
    append = tables.append_rows

    def fail_on_places(rows, path):
        if "place_sightings" in path:
            raise OSError("stopped between the two appends")
        append(rows, path)

    monkeypatch.setattr(tables, "append_rows", fail_on_places)
    with pytest.raises(OSError):
        jobs.ingest_responses(spark, small_dir, str(tmp_path), "first")
    monkeypatch.undo()
    assert not (tmp_path / "raw/place_sightings").exists()
    for _ in range(2):
        places = jobs.ingest_responses(spark, small_dir, str(tmp_path), "first")
        contours = jobs.ingest_cell_contours(spark, small_dir, str(tmp_path), "first")
        for name, rows in (("place_sightings", places), ("cell_contours", contours)):
            log = spark.read.parquet(str(tmp_path / "raw" / name))
            assert 0 < log.count() == log.select("id").distinct().count() == rows.count()
            assert log.select("id").exceptAll(rows.select("id")).isEmpty()
    elements = jobs.explode_places(spark, small_dir)
    rejected = spark.read.parquet(str(tmp_path / "runs/first/rejected_places")).count()
    assert places.count() + rejected == elements.count()
    following = jobs.ingest_responses(spark, small_dir, str(tmp_path), "second")
    assert following.agg({"id": "min"}).first()[0] == places.agg({"id": "max"}).first()[0] + 1


def test_unanswered_probes(spark, sf_dir):
    """Against a plain reading of the stored calls; bodies are judged by Python's own JSON reader."""
    def is_object(body):
        try:
            return isinstance(json.loads(body or ""), dict)
        except ValueError:
            return False

    kind = lambda r: ("ok" if r["status"] and 200 <= r["status"] <= 399 else
                      "skip" if r["status"] == 429 or (r["status"] is None and r["error"] in ("timeout", "connection")) else "fatal")
    calls = {}
    for r in tables.read_table(spark, sf_dir, "search_responses").orderBy("requested_at", "response_seq").collect():
        calls.setdefault(r["probe_id"], []).append((kind(r), is_object(r["body"])))
    want = {}
    for p in tables.read_table(spark, sf_dir, "probe_requests").collect():
        made = calls.get(p["probe_id"], [])
        if p["latitude"] is not None and p["longitude"] is not None and ("ok", True) not in made:
            want[p["probe_id"]] = (p["latitude"], p["longitude"], p["radius_m"] or 250.0, p["place_type"] or "restaurant", len(made),
                                   made[-1][0] if made else None)
    got = jobs.unanswered_probes(spark, sf_dir).collect()
    assert len(got) == len(want) > 0 and {r[0]: tuple(r)[1:] for r in got} == want
