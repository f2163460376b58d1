"""Validity periods against reference SQL, and against staging at past moments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from zonescore import jobs
from zonescore.plans import history, marts, periods
from zonescore.sources.tables import PLACE_SIGHTINGS, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    with duck_for(f"{data_root}/{folder}") as con:
        assert_same_rows(jobs.place_history(spark, f"{data_root}/{folder}"), con.sql(periods.PLACE_HISTORY_SQL).df())


@pytest.mark.parametrize("moment", [dt.datetime(2025, 3, 1), dt.datetime(2025, 11, 20, 13, 7), dt.datetime(2027, 1, 1)])
def test_any_moment_equals_staging_as_of_then(spark, small_dir, moment):
    sightings = read_table(spark, small_dir, "place_sightings")
    columns = ["id_location", *periods.VALUES]
    then = F.lit(moment).cast("timestamp_ntz")
    held = periods.place_history(sightings).filter((F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    staged = marts.stage_places(history.loaded_by(sightings, moment)).select(*columns)
    assert_same_rows(held.select(*columns), staged.toPandas())


def test_values_that_return_start_a_new_period(spark):
    """Made-up sightings of one place on two days: a, a, b at noon of one; b, null, a on the next."""
    day = lambda d, h: dt.datetime(2025, 1, d, h)
    log = [(1, day(1, 8), "a"), (2, day(1, 9), "a"), (3, day(1, 12), "x"), (4, day(1, 12), "b"), (5, day(2, 1), "b"),
           (7, day(2, 2), None), (6, day(2, 3), None), (8, day(2, 4), "a"), (9, None, "z")]
    rows = [(i, "p", 1.0, 2.0, None, None, name, None, "h", at) for i, at, name in log]
    got = periods.place_history(spark.createDataFrame(rows, PLACE_SIGHTINGS)).orderBy("valid_from").collect()
    assert [(r["place_name"], r["valid_from"], r["valid_to"]) for r in got] == [
        ("a", day(1, 8), day(1, 12)), ("b", day(1, 12), day(2, 2)), (None, day(2, 2), day(2, 4)), ("a", day(2, 4), None)]
    assert {r["hasdelivery"] for r in got} == {0}


def _log(spark):
    """Made-up sightings: one place on many days, and ten places on a few."""
    start = dt.datetime(2025, 1, 1)
    rows = [(i, "often" if i % 3 else f"p{i % 10}", 1.0, 2.0, float(i // 4 % 3), None, "x", None, "h", start + dt.timedelta(hours=7 * i))
            for i in range(300)]
    return spark.createDataFrame(rows, PLACE_SIGHTINGS)


def test_places_with_many_sightings_get_the_same_periods(spark):
    assert_same_rows(periods.place_history(_log(spark), crowded=50), periods.place_history(_log(spark)).toPandas())


def test_rows_are_shuffled_whole_only_once(spark):
    """Both windows and the grouping of a place's rows use one shuffle by place."""
    rows = _log(spark).select("id_location", "inserted_at", "id", F.struct("rating").alias("state")).repartition("id_location")
    plan = periods._periods(rows, periods._beside)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_values_not_asked_for_start_periods_but_stay_where_they_are(spark):
    """Only their hash is shuffled, and it tells a null rating from a null count."""
    day = lambda d: dt.datetime(2025, 1, d)
    seen = [(None, 0, "a"), (0.0, None, "a"), (0.0, None, "a"), (0.0, None, None), (0.0, None, "b")]
    rows = [(i, "p", 1.0, 2.0, rating, count, name, None, "h", day(i + 1)) for i, (rating, count, name) in enumerate(seen)]
    log = spark.createDataFrame(rows, PLACE_SIGHTINGS).unionByName(_log(spark))
    cells = periods.place_history(log, crowded=50, columns=["hex_id"])
    assert_same_rows(cells, periods.place_history(log).select(*cells.columns).toPandas())
    assert cells.columns == ["id_location", "valid_from", "valid_to", "hex_id"]


def test_cell_changes_move_no_names(spark):
    def moved(**options):
        plan = periods.place_history(_log(spark), **options)._jdf.queryExecution().analyzed().toString()
        return next(x for x in plan.splitlines() if "struct(" in x and "AS state" in x)

    assert "place_name, place_name" in moved() and "place_name, place_name" not in moved(columns=["hex_id"])
