"""Dashboard reports against their reference SQL at sf0.01."""

import pytest

from tests.compare import assert_same_rows
from zonescore import jobs
from zonescore.plans import reports_sql

CASES = [
    ("score_map", jobs.score_map, reports_sql.SCORE_MAP_SQL),
    ("top_zones", jobs.top_zones, reports_sql.TOP_ZONES_SQL),
    ("opportunity_zones", jobs.opportunity_zones, reports_sql.OPPORTUNITY_ZONES_SQL),
    ("delivery_coverage", jobs.delivery_coverage, reports_sql.DELIVERY_COVERAGE_SQL),
    ("zone_profile", jobs.zone_profile, reports_sql.ZONE_PROFILE_SQL),
    ("zone_density", jobs.zone_density, reports_sql.ZONE_DENSITY_SQL),
    ("top_places_in_zone", jobs.top_places_in_zone, reports_sql.TOP_PLACES_IN_ZONE_SQL),
    ("zone_drilldown", jobs.zone_drilldown, reports_sql.ZONE_DRILLDOWN_SQL),
    ("delivery_gap_zones", jobs.delivery_gap_zones, reports_sql.DELIVERY_GAP_ZONES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


def test_drilldown_ignores_unknown_and_repeated_labels(spark, sf_dir):
    from zonescore.plans.reports import zone_drilldown
    zones = jobs.zone_scores(spark, sf_dir)
    got = zone_drilldown(zones, ["Zone_001", "Zone_001", "zone_001", "Zone_x"]).count()
    assert got == zones.filter("zone_label = 'Zone_001'").count()
