"""Raw-log audits against reference SQL, on the clean and the odd tables."""

import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from zonescore import jobs
from zonescore.plans import audit_sql

CASES = [
    ("raw_load_audit", jobs.raw_load_audit, audit_sql.RAW_LOAD_AUDIT_SQL),
    ("contour_coverage_gaps", jobs.contour_coverage_gaps, audit_sql.CONTOUR_COVERAGE_GAPS_SQL),
    ("orphan_contours", jobs.orphan_contours, audit_sql.ORPHAN_CONTOURS_SQL),
    ("validate_raw_tables", jobs.validate_raw_tables, audit_sql.VALIDATE_RAW_TABLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.sql(sql).df())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    con = duck_for(odd)
    assert_same_rows(job(spark, odd), con.sql(sql).df())


def test_validation_lists_every_check(spark, sf_dir):
    got = {(r["table_name"], r["check"]) for r in jobs.validate_raw_tables(spark, sf_dir).collect()}
    assert len(got) == 12
