import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same, duck
from votegrid import jobs
from votegrid.plans import followup_sql as q

CASES = [
    ("precinct_pass_gaps", q.PRECINCT_PASS_GAPS_SQL),
    ("turnout_by_contact", q.TURNOUT_BY_CONTACT_SQL),
    ("canvasser_productivity", q.CANVASSER_PRODUCTIVITY_SQL),
    ("district_assignment_audit", q.DISTRICT_ASSIGNMENT_AUDIT_SQL),
    ("registration_gap_by_precinct", q.REGISTRATION_GAP_BY_PRECINCT_SQL),
    ("turnout_dropoff_by_district", q.TURNOUT_DROPOFF_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql):
    d = tables(scale)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_unvisited_people_are_those_not_yet_attempted(spark):
    d = tables("sf0.01")
    gaps = (jobs.precinct_pass_gaps(spark, d).where("passes = 0")
            .groupBy("statecode", "uniqueprecinctcode").agg(F.count_distinct("dwid")))
    left = jobs.precinct_saturation(spark, d).selectExpr(
        "statecode", "uniqueprecinctcode", "people - attempted AS left").where("left > 0")
    assert {tuple(r) for r in gaps.collect()} == {tuple(r) for r in left.collect()}
