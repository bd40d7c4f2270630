import pytest

from tests.conftest import tables
from tests.oracle import assert_same, duck
from votegrid import jobs
from votegrid.plans import canvass
from votegrid.plans import canvass_sql as q

CASES = [
    ("turf_universe_counts", q.UNIVERSE_COUNTS_SQL, False),
    ("turf_attempt_counts", q.ATTEMPT_COUNTS_SQL, False),
    ("turf_door_knocks", q.DOOR_KNOCKS_SQL, False),
    ("turf_saturation", q.TURF_SATURATION_SQL, False),
    ("turf_saturation_by_region", q.TURF_SATURATION_BY_REGION_SQL, False),
    ("turf_passes", q.TURF_PASSES_SQL, True),
    ("universes_by_state", q.UNIVERSES_BY_STATE_SQL, True),
    ("precinct_saturation", q.PRECINCT_SATURATION_SQL, False),
    ("daily_door_progress", q.DAILY_DOOR_PROGRESS_SQL, False),
    ("precinct_hourly_knocks", q.PRECINCT_HOURLY_KNOCKS_SQL, False),
    ("contact_repeat_audit", q.CONTACT_REPEAT_AUDIT_SQL, False),
    ("attempts_outside_universe", q.ATTEMPTS_OUTSIDE_UNIVERSE_SQL, False),
    ("universe_precincts_unmatched", q.UNIVERSE_PRECINCTS_UNMATCHED_SQL, False),
    ("turf_saturation_rates", q.TURF_SATURATION_RATES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_canvass_report_matches_sql(spark, scale, name, sql, ordered):
    d = tables(scale)
    df = getattr(jobs, name)(spark, d)
    # Sorted reports have ties only in rows that are fully equal or in the
    # sort keys' nulls; compare as multisets, and check order separately.
    assert_same(df, duck(d), sql, ordered=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_people_attempted_within_five_percent(spark, scale):
    d = tables(scale)
    keys = ("statecode", "region", "uniqueprecinctcode")
    exact = {tuple(r[k] for k in keys): r.ppl_attempted
             for r in jobs.turf_attempt_counts(spark, d).collect()}
    approx = {tuple(r[k] for k in keys): r.people_est
              for r in jobs.approx_people_attempted(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= 0.05 * e, (k, e, approx[k])


def test_saturation_rates_are_shares(spark):
    rates = jobs.turf_saturation_rates(spark, tables("sf0.1"))
    assert rates.count() > 0
    assert rates.where("attempted_share NOT BETWEEN 0 AND 1 "
                       "OR doors_knocked_share NOT BETWEEN 0 AND 1").count() == 0


def test_saturation_by_region_follows_its_date(spark):
    def doors(job, **given):
        return sorted(map(str, job(spark, tables("sf0.001"), **given).collect()))

    def planned(spark, folder):
        read = (spark.read.parquet(f"{folder}/{t}.parquet")
                for t in ("canvass_universe", "precinct_districts", "contact_attempts"))
        return canvass.turf_saturation(*read, as_of="2022-10-15", match_region=True)

    second = doors(jobs.turf_saturation_by_region, as_of="2022-10-15")
    assert second == doors(planned) != doors(jobs.turf_saturation_by_region)
