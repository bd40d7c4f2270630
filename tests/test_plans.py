"""Plan shapes: no Python UDF or Cartesian product in batch reports, no
Expand in the crosstab, filters and column pruning reach the Parquet scan."""

import pytest

from tests.conftest import tables
from votegrid import jobs

BATCH = ["voter_crosstab", "voter_crosstab_by_state", "turf_saturation", "turf_passes",
         "universes_by_state", "precinct_saturation", "daily_door_progress",
         "precinct_hourly_knocks", "attempts_outside_universe", "census_blocks",
         "blockgroup_split_summary", "apportion_population_loss", "district_race_totals",
         "district_profile_long", "registration_rate_by_district", "threshold_lists",
         "approx_score_quantiles", "approx_voter_crosstab", "mart_quality_report"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udf_or_cartesian(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_crosstab_has_no_expand(spark):
    assert "Expand" not in _plan(jobs.voter_crosstab(spark, tables("sf0.001")))


def test_door_filters_reach_the_scan(spark):
    plan = _plan(jobs.turf_passes(spark, tables("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters" in scan and "contacttypeid" in scan and "datecanvassed" in scan
    assert "loaded_at" not in scan.split("ReadSchema")[1]


def test_threshold_lists_scan_once(spark):
    plan = _plan(jobs.threshold_lists(spark, tables("sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_measures_that_a_report_drops_are_not_summed(spark):
    totals = jobs.district_race_totals(spark, tables("sf0.001"))
    assert "regvoters_tot_active" in _plan(totals)
    assert "regvoters_tot_active" not in _plan(totals.select("statecode", "bin_race", "regvoters_tot"))


def test_pivot_checks_do_not_shuffle_a_row_for_each_race(spark):
    shuffles = [line for line in _plan(jobs.district_pivot_checks(spark, tables("sf0.001"))).splitlines()
                if "hashpartitioning" in line]
    assert shuffles and not any("bin_race" in line for line in shuffles)


def _depth(line):
    return len(line) - len(line.lstrip(" :+-|"))


def _ancestors_to_exchange(lines, i):
    """Operator names on the path from line ``i`` up to the first shuffle."""
    names, depth = [], _depth(lines[i])
    for line in reversed(lines[:i]):
        d = _depth(line)
        if d < depth:
            depth = d
            name = line.strip(" :+-|").split("(")[0].split(" ")[0].lstrip("*0123456789() ")
            names.append(name)
            if name.startswith("Exchange"):
                break
    return names


LOG_REPORTS = ["turf_attempt_counts", "turf_door_knocks", "turf_passes", "precinct_saturation",
               "daily_door_progress", "precinct_hourly_knocks", "attempts_outside_universe",
               "contact_repeat_audit", "approx_people_attempted", "turf_saturation"]


@pytest.mark.parametrize("name", LOG_REPORTS)
def test_contact_log_is_reduced_before_any_shuffle(spark, name):
    lines = _plan(getattr(jobs, name)(spark, tables("sf0.001"))).splitlines()
    scans = [i for i, line in enumerate(lines)
             if "FileScan parquet" in line and "contact_attempts" in line]
    assert scans
    for i in scans:
        path = _ancestors_to_exchange(lines, i)
        assert path and path[-1].startswith("Exchange"), path
        assert any("HashAggregate" in step for step in path[:-1]), f"{name}: raw attempts shuffled via {path}"
