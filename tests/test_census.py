import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same, duck
from votegrid import jobs
from votegrid.plans import census_sql as q
from votegrid.plans import checks, registration
from votegrid.sources.tables import SCHEMAS

CASES = [
    ("census_blocks", q.CENSUS_BLOCKS_SQL),
    ("block_crosswalk", q.BLOCK_CROSSWALK_SQL),
    ("blockgroup_crosswalk", q.BLOCKGROUP_CROSSWALK_SQL),
    ("cvap_by_race", q.CVAP_BY_RACE_SQL),
    ("cvap_by_district", q.CVAP_BY_DISTRICT_SQL),
    ("apportion_population_loss", q.APPORTION_POPULATION_LOSS_SQL),
    ("blockgroup_split_summary", q.BLOCKGROUP_SPLIT_SUMMARY_SQL),
    ("block_id_format_check", q.BLOCK_ID_FORMAT_CHECK_SQL),
    ("county_lookup_width_check", q.COUNTY_LOOKUP_WIDTH_CHECK_SQL),
    ("voters_by_race_probability", q.VOTERS_BY_RACE_PROBABILITY_SQL),
    ("precinct_expected_voters", q.PRECINCT_EXPECTED_VOTERS_SQL),
    ("district_race_totals", q.DISTRICT_RACE_TOTALS_SQL),
    ("pivot_domains", q.PIVOT_DOMAINS_SQL),
    ("district_profile_long", q.DISTRICT_PROFILE_LONG_SQL),
    ("registration_fact_core", q.REGISTRATION_FACT_CORE_SQL),
    ("registration_rate_by_district", q.REGISTRATION_RATE_BY_DISTRICT_SQL),
    ("block_crosswalk_checks", q.BLOCK_CROSSWALK_CHECKS_SQL),
    ("blockgroup_crosswalk_checks", q.BLOCKGROUP_CROSSWALK_CHECKS_SQL),
    ("cvap_by_race_checks", q.CVAP_BY_RACE_CHECKS_SQL),
    ("cvap_by_district_checks", q.CVAP_BY_DISTRICT_CHECKS_SQL),
    ("race_probability_checks", q.RACE_PROBABILITY_CHECKS_SQL),
    ("district_pivot_checks", q.DISTRICT_PIVOT_CHECKS_SQL),
    ("registration_fact_checks", q.REGISTRATION_FACT_CHECKS_SQL),
    ("mart_quality_report", q.MART_QUALITY_REPORT_SQL),
    ("cvap_moe_by_district", q.CVAP_MOE_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_census_model_matches_sql(spark, scale, name, sql):
    d = tables(scale)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_pivot_cells_equal_the_long_profile(spark):
    d = tables("sf0.001")
    keys, measures = registration.DISTRICT_RACE_KEYS, registration.MEASURES
    names = {(r.dimension, r.value): r.column_suffix for r in jobs.pivot_domains(spark, d).collect()}
    wide = {tuple(r[k] for k in keys): r for r in jobs.district_pivot(spark, d).collect()}
    for r in jobs.district_profile_long(spark, d).collect():
        row = wide[tuple(r[k] for k in keys)]
        for m in measures:
            assert row[f"{m}_{names[r.dimension, r.value]}"] == pytest.approx(r[m] or 0.0)


def test_fact_equals_the_route_over_the_pivot(spark):
    d = tables("sf0.001")
    fact = jobs.registration_fact(spark, d)
    route = registration.registration_fact(jobs.cvap_by_district(spark, d),
                                           jobs.district_pivot(spark, d)).select(fact.columns)
    order = lambda r: tuple(str(x) for x in r[:6])
    rows, other = sorted(fact.collect(), key=order), sorted(route.collect(), key=order)
    assert len(rows) == len(other) > 0
    for a, b in zip(rows, other):
        assert tuple(a)[:6] == tuple(b)[:6]
        assert [x or 0 for x in a[6:]] == pytest.approx([x or 0 for x in b[6:]])


def test_mart_build_lists_its_tables(spark):
    d = tables("sf0.001")
    built = jobs.census_mart_build(spark, d).collect()
    assert [r.table for r in built] == list(checks.MART_LAYOUT)
    for r in built:
        assert r.rows == getattr(jobs, r.table)(spark, d).count() > 0


def _one_voter_a_district(spark, n):
    """Made-up voters, each alone in a legislative district."""
    raw = spark.read.schema(SCHEMAS["voters"]).parquet(tables("sf0.001") + "/voters.parquet").limit(1)
    return (raw.drop("dwid", "statehousedistrict", "deceased", "voterstatus")
            .crossJoin(spark.range(n).select(F.col("id").alias("dwid"),
                                             F.col("id").cast("string").alias("statehousedistrict")))
            .withColumns({"deceased": F.lit(False), "voterstatus": F.lit("active")}))


def _districts_by_task(report):
    held = (report.select(F.spark_partition_id().alias("task"), "statehousedistrict").distinct()
            .groupBy("task").count().collect())
    return [r["count"] for r in held]


def test_long_profile_holds_few_districts_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(registration, "VOTERS_PER_TASK", 100)
    held = _districts_by_task(registration.district_profile_long(_one_voter_a_district(spark, 2000)))
    assert sum(held) == 2000 and max(held) <= 300


def _shuffles_asked_for(report):
    return report._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression")


def test_long_profile_moves_each_voter_once(spark, monkeypatch):
    monkeypatch.setattr(registration, "VOTERS_PER_TASK", 100)
    monkeypatch.setattr(registration, "PARTS_WRITTEN_AT_ONCE", 10)
    report = registration.district_profile_long(_one_voter_a_district(spark, 2000))
    assert _shuffles_asked_for(report) == 1
    held = _districts_by_task(report)
    assert sum(held) == 2000 and max(held) <= 500


def test_long_profile_keeps_odd_voters(spark):
    # Made-up voters: no county, no party, no probability, and one that comes twice.
    voters = _one_voter_a_district(spark, 1).drop("dwid", "voterstatus", "countyname", "bin_partyreg",
                                                  "bin_gender", "prob_race_white")
    odd = spark.createDataFrame(
        [(1, "active", None, "None", "Male", 0.5), (1, "active", None, "None", "Male", 0.5),
         (2, "inactive", None, None, "Male", 0.25), (3, "active", "Clay", "None", None, None)],
        "dwid long, voterstatus string, countyname string, bin_partyreg string, bin_gender string, "
        "prob_race_white double")
    rows = registration.district_profile_long(voters.crossJoin(odd)).where("bin_race = 'White'").collect()
    got = {(r.countyname, r.dimension, r.value): tuple(r[m] for m in registration.MEASURES)
           for r in rows if r.dimension in ("bin_gender", "bin_partyreg")}
    assert got == {(None, "bin_gender", "Male"): (1.25, 1.0, 0.25),
                   (None, "bin_partyreg", "None"): (1.0, 1.0, None),
                   ("Clay", "bin_partyreg", "None"): (None, None, None)}
    assert registration.district_profile_long(voters.crossJoin(odd).limit(0)).count() == 0


def test_pivot_holds_few_districts_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(registration, "VOTERS_PER_TASK", 100)
    held = _districts_by_task(registration.district_pivot(_one_voter_a_district(spark, 2000)))
    assert sum(held) == 2000 and max(held) <= 300


def test_detailed_voters_hold_few_districts_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(registration, "VOTERS_PER_TASK", 100)
    held = _districts_by_task(registration.voters_by_race_probability(_one_voter_a_district(spark, 2000)))
    assert sum(held) == 2000 and max(held) <= 300


def test_detailed_voters_move_once_and_come_in_order(spark, monkeypatch):
    monkeypatch.setattr(registration, "VOTERS_PER_TASK", 100)
    monkeypatch.setattr(registration, "PARTS_WRITTEN_AT_ONCE", 10)
    report = registration.voters_by_race_probability(_one_voter_a_district(spark, 2000))
    assert _shuffles_asked_for(report) == 1
    rows = report.select(F.spark_partition_id().alias("task"), "statehousedistrict").collect()
    assert len(rows) == 12000 and rows == sorted(rows)


def test_many_voters_are_spread_before_they_are_dealt(spark, monkeypatch):
    monkeypatch.setattr(registration, "VOTERS_PER_TASK", 10)
    monkeypatch.setattr(registration, "PARTS_WRITTEN_AT_ONCE", 4)
    voters = spark.range(200).select(F.col("id").alias("dwid"), (F.col("id") % 50).alias("district"))
    dealt = registration.dealt_voters(voters, ["district"])
    plan = dealt._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2
    rows = dealt.select("dwid", "district", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.dwid for r in rows) == list(range(200))
    assert len({(r.district, r.task) for r in rows}) == 50
