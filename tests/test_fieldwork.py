"""Field-work reports and estimates against plain SQL, hand-worked rows and their laws."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.oracle import assert_same, duck
from votegrid import jobs
from votegrid.operators.changes import table_changes
from votegrid.plans import estimates, fieldwork
from votegrid.plans import fieldwork_sql as q
from votegrid.sources import seeds
from votegrid.sources.sinks import materialize_table, read_stored

CASES = [
    ("attempts_on_shift", q.ATTEMPTS_ON_SHIFT_SQL),
    ("canvass_sessions", q.CANVASS_SESSIONS_SQL),
    ("time_to_next_pass", q.TIME_TO_NEXT_PASS_SQL),
    ("contact_effect_matched", q.CONTACT_EFFECT_MATCHED_SQL),
    ("county_lookup_seed", q.COUNTY_LOOKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql):
    d = tables(scale)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_sessions_end_after_more_than_half_an_hour(spark):
    """Attempts made up for the test."""
    times = ["10:00:00", "10:30:00", "11:00:00.000001", "11:31:00"]
    log = spark.createDataFrame([(i, 7, 2, f"2022-05-01 {t}+00:00") for i, t in enumerate([*times, times[0]])],
                                "avccid long, dwid long, contacttypeid int, at string").withColumn(
        "datecanvassed", F.col("at").cast("timestamp"))
    links = spark.createDataFrame([(i, i % 2) for i in range(5)], "avccid long, shift_id long")
    shifts = spark.createDataFrame([(0, 1), (1, 1)], "shift_id long, canvasser_id long")
    rows = fieldwork.canvass_sessions(log, links, shifts).orderBy("started_at").collect()
    assert [(r.attempts, r.people) for r in rows] == [(3, 1), (1, 1), (1, 1)]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_people_reached_are_close_to_the_exact_count(spark, scale):
    d = tables(scale)
    con = duck(d)
    rows = {tuple(map(str, r[:4])): r[4:] for r in jobs.people_reached_between(spark, d).collect()}
    exact = {}
    for first, last in jobs.REACH_WINDOWS:
        for r in con.execute(f"""
            SELECT '{first}', '{last}', a.statecode, a.uniqueprecinctcode, count(DISTINCT a.dwid), count(DISTINCT v.dwid)
            FROM contact_attempts a LEFT JOIN voters v ON v.dwid = a.dwid AND v.statecode = a.statecode
              AND v.e2022gst = v.statecode AND v.e2022gvm IS NOT NULL
            WHERE a.contacttypeid IN (2, 16, 35, 36)
              AND CAST(a.datecanvassed AT TIME ZONE 'UTC' AS DATE) BETWEEN '{first}' AND '{last}'
            GROUP BY ALL""").fetchall():
            exact[tuple(map(str, r[:4]))] = r[4:]
    assert rows.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * exact[k][0] for k, found in rows.items() for a, b in zip(found, exact[k]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fitted_voters_meet_both_totals(spark, scale):
    rows = jobs.district_race_raked(spark, tables(scale)).collect()
    assert len({r[:3] for r in rows}) == len(rows) > 0
    for key in (("statecode", "congressionaldistrict"), ("statecode", "bin_race")):
        fitted, known = defaultdict(float), defaultdict(float)
        for r in rows:
            fitted[tuple(r[k] for k in key)] += r.regvoters_fitted
            known[tuple(r[k] for k in key)] += r.regvoters_tot
        assert all(math.isclose(fitted[k], known[k], rel_tol=1e-8) for k in known)


def test_a_fitted_pattern_keeps_its_odds():
    pattern = np.array([[1.0, 2.0, 0.0], [3.0, 4.0, 5.0]])
    target = pattern * np.array([[2.0], [7.0]]) * np.array([1.0, 3.0, 0.5])
    fitted = estimates.fit_to_totals(1000 * pattern, target.sum(axis=1), target.sum(axis=0))
    assert np.allclose(fitted, target, rtol=1e-9)


def _exact_bounds(chances):
    """Bounds by adding one voter at a time to the distribution of the number."""
    law = np.ones(1)
    for p in chances:
        law = np.append(law * (1 - p), 0) + np.append(0, law * p)
    total = np.cumsum(law) + 1e-12
    return int(np.argmax(total >= 0.025)), int(np.argmax(total >= 0.975))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intervals_are_close_to_exact_ones(spark, scale):
    d = tables(scale)
    probabilities = defaultdict(list)
    for r in duck(d).execute("""
        SELECT statecode, lpad(congressionaldistrict, 2, '0'), prob_race_white, prob_race_black, prob_race_latinx,
          prob_race_aapi, prob_race_nativeamerican, prob_race_other FROM voters
        WHERE deceased = false AND voterstatus IN ('active', 'inactive')""").fetchall():
        for race, p in zip(("White", "Black", "Latinx", "AAPI", "Native American", "Unknown / Other"), r[2:]):
            probabilities[(*r[:2], race)] += [] if p is None else [p]
    rows = jobs.expected_voters_interval(spark, d).collect()
    assert {r[:3] for r in rows} == probabilities.keys()
    for r in rows:
        known = probabilities[r[:3]]
        if not known:
            assert r[3:] == (None, None, None)
            continue
        lower, upper = _exact_bounds(known)
        miss = 1 + 0.1 * (upper - lower)
        assert math.isclose(r.expected, sum(known), abs_tol=1e-6)
        assert abs(r.lower - lower) <= miss and abs(r.upper - upper) <= miss and 0 <= r.lower <= r.upper


def test_changes_between_versions(spark):
    """Rows made up for the test."""
    schema = "k string, j string, a double, b double"
    old = spark.createDataFrame([("x", None, 1.0, 2.0), ("y", "1", 1.0, None), ("z", "1", 0.0, 1.0), (None, None, 1.0, 1.0)], schema)
    new = spark.createDataFrame([("x", None, 1.0 + 1e-12, 3.0), ("y", "1", 2.0, 5.0), ("w", "1", 0.0, 1.0), (None, None, 1.0, 1.0)], schema)
    keys, measures = ["k", "j"], ["a", "b"]
    rows = {r.k: (r.change, r.changed_columns) for r in table_changes(old, new, keys, measures).collect()}
    assert rows == {"x": ("changed", "b"), "y": ("changed", "a,b"), "z": ("removed", None), "w": ("added", None)}
    assert table_changes(old, old, keys, measures).count() == 0


def test_mart_changes_add_up(spark):
    d = tables("sf0.01")
    changes = Counter(r.change for r in jobs.mart_changes(spark, d).collect())
    folder = jobs._mart_folder(spark, d)
    old, new = (read_stored(spark, f"{folder}/district_race_totals_{y}").count() for y in (2020, 2022))
    assert old - changes["removed"] + changes["added"] == new and min(changes.values()) > 0


def test_seed_keeps_text_and_refuses_long_codes(spark, scratch):
    """County names made up for the test."""
    names = [' a, "b"\r\nc ', "", "Doña Ana", "\\", '"', "NA"]
    rows = [("04", f"{i:03d}", f"04{i:03d}", "AZ", n) for i, n in enumerate(names)]
    counties = spark.createDataFrame(rows, ", ".join(f"{f.name} string" for f in seeds.FIPS_COUNTY_SCHEMA))
    seeds.write_seed(counties, f"{scratch}/good")
    loaded = seeds.read_typed_seed(spark, f"{scratch}/good")
    assert sorted(map(tuple, loaded.collect())) == rows
    materialize_table(loaded, f"{scratch}/stored")
    seeds.write_seed(counties.withColumn("fips_county", F.lit("0001")), f"{scratch}/bad")
    with pytest.raises(Exception, match="longer than 3"):
        materialize_table(seeds.read_typed_seed(spark, f"{scratch}/bad"), f"{scratch}/stored")
    assert read_stored(spark, f"{scratch}/stored").count() == len(rows)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_turnout_scores_beat_the_group_average(spark, scale):
    d = tables(scale)
    rows = jobs.turnout_score(spark, d).collect()
    people = {r[0]: r[1:] for r in duck(d).execute("""
        SELECT dwid, statecode, bin_votepropensity, e2020gst IS NOT DISTINCT FROM statecode AND e2020gvm IS NOT NULL,
          e2022gst IS NOT DISTINCT FROM statecode AND e2022gvm IS NOT NULL
        FROM voters WHERE deceased = false AND voterstatus IN ('active', 'inactive')""").fetchall()}
    assert {r.dwid: r.voted for r in rows} == {k: v[-1] for k, v in people.items()} and len(rows) == len(people)
    n, votes = Counter(v[:3] for v in people.values()), Counter(v[:3] for v in people.values() if v[3])
    baseline = {k: (votes[v[:3]] - v[3]) / (n[v[:3]] - 1) if n[v[:3]] > 1 else 0.5 for k, v in people.items()}
    assert all(0 <= r.score <= 1 for r in rows)
    if len(rows) > 10_000:
        assert (sum((r.score - r.voted) ** 2 for r in rows)
                <= 1.005 * sum((baseline[k] - v[3]) ** 2 for k, v in people.items()))


def _shift_report(spark):
    """Attempts and shifts made up for the test: attempt 1 was stored with two times and
    attempt 2 matches no shift; shift 10 was stored with two spans that overlap."""
    def at(rows, columns, *times):
        df = spark.createDataFrame(rows, columns)
        return df.withColumns({c: F.concat(F.lit("2022-05-01 "), c, F.lit(":00+00:00")).cast("timestamp")
                               for c in times})
    log = at([(1, "GA", "P1", 2, "10:10"), (1, "GA", "P1", 2, "11:10"), (2, "GA", "P1", 2, "20:00"),
              (3, "GA", "P1", 2, "10:20"), (4, "GA", "P1", 2, "10:30"), (5, "GA", None, 2, "11:59")],
             "avccid long, statecode string, uniqueprecinctcode string, contacttypeid int, datecanvassed string",
             "datecanvassed")
    shifts = at([(10, 7, "GA", "10:00", "11:30"), (10, 7, "GA", "10:15", "12:00"), (11, 8, "GA", "11:00", "12:00")],
                "shift_id long, canvasser_id long, statecode string, started_at string, ended_at string",
                "started_at", "ended_at")
    return fieldwork.attempts_on_shift(log, spark.createDataFrame([(4, 10)], "avccid long, shift_id long"), shifts)


def test_each_shift_under_way_is_listed_once(spark):
    rows = sorted((tuple(r) for r in _shift_report(spark).collect()), key=str)
    assert rows == [(1, 10, 7, 1), (1, 11, 8, 0), (2, None, None, None), (3, 10, 7, 1),
                    (5, 10, 7, 0), (5, 11, 8, 0)]


def test_pairs_of_attempt_and_shift_are_not_shuffled(spark):
    plan = _shift_report(spark)._jdf.queryExecution().executedPlan().toString().splitlines()
    first = next(i for i, line in enumerate(plan) if "Join" in line)
    assert "hour" in plan[first]
    assert not any(step in line for line in plan[:first] for step in ("Exchange", "Aggregate", "Sort"))
