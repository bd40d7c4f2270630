"""Hand-worked cases on small made-up rows (all ids, places and scores below
are invented for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from votegrid.operators import quality as Q
from votegrid.plans import canvass, census, crosstab, registration

UTC = dt.timezone.utc

VOTERS = ("dwid long, statecode string, regaddrzip string, race string, gender string, "
          "voterstatus string")


def test_crosstab_counts_people_once_and_keeps_unplaced_people(spark):
    voters = spark.createDataFrame([(1, "GA", "30301", "asian", "male", "active"),
                                    (2, "GA", "30301", None, "GDU", "inactive"),
                                    (3, "GA", "30301", "black", "female", "dropped")], VOTERS)
    districts = spark.createDataFrame([(1, "FULTON", "P1")],
                                      "dwid long, countyname string, precinctname string")
    history = spark.createDataFrame([(1, "mail"), (1, "mail"), (1, "polling")],
                                    "dwid long, e2018gvm string")
    rows = {(r.zip, r.county, r.precinct): r for r in
            crosstab.voter_crosstab(voters, districts, history).collect()}
    placed = rows[("30301", "FULTON", "P1")]
    assert (placed.g2018_mail, placed.g2018_polling, placed.g2018_vote, placed.total) == (1, 1, 0, 1)
    assert (placed.race_asian, placed.gender_male) == (1, 1)
    unplaced = rows[("30301", None, None)]
    assert (unplaced.total, unplaced.g2018_mail, unplaced.gender_gdu) == (2 - 1, 0, 1)
    assert len(rows) == 2


def _ts(day, hour, minute=0):
    return dt.datetime(2022, 3, day, hour, minute, tzinfo=UTC)


UNIVERSE = ("dwid long, statecode string, region string, uniqueprecinctcode string, "
            "bin_race string, bin_race_bipoc string, is_canvassable int, van_door_hhid long")
ATTEMPTS = ("avccid long, dwid long, statecode string, region string, uniqueprecinctcode string, "
            "bin_race string, bin_race_bipoc string, is_canvassable int, datecanvassed timestamp, "
            "contacttypeid int")
PRECINCTS = "statecode string, uniqueprecinctcode string, precinctname string"


def test_knocks_count_door_hours_not_residents(spark):
    universe = spark.createDataFrame([
        (1, "GA", "N", "P1", "White", "White", 1, 100),   # door A
        (2, "GA", "N", "P1", "Black", "BIPOC", 1, 100),   # door A
        (3, "GA", "N", "P1", "White", "White", 1, 200)],  # door B, never tried
        UNIVERSE)
    precincts = spark.createDataFrame([("GA", "P1", "Precinct One")], PRECINCTS)
    attempts = spark.createDataFrame([
        (10, 1, "GA", "N", "P1", "White", "White", 1, _ts(5, 10, 5), 2),
        (11, 2, "GA", "N", "P1", "Black", "BIPOC", 1, _ts(5, 10, 55), 2),
        (12, 1, "GA", "N", "P1", "White", "White", 1, _ts(5, 11, 0), 2),
        (13, 3, "GA", "N", "P1", "White", "White", 1, _ts(20, 10, 0), 2)],  # on the as-of date
        ATTEMPTS)
    k = canvass.door_knocks(universe, precincts, attempts, as_of="2022-03-20").collect()[0]
    assert (k.uni_doors, k.uni_knocks, k.uni_doors_ever_knocked) == (2, 2, 1)
    # The 10:00 attempt on the as-of date is past midnight: not a knock, but
    # the person counts as attempted.
    att = canvass.attempt_counts(attempts).collect()[0]
    assert att.ppl_attempted == 3


def test_saturation_nulls_and_region_fan_out(spark):
    universe = spark.createDataFrame([
        (1, "GA", "N", "P1", "White", "White", 1, 100),
        (2, "GA", "S", "P1", "White", "White", 1, 101),
        (3, "GA", "N", "P2", "White", "White", 1, 102)], UNIVERSE)
    precincts = spark.createDataFrame([("GA", "P1", "One"), ("GA", "P2", "Two")], PRECINCTS)
    attempts = spark.createDataFrame([
        (10, 1, "GA", "N", "P1", "White", "White", 1, _ts(5, 10), 2),
        (11, 2, "GA", "S", "P1", "White", "White", 1, _ts(5, 10), 2)], ATTEMPTS)
    fan = canvass.turf_saturation(universe, precincts, attempts, as_of="2022-11-01").collect()
    assert len([r for r in fan if r.uniqueprecinctcode == "P1"]) == 4
    p2 = [r for r in fan if r.uniqueprecinctcode == "P2"][0]
    assert p2.ppl_attempted is None and p2.uni_knocks == 0
    by_region = canvass.turf_saturation(universe, precincts, attempts, as_of="2022-11-01",
                                        match_region=True).collect()
    assert len([r for r in by_region if r.uniqueprecinctcode == "P1"]) == 2


def test_passes_are_cumulative_and_ignore_copies(spark):
    def att(avccid, dwid):
        return (avccid, dwid, "GA", None, "P1", "White", "White", 1, _ts(5, 10), 2)
    rows = [att(1, 1), att(2, 2), att(3, 2), att(3, 2)]          # a copy of attempt 3
    rows += [att(10 + i, 3) for i in range(5)]
    p = canvass.turf_passes(spark.createDataFrame(rows, ATTEMPTS)).collect()[0]
    assert p.region == "N/A"
    assert (p.one_passes, p.two_passes, p.three_passes, p.four_passes) == (3, 2, 1, 1)


def test_universes_by_state_keeps_people_without_plan(spark):
    universe = spark.createDataFrame([(1, "GA", "N", "P1", "White", "White", 1, 1),
                                      (2, "GA", "N", "P1", "White", "White", 1, 2)], UNIVERSE)
    plan = spark.createDataFrame([(1, "GA", "GOTV")], "dwid long, statecode string, uni_type string")
    got = [tuple(r) for r in canvass.universes_by_state(universe, plan).collect()]
    assert got == [("GA", "GOTV"), ("GA", None)]


def test_block_id_split_and_unknown_county(spark):
    raw = spark.createDataFrame([("040010201001005", "01"), ("040990201001006", "02"),
                                 ("040010201001007", "ZZ")], "geoid string, cdfp string")
    blocks = census.census_blocks(raw).collect()
    b = [r for r in blocks if r.census_block_geoid == "040010201001005"][0]
    assert (b.fips_state, b.fips_county, b.census_tract, b.census_bg, b.census_block) == \
        ("04", "001", "020100", "1", "005")
    counties = spark.createDataFrame([("04", "001", "04001", "AZ", "Apache")],
                                     "fips_state string, fips_county string, "
                                     "fips_statecounty string, statecode string, countyname string")
    cw = {r.census_block_geoid: r for r in
          census.block_crosswalk(census.census_blocks(raw), counties).collect()}
    assert set(cw) == {"040010201001005", "040990201001006"}
    unknown = cw["040990201001006"]
    assert (unknown.statecode, unknown.countyname, unknown.fips_state, unknown.fips_county) == \
        (None, None, None, None)


def test_blockgroup_weights_and_apportionment(spark):
    cw = spark.createDataFrame(
        [("01", "001", "000100", "1", b, cd) for b, cd in
         [("001", "01"), ("002", "01"), ("003", "01"), ("004", "02")]],
        "fips_state string, fips_county string, census_tract string, census_bg string, "
        "census_block string, congressionaldistrict string").select(
        F.lit("x").alias("census_block_geoid"), F.lit("S1").alias("statecode"),
        F.lit("C").alias("countyname"), "*")
    bg = census.blockgroup_crosswalk(cw)
    weights = sorted((r.congressionaldistrict, r.pct_of_bg_in_cd) for r in bg.collect())
    assert weights == [("01", 0.75), ("02", 0.25)]
    race = spark.createDataFrame(
        [("g", "010010001001", "01", "001", "000100", "1", "AAPI", "BIPOC", 100, 100),
         ("h", "010019999991", "01", "001", "999999", "1", "AAPI", "BIPOC", 40, 40)],
        "census_bg_geoname string, census_bg_geoid string, fips_state string, "
        "fips_county string, census_tract string, census_bg string, bin_race string, "
        "bin_race_bipoc string, cit_est long, cvap_est long")
    out = sorted(((r.congressionaldistrict, r.cvap_est) for r in
                  census.cvap_by_district(race, bg).collect()), key=repr)
    assert out == sorted([("01", 75.0), ("02", 25.0), (None, None)], key=repr)


def test_race_line_recode_sums_lines(spark):
    lines = spark.createDataFrame(
        [(1, "Total", 100), (4, "Asian Alone", 10), (9, "Asian and White", 5)],
        "line_number int, line_title string, cvap_est long").select(
        F.lit("g").alias("census_bg_geoname"), F.lit("010010001001").alias("census_bg_geoid"),
        F.lit("01").alias("fips_state"), F.lit("001").alias("fips_county"),
        F.lit("000100").alias("census_tract"), F.lit("1").alias("census_bg"),
        "line_number", "line_title", F.col("cvap_est").alias("cit_est"), "cvap_est")
    got = [(r.bin_race, r.bin_race_bipoc, r.cvap_est) for r in census.cvap_by_race(lines).collect()]
    assert got == [("AAPI", "BIPOC", 15)]


VOTERFILE = ("dwid long, statecode string, deceased boolean, voterstatus string, "
             "e2020gst string, e2020gvm string, prob_race_white double, prob_race_black double")


def _voterfile(spark, rows):
    df = spark.createDataFrame(rows, VOTERFILE)
    for c in ["countyname", "countyfips", "congressionaldistrict", "statehousedistrict",
              "statesenatedistrict", "uniqueprecinctcode", "precinctname", "bin_age",
              "bin_gender", "bin_partyreg", "bin_partisanshippropensity", "bin_votepropensity",
              "e2022gst", "e2022gvm"]:
        df = df.withColumn(c, F.lit("7" if c == "congressionaldistrict" else "x"))
    for c in ["partisanshippropensity", "votepropensity", "prob_race_latinx", "prob_race_aapi",
              "prob_race_nativeamerican", "prob_race_other"]:
        df = df.withColumn(c, F.lit(0.0))
    return df


def test_expected_voters_by_probability(spark):
    v = _voterfile(spark, [(1, "GA", False, "active", "GA", "mail", 0.75, 0.25),
                           (2, "GA", None, "active", "GA", "mail", 1.0, 0.0),
                           (3, "GA", False, "active", "TX", "mail", 1.0, 0.0)])
    rows = registration.voters_by_race_probability(v.where(F.col("dwid") != 3)).collect()
    assert len(rows) == 6
    assert abs(sum(r.regvoters_tot for r in rows) - 1.0) < 1e-12
    assert all(r.regvoters_tot_inactive is None for r in rows)
    flags = {r.e2020g for r in registration.voters_by_race_probability(
        v.where(F.col("dwid") == 3)).collect()}
    assert flags == {"didnt vote"}
    padded = {r.congressionaldistrict for r in registration.district_race_totals(v).collect()}
    assert padded == {"07"}
    spaced = {r.congressionaldistrict for r in registration.district_race_totals(v, pad=" ").collect()}
    assert spaced == {" 7"}


@pytest.mark.parametrize("a,b,fails", [(100.0, 100.5, 0), (100.0, 102.0, 1)])
def test_reconcile_tolerance(spark, a, b, fails):
    left = spark.createDataFrame([("GA", a)], "statecode string, v double")
    right = spark.createDataFrame([("GA", b)], "statecode string, v double")
    rule = Q.reconcile("sum(v) by statecode", F.sum("v"), right, F.sum("v"), ["statecode"],
                       tolerance=0.01)
    assert Q.evaluate("m", left, [rule]).collect()[0].failures == fails


def test_usual_values_counted_side_by_side_give_the_same_failures(spark):
    # Made-up rows: repeated usual, unusual and missing values, missing keys, and single rows.
    rows = spark.createDataFrame(
        [("GA", "White"), ("GA", "White"), ("GA", "White"), ("GA", "Black"), ("TX", "White"),
         ("TX", None), ("TX", None), ("TX", "Martian"), ("TX", "Martian"), ("TX", "Venusian"),
         (None, "Black"), (None, "Black"), (None, None)], "statecode string, bin_race string")
    for df, fails in ((rows, 4), (rows.distinct(), 0), (rows.limit(0), 0)):
        rules = [Q.unique_combination(["statecode", "bin_race"], usual=usual)
                 for usual in ((), ("White", "Black"))]
        assert [Q.evaluate("m", df, [rule]).collect()[0].failures for rule in rules] == [fails, fails]


def test_every_rule_kind_can_fail(spark):
    df = spark.createDataFrame([("a", "X", 1.5, 1, 2), ("a", "Y", 0.5, 3, 1),
                                (None, "Y", None, None, 1)],
                               "id string, label string, share double, cit long, cvap long")
    other = spark.createDataFrame([("a", 99)], "id string, n long")
    rules = [Q.not_null("id"), Q.unique("id"), Q.unique_combination(["id", "label"]),
             Q.accepted_values("label", ["X"]), Q.accepted_range("share", max_value=1),
             Q.expression("cit >= cvap", F.col("cit") >= F.col("cvap")),
             Q.reconcile("sum(cit) by id", F.sum("cit"), other, F.sum("n"), ["id"])]
    got = {r.rule: r.failures for r in Q.evaluate("m", df, rules).collect()}
    assert got == {"not_null:id": 1, "unique:id": 1, "unique_combination:id,label": 0,
                   "accepted_values:label": 1, "accepted_range:share": 1,
                   "expression:cit >= cvap": 1, "reconcile:sum(cit) by id": 1}
