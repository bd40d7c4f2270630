"""The declared assertions of the census mart, per model, as violation
counts (0 = pass), and the mart build that stores every model in
dependency order before evaluating them all."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votegrid.operators import quality as Q
from votegrid.plans import census, registration
from votegrid.sources.sinks import materialize_table, read_stored

# Relative tolerance of the conservation checks (one percent).
TOLERANCE = 0.01


def block_crosswalk_checks(block_cw: DataFrame) -> DataFrame:
    rules = [Q.not_null(c) for c in
             ["census_block_geoid", "fips_state", "fips_county", "statecode", "countyname",
              "census_tract", "census_bg", "census_block", "congressionaldistrict"]]
    rules += [Q.unique("census_block_geoid"),
              Q.unique_combination(["census_block_geoid", "congressionaldistrict"])]
    return Q.evaluate("block_crosswalk", block_cw, rules)


def blockgroup_crosswalk_checks(bg_cw: DataFrame) -> DataFrame:
    rules = [Q.not_null(c) for c in
             ["census_bg_geoid", "fips_state", "fips_county", "statecode", "countyname",
              "census_tract", "census_bg", "congressionaldistrict", "pct_of_bg_in_cd"]]
    rules += [Q.unique_combination(["census_bg_geoid", "congressionaldistrict"]),
              Q.accepted_range("pct_of_bg_in_cd", max_value=1, inclusive=True)]
    return Q.evaluate("blockgroup_crosswalk", bg_cw, rules)


def _cit_at_least_cvap():
    return Q.expression("cit_est >= cvap_est", F.col("cit_est") >= F.col("cvap_est"))


def cvap_by_race_checks(cvap_race: DataFrame, lines: DataFrame) -> DataFrame:
    """Includes exact conservation: recoding keeps each state's CVAP."""
    race_lines = lines.where(F.col("line_number").isNotNull()
                             & ~F.col("line_number").isin(*census.SUBTOTAL_LINES))
    rules = [Q.unique_combination(["census_bg_geoid", "bin_race"]),
             _cit_at_least_cvap(),
             Q.accepted_values("bin_race", census.RACE_BINS),
             Q.accepted_values("bin_race_bipoc", census.BIPOC_BINS),
             Q.reconcile("sum(cvap_est) by fips_state", F.sum("cvap_est"), race_lines,
                         F.sum("cvap_est"), ["fips_state"])]
    return Q.evaluate("cvap_by_race", cvap_race, rules)


def cvap_by_district_checks(cvap_district: DataFrame, cvap_race: DataFrame) -> DataFrame:
    """Apportioning keeps population within one percent per race bin."""
    rules = [Q.unique_combination(["statecode", "countyname", "congressionaldistrict",
                                   "bin_race"]),
             _cit_at_least_cvap()]
    for m in ("cvap_est", "cit_est"):
        rules.append(Q.reconcile(f"sum({m}) by bin_race", F.sum(m), cvap_race, F.sum(m),
                                 ["bin_race"], tolerance=TOLERANCE))
    return Q.evaluate("cvap_by_district", cvap_district, rules)


def _registered_people(voters: DataFrame) -> DataFrame:
    return voters.where((F.col("deceased") == F.lit(False))
                        & F.col("voterstatus").isin(*registration.REGISTERED_STATUSES))


def race_probability_checks(by_race_prob: DataFrame, voters: DataFrame) -> DataFrame:
    """Summed probabilities match the number of living registered voters."""
    rule = Q.reconcile("sum(regvoters_tot) by statecode", F.sum("regvoters_tot"),
                       _registered_people(voters), F.count_distinct("dwid"),
                       ["statecode"], tolerance=TOLERANCE)
    return Q.evaluate("voters_by_race_probability", by_race_prob, [rule])


def district_pivot_checks(district_totals: DataFrame, by_race_prob: DataFrame,
                          voters: DataFrame) -> DataFrame:
    """Grain and two conservation checks, on any table carrying the pivot's
    keys and total measures."""
    tot = F.sum("regvoters_tot")
    races = [race for _, race, _ in registration.RACE_PROBABILITY_CLASSES]
    rules = [Q.unique_combination(["statecode", "countyname", "congressionaldistrict",
                                   "statehousedistrict", "statesenatedistrict", "bin_race"],
                                  usual=races),
             Q.reconcile("sum(regvoters_tot) by statecode vs voters_by_race_probability",
                         tot, by_race_prob, F.sum("regvoters_tot"), ["statecode"],
                         tolerance=TOLERANCE),
             Q.reconcile("sum(regvoters_tot) by statecode vs voters", tot,
                         _registered_people(voters), F.count_distinct("dwid"),
                         ["statecode"], tolerance=TOLERANCE)]
    return Q.evaluate("district_pivot", district_totals, rules)


def registration_fact_checks(fact: DataFrame, cvap_district: DataFrame) -> DataFrame:
    rules = [Q.unique_combination(["statecode", "countyname", "congressionaldistrict",
                                   "bin_race"]),
             _cit_at_least_cvap(),
             Q.reconcile("sum(cvap_est) by statecode", F.sum("cvap_est"), cvap_district,
                         F.sum("cvap_est"), ["statecode"], tolerance=TOLERANCE)]
    return Q.evaluate("registration_fact", fact, rules)


@dataclass
class MartTables:
    block_crosswalk: DataFrame
    blockgroup_crosswalk: DataFrame
    cvap_by_race: DataFrame
    cvap_by_district: DataFrame
    voters_by_race_probability: DataFrame
    district_pivot: DataFrame
    registration_fact: DataFrame


def mart_quality_report(m: MartTables, lines: DataFrame, voters: DataFrame) -> DataFrame:
    """All 38 assertions of the mart, each evaluated whatever the others
    give, with a pass flag."""
    parts = [block_crosswalk_checks(m.block_crosswalk),
             blockgroup_crosswalk_checks(m.blockgroup_crosswalk),
             cvap_by_race_checks(m.cvap_by_race, lines),
             cvap_by_district_checks(m.cvap_by_district, m.cvap_by_race),
             race_probability_checks(m.voters_by_race_probability, voters),
             district_pivot_checks(m.district_pivot, m.voters_by_race_probability, voters),
             registration_fact_checks(m.registration_fact, m.cvap_by_district)]
    return Q.with_pass_flag(reduce(DataFrame.unionByName, parts))


# Storage order of each mart table, and further columns that may split a large
# group of equal sort columns over several files. The two tables of voters
# are computed in their storage order.
MART_LAYOUT = {
    "block_crosswalk": (["census_block_geoid"], []),
    "blockgroup_crosswalk": (["census_bg_geoid"], ["congressionaldistrict"]),
    "cvap_by_race": (["census_bg_geoid"], ["bin_race"]),
    "cvap_by_district": (["statecode", "congressionaldistrict"], ["countyname", "bin_race"]),
    "voters_by_race_probability": ([], []),
    "district_pivot": ([], []),
    "registration_fact": (["statecode", "congressionaldistrict"], ["countyname", "bin_race"]),
}


def build_mart(spark: SparkSession, raw_blocks: DataFrame, counties: DataFrame,
               lines: DataFrame, voters: DataFrame, target: str,
               states=census.DEFAULT_STATE_FIPS) -> tuple[MartTables, dict[str, int]]:
    """Store the seven mart tables under ``target`` in dependency order, each
    replaced whole and read back by the next step, so every model is
    computed once and its lineage ends at the stored copy."""
    rows: dict[str, int] = {}
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        sort_by, key = MART_LAYOUT[name]
        path = f"{target}/{name}"
        obs = materialize_table(df, path, sort_by=sort_by, key=key)
        rows[name] = int(obs.get["rows"])
        stored[name] = read_stored(spark, path)
        return stored[name]

    block_cw = store("block_crosswalk",
                     census.block_crosswalk(census.census_blocks(raw_blocks, states), counties))
    bg_cw = store("blockgroup_crosswalk", census.blockgroup_crosswalk(block_cw))
    race = store("cvap_by_race", census.cvap_by_race(lines))
    district = store("cvap_by_district", census.cvap_by_district(race, bg_cw))
    store("voters_by_race_probability", registration.voters_by_race_probability(voters))
    pivot = store("district_pivot", registration.district_pivot(voters))
    store("registration_fact", registration.registration_fact(district, pivot))
    return MartTables(**stored), rows
