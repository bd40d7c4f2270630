"""Census geography: block ids split into codes, block and block-group to
congressional-district crosswalks, race-recoded citizen voting-age
population (CVAP), and its apportionment to districts.

The crosswalk weight of a block group in a district is its share of the
group's blocks (not of area or people); a split group is divided, never
assigned whole. Population in block groups missing from the crosswalk is
lost by apportionment; :func:`apportion_population_loss` measures it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.functions.columns import (code_slice, code_suffix,
                                        collapse_categories, is_digits, recode)
from votegrid.operators.apportion import apportion
from votegrid.operators.share import ratio_to_report

# State FIPS codes the mart covers: Arizona, Georgia, North Carolina,
# Pennsylvania, Texas.
DEFAULT_STATE_FIPS = ("04", "13", "37", "42", "48")
# District code of census blocks that lie in no congressional district.
NO_DISTRICT = "ZZ"

# Census race line title -> race bin, in census line order (lines 1 and 2,
# the total and the non-Hispanic subtotal, are dropped before recoding).
CENSUS_RACE_BINS = {
    "American Indian or Alaska Native Alone": "Native American",
    "Asian Alone": "AAPI",
    "Black or African American Alone": "Black",
    "Native Hawaiian or Other Pacific Islander Alone": "AAPI",
    "White Alone": "White",
    "American Indian or Alaska Native and White": "Native American",
    "Asian and White": "AAPI",
    "Black or African American and White": "Black",
    "American Indian or Alaska Native and Black or African American": "Unknown / Other",
    "Remainder of Two or More Race Responses": "Unknown / Other",
    "Hispanic or Latino": "Latinx",
}
SUBTOTAL_LINES = (1, 2)
# Race bins kept apart in the BIPOC split; every other bin is 'BIPOC'.
NON_BIPOC_BINS = ("White", "Unknown / Other")
RACE_BINS = ("AAPI", "Black", "Latinx", "Native American", "Unknown / Other", "White")
BIPOC_BINS = ("BIPOC", "Unknown / Other", "White")

BLOCK_CROSSWALK_COLUMNS = ["census_block_geoid", "statecode", "countyname", "fips_state",
                           "fips_county", "census_tract", "census_bg", "census_block",
                           "congressionaldistrict"]
BLOCKGROUP_KEYS = ["census_bg_geoid", "statecode", "countyname", "fips_state",
                   "fips_county", "census_tract", "census_bg", "congressionaldistrict"]
CVAP_RACE_KEYS = ["census_bg_geoname", "census_bg_geoid", "fips_state", "fips_county",
                  "census_tract", "census_bg", "bin_race", "bin_race_bipoc"]
CVAP_DISTRICT_KEYS = ["statecode", "countyname", "countyfips", "congressionaldistrict",
                      "bin_race", "bin_race_bipoc"]


def census_blocks(raw: DataFrame, states: Sequence[str] = DEFAULT_STATE_FIPS) -> DataFrame:
    """Split 15-character block ids into state (1-2), county (3-5), tract
    (6-11), block group (12) and block (last 3) codes, for the given state
    FIPS codes. The state test is a prefix match, which Parquet scans
    evaluate as a pushed filter."""
    geoid = F.col("geoid")
    in_states = F.lit(False)
    for s in states:
        in_states = in_states | geoid.startswith(s)
    return raw.where(in_states & (code_slice(geoid, 1, 2).isin(*states))).select(
        geoid.alias("census_block_geoid"),
        code_slice(geoid, 1, 2).alias("fips_state"),
        code_slice(geoid, 3, 3).alias("fips_county"),
        code_slice(geoid, 6, 6).alias("census_tract"),
        code_slice(geoid, 12, 1).alias("census_bg"),
        code_suffix(geoid, 3).alias("census_block"),
        F.col("cdfp").alias("congressionaldistrict"))


def block_crosswalk(blocks: DataFrame, counties: DataFrame) -> DataFrame:
    """Blocks in a district (not 'ZZ', not null) with state and county names.

    State and county codes come from the lookup row, so both are null for a
    county the lookup lacks. Repeated blocks stay repeated.
    """
    b = blocks.where(F.col("congressionaldistrict") != NO_DISTRICT).alias("b")
    f = counties.select("fips_state", "fips_county", "statecode", "countyname").alias("f")
    cond = ((F.col("b.fips_state") == F.col("f.fips_state"))
            & (F.col("b.fips_county") == F.col("f.fips_county")))
    return b.join(f, cond, "left").select(
        "b.census_block_geoid", "f.statecode", "f.countyname", "f.fips_state",
        "f.fips_county", "b.census_tract", "b.census_bg", "b.census_block",
        "b.congressionaldistrict")


def blockgroup_crosswalk(block_cw: DataFrame) -> DataFrame:
    """Share of each block group's distinct blocks lying in each district.

    The group id concatenates the four codes (null if any is null; all null
    ids share one total)."""
    with_bg = block_cw.withColumn(
        "census_bg_geoid", F.concat("fips_state", "fips_county", "census_tract", "census_bg"))
    counted = with_bg.groupBy(*BLOCKGROUP_KEYS).agg(
        F.count_distinct("census_block").alias("_blocks"))
    return ratio_to_report(counted, "_blocks", ["census_bg_geoid"], "pct_of_bg_in_cd").drop("_blocks")


def race_bin(title) -> F.Column:
    return recode(title, CENSUS_RACE_BINS)


def cvap_by_race(lines: DataFrame) -> DataFrame:
    """CVAP lines recoded to race bins and summed per block group and bin
    (subtotal lines and null line numbers dropped; unmapped titles pass
    through and are classed BIPOC)."""
    rows = (lines.where(~F.col("line_number").isin(*SUBTOTAL_LINES))
            .withColumn("bin_race", race_bin(F.col("line_title"))))
    rows = rows.withColumn("bin_race_bipoc",
                           collapse_categories("bin_race", NON_BIPOC_BINS, "BIPOC"))
    return rows.groupBy(*CVAP_RACE_KEYS).agg(F.sum("cit_est").alias("cit_est"),
                                             F.sum("cvap_est").alias("cvap_est"))


def cvap_by_district(cvap_race: DataFrame, bg_cw: DataFrame) -> DataFrame:
    """Apportion block-group estimates to (state, county, district, race):
    each estimate times the group's share in the district, summed, unrounded.
    Unmatched groups fall into a null-geography group with null estimates."""
    return apportion(
        cvap_race, bg_cw, key="census_bg_geoid", weight="pct_of_bg_in_cd",
        measures=["cit_est", "cvap_est"],
        crosswalk_columns={"statecode": "statecode", "countyname": "countyname",
                           "countyfips": "fips_county",
                           "congressionaldistrict": "congressionaldistrict"},
        targets=CVAP_DISTRICT_KEYS).select(
            *CVAP_DISTRICT_KEYS, F.col("cit_est").cast("double"),
            F.col("cvap_est").cast("double"))


def apportion_population_loss(cvap_race: DataFrame, bg_cw: DataFrame) -> DataFrame:
    """Per state FIPS code: total and unmapped (no crosswalk row for the
    block group) citizen and CVAP estimates, and the unmapped CVAP share."""
    mapped = (bg_cw.where(F.col("census_bg_geoid").isNotNull())
              .select("census_bg_geoid").distinct().withColumn("_mapped", F.lit(True)))
    rows = cvap_race.join(mapped, "census_bg_geoid", "left")
    un = F.col("_mapped").isNull()

    def total(c, cond=None):
        v = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.coalesce(F.sum(v), F.lit(0)).cast("bigint")
    out = rows.groupBy("fips_state").agg(
        total("cit_est").alias("cit_total"), total("cit_est", un).alias("cit_unmapped"),
        total("cvap_est").alias("cvap_total"), total("cvap_est", un).alias("cvap_unmapped"))
    return out.withColumn("cvap_unmapped_share",
                          F.when(F.col("cvap_total") != 0,
                                 F.col("cvap_unmapped") / F.col("cvap_total")))


def blockgroup_split_summary(bg_cw: DataFrame) -> DataFrame:
    """Per block group: number of district rows, largest share, share sum."""
    return (bg_cw.where(F.col("census_bg_geoid").isNotNull())
            .groupBy("census_bg_geoid")
            .agg(F.count(F.lit(1)).alias("districts"),
                 F.max("pct_of_bg_in_cd").alias("max_share"),
                 F.sum("pct_of_bg_in_cd").alias("weight_sum")))


def block_id_format_check(raw: DataFrame) -> DataFrame:
    """Raw block rows whose id is not exactly 15 ASCII digits, or whose
    district code is neither two ASCII digits nor 'ZZ' (null fails)."""
    geoid_ok = is_digits("geoid", 15)
    cdfp_ok = is_digits("cdfp", 2) | F.coalesce(F.col("cdfp") == NO_DISTRICT, F.lit(False))
    return (raw.where(~(geoid_ok & cdfp_ok))
            .select("geoid", "cdfp",
                    F.when(~geoid_ok & cdfp_ok, "geoid")
                    .when(geoid_ok & ~cdfp_ok, "cdfp")
                    .otherwise("both").alias("reason")))


def county_lookup_width_check(counties: DataFrame) -> DataFrame:
    """Lookup rows whose codes lost leading zeros or widths, whose combined
    code does not equal its parts, or that lack a state or county name."""
    ok = (is_digits("fips_state", 2) & is_digits("fips_county", 3)
          & is_digits("fips_statecounty", 5)
          & F.coalesce(F.col("fips_statecounty")
                       == F.concat("fips_state", "fips_county"), F.lit(False))
          & F.col("statecode").isNotNull() & F.col("countyname").isNotNull())
    return counties.where(~ok).select("fips_state", "fips_county", "fips_statecounty",
                                      "statecode", "countyname")


def cvap_moe_by_district(lines: DataFrame, bg_cw: DataFrame) -> DataFrame:
    """Apportioned citizen and CVAP estimates with approximate margins of
    error per (state, county, district, race bin).

    Margins combine as the square root of the sum of squared margins (the
    usual approximation for sums of survey estimates): first over the race
    lines of a block group, then over block groups, each margin scaled by the
    block group's share in the district as its estimate is. Block groups
    missing from the crosswalk land in a null-geography group, as in
    :func:`cvap_by_district`. A margin with nothing to combine is null.
    """
    rows = (lines.where(~F.col("line_number").isin(*SUBTOTAL_LINES))
            .withColumn("bin_race", race_bin(F.col("line_title"))))
    rows = rows.withColumn("bin_race_bipoc",
                           collapse_categories("bin_race", NON_BIPOC_BINS, "BIPOC"))
    per_bg = rows.groupBy("census_bg_geoid", "bin_race", "bin_race_bipoc").agg(
        F.sum("cit_est").alias("cit_est"), F.sum("cvap_est").alias("cvap_est"),
        F.sum(F.col("cit_moe") * F.col("cit_moe")).alias("_cit_sq"),
        F.sum(F.col("cvap_moe") * F.col("cvap_moe")).alias("_cvap_sq"))
    v, c = per_bg.alias("v"), bg_cw.alias("c")
    w = F.col("c.pct_of_bg_in_cd")
    joined = v.join(c, F.col("v.census_bg_geoid") == F.col("c.census_bg_geoid"), "left").select(
        F.col("c.statecode").alias("statecode"), F.col("c.countyname").alias("countyname"),
        F.col("c.fips_county").alias("countyfips"),
        F.col("c.congressionaldistrict").alias("congressionaldistrict"),
        F.col("v.bin_race").alias("bin_race"), F.col("v.bin_race_bipoc").alias("bin_race_bipoc"),
        (w * F.col("v.cit_est")).alias("cit_est"), (w * w * F.col("v._cit_sq")).alias("_cit_sq"),
        (w * F.col("v.cvap_est")).alias("cvap_est"),
        (w * w * F.col("v._cvap_sq")).alias("_cvap_sq"))
    return joined.groupBy(*CVAP_DISTRICT_KEYS).agg(
        F.sum("cit_est").alias("cit_est"), F.sqrt(F.sum("_cit_sq")).alias("cit_moe"),
        F.sum("cvap_est").alias("cvap_est"), F.sqrt(F.sum("_cvap_sq")).alias("cvap_moe"))
