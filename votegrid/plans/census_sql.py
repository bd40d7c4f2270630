"""Plain-SQL statements (DuckDB dialect) of the census mart models and
their assertions, written directly from their definitions: one row-level
pass per model, six UNION ALL branches for the race classes, one subquery
per rule. The tests compare the Spark plans with them."""

from __future__ import annotations

_STATES = "('04', '13', '37', '42', '48')"

CENSUS_BLOCKS_SQL = f"""
SELECT geoid AS census_block_geoid, substr(geoid, 1, 2) AS fips_state,
  substr(geoid, 3, 3) AS fips_county, substr(geoid, 6, 6) AS census_tract,
  substr(geoid, 12, 1) AS census_bg, right(geoid, 3) AS census_block,
  cdfp AS congressionaldistrict
FROM block_districts
WHERE substr(geoid, 1, 2) IN {_STATES}
"""

BLOCK_CROSSWALK_SQL = f"""
SELECT b.census_block_geoid, f.statecode, f.countyname, f.fips_state, f.fips_county,
  b.census_tract, b.census_bg, b.census_block, b.congressionaldistrict
FROM ({CENSUS_BLOCKS_SQL}) b
LEFT JOIN fips_counties f ON f.fips_state = b.fips_state AND f.fips_county = b.fips_county
WHERE b.congressionaldistrict <> 'ZZ'
"""

BLOCKGROUP_CROSSWALK_SQL = f"""
WITH g AS (
  SELECT fips_state || fips_county || census_tract || census_bg AS census_bg_geoid,
    statecode, countyname, fips_state, fips_county, census_tract, census_bg,
    congressionaldistrict, count(DISTINCT census_block) AS n
  FROM ({BLOCK_CROSSWALK_SQL}) c
  GROUP BY ALL
)
SELECT census_bg_geoid, statecode, countyname, fips_state, fips_county, census_tract,
  census_bg, congressionaldistrict,
  n::DOUBLE / sum(n) OVER (PARTITION BY census_bg_geoid) AS pct_of_bg_in_cd
FROM g
"""

# The race bin of a census race line.
_RACE_BIN = """CASE line_title
      WHEN 'American Indian or Alaska Native Alone' THEN 'Native American'
      WHEN 'American Indian or Alaska Native and White' THEN 'Native American'
      WHEN 'Asian Alone' THEN 'AAPI'
      WHEN 'Native Hawaiian or Other Pacific Islander Alone' THEN 'AAPI'
      WHEN 'Asian and White' THEN 'AAPI'
      WHEN 'Black or African American Alone' THEN 'Black'
      WHEN 'Black or African American and White' THEN 'Black'
      WHEN 'White Alone' THEN 'White'
      WHEN 'American Indian or Alaska Native and Black or African American' THEN 'Unknown / Other'
      WHEN 'Remainder of Two or More Race Responses' THEN 'Unknown / Other'
      WHEN 'Hispanic or Latino' THEN 'Latinx'
      ELSE line_title END"""

CVAP_BY_RACE_SQL = f"""
WITH r AS (
  SELECT *, {_RACE_BIN} AS bin_race
  FROM cvap_lines
  WHERE line_number NOT IN (1, 2)
)
SELECT census_bg_geoname, census_bg_geoid, fips_state, fips_county, census_tract, census_bg,
  bin_race,
  CASE WHEN bin_race IN ('White', 'Unknown / Other') THEN bin_race ELSE 'BIPOC' END AS bin_race_bipoc,
  sum(cit_est)::BIGINT AS cit_est, sum(cvap_est)::BIGINT AS cvap_est
FROM r
GROUP BY ALL
"""

CVAP_BY_DISTRICT_SQL = f"""
SELECT w.statecode, w.countyname, w.fips_county AS countyfips, w.congressionaldistrict,
  r.bin_race, r.bin_race_bipoc,
  sum(w.pct_of_bg_in_cd * r.cit_est) AS cit_est,
  sum(w.pct_of_bg_in_cd * r.cvap_est) AS cvap_est
FROM ({CVAP_BY_RACE_SQL}) r
LEFT JOIN ({BLOCKGROUP_CROSSWALK_SQL}) w ON w.census_bg_geoid = r.census_bg_geoid
GROUP BY ALL
"""

APPORTION_POPULATION_LOSS_SQL = f"""
WITH r AS (
  SELECT r.*, NOT EXISTS (SELECT 1 FROM ({BLOCKGROUP_CROSSWALK_SQL}) w
                          WHERE w.census_bg_geoid = r.census_bg_geoid) AS unmapped
  FROM ({CVAP_BY_RACE_SQL}) r
)
SELECT fips_state,
  coalesce(sum(cit_est), 0)::BIGINT AS cit_total,
  coalesce(sum(cit_est) FILTER (WHERE unmapped), 0)::BIGINT AS cit_unmapped,
  coalesce(sum(cvap_est), 0)::BIGINT AS cvap_total,
  coalesce(sum(cvap_est) FILTER (WHERE unmapped), 0)::BIGINT AS cvap_unmapped,
  CASE WHEN coalesce(sum(cvap_est), 0) <> 0
       THEN coalesce(sum(cvap_est) FILTER (WHERE unmapped), 0)::DOUBLE / sum(cvap_est) END
    AS cvap_unmapped_share
FROM r
GROUP BY ALL
"""

BLOCKGROUP_SPLIT_SUMMARY_SQL = f"""
SELECT census_bg_geoid, count(*) AS districts, max(pct_of_bg_in_cd) AS max_share,
  sum(pct_of_bg_in_cd) AS weight_sum
FROM ({BLOCKGROUP_CROSSWALK_SQL}) w
WHERE census_bg_geoid IS NOT NULL
GROUP BY ALL
"""

BLOCK_ID_FORMAT_CHECK_SQL = """
WITH t AS (
  SELECT geoid, cdfp,
    coalesce(regexp_full_match(geoid, '[0-9]{15}'), false) AS geoid_ok,
    coalesce(regexp_full_match(cdfp, '[0-9]{2}') OR cdfp = 'ZZ', false) AS cdfp_ok
  FROM block_districts
)
SELECT geoid, cdfp,
  CASE WHEN NOT geoid_ok AND cdfp_ok THEN 'geoid'
       WHEN geoid_ok AND NOT cdfp_ok THEN 'cdfp' ELSE 'both' END AS reason
FROM t
WHERE NOT (geoid_ok AND cdfp_ok)
"""

COUNTY_LOOKUP_WIDTH_CHECK_SQL = """
SELECT fips_state, fips_county, fips_statecounty, statecode, countyname
FROM fips_counties
WHERE NOT coalesce(regexp_full_match(fips_state, '[0-9]{2}')
                   AND regexp_full_match(fips_county, '[0-9]{3}')
                   AND regexp_full_match(fips_statecounty, '[0-9]{5}')
                   AND fips_statecounty = fips_state || fips_county
                   AND statecode IS NOT NULL AND countyname IS NOT NULL, false)
"""

# --- voter file -------------------------------------------------------------

_LIVING = """
SELECT *,
  CASE WHEN e2020gst = statecode AND e2020gvm IS NOT NULL THEN 'voted' ELSE 'didnt vote' END AS e2020g,
  CASE WHEN e2022gst = statecode AND e2022gvm IS NOT NULL THEN 'voted' ELSE 'didnt vote' END AS e2022g
FROM voters
WHERE deceased = false AND voterstatus IN ('active', 'inactive')
"""
_CLASSES = [("white", "White", "White"), ("black", "Black", "BIPOC"),
            ("latinx", "Latinx", "BIPOC"), ("aapi", "AAPI", "BIPOC"),
            ("nativeamerican", "Native American", "BIPOC"),
            ("other", "Unknown / Other", "Unknown / Other")]
_DETAIL = ("statecode, countyname, countyfips, congressionaldistrict, statehousedistrict, "
           "statesenatedistrict, uniqueprecinctcode, precinctname")
_DEMOS = ("bin_age, bin_gender, bin_partyreg, partisanshippropensity, votepropensity, "
          "bin_partisanshippropensity, bin_votepropensity, e2020g, e2022g")


def _per_class(keys: str, measures: bool = True) -> str:
    branches = []
    for token, race, bipoc in _CLASSES:
        p = f"prob_race_{token}"
        m = (f"sum({p}) AS regvoters_tot"
             + (f", sum({p}) FILTER (WHERE voterstatus = 'active') AS regvoters_tot_active"
                f", sum({p}) FILTER (WHERE voterstatus = 'inactive') AS regvoters_tot_inactive"
                if measures else ""))
        branches.append(f"SELECT {keys}, '{race}' AS bin_race, '{bipoc}' AS bin_race_bipoc, {m}\n"
                        f"FROM ({_LIVING}) b GROUP BY ALL")
    return "\nUNION ALL\n".join(branches)


VOTERS_BY_RACE_PROBABILITY_SQL = f"""
SELECT {_DETAIL}, bin_race, bin_race_bipoc, {_DEMOS},
  regvoters_tot, regvoters_tot_active, regvoters_tot_inactive
FROM ({_per_class(_DETAIL + ', ' + _DEMOS)}) x
"""

PRECINCT_EXPECTED_VOTERS_SQL = f"""
SELECT statecode, uniqueprecinctcode, precinctname, bin_race, regvoters_tot
FROM ({_per_class('statecode, uniqueprecinctcode, precinctname', measures=False)}) x
"""

_DISTRICT_RACE = ("statecode, countyname, countyfips, congressionaldistrict, "
                  "statehousedistrict, statesenatedistrict, bin_race, bin_race_bipoc")

DISTRICT_RACE_TOTALS_SQL = f"""
SELECT statecode, countyname, countyfips, lpad(congressionaldistrict, 2, '0') AS congressionaldistrict,
  statehousedistrict, statesenatedistrict, bin_race, bin_race_bipoc,
  sum(regvoters_tot) AS regvoters_tot, sum(regvoters_tot_active) AS regvoters_tot_active,
  sum(regvoters_tot_inactive) AS regvoters_tot_inactive
FROM ({VOTERS_BY_RACE_PROBABILITY_SQL}) v
GROUP BY ALL
"""

_DIMS = ["bin_gender", "bin_age", "bin_partyreg", "bin_partisanshippropensity",
         "bin_votepropensity", "e2020g", "e2022g"]

PIVOT_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT DISTINCT '{d}' AS dimension, {d} AS value,
  regexp_replace(regexp_replace(lower('{d}_' || {d}), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g')
    AS column_suffix, {i} AS o
FROM ({VOTERS_BY_RACE_PROBABILITY_SQL}) v WHERE {d} IS NOT NULL)""" for i, d in enumerate(_DIMS))
PIVOT_DOMAINS_SQL = (f"SELECT dimension, value, column_suffix FROM ({PIVOT_DOMAINS_SQL}) d "
                     "ORDER BY o, value")

DISTRICT_PROFILE_LONG_SQL = f"""
WITH v AS (
  SELECT * REPLACE (lpad(congressionaldistrict, 2, '0') AS congressionaldistrict)
  FROM ({VOTERS_BY_RACE_PROBABILITY_SQL}) x
), l AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT {_DISTRICT_RACE}, '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, "
    "regvoters_tot, regvoters_tot_active, regvoters_tot_inactive FROM v"
    for d in _DIMS) + f"""
)
SELECT {_DISTRICT_RACE}, dimension, value, sum(regvoters_tot) AS regvoters_tot,
  sum(regvoters_tot_active) AS regvoters_tot_active,
  sum(regvoters_tot_inactive) AS regvoters_tot_inactive
FROM l WHERE value IS NOT NULL
GROUP BY ALL
"""

REGISTRATION_FACT_CORE_SQL = f"""
WITH c AS ({CVAP_BY_DISTRICT_SQL}),
v AS (
  SELECT statecode, countyfips, congressionaldistrict, bin_race, bin_race_bipoc,
    sum(regvoters_tot) AS regvoters_tot, sum(regvoters_tot_active) AS regvoters_tot_active,
    sum(regvoters_tot_inactive) AS regvoters_tot_inactive
  FROM ({DISTRICT_RACE_TOTALS_SQL}) d GROUP BY ALL
)
SELECT c.*, v.regvoters_tot, v.regvoters_tot_active, v.regvoters_tot_inactive
FROM c LEFT JOIN v
  ON v.statecode = c.statecode AND v.countyfips = c.countyfips
 AND v.congressionaldistrict = c.congressionaldistrict
 AND v.bin_race = c.bin_race AND v.bin_race_bipoc = c.bin_race_bipoc
"""

REGISTRATION_RATE_BY_DISTRICT_SQL = f"""
SELECT statecode, congressionaldistrict, bin_race, sum(cvap_est) AS cvap_est,
  sum(regvoters_tot) AS regvoters_tot,
  CASE WHEN sum(cvap_est) <> 0 THEN sum(regvoters_tot) / sum(cvap_est) END AS registration_rate
FROM ({REGISTRATION_FACT_CORE_SQL}) f
WHERE congressionaldistrict IS NOT NULL
GROUP BY ALL
"""

# --- assertions ---------------------------------------------------------------


def _rule(model: str, rule: str, failures_sql: str) -> str:
    return f"SELECT '{model}' AS model, '{rule}' AS rule, ({failures_sql})::BIGINT AS failures"


def _not_null(model, table, col):
    return _rule(model, f"not_null:{col}", f"SELECT count(*) FROM ({table}) t WHERE {col} IS NULL")


def _unique_combination(model, table, cols):
    return _rule(model, f"unique_combination:{','.join(cols)}",
                 f"SELECT count(*) FROM (SELECT 1 FROM ({table}) t GROUP BY {', '.join(cols)} "
                 "HAVING count(*) > 1) x")


def _cit_cvap(model, table):
    return _rule(model, "expression:cit_est >= cvap_est",
                 f"SELECT count(*) FROM ({table}) t WHERE cit_est < cvap_est")


def _reconcile(model, rule, table, expr, other, other_expr, by, tol):
    bad = ("coalesce(a.v, 0) <> coalesce(b.v, 0)" if tol is None else
           f"abs(coalesce(a.v, 0) - coalesce(b.v, 0)) > {tol} * abs(coalesce(a.v, 0))")
    return _rule(model, f"reconcile:{rule}", f"""
      WITH a AS (SELECT {by} AS k, {expr} AS v FROM ({table}) t GROUP BY 1),
           b AS (SELECT {by} AS k, {other_expr} AS v FROM ({other}) o GROUP BY 1)
      SELECT count(*) FROM a FULL JOIN b ON a.k IS NOT DISTINCT FROM b.k WHERE {bad}""")


def _union(parts):
    return "\nUNION ALL\n".join(parts)


_BCW = ["census_block_geoid", "fips_state", "fips_county", "statecode", "countyname",
        "census_tract", "census_bg", "census_block", "congressionaldistrict"]
BLOCK_CROSSWALK_CHECKS_SQL = _union(
    [_not_null("block_crosswalk", BLOCK_CROSSWALK_SQL, c) for c in _BCW]
    + [_rule("block_crosswalk", "unique:census_block_geoid",
             f"SELECT count(*) FROM (SELECT census_block_geoid FROM ({BLOCK_CROSSWALK_SQL}) t "
             "WHERE census_block_geoid IS NOT NULL GROUP BY 1 HAVING count(*) > 1) x"),
       _unique_combination("block_crosswalk", BLOCK_CROSSWALK_SQL,
                           ["census_block_geoid", "congressionaldistrict"])])

_BGCW = ["census_bg_geoid", "fips_state", "fips_county", "statecode", "countyname",
         "census_tract", "census_bg", "congressionaldistrict", "pct_of_bg_in_cd"]
BLOCKGROUP_CROSSWALK_CHECKS_SQL = _union(
    [_not_null("blockgroup_crosswalk", BLOCKGROUP_CROSSWALK_SQL, c) for c in _BGCW]
    + [_unique_combination("blockgroup_crosswalk", BLOCKGROUP_CROSSWALK_SQL,
                           ["census_bg_geoid", "congressionaldistrict"]),
       _rule("blockgroup_crosswalk", "accepted_range:pct_of_bg_in_cd",
             f"SELECT count(*) FROM ({BLOCKGROUP_CROSSWALK_SQL}) t WHERE pct_of_bg_in_cd > 1")])

CVAP_BY_RACE_CHECKS_SQL = _union([
    _unique_combination("cvap_by_race", CVAP_BY_RACE_SQL, ["census_bg_geoid", "bin_race"]),
    _cit_cvap("cvap_by_race", CVAP_BY_RACE_SQL),
    _rule("cvap_by_race", "accepted_values:bin_race",
          f"SELECT count(DISTINCT bin_race) FROM ({CVAP_BY_RACE_SQL}) t WHERE bin_race NOT IN "
          "('AAPI', 'Black', 'Latinx', 'Native American', 'Unknown / Other', 'White')"),
    _rule("cvap_by_race", "accepted_values:bin_race_bipoc",
          f"SELECT count(DISTINCT bin_race_bipoc) FROM ({CVAP_BY_RACE_SQL}) t "
          "WHERE bin_race_bipoc NOT IN ('BIPOC', 'Unknown / Other', 'White')"),
    _reconcile("cvap_by_race", "sum(cvap_est) by fips_state", CVAP_BY_RACE_SQL, "sum(cvap_est)",
               "SELECT * FROM cvap_lines WHERE line_number NOT IN (1, 2)", "sum(cvap_est)",
               "fips_state", None)])

CVAP_BY_DISTRICT_CHECKS_SQL = _union([
    _unique_combination("cvap_by_district", CVAP_BY_DISTRICT_SQL,
                        ["statecode", "countyname", "congressionaldistrict", "bin_race"]),
    _cit_cvap("cvap_by_district", CVAP_BY_DISTRICT_SQL)]
    + [_reconcile("cvap_by_district", f"sum({m}) by bin_race", CVAP_BY_DISTRICT_SQL,
                  f"sum({m})", CVAP_BY_RACE_SQL, f"sum({m})", "bin_race", 0.01)
       for m in ("cvap_est", "cit_est")])

RACE_PROBABILITY_CHECKS_SQL = _reconcile(
    "voters_by_race_probability", "sum(regvoters_tot) by statecode",
    VOTERS_BY_RACE_PROBABILITY_SQL, "sum(regvoters_tot)", _LIVING, "count(DISTINCT dwid)",
    "statecode", 0.01)

DISTRICT_PIVOT_CHECKS_SQL = _union([
    _unique_combination("district_pivot", DISTRICT_RACE_TOTALS_SQL,
                        ["statecode", "countyname", "congressionaldistrict",
                         "statehousedistrict", "statesenatedistrict", "bin_race"]),
    _reconcile("district_pivot", "sum(regvoters_tot) by statecode vs voters_by_race_probability",
               DISTRICT_RACE_TOTALS_SQL, "sum(regvoters_tot)", VOTERS_BY_RACE_PROBABILITY_SQL,
               "sum(regvoters_tot)", "statecode", 0.01),
    _reconcile("district_pivot", "sum(regvoters_tot) by statecode vs voters",
               DISTRICT_RACE_TOTALS_SQL, "sum(regvoters_tot)", _LIVING,
               "count(DISTINCT dwid)", "statecode", 0.01)])

REGISTRATION_FACT_CHECKS_SQL = _union([
    _unique_combination("registration_fact", REGISTRATION_FACT_CORE_SQL,
                        ["statecode", "countyname", "congressionaldistrict", "bin_race"]),
    _cit_cvap("registration_fact", REGISTRATION_FACT_CORE_SQL),
    _reconcile("registration_fact", "sum(cvap_est) by statecode", REGISTRATION_FACT_CORE_SQL,
               "sum(cvap_est)", CVAP_BY_DISTRICT_SQL, "sum(cvap_est)", "statecode", 0.01)])

MART_QUALITY_REPORT_SQL = f"""
SELECT model, rule, failures, failures = 0 AS passed FROM (
{_union([BLOCK_CROSSWALK_CHECKS_SQL, BLOCKGROUP_CROSSWALK_CHECKS_SQL, CVAP_BY_RACE_CHECKS_SQL,
         CVAP_BY_DISTRICT_CHECKS_SQL, RACE_PROBABILITY_CHECKS_SQL, DISTRICT_PIVOT_CHECKS_SQL,
         REGISTRATION_FACT_CHECKS_SQL])}) r
"""

THRESHOLD_LISTS_SQL = """
SELECT t.threshold::INTEGER AS threshold, 'Latinx List > ' || t.threshold AS list_name,
  u.vb_smartvan_id, u.latino_combined_field_score
FROM canvass_universe u
JOIN range(1, 15) t(threshold) ON u.latino_combined_field_score >= t.threshold
WHERE u.record_state = 'GA' AND u.vb_smartvan_id IS NOT NULL
  AND u.latino_combined_field_score IS NOT NULL
"""

CVAP_MOE_BY_DISTRICT_SQL = f"""
WITH r AS (
  SELECT census_bg_geoid, bin_race,
    CASE WHEN bin_race IN ('White', 'Unknown / Other') THEN bin_race ELSE 'BIPOC' END AS bin_race_bipoc,
    cit_est, cvap_est, cit_moe, cvap_moe
  FROM (SELECT *, {_RACE_BIN} AS bin_race
    FROM cvap_lines WHERE line_number NOT IN (1, 2)) x
), bg AS (
  SELECT census_bg_geoid, bin_race, bin_race_bipoc, sum(cit_est) AS cit_est,
    sum(cvap_est) AS cvap_est, sum(cit_moe * cit_moe) AS cit_sq, sum(cvap_moe * cvap_moe) AS cvap_sq
  FROM r GROUP BY ALL
)
SELECT w.statecode, w.countyname, w.fips_county AS countyfips, w.congressionaldistrict,
  bg.bin_race, bg.bin_race_bipoc,
  sum(w.pct_of_bg_in_cd * bg.cit_est) AS cit_est,
  sqrt(sum(w.pct_of_bg_in_cd * w.pct_of_bg_in_cd * bg.cit_sq)) AS cit_moe,
  sum(w.pct_of_bg_in_cd * bg.cvap_est) AS cvap_est,
  sqrt(sum(w.pct_of_bg_in_cd * w.pct_of_bg_in_cd * bg.cvap_sq)) AS cvap_moe
FROM bg LEFT JOIN ({BLOCKGROUP_CROSSWALK_SQL}) w ON w.census_bg_geoid = bg.census_bg_geoid
GROUP BY ALL
"""
