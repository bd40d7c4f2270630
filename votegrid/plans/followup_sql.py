"""Plain-SQL statements (DuckDB dialect) of the follow-up reports, written
from their definitions; the tests compare the Spark plans with them."""

from votegrid.plans.census_sql import (CVAP_BY_RACE_SQL, PRECINCT_EXPECTED_VOTERS_SQL,
                                       VOTERS_BY_RACE_PROBABILITY_SQL)

_DOORS = "(2, 16, 35, 36)"
_START = "TIMESTAMPTZ '2022-01-01 00:00:00+00'"
_PASSES = f"""
  SELECT statecode, dwid, count(DISTINCT avccid) AS passes FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND datecanvassed >= {_START} GROUP BY ALL
"""

PRECINCT_PASS_GAPS_SQL = f"""
SELECT DISTINCT u.statecode, u.uniqueprecinctcode, u.van_door_hhid, u.dwid,
  coalesce(p.passes, 0) AS passes
FROM canvass_universe u LEFT JOIN ({_PASSES}) p USING (statecode, dwid)
WHERE u.is_canvassable = 1 AND coalesce(p.passes, 0) < 4
"""

TURNOUT_BY_CONTACT_SQL = f"""
SELECT v.statecode, v.bin_votepropensity, CAST(least(coalesce(p.passes, 0), 4) AS INTEGER) AS passes,
  count(DISTINCT v.dwid) AS people,
  count(DISTINCT v.dwid) FILTER (WHERE v.e2022gst = v.statecode AND v.e2022gvm IS NOT NULL) AS voted,
  voted / people AS turnout
FROM voters v LEFT JOIN ({_PASSES}) p USING (statecode, dwid)
WHERE v.deceased = false AND v.voterstatus IN ('active', 'inactive')
  AND EXISTS (SELECT 1 FROM canvass_universe u
              WHERE u.is_canvassable = 1 AND u.statecode = v.statecode AND u.dwid = v.dwid)
GROUP BY 1, 2, 3
"""

CANVASSER_PRODUCTIVITY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM canvass_shifts WHERE started_at >= {_START}),
made AS (
  SELECT s.canvasser_id, a.avccid, a.dwid,
    date_trunc('hour', a.datecanvassed AT TIME ZONE 'UTC') AS hour, u.van_door_hhid
  FROM s JOIN shift_contacts l USING (shift_id) JOIN contact_attempts a USING (avccid)
  LEFT JOIN canvass_universe u
    ON u.is_canvassable = 1 AND u.statecode = a.statecode AND u.dwid = a.dwid
  WHERE a.contacttypeid IN {_DOORS}
), counts AS (
  SELECT canvasser_id, count(DISTINCT avccid) AS attempts, count(DISTINCT dwid) AS people,
    count(DISTINCT (hour, van_door_hhid)) FILTER (WHERE van_door_hhid IS NOT NULL) AS knocks
  FROM made GROUP BY 1
), worked AS (
  SELECT canvasser_id, count(*) AS shifts, sum(epoch_us(ended_at) - epoch_us(started_at)) / 3.6e9 AS hours
  FROM s GROUP BY 1
)
SELECT canvasser_id, shifts, hours, coalesce(attempts, 0) AS attempts, coalesce(people, 0) AS people,
  coalesce(knocks, 0) AS knocks, CASE WHEN hours > 0 THEN coalesce(knocks, 0) / hours END AS knocks_per_hour
FROM worked LEFT JOIN counts USING (canvasser_id)
"""

DISTRICT_ASSIGNMENT_AUDIT_SQL = """
WITH d AS (
  SELECT b.statecode, b.uniqueprecinctcode, list_sort(list(DISTINCT cdfp)) AS districts
  FROM block_precincts b JOIN block_districts USING (geoid)
  WHERE cdfp <> 'ZZ' AND b.uniqueprecinctcode IS NOT NULL GROUP BY 1, 2
)
SELECT v.statecode, v.uniqueprecinctcode, lpad(v.congressionaldistrict, 2, '0') AS congressionaldistrict,
  count(DISTINCT v.dwid) AS voters, array_to_string(any_value(d.districts), ',') AS expected_districts
FROM voters v JOIN d USING (statecode, uniqueprecinctcode)
WHERE v.voterstatus IN ('active', 'inactive') AND v.congressionaldistrict IS NOT NULL
  AND NOT list_contains(d.districts, lpad(v.congressionaldistrict, 2, '0'))
GROUP BY 1, 2, 3
"""

REGISTRATION_GAP_BY_PRECINCT_SQL = f"""
WITH b AS (
  SELECT DISTINCT statecode, uniqueprecinctcode, geoid, left(geoid, 12) AS bg
  FROM block_precincts WHERE uniqueprecinctcode IS NOT NULL
), cvap AS (
  SELECT census_bg_geoid AS bg, sum(cvap_est) AS people FROM ({CVAP_BY_RACE_SQL}) GROUP BY 1
), total AS (SELECT bg, count(DISTINCT geoid) AS blocks FROM b GROUP BY 1),
p AS (
  SELECT statecode, uniqueprecinctcode, sum(people / blocks) AS cvap_est
  FROM b JOIN total USING (bg) LEFT JOIN cvap USING (bg) GROUP BY 1, 2
), r AS (
  SELECT statecode, uniqueprecinctcode, sum(regvoters_tot) AS regvoters_tot
  FROM ({PRECINCT_EXPECTED_VOTERS_SQL}) GROUP BY 1, 2
)
SELECT statecode, uniqueprecinctcode, cvap_est, regvoters_tot, cvap_est - regvoters_tot AS registration_gap
FROM p LEFT JOIN r USING (statecode, uniqueprecinctcode)
"""

TURNOUT_DROPOFF_BY_DISTRICT_SQL = f"""
SELECT statecode, lpad(congressionaldistrict, 2, '0') AS congressionaldistrict, bin_race,
  coalesce(sum(regvoters_tot), 0) AS regvoters_tot,
  coalesce(sum(regvoters_tot) FILTER (WHERE e2020g = 'voted'), 0) AS voted_2020,
  coalesce(sum(regvoters_tot) FILTER (WHERE e2022g = 'voted'), 0) AS voted_2022,
  coalesce(sum(regvoters_tot) FILTER (WHERE e2020g = 'voted' AND e2022g = 'didnt vote'), 0) AS dropped_off,
  coalesce(sum(regvoters_tot) FILTER (WHERE e2020g = 'didnt vote' AND e2022g = 'voted'), 0) AS newly_voted,
  CASE WHEN voted_2020 <> 0 THEN dropped_off / voted_2020 END AS dropoff_rate
FROM ({VOTERS_BY_RACE_PROBABILITY_SQL}) GROUP BY 1, 2, 3
"""
