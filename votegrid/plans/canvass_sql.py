"""Plain-SQL statements (DuckDB dialect) of the canvass reports, written
directly from their definitions. The tests run them over the same tables
to check the Spark plans, which are shaped differently (pre-reduced
attempts, two-level distinct counts)."""

_DOORS = "(2, 16, 35, 36)"
_START = "TIMESTAMPTZ '2022-01-01 00:00:00+00'"
_AS_OF = "TIMESTAMPTZ '2022-11-01 00:00:00+00'"


def _cells(suffix: str) -> str:
    tests = [("bipoc", "bin_race_bipoc = 'BIPOC'"), ("aapi", "bin_race = 'AAPI'"),
             ("black", "bin_race = 'Black'"), ("latinx", "bin_race = 'Latinx'"),
             ("other", "bin_race = 'Unknown / Other'"), ("white", "bin_race = 'White'")]
    return ",\n  ".join(f"count(DISTINCT dwid) FILTER (WHERE {t}) AS {n}_{suffix}"
                        for n, t in tests)


UNIVERSE_COUNTS_SQL = f"""
SELECT u.statecode, u.region, u.uniqueprecinctcode, p.precinctname,
  count(DISTINCT dwid) AS ppl_in_univ,
  {_cells('univ')}
FROM canvass_universe u
LEFT JOIN precinct_districts p
  ON p.statecode = u.statecode AND p.uniqueprecinctcode = u.uniqueprecinctcode
WHERE u.is_canvassable = 1
GROUP BY ALL
"""

ATTEMPT_COUNTS_SQL = f"""
SELECT statecode, region, uniqueprecinctcode,
  count(DISTINCT dwid) AS ppl_attempted,
  {_cells('attempts')}
FROM contact_attempts
WHERE is_canvassable = 1 AND datecanvassed >= {_START} AND contacttypeid IN {_DOORS}
GROUP BY ALL
"""

DOOR_KNOCKS_SQL = f"""
WITH people AS (
  SELECT u.statecode, u.uniqueprecinctcode, u.dwid, u.van_door_hhid
  FROM canvass_universe u
  WHERE u.is_canvassable = 1
    AND EXISTS (SELECT 1 FROM precinct_districts p
                WHERE p.statecode = u.statecode AND p.uniqueprecinctcode = u.uniqueprecinctcode)
), doors AS (
  SELECT statecode, dwid, datecanvassed FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND datecanvassed BETWEEN {_START} AND {_AS_OF}
)
SELECT p.statecode, p.uniqueprecinctcode,
  count(DISTINCT p.van_door_hhid) AS uni_doors,
  count(DISTINCT CAST(date_trunc('hour', a.datecanvassed AT TIME ZONE 'UTC') AS VARCHAR)
                 || '|' || CAST(p.van_door_hhid AS VARCHAR)) AS uni_knocks,
  count(DISTINCT CASE WHEN a.dwid IS NOT NULL THEN p.van_door_hhid END) AS uni_doors_ever_knocked
FROM people p
LEFT JOIN doors a ON a.statecode = p.statecode AND a.dwid = p.dwid
GROUP BY ALL
"""


def _saturation(match_region: bool) -> str:
    region = "u.region" if match_region else "coalesce(u.region, 'N/A')"
    region_match = " AND a.region IS NOT DISTINCT FROM u.region" if match_region else ""
    pairs = ",\n  ".join(f"u.{n}_univ, a.{n}_attempts"
                         for n in ("bipoc", "aapi", "black", "latinx", "other", "white"))
    return f"""
WITH u AS ({UNIVERSE_COUNTS_SQL}), a AS ({ATTEMPT_COUNTS_SQL}), k AS ({DOOR_KNOCKS_SQL})
SELECT u.statecode AS state, {region} AS region, u.uniqueprecinctcode, u.precinctname,
  u.ppl_in_univ, a.ppl_attempted,
  {pairs},
  k.uni_doors, k.uni_knocks, k.uni_doors_ever_knocked
FROM u
LEFT JOIN a ON a.statecode = u.statecode AND a.uniqueprecinctcode = u.uniqueprecinctcode{region_match}
LEFT JOIN k ON k.statecode = u.statecode AND k.uniqueprecinctcode = u.uniqueprecinctcode
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""


TURF_SATURATION_SQL = _saturation(match_region=False)
TURF_SATURATION_BY_REGION_SQL = _saturation(match_region=True)

TURF_PASSES_SQL = f"""
WITH per_person AS (
  SELECT statecode, region, uniqueprecinctcode, dwid, count(DISTINCT avccid) AS n
  FROM contact_attempts
  WHERE is_canvassable = 1 AND datecanvassed >= {_START}
    AND uniqueprecinctcode IS NOT NULL AND contacttypeid IN {_DOORS}
  GROUP BY ALL
)
SELECT statecode, coalesce(region, 'N/A') AS region, uniqueprecinctcode,
  count(DISTINCT dwid) AS one_passes,
  count(DISTINCT dwid) FILTER (WHERE n >= 2) AS two_passes,
  count(DISTINCT dwid) FILTER (WHERE n >= 3) AS three_passes,
  count(DISTINCT dwid) FILTER (WHERE n >= 4) AS four_passes
FROM per_person
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""

UNIVERSES_BY_STATE_SQL = """
SELECT DISTINCT u.statecode AS state, p.uni_type AS universe
FROM canvass_universe u
LEFT JOIN universe_plan p ON p.dwid = u.dwid AND p.statecode = u.statecode
WHERE u.is_canvassable = 1
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

PRECINCT_SATURATION_SQL = f"""
WITH reached AS (
  SELECT DISTINCT statecode, dwid FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND datecanvassed >= {_START}
)
SELECT u.statecode, u.uniqueprecinctcode,
  count(DISTINCT u.dwid) AS people,
  count(DISTINCT u.dwid) FILTER (WHERE r.dwid IS NOT NULL) AS attempted,
  (count(DISTINCT u.dwid) FILTER (WHERE r.dwid IS NOT NULL))::DOUBLE / count(DISTINCT u.dwid) AS saturation
FROM canvass_universe u
LEFT JOIN reached r ON r.statecode = u.statecode AND r.dwid = u.dwid
WHERE u.is_canvassable = 1
GROUP BY ALL
"""

DAILY_DOOR_PROGRESS_SQL = f"""
WITH doors AS (
  SELECT statecode, CAST(datecanvassed AT TIME ZONE 'UTC' AS DATE) AS day, dwid, avccid
  FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND datecanvassed >= {_START}
), days AS (
  SELECT statecode, day, count(DISTINCT avccid) AS attempts, count(DISTINCT dwid) AS people
  FROM doors GROUP BY ALL
)
SELECT d.statecode, d.day, d.attempts, d.people,
  (SELECT count(DISTINCT x.dwid) FROM doors x
   WHERE x.statecode = d.statecode AND x.day <= d.day) AS cumulative_people
FROM days d
"""

PRECINCT_HOURLY_KNOCKS_SQL = f"""
SELECT u.statecode, u.uniqueprecinctcode,
  date_trunc('hour', a.datecanvassed AT TIME ZONE 'UTC') AS hour,
  count(DISTINCT u.van_door_hhid) AS doors_knocked
FROM canvass_universe u
JOIN contact_attempts a ON a.statecode = u.statecode AND a.dwid = u.dwid
WHERE u.is_canvassable = 1 AND u.van_door_hhid IS NOT NULL
  AND a.contacttypeid IN {_DOORS} AND a.datecanvassed BETWEEN {_START} AND {_AS_OF}
GROUP BY ALL
"""

CONTACT_REPEAT_AUDIT_SQL = """
SELECT avccid, count(*) AS copies, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at
FROM contact_attempts
GROUP BY avccid
HAVING count(*) > 1
"""

ATTEMPTS_OUTSIDE_UNIVERSE_SQL = f"""
WITH doors AS (
  SELECT a.*, NOT EXISTS (SELECT 1 FROM canvass_universe u
                          WHERE u.statecode = a.statecode AND u.dwid = a.dwid) AS outside
  FROM contact_attempts a
  WHERE a.contacttypeid IN {_DOORS} AND a.datecanvassed >= {_START}
)
SELECT statecode,
  count(DISTINCT avccid) AS door_attempts,
  count(DISTINCT avccid) FILTER (WHERE outside) AS outside_attempts,
  count(DISTINCT dwid) FILTER (WHERE outside) AS outside_people
FROM doors
GROUP BY ALL
"""

UNIVERSE_PRECINCTS_UNMATCHED_SQL = """
SELECT u.statecode, u.uniqueprecinctcode, count(DISTINCT u.dwid) AS people
FROM canvass_universe u
WHERE u.is_canvassable = 1
  AND NOT EXISTS (SELECT 1 FROM precinct_districts p
                  WHERE p.statecode = u.statecode AND p.uniqueprecinctcode = u.uniqueprecinctcode)
GROUP BY ALL
"""

DOOR_ATTEMPTS_BY_STATE_SQL = f"""
SELECT statecode, count(DISTINCT avccid) AS door_attempts,
  count(DISTINCT dwid) AS people_attempted
FROM contact_attempts
WHERE contacttypeid IN {_DOORS} AND datecanvassed >= {_START}
GROUP BY statecode
"""

CONTACT_LOG_DEDUPLICATED_SQL = """
SELECT DISTINCT * FROM contact_attempts
"""

TURF_SATURATION_RATES_SQL = f"""
WITH hours AS (
  SELECT DISTINCT statecode, dwid, date_trunc('hour', datecanvassed AT TIME ZONE 'UTC') AS hour
  FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND datecanvassed BETWEEN {_START} AND {_AS_OF}
)
SELECT u.statecode AS state, u.region, u.uniqueprecinctcode, any_value(p.precinctname) AS precinctname,
  count(DISTINCT u.dwid) AS ppl_in_univ,
  count(DISTINCT u.dwid) FILTER (WHERE h.hour IS NOT NULL) AS ppl_attempted,
  ppl_attempted / ppl_in_univ AS attempted_share,
  count(DISTINCT u.van_door_hhid) AS uni_doors,
  count(DISTINCT u.van_door_hhid) FILTER (WHERE h.hour IS NOT NULL) AS uni_doors_ever_knocked,
  CASE WHEN uni_doors <> 0 THEN uni_doors_ever_knocked / uni_doors END AS doors_knocked_share,
  count(DISTINCT (u.van_door_hhid, h.hour))
    FILTER (WHERE u.van_door_hhid IS NOT NULL AND h.hour IS NOT NULL) AS uni_knocks,
  CASE WHEN uni_doors <> 0 THEN uni_knocks / uni_doors END AS knocks_per_door
FROM canvass_universe u
LEFT JOIN hours h ON h.statecode = u.statecode AND h.dwid = u.dwid
LEFT JOIN precinct_districts p
  ON p.statecode = u.statecode AND p.uniqueprecinctcode = u.uniqueprecinctcode
WHERE u.is_canvassable = 1
GROUP BY 1, 2, 3
"""