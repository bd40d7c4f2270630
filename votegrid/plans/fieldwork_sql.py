"""Plain-SQL statements (DuckDB dialect) of the field-work reports, the matched
effect of contact and the county lookup, written from their definitions; the
tests compare the Spark plans with them."""

_DOORS = "(2, 16, 35, 36)"
_START = "TIMESTAMPTZ '2022-01-01 00:00:00+00'"
_DOOR_ATTEMPTS = f"""
  SELECT DISTINCT avccid, dwid, statecode, uniqueprecinctcode, datecanvassed FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND datecanvassed >= {_START}
"""

ATTEMPTS_ON_SHIFT_SQL = f"""
WITH doors AS ({_DOOR_ATTEMPTS}),
open AS (SELECT * FROM doors WHERE avccid NOT IN (SELECT avccid FROM shift_contacts)),
usual AS (SELECT l.shift_id, d.uniqueprecinctcode, count(DISTINCT d.avccid) AS n
          FROM doors d JOIN shift_contacts l USING (avccid) GROUP BY ALL)
SELECT DISTINCT o.avccid, s.shift_id, s.canvasser_id,
  CASE WHEN s.shift_id IS NOT NULL THEN coalesce(u.n, 0) END AS precinct_attempts
FROM open o LEFT JOIN canvass_shifts s
  ON s.statecode = o.statecode AND o.datecanvassed BETWEEN s.started_at AND s.ended_at
LEFT JOIN usual u ON u.shift_id = s.shift_id AND u.uniqueprecinctcode = o.uniqueprecinctcode
"""

CANVASS_SESSIONS_SQL = f"""
WITH made AS (
  SELECT DISTINCT s.canvasser_id, d.avccid, d.dwid, d.datecanvassed AS t
  FROM ({_DOOR_ATTEMPTS}) d JOIN shift_contacts USING (avccid) JOIN canvass_shifts s USING (shift_id)),
gaps AS (SELECT *, t - lag(t) OVER w > INTERVAL 30 MINUTE AS later FROM made
         WINDOW w AS (PARTITION BY canvasser_id ORDER BY t, avccid)),
numbered AS (SELECT *, count(*) FILTER (WHERE later) OVER (PARTITION BY canvasser_id ORDER BY t, avccid
             ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT canvasser_id, min(t) AS started_at, max(t) AS ended_at, count(DISTINCT avccid) AS attempts,
  count(DISTINCT dwid) AS people
FROM numbered GROUP BY canvasser_id, session
"""

TIME_TO_NEXT_PASS_SQL = f"""
WITH rows AS (
  SELECT DISTINCT avccid, statecode, dwid, datecanvassed AS t FROM contact_attempts
  WHERE contacttypeid IN {_DOORS} AND is_canvassable = 1 AND uniqueprecinctcode IS NOT NULL
    AND datecanvassed BETWEEN {_START} AND TIMESTAMPTZ '2022-11-01 00:00:00+00'),
visits AS (SELECT statecode, dwid, list(CAST(t AT TIME ZONE 'UTC' AS DATE) ORDER BY t) AS days
           FROM rows GROUP BY ALL),
waits AS (SELECT statecode, len(days) > 1 AS done,
            CAST(coalesce(days[2], DATE '2022-11-01') - days[1] AS INTEGER) AS days FROM visits),
steps AS (SELECT DISTINCT statecode, days FROM waits WHERE done),
counts AS (SELECT s.statecode, s.days, count(*) AS at_risk, count(*) FILTER (WHERE w.done AND w.days = s.days) AS revisited
           FROM steps s JOIN waits w ON w.statecode = s.statecode AND w.days >= s.days GROUP BY ALL)
SELECT *, (SELECT product(1 - b.revisited / b.at_risk) FROM counts b
           WHERE b.statecode = a.statecode AND b.days <= a.days) AS still_waiting
FROM counts a
"""

CONTACT_EFFECT_MATCHED_SQL = f"""
WITH people AS (
  SELECT DISTINCT v.statecode, v.dwid, v.bin_votepropensity, v.votepropensity AS p,
    CAST(v.e2022gst IS NOT DISTINCT FROM v.statecode AND v.e2022gvm IS NOT NULL AS INTEGER) AS voted,
    EXISTS (SELECT 1 FROM ({_DOOR_ATTEMPTS}) a WHERE a.statecode = v.statecode AND a.dwid = v.dwid) AS contacted,
    EXISTS (SELECT 1 FROM contact_attempts a WHERE a.statecode = v.statecode AND a.dwid = v.dwid) AS known
  FROM voters v JOIN canvass_universe u ON u.is_canvassable = 1 AND u.statecode = v.statecode AND u.dwid = v.dwid
  WHERE v.deceased = false AND v.voterstatus IN ('active', 'inactive') AND v.votepropensity IS NOT NULL),
never AS (SELECT statecode, p, voted FROM people WHERE NOT known),
asked AS (SELECT DISTINCT statecode, p FROM people WHERE contacted),
nearest AS (SELECT a.statecode, a.p, min(abs(a.p - n.p)) AS gap FROM asked a JOIN never n USING (statecode) GROUP BY ALL),
matched AS (SELECT a.statecode, a.p, avg(n.voted) AS share FROM nearest a JOIN never n
              ON n.statecode = a.statecode AND abs(a.p - n.p) <= a.gap + 1e-9 GROUP BY ALL)
SELECT c.statecode, c.bin_votepropensity, count(*) AS contacted, avg(c.voted) AS turnout,
  avg(m.share) AS matched_turnout, turnout - matched_turnout AS effect
FROM people c LEFT JOIN matched m ON m.statecode = c.statecode AND m.p = c.p WHERE c.contacted GROUP BY 1, 2
"""

COUNTY_LOOKUP_SQL = "SELECT fips_state, fips_county, fips_statecounty, statecode, countyname FROM fips_counties"
