"""Canvass tracking: how much of each precinct's target list (the
"universe") has been visited at the door, and how often.

Shapes shared by every report here:

* People are counted, not rows: every count is an exact distinct count, so
  re-delivered copies of a contact and repeated universe rows never inflate.
* The contact log is reduced before it is joined. Attempts are cut to the
  distinct (state, person, hour) or (state, person) facts a report needs,
  so a heavily contacted precinct or person shrinks on the map side before
  any shuffle, and adaptive execution splits what skew remains.
* The per-precinct results are small (one row per precinct), so the final
  joins that put them side by side are cheap; adaptive execution turns them
  into broadcast joins from measured sizes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votegrid.functions.columns import null_default, utc_date, utc_hour, utc_instant, utc_today
from votegrid.operators.distinct import (approx_conditional_distinct_counts,
                                         conditional_distinct_counts)
from votegrid.operators.funnel import frequency_funnel
from votegrid.operators.joins import join_on_fields

# Contact types that are door knocks.
DOOR_CONTACT_TYPES = (2, 16, 35, 36)
# First day of the canvass year; attempts before it are not counted.
CANVASS_START = "2022-01-01"
# Race-bin cells: name -> (column, stored value). There is no Native American
# cell; those people count only in the person totals.
RACE_BIN_CELLS = {
    "bipoc": ("bin_race_bipoc", "BIPOC"),
    "aapi": ("bin_race", "AAPI"),
    "black": ("bin_race", "Black"),
    "latinx": ("bin_race", "Latinx"),
    "other": ("bin_race", "Unknown / Other"),
    "white": ("bin_race", "White"),
}
PASS_LEVELS = (1, 2, 3, 4)
PASS_COLUMNS = ("one_passes", "two_passes", "three_passes", "four_passes")


def _race_cells(suffix: str) -> dict[str, Column]:
    return {f"{name}_{suffix}": F.col(col) == value
            for name, (col, value) in RACE_BIN_CELLS.items()}


def canvassable(universe: DataFrame) -> DataFrame:
    return universe.where(F.col("is_canvassable") == 1)


def door_attempts(attempts: DataFrame, start: str | dt.date = CANVASS_START,
                  end: str | dt.date | None = None,
                  door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Door attempts from ``start`` (midnight UTC) on; with ``end``, up to
    and including midnight UTC of that date. The predicates reach the
    Parquet scan as pushed filters."""
    cond = (F.col("contacttypeid").isin(*door_types)
            & (F.col("datecanvassed") >= utc_instant(start)))
    if end is not None:
        cond = cond & (F.col("datecanvassed") <= utc_instant(end))
    return attempts.where(cond)


# --- the three saturation inputs ------------------------------------------

def universe_counts(universe: DataFrame, precincts: DataFrame) -> DataFrame:
    """Canvassable people per (state, region, precinct, precinct name), in
    total and per race bin. The name comes from the precinct table (null
    when the precinct is missing there or either key is null)."""
    names = precincts.select("statecode", "uniqueprecinctcode", "precinctname")
    rows = canvassable(universe).join(names, ["statecode", "uniqueprecinctcode"], "left")
    keys = ["statecode", "region", "uniqueprecinctcode", "precinctname"]
    cells = _race_cells("univ")
    out = conditional_distinct_counts(rows, keys, "dwid", cells, total="ppl_in_univ")
    return out.select(*keys, "ppl_in_univ", *cells)


def attempt_counts(attempts: DataFrame, start: str = CANVASS_START,
                   door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Canvassable people attempted at the door since ``start``, per (state,
    region, precinct) as recorded on the attempt, in total and per race bin.
    Membership in the universe is not required."""
    rows = door_attempts(attempts, start, None, door_types).where(F.col("is_canvassable") == 1)
    keys = ["statecode", "region", "uniqueprecinctcode"]
    cells = _race_cells("attempts")
    out = conditional_distinct_counts(rows, keys, "dwid", cells, total="ppl_attempted")
    return out.select(*keys, "ppl_attempted", *cells)


def _attempt_hours(attempts: DataFrame, start, as_of, door_types) -> DataFrame:
    """Distinct (state, person, UTC hour) of door attempts in the range:
    repeats and same-hour attempts collapse before any join."""
    end = as_of if as_of is not None else utc_today()
    return (door_attempts(attempts, start, end, door_types)
            .select("statecode", "dwid", utc_hour("datecanvassed").alias("hour"))
            .distinct())


def door_knocks(universe: DataFrame, precincts: DataFrame, attempts: DataFrame,
                start: str = CANVASS_START, as_of: str | dt.date | None = None,
                door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Per state and known precinct: universe doors (households), knocks
    (distinct household and UTC clock hour) and doors ever knocked.

    Attempts attach to universe people by state and person, from ``start``
    through midnight of ``as_of`` (default today); the attempt's own
    precinct and canvassable flag are ignored. Universe people in precincts
    missing from the precinct table are dropped.
    """
    known = precincts.select("statecode", "uniqueprecinctcode").distinct()
    people = (canvassable(universe)
              .join(known, ["statecode", "uniqueprecinctcode"], "inner")
              .select("statecode", "uniqueprecinctcode", "dwid", "van_door_hhid"))
    hours = _attempt_hours(attempts, start, as_of, door_types)
    per_door = (people.join(hours, ["statecode", "dwid"], "left")
                .groupBy("statecode", "uniqueprecinctcode", "van_door_hhid")
                .agg(F.count_distinct("hour").alias("_hours")))
    door = F.col("van_door_hhid").isNotNull()
    return per_door.groupBy("statecode", "uniqueprecinctcode").agg(
        F.count_if(door).alias("uni_doors"),
        F.coalesce(F.sum(F.when(door, F.col("_hours"))), F.lit(0)).cast("bigint")
        .alias("uni_knocks"),
        F.count_if(door & (F.col("_hours") > 0)).alias("uni_doors_ever_knocked"))


SATURATION_COLUMNS = (
    ["state", "region", "uniqueprecinctcode", "precinctname", "ppl_in_univ",
     "ppl_attempted"]
    + [f"{name}_{side}" for name in RACE_BIN_CELLS for side in ("univ", "attempts")]
    + ["uni_doors", "uni_knocks", "uni_doors_ever_knocked"])


def combine_saturation(univ: DataFrame, att: DataFrame, knocks: DataFrame,
                       match_region: bool = False) -> DataFrame:
    """Put universe counts, attempt counts and door knocks side by side.

    Attempts attach on state and precinct (and, with ``match_region``, on
    region too, null equal to null); a precinct attempted under several
    regions otherwise yields one row per region. Unmatched sides stay null.
    """
    u, a, k = univ.alias("u"), att.alias("a"), knocks.alias("k")
    cond = ((F.col("u.statecode") == F.col("a.statecode"))
            & (F.col("u.uniqueprecinctcode") == F.col("a.uniqueprecinctcode")))
    if match_region:
        cond = cond & F.col("u.region").eqNullSafe(F.col("a.region"))
    kcond = ((F.col("u.statecode") == F.col("k.statecode"))
             & (F.col("u.uniqueprecinctcode") == F.col("k.uniqueprecinctcode")))
    region = F.col("u.region") if match_region else null_default(F.col("u.region"))
    cols = [F.col("u.statecode").alias("state"), region.alias("region"),
            F.col("u.uniqueprecinctcode").alias("uniqueprecinctcode"),
            F.col("u.precinctname").alias("precinctname"),
            F.col("u.ppl_in_univ").alias("ppl_in_univ"),
            F.col("a.ppl_attempted").alias("ppl_attempted")]
    for name in RACE_BIN_CELLS:
        cols += [F.col(f"u.{name}_univ").alias(f"{name}_univ"),
                 F.col(f"a.{name}_attempts").alias(f"{name}_attempts")]
    cols += [F.col(f"k.{c}").alias(c)
             for c in ("uni_doors", "uni_knocks", "uni_doors_ever_knocked")]
    return (u.join(a, cond, "left").join(k, kcond, "left").select(*cols)
            .orderBy(*[F.asc_nulls_last(c) for c in ("state", "region", "uniqueprecinctcode")]))


def turf_saturation(universe: DataFrame, precincts: DataFrame, attempts: DataFrame,
                    start: str = CANVASS_START, as_of: str | dt.date | None = None,
                    door_types: Sequence[int] = DOOR_CONTACT_TYPES,
                    match_region: bool = False) -> DataFrame:
    """The saturation report: universe size, people attempted and door
    knocks per state, region and precinct. No ratio is computed; a region
    shown as 'N/A' is a null region (unless ``match_region``)."""
    return combine_saturation(
        universe_counts(universe, precincts),
        attempt_counts(attempts, start, door_types),
        door_knocks(universe, precincts, attempts, start, as_of, door_types),
        match_region=match_region)


# --- passes and universes -------------------------------------------------

def turf_passes(attempts: DataFrame, start: str = CANVASS_START,
                door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """People with at least one, two, three and four distinct door attempts
    since ``start``, per state, region (null shown as 'N/A') and precinct."""
    rows = (door_attempts(attempts, start, None, door_types)
            .where((F.col("is_canvassable") == 1)
                   & F.col("uniqueprecinctcode").isNotNull()))
    keys = ["statecode", "region", "uniqueprecinctcode"]
    out = frequency_funnel(
        rows, keys, "dwid", "avccid", PASS_LEVELS, PASS_COLUMNS,
        outer_keys=[("statecode", F.col("statecode")),
                    ("region", null_default(F.col("region"))),
                    ("uniqueprecinctcode", F.col("uniqueprecinctcode"))])
    return out.orderBy(*[F.asc_nulls_last(k) for k in keys])


def universes_by_state(universe: DataFrame, plan: DataFrame) -> DataFrame:
    """Distinct (state, universe type) among canvassable people; a person
    with no typed plan row contributes a null type."""
    people = canvassable(universe).select("dwid", "statecode")
    plans = plan.select("dwid", "statecode", "uni_type")
    return (people.join(plans, ["dwid", "statecode"], "left")
            .select(F.col("statecode").alias("state"), F.col("uni_type").alias("universe"))
            .distinct()
            .orderBy(F.asc_nulls_last("state"), F.asc_nulls_last("universe")))


# --- further canvass reports ----------------------------------------------

def precinct_saturation(universe: DataFrame, attempts: DataFrame,
                        start: str = CANVASS_START,
                        door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Share of each precinct's canvassable universe with at least one door
    attempt since ``start`` (attempts matched by state and person)."""
    reached = (door_attempts(attempts, start, None, door_types)
               .select("statecode", "dwid").distinct()
               .withColumn("_reached", F.lit(True)))
    rows = (canvassable(universe).select("statecode", "uniqueprecinctcode", "dwid")
            .join(reached, ["statecode", "dwid"], "left"))
    out = conditional_distinct_counts(
        rows, ["statecode", "uniqueprecinctcode"], "dwid",
        {"attempted": F.col("_reached")}, total="people")
    return out.select("statecode", "uniqueprecinctcode", "people", "attempted",
                      (F.col("attempted") / F.col("people")).alias("saturation"))


def daily_door_progress(attempts: DataFrame, start: str = CANVASS_START,
                        door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Per state and UTC day with door attempts: distinct attempts, distinct
    people that day, and distinct people reached from ``start`` through
    that day.

    One scan: attempts are reduced to (state, day, person) rows with their
    distinct attempt count (an attempt id belongs to one person, so these
    add up to the day's distinct attempts).
    """
    per_person_day = (door_attempts(attempts, start, None, door_types)
                      .select("statecode", utc_date("datecanvassed").alias("day"),
                              "dwid", "avccid")
                      .groupBy("statecode", "day", "dwid")
                      .agg(F.count_distinct("avccid").alias("n")))
    return daily_progress_from(per_person_day)


def daily_progress_from(per_person_day: DataFrame) -> DataFrame:
    """The daily progress report from the attempts (``n``) per state, day and
    person.

    A window per (state, person), whose size is bounded by that person's
    contact days, marks each person's first day; the running count is then a
    window over the small (state, day) table, never over raw attempts.
    """
    person = Window.partitionBy("statecode", "dwid")
    marked = per_person_day.withColumn("_first", F.col("day") == F.min("day").over(person))
    daily = marked.groupBy("statecode", "day").agg(
        F.sum("n").cast("bigint").alias("attempts"),
        F.count(F.lit(1)).alias("people"),
        F.count_if("_first").alias("_new"))
    running = Window.partitionBy("statecode").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select("statecode", "day", "attempts", "people",
                        F.sum("_new").over(running).cast("bigint").alias("cumulative_people"))


def precinct_hourly_knocks(universe: DataFrame, attempts: DataFrame,
                           start: str = CANVASS_START,
                           as_of: str | dt.date | None = None,
                           door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Households knocked per universe precinct and UTC clock hour; the
    hours summed over a known precinct give its knock count."""
    people = (canvassable(universe).where(F.col("van_door_hhid").isNotNull())
              .select("statecode", "uniqueprecinctcode", "dwid", "van_door_hhid"))
    hours = _attempt_hours(attempts, start, as_of, door_types)
    return (people.join(hours, ["statecode", "dwid"], "inner")
            .groupBy("statecode", "uniqueprecinctcode", "hour")
            .agg(F.count_distinct("van_door_hhid").alias("doors_knocked")))


def approx_people_attempted(attempts: DataFrame, start: str = CANVASS_START,
                            door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Estimated people attempted at the door per state, region and precinct
    for fast dashboards (see :func:`approx_conditional_distinct_counts`).
    Groups are exact; repeats never raise an estimate."""
    rows = door_attempts(attempts, start, None, door_types).where(F.col("is_canvassable") == 1)
    return approx_conditional_distinct_counts(
        rows, ["statecode", "region", "uniqueprecinctcode"], "dwid", {}, total="people_est")


def contact_repeat_audit(attempts: DataFrame) -> DataFrame:
    """Contact ids delivered more than once, with their copy count and first
    and last arrival times."""
    return (attempts.groupBy("avccid")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") > 1))


def attempts_outside_universe(attempts: DataFrame, universe: DataFrame,
                              start: str = CANVASS_START,
                              door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Per state: distinct door attempts, and the attempts and people with no
    universe row (canvassable or not) in that state. Attempts are first
    reduced to one row per (state, person) before meeting the universe."""
    per_person = (door_attempts(attempts, start, None, door_types)
                  .groupBy("statecode", "dwid")
                  .agg(F.count_distinct("avccid").alias("_n")))
    members = (universe.select("statecode", "dwid").distinct()
               .withColumn("_member", F.lit(True)))
    outside = F.col("_member").isNull()
    return (per_person.join(members, ["statecode", "dwid"], "left")
            .groupBy("statecode")
            .agg(F.sum("_n").cast("bigint").alias("door_attempts"),
                 F.coalesce(F.sum(F.when(outside, F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("outside_attempts"),
                 F.count_if(outside).alias("outside_people")))


def universe_precincts_unmatched(universe: DataFrame, precincts: DataFrame) -> DataFrame:
    """Canvassable universe precincts absent from the precinct table (a null
    precinct never matches), with their distinct people."""
    known = precincts.select("statecode", "uniqueprecinctcode")
    return (canvassable(universe)
            .join(known, ["statecode", "uniqueprecinctcode"], "left_anti")
            .groupBy("statecode", "uniqueprecinctcode")
            .agg(F.count_distinct("dwid").alias("people")))


def turf_saturation_rates(universe: DataFrame, precincts: DataFrame, attempts: DataFrame,
                          start: str = CANVASS_START, as_of: str | dt.date | None = None,
                          door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """How far each universe group (state, region, precinct) is worked: shares
    of its people and of its doors ever knocked, and knocks per door.

    Only the group's own people and doors count, so both shares lie between 0
    and 1. A rate is null for a group without doors."""
    keys = ["statecode", "region", "uniqueprecinctcode"]
    people = canvassable(universe).select(*keys, "dwid", "van_door_hhid").distinct()
    hours = _attempt_hours(attempts, start, as_of, door_types)
    visits = people.join(hours, ["statecode", "dwid"], "left")
    door = F.col("van_door_hhid").isNotNull()
    reached = conditional_distinct_counts(visits, keys, "dwid",
                                          {"ppl_attempted": F.col("hour").isNotNull()}, "ppl_in_univ")
    doors = (visits.where(door).groupBy(*keys, "van_door_hhid")
             .agg(F.count_distinct("hour").alias("_hours"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("uni_doors"),
                                 F.count_if(F.col("_hours") > 0).alias("uni_doors_ever_knocked"),
                                 F.sum("_hours").alias("uni_knocks")))
    rows = join_on_fields(reached, doors, keys, null_safe=True).join(
        precincts.select("statecode", "uniqueprecinctcode", "precinctname"),
        ["statecode", "uniqueprecinctcode"], "left")
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("uni_doors", "uni_doors_ever_knocked", "uni_knocks")}

    def rate(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))
    return rows.withColumns(counts).select(
        F.col("statecode").alias("state"), "region", "uniqueprecinctcode", "precinctname",
        "ppl_in_univ", "ppl_attempted", rate("ppl_attempted", "ppl_in_univ").alias("attempted_share"),
        "uni_doors", "uni_doors_ever_knocked",
        rate("uni_doors_ever_knocked", "uni_doors").alias("doors_knocked_share"),
        "uni_knocks", rate("uni_knocks", "uni_doors").alias("knocks_per_door"))
