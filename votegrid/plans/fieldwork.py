"""How canvassers work and how long people wait: shifts, sessions, return
visits, and people reached between any two days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votegrid.functions.columns import participation_flag, utc_date, utc_hour
from votegrid.plans import canvass

# A session ends when its canvasser makes no attempt for longer than this.
SESSION_BREAK = "30 minutes"
# Sketches keep up to 2^14 people, for errors of about 0.8%; fewer people are counted exactly.
SKETCH_SIZE = 14


def attempts_on_shift(attempts: DataFrame, links: DataFrame, shifts: DataFrame,
                      start: str = canvass.CANVASS_START,
                      door_types: Sequence[int] = canvass.DOOR_CONTACT_TYPES) -> DataFrame:
    """Shifts under way at each door attempt that no shift is linked to.

    Attempts and shifts meet by state and hour, each shift in every hour that it
    touches, so no attempt is compared with shifts of other times.
    ``precinct_attempts`` counts the shift's own linked attempts in the same
    precinct; an attempt without any shift under way gives one row of nulls.

    Busy hours give many pairs of attempt and shift. All that a pair needs is
    therefore joined to the shifts beforehand, and pairs are neither shuffled nor
    kept, except those of attempts whose repeated rows differ.
    """
    doors = (canvass.door_attempts(attempts, start, None, door_types)
             .select("avccid", "statecode", "uniqueprecinctcode", "datecanvassed").distinct())
    linked = links.select("avccid", "shift_id").distinct()
    open_ = (doors.join(linked.select("avccid").distinct(), "avccid", "left_anti")
             .withColumn("hour", utc_hour("datecanvassed"))
             .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("avccid"))))
    usual = (doors.where(F.col("uniqueprecinctcode").isNotNull()).join(linked, "avccid")
             .groupBy("shift_id", "uniqueprecinctcode").agg(F.count_distinct("avccid").alias("n"))
             .groupBy("shift_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("uniqueprecinctcode", "n"))).alias("usual")))
    hours = F.sequence(utc_hour("started_at"), utc_hour("ended_at"), F.expr("INTERVAL 1 HOUR"))
    under_way = (shifts.where(F.col("ended_at") >= F.col("started_at"))
                 .select("statecode", "shift_id", "canvasser_id", F.struct("started_at", "ended_at").alias("span"),
                         F.explode(hours).alias("hour"))
                 .groupBy("statecode", "hour", "shift_id", "canvasser_id").agg(F.collect_set("span").alias("spans"))
                 .join(usual, "shift_id", "left"))

    def met(rows: DataFrame, how: str) -> DataFrame:
        a, s = rows.alias("a"), under_way.alias("s")
        at_the_time = F.exists("s.spans", lambda x: F.col("a.datecanvassed").between(x["started_at"], x["ended_at"]))
        # Rows of one busy state are spread by the hour.
        same = (F.col("a.statecode") == F.col("s.statecode")) & (F.col("a.hour") == F.col("s.hour"))
        known = F.coalesce(F.col("s.usual")[F.col("a.uniqueprecinctcode")], F.lit(0))
        return a.join(s, same & at_the_time, how).select(
            "a.avccid", "a.uniqueprecinctcode", "s.shift_id", "s.canvasser_id",
            F.when(F.col("s.shift_id").isNotNull(), known).alias("precinct_attempts"))

    differing = open_.where("versions > 1")
    found = (differing.select("avccid").distinct()
             .join(met(differing, "inner").distinct(), "avccid", "left"))
    return met(open_.where("versions = 1"), "left").unionByName(found).drop("uniqueprecinctcode")


def canvass_sessions(attempts: DataFrame, links: DataFrame, shifts: DataFrame,
                     start: str = canvass.CANVASS_START,
                     door_types: Sequence[int] = canvass.DOOR_CONTACT_TYPES) -> DataFrame:
    """Stretches of door attempts of one canvasser without a longer break than
    ``SESSION_BREAK``, whatever the shift sheet says."""
    canvassers = shifts.select("shift_id", "canvasser_id").distinct()
    made = (canvass.door_attempts(attempts, start, None, door_types).select("avccid", "dwid", "datecanvassed")
            .join(links.select("avccid", "shift_id"), "avccid").join(canvassers, "shift_id")
            .select("canvasser_id", "avccid", "dwid", "datecanvassed").distinct())
    # Session windows that touch are one, so a break of exactly that length ends nothing.
    session = F.session_window("datecanvassed", SESSION_BREAK)
    return (made.groupBy("canvasser_id", session.alias("session"))
            .agg(F.min("datecanvassed").alias("started_at"), F.max("datecanvassed").alias("ended_at"),
                 F.count(F.lit(1)).alias("attempts"), F.size(F.collect_set("dwid")).cast("bigint").alias("people"))
            .drop("session"))


def time_to_next_pass(attempts: DataFrame, as_of: str | dt.date, start: str = canvass.CANVASS_START,
                      door_types: Sequence[int] = canvass.DOOR_CONTACT_TYPES) -> DataFrame:
    """Days from the first to the second door attempt per state, as a
    product-limit curve that counts people still waiting at ``as_of``.

    A person's attempts are reduced to one row a day before they are put in
    order, and a state's people to one row for each number of days.
    """
    person = ["statecode", "dwid"]
    days = (canvass.door_attempts(attempts, start, as_of, door_types)
            .where((F.col("is_canvassable") == 1) & F.col("uniqueprecinctcode").isNotNull())
            .groupBy(*person, utc_date("datecanvassed").alias("day"))
            .agg(F.count_distinct("avccid").alias("n")))
    order = Window.partitionBy(*person).orderBy("day")
    first = (days.select(*person, "day", "n", F.lead("day").over(order).alias("next"),
                         F.row_number().over(order).alias("place")).where("place = 1"))
    until = F.when(F.col("n") > 1, F.col("day")).otherwise(F.coalesce("next", F.lit(str(as_of)).cast("date")))
    waits = (first.groupBy("statecode", F.date_diff(until, "day").alias("days"))
             .agg(F.count(F.lit(1)).alias("people"),
                  F.count_if((F.col("n") > 1) | F.col("next").isNotNull()).alias("revisited")))
    later = Window.partitionBy("statecode").orderBy(F.desc("days"))
    earlier = Window.partitionBy("statecode").orderBy("days")
    return (waits.withColumn("at_risk", F.sum("people").over(later)).where("revisited > 0")
            .select("statecode", "days", "at_risk", "revisited",
                    F.product(1 - F.col("revisited") / F.col("at_risk")).over(earlier).alias("still_waiting")))


def daily_people(attempts: DataFrame, voters: DataFrame,
                 door_types: Sequence[int] = canvass.DOOR_CONTACT_TYPES) -> DataFrame:
    """One summary per precinct and day: sketches of the people attempted at the
    door, and of those who voted in 2022. Summaries of several days can be merged
    without counting anyone twice."""
    voted = (voters.where(participation_flag("e2022gst", "statecode", "e2022gvm") == "voted")
             .select("statecode", "dwid").distinct().withColumn("voted", F.lit(True)))
    met = (attempts.where(F.col("contacttypeid").isin(*door_types))
           .select("statecode", "uniqueprecinctcode", utc_date("datecanvassed").alias("day"), "dwid").distinct())
    return (met.join(voted, ["statecode", "dwid"], "left").groupBy("statecode", "uniqueprecinctcode", "day")
            .agg(F.theta_sketch_agg("dwid", SKETCH_SIZE).alias("people"),
                 F.theta_sketch_agg(F.when(F.col("voted"), F.col("dwid")), SKETCH_SIZE).alias("voted")))


def people_reached_between(summaries: DataFrame, windows: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct people attempted in each window of days, and how many of them
    voted, estimated from the stored :func:`daily_people` alone."""
    spans = F.array(*(F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day"))
                      for a, b in windows))
    inside = F.filter(spans, lambda w: F.col("day").between(w["first_day"], w["last_day"]))
    return (summaries.select("*", F.inline(inside))
            .groupBy("first_day", "last_day", "statecode", "uniqueprecinctcode")
            .agg(*(F.theta_sketch_estimate(F.theta_union_agg(c, SKETCH_SIZE)).cast("double").alias(f"{c}_est")
                   for c in ("people", "voted"))))
