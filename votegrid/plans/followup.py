"""Follow-up work after a canvass pass and after election day: whom to visit
again, how canvassers fare, where registration and turnout fall short, and
which voters seem to sit in the wrong district."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.functions.columns import code_slice, pad_code, utc_hour, utc_instant
from votegrid.plans import canvass, census, registration

PRECINCT = ["statecode", "uniqueprecinctcode"]


def door_passes(attempts: DataFrame, start: str = canvass.CANVASS_START,
                door_types: Sequence[int] = canvass.DOOR_CONTACT_TYPES) -> DataFrame:
    """Distinct door attempts per state and person since ``start``."""
    return (canvass.door_attempts(attempts, start, None, door_types)
            .groupBy("statecode", "dwid").agg(F.count_distinct("avccid").alias("passes")))


def precinct_pass_gaps(universe: DataFrame, attempts: DataFrame, n: int = 4,
                       start: str = canvass.CANVASS_START) -> DataFrame:
    """Walk list of canvassable people with fewer than ``n`` door passes, with
    their precinct and household. People never visited have 0 passes."""
    people = (canvass.canvassable(universe)
              .select(*PRECINCT, "van_door_hhid", "dwid").distinct())
    passes = F.coalesce(F.col("passes"), F.lit(0)).alias("passes")
    return (people.join(door_passes(attempts, start), ["statecode", "dwid"], "left")
            .select(*PRECINCT, "van_door_hhid", "dwid", passes)
            .where(F.col("passes") < n))


def turnout_by_contact(universe: DataFrame, attempts: DataFrame, voters: DataFrame,
                       most: int = 4, start: str = canvass.CANVASS_START) -> DataFrame:
    """People of the canvass universe and how many of them voted in 2022, by
    door passes (``most`` stands for that many or more), within state and vote
    propensity. Only living, registered people count."""
    people = canvass.canvassable(universe).select("statecode", "dwid").distinct()
    voted = F.col("e2022g") == "voted"
    judged = (registration.living_registered(voters)
              .select("statecode", "dwid", "bin_votepropensity", voted.alias("_voted")).distinct())
    passes = F.least(F.coalesce("passes", F.lit(0)), F.lit(most)).cast("int").alias("passes")
    return (people.join(judged, ["statecode", "dwid"])
            .join(door_passes(attempts, start), ["statecode", "dwid"], "left")
            .groupBy("statecode", "bin_votepropensity", passes)
            .agg(F.count(F.lit(1)).alias("people"), F.count_if("_voted").alias("voted"))
            .withColumn("turnout", F.col("voted") / F.col("people")))


def canvasser_productivity(shifts: DataFrame, links: DataFrame, attempts: DataFrame,
                           universe: DataFrame, start: str = canvass.CANVASS_START,
                           door_types: Sequence[int] = canvass.DOOR_CONTACT_TYPES) -> DataFrame:
    """Shifts, hours, attempts, people and household knocks per canvasser, for
    shifts begun since ``start`` and the door attempts linked to them.

    Attempts are reduced to distinct facts before they meet the universe, and
    a busy canvasser's facts are counted in two steps, so none gathers in one
    task.
    """
    worked = shifts.where(F.col("started_at") >= utc_instant(start)).distinct()
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 3_600_000_000
    base = worked.groupBy("canvasser_id").agg(F.count(F.lit(1)).alias("shifts"),
                                              F.sum(hours).alias("hours"))
    doors = (attempts.where(F.col("contacttypeid").isin(*door_types))
             .select("avccid", "statecode", "dwid", utc_hour("datecanvassed").alias("hour")))
    made = (links.join(worked.select("shift_id", "canvasser_id"), "shift_id")
            .select("avccid", "canvasser_id").join(doors, "avccid").distinct())
    reached = (made.groupBy("canvasser_id", "dwid").agg(F.count_distinct("avccid").alias("_n"))
               .groupBy("canvasser_id").agg(F.sum("_n").alias("attempts"),
                                            F.count("dwid").alias("people")))
    homes = (canvass.canvassable(universe).where(F.col("van_door_hhid").isNotNull())
             .select("statecode", "dwid", "van_door_hhid").distinct())
    knocks = (made.select("canvasser_id", "statecode", "dwid", "hour").distinct()
              .join(homes, ["statecode", "dwid"])
              .select("canvasser_id", "hour", "van_door_hhid").distinct()
              .groupBy("canvasser_id").agg(F.count(F.lit(1)).alias("knocks")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("attempts", "people", "knocks")]
    return (base.join(reached, "canvasser_id", "left").join(knocks, "canvasser_id", "left")
            .select("canvasser_id", "shifts", "hours", *counts)
            .withColumn("knocks_per_hour",
                        F.when(F.col("hours") > 0, F.col("knocks") / F.col("hours"))))


def _precinct_blocks(block_precincts: DataFrame) -> DataFrame:
    return (block_precincts.where(F.col("uniqueprecinctcode").isNotNull())
            .select(*PRECINCT, "geoid").distinct())


def district_assignment_audit(voters: DataFrame, block_precincts: DataFrame,
                              block_districts: DataFrame) -> DataFrame:
    """Registered voters whose congressional district is none of those of their
    precinct's census blocks, per precinct and district. Precincts without a
    district are not judged."""
    districts = block_districts.where(F.col("cdfp") != census.NO_DISTRICT).select("geoid", "cdfp")
    expected = (_precinct_blocks(block_precincts).join(districts, "geoid")
                .groupBy(*PRECINCT).agg(F.array_sort(F.collect_set("cdfp")).alias("_expected")))
    judged = (voters.where(F.col("voterstatus").isin(*registration.REGISTERED_STATUSES))
              .select(*PRECINCT, pad_code("congressionaldistrict").alias("congressionaldistrict"), "dwid"))
    return (judged.join(expected, PRECINCT)
            .where(~F.array_contains("_expected", F.col("congressionaldistrict")))
            .groupBy(*PRECINCT, "congressionaldistrict",
                     F.array_join("_expected", ",").alias("expected_districts"))
            .agg(F.count_distinct("dwid").alias("voters"))
            .select(*PRECINCT, "congressionaldistrict", "voters", "expected_districts"))


def registration_gap_by_precinct(cvap_race: DataFrame, block_precincts: DataFrame,
                                 voters: DataFrame) -> DataFrame:
    """Citizen voting-age population (CVAP) less expected registered voters per
    precinct. A block group's CVAP is divided by its number of blocks in each
    precinct; the gap is null when either side is unknown."""
    blocks = _precinct_blocks(block_precincts).withColumn("census_bg_geoid", code_slice("geoid", 1, 12))
    groups = blocks.groupBy("census_bg_geoid").agg(F.count_distinct("geoid").alias("_all"))
    people = cvap_race.groupBy("census_bg_geoid").agg(F.sum("cvap_est").alias("_cvap"))
    cvap = (blocks.groupBy(*PRECINCT, "census_bg_geoid").agg(F.count(F.lit(1)).alias("_blocks"))
            .join(groups, "census_bg_geoid").join(people, "census_bg_geoid", "left")
            .groupBy(*PRECINCT)
            .agg(F.sum(F.col("_blocks") / F.col("_all") * F.col("_cvap")).alias("cvap_est")))
    registered = (registration.precinct_expected_voters(voters).groupBy(*PRECINCT)
                  .agg(F.sum("regvoters_tot").alias("regvoters_tot")))
    return (cvap.join(registered, PRECINCT, "left")
            .withColumn("registration_gap", F.col("cvap_est") - F.col("regvoters_tot")))


def turnout_dropoff_by_district(voters: DataFrame) -> DataFrame:
    """Expected registered voters per state, congressional district and race who
    voted in 2020, in 2022, in 2020 only and in 2022 only, and the share of the
    2020 voters who stayed away."""
    keys = ["statecode", "congressionaldistrict"]
    base = registration.living_registered(voters).withColumn(
        "congressionaldistrict", pad_code("congressionaldistrict"))
    rows = registration.expected_by_class(base, [*keys, "e2020g", "e2022g"], ["regvoters_tot"])
    before, after = F.col("e2020g") == "voted", F.col("e2022g") == "voted"

    def total(name, condition):
        return F.coalesce(F.sum(F.when(condition, F.col("regvoters_tot"))), F.lit(0.0)).alias(name)

    return (rows.groupBy(*keys, "bin_race")
            .agg(total("regvoters_tot", F.lit(True)), total("voted_2020", before),
                 total("voted_2022", after), total("dropped_off", before & ~after),
                 total("newly_voted", ~before & after))
            .withColumn("dropoff_rate",
                        F.when(F.col("voted_2020") != 0, F.col("dropped_off") / F.col("voted_2020"))))
