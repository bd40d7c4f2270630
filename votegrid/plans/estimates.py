"""What the voter file and the census say together or only within limits:
the effect of contact, fitted district totals, and ranges of modelled counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votegrid.functions.columns import pad_code, utc_instant
from votegrid.plans import canvass, registration

# Propensities this close are one.
PROPENSITY_DIGITS = 9
# A 95% range: the normal distribution's 97.5% point.
RANGE_WIDTH = 1.959963984540054
FIT_TOLERANCE = 1e-11
FIT_ROUNDS = 100_000


def _nearest(values: DataFrame) -> DataFrame:
    """Turnout of the nearest never-contacted people for each (state, propensity).

    ``values`` has one row per state and propensity, with the number of people
    never contacted (``n``, null for none) and of voters among them. They are put in order
    within whole units of propensity; the ends of the units are then put in order per
    state, so no task sorts a whole state.
    """
    here = F.when(F.col("n").isNotNull(), F.struct("v", "n", "voted"))
    rows = values.withColumn("unit", F.floor("v")).withColumn("here", here)
    inside = Window.partitionBy("statecode", "unit").orderBy("v")
    rows = rows.select("*", F.last("here", True).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("below"),
                       F.first("here", True).over(inside.rowsBetween(0, Window.unboundedFollowing)).alias("above"))
    units = Window.partitionBy("statecode").orderBy("unit")
    ends = (rows.groupBy("statecode", "unit").agg(F.min("here").alias("low"), F.max("here").alias("high"))
            .select("statecode", "unit",
                    F.last("high", True).over(units.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                    F.first("low", True).over(units.rowsBetween(1, Window.unboundedFollowing)).alias("after")))
    rows = rows.join(ends, ["statecode", "unit"]).withColumns(
        {"below": F.coalesce("below", "before"), "above": F.coalesce("above", "after")})
    down, up = F.col("v") - F.col("below.v"), F.col("above.v") - F.col("v")
    equal = F.abs(down - up) <= 10.0 ** -PROPENSITY_DIGITS
    both = (F.col("below.voted") + F.col("above.voted")) / (F.col("below.n") + F.col("above.n"))
    below, above = F.col("below.voted") / F.col("below.n"), F.col("above.voted") / F.col("above.n")
    matched = (F.when(F.col("above").isNull() | (F.col("below.v") == F.col("above.v")), below)
               .when(F.col("below").isNull(), above)
               .when(equal, both).when(down < up, below).otherwise(above))
    return rows.select("statecode", "v", matched.alias("matched"))


def contact_effect_matched(universe: DataFrame, attempts: DataFrame, voters: DataFrame,
                           start: str = canvass.CANVASS_START) -> DataFrame:
    """2022 turnout of people attempted at the door beside that of the people
    never contacted whose vote propensity is nearest, per state and propensity bin.

    People are reduced to one row for each propensity before any matching, so
    its cost does not grow with the number of possible pairs.
    """
    door = F.col("contacttypeid").isin(*canvass.DOOR_CONTACT_TYPES) & (
        F.col("datecanvassed") >= utc_instant(start))
    log = attempts.groupBy("statecode", "dwid").agg(F.max(F.coalesce(door, F.lit(False))).alias("contacted"))
    judged = (registration.living_registered(voters).where("votepropensity is not null")
              .select("statecode", "dwid", "bin_votepropensity",
                      F.round("votepropensity", PROPENSITY_DIGITS).alias("v"),
                      (F.col("e2022g") == "voted").alias("voted")).distinct())
    people = (canvass.canvassable(universe).select("statecode", "dwid").distinct()
              .join(judged, ["statecode", "dwid"]).join(log, ["statecode", "dwid"], "left")
              .groupBy("statecode", "v", "bin_votepropensity", "contacted")
              .agg(F.count(F.lit(1)).alias("people"), F.count_if("voted").alias("voted")))
    never = F.col("contacted").isNull()
    values = people.groupBy("statecode", "v").agg(F.sum(F.when(never, F.col("people"))).alias("n"),
                                                  F.sum(F.when(never, F.col("voted"))).alias("voted"))
    return (people.where("contacted").join(_nearest(values), ["statecode", "v"])
            .groupBy("statecode", "bin_votepropensity")
            .agg(F.sum("people").alias("contacted"), (F.sum("voted") / F.sum("people")).alias("turnout"),
                 (F.sum(F.col("matched") * F.col("people")) / F.sum("people")).alias("matched_turnout"))
            .withColumn("effect", F.col("turnout") - F.col("matched_turnout")))


def fit_to_totals(pattern: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Scale the rows and columns of ``pattern`` in turn until both meet their totals."""
    fitted = pattern / pattern.max()
    for _ in range(FIT_ROUNDS):
        fitted = fitted * (rows / fitted.sum(axis=1))[:, None]
        found = fitted.sum(axis=0)
        fitted = fitted * (columns / found)
        if np.abs(fitted.sum(axis=1) / rows - 1).max() < FIT_TOLERANCE:
            return fitted
    raise ValueError(f"totals are not met after {FIT_ROUNDS} rounds")


def district_race_raked(cvap_district: DataFrame, race_totals: DataFrame) -> DataFrame:
    """Registered voters per congressional district and race that follow the
    census's pattern and have the voter file's totals for each district and race.

    Both sides are summed to a state's few districts and races first; each state
    is then fitted in one task.
    """
    keys = ["statecode", "congressionaldistrict", "bin_race"]
    cells = (cvap_district.groupBy(*keys).agg(F.sum("cvap_est").alias("cvap_est"))
             .join(race_totals.groupBy(*keys).agg(F.sum("regvoters_tot").alias("regvoters_tot")), keys)
             .where("cvap_est > 0 and regvoters_tot > 0").select(*keys, "cvap_est", "regvoters_tot"))

    def fit(state: pd.DataFrame) -> pd.DataFrame:
        district, race = (pd.factorize(state[c])[0] for c in keys[1:])
        pattern = np.zeros((district.max() + 1, race.max() + 1))
        known = pattern.copy()
        pattern[district, race], known[district, race] = state["cvap_est"], state["regvoters_tot"]
        fitted = fit_to_totals(pattern, known.sum(axis=1), known.sum(axis=0))
        return state.assign(regvoters_fitted=fitted[district, race])

    return cells.groupBy("statecode").applyInPandas(
        fit, "statecode string, congressionaldistrict string, bin_race string, cvap_est double, "
             "regvoters_tot double, regvoters_fitted double")


def expected_voters_interval(voters: DataFrame) -> DataFrame:
    """Expected registered voters per congressional district and race, and the
    range that holds their number with a chance of 95%.

    A voter is of a race with the modelled probability, independently of others. The
    range follows from the sums of the first three moments, gathered in one
    aggregation: a normal distribution's, corrected for skewness.
    """
    keys, classes = ["statecode", "congressionaldistrict"], registration.RACE_PROBABILITY_CLASSES
    base = registration.living_registered(voters).withColumn(
        "congressionaldistrict", pad_code("congressionaldistrict"))
    sums = []
    for i, (probability, *_) in enumerate(classes):
        p = F.col(probability)
        sums += [F.sum(p).alias(f"mean{i}"), F.sum(p * (1 - p)).alias(f"variance{i}"),
                 F.sum(p * (1 - p) * (1 - 2 * p)).alias(f"skew{i}"), F.count(p).alias(f"n{i}")]
    rows = F.array(*(F.struct(F.lit(race).alias("bin_race"), *(F.col(f"{c}{i}").alias(c) for c in
                     ("mean", "variance", "skew", "n"))) for i, (_, race, _) in enumerate(classes)))
    found = base.groupBy(*keys).agg(*sums).select(*keys, F.inline(rows))
    spread = F.sqrt(F.greatest("variance", F.lit(0.0)))
    lean = F.when(F.col("variance") > 1e-9, F.col("skew") / F.col("variance")).otherwise(0.0) * (RANGE_WIDTH ** 2 - 1) / 6

    def bound(width: float) -> F.Column:
        # The number is whole: the bound is the first whole number whose upper edge is reached.
        edge = F.ceil(F.col("mean") + width * spread + lean - 0.5 - 1e-6).cast("double")
        return F.least(F.greatest(edge, F.lit(0.0)), F.col("n").cast("double"))

    known = F.col("mean").isNotNull()
    return found.select(*keys, "bin_race", F.col("mean").alias("expected"),
                        F.when(known, bound(-RANGE_WIDTH)).alias("lower"),
                        F.when(known, bound(RANGE_WIDTH)).alias("upper"))


# What voters are compared by, from coarse to fine; a finer group counts as much as
# its own people against so many of the group around it.
SCORE_LEVELS = (("statecode",), ("statecode", "bin_votepropensity", "e2020g"),
                ("statecode", "bin_votepropensity", "e2020g", "voted_2018", "bin_age"))
SCORE_WEIGHT = 50.0


def turnout_score(voters: DataFrame, history: DataFrame) -> DataFrame:
    """The chance that each living registered voter voted in 2022, from the turnout
    of others alike.

    Each level's share of voters, without the person scored, is drawn towards that of the
    level above it, so that small groups do not decide by themselves.
    """
    before = (history.where("e2018gvm is not null").select("dwid").distinct().withColumn("voted_2018", F.lit(True)))
    voted = (F.col("e2022g") == "voted").cast("int")
    people = (registration.living_registered(voters).join(before, "dwid", "left")
              .select("dwid", "statecode", "bin_votepropensity", "e2020g", "bin_age",
                      F.coalesce("voted_2018", F.lit(False)).alias("voted_2018"), voted.alias("voted")).distinct())
    # Groups are counted once, at the finest level; the coarser ones are sums of those.
    finest = list(SCORE_LEVELS[-1])
    groups = people.groupBy(*finest).agg(F.count(F.lit(1)).alias("n2"), F.sum("voted").alias("v2"))
    for i in (1, 0):
        level = Window.partitionBy(*SCORE_LEVELS[i])
        groups = groups.withColumns({f"n{i}": F.sum("n2").over(level), f"v{i}": F.sum("v2").over(level)})
    shares = F.lit(0.5)
    for i in range(len(SCORE_LEVELS)):
        weight = SCORE_WEIGHT if i else 1.0
        shares = (F.col(f"v{i}") - F.col("voted") + weight * shares) / (F.col(f"n{i}") - 1 + weight)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in finest]
    return people.alias("p").join(groups.alias("g"), same).select(
        "dwid", "p.statecode", shares.alias("score"), (F.col("voted") == 1).alias("voted"))
