"""Voter-file side of the census mart: expected registered voters per
district, demographic and race, from each voter's modelled race
probabilities (summed, not counted by label), and the final table that
puts them beside apportioned census population.

Plan shape: voters are aggregated to the grain a report needs *first*, with
one sum per (race class, measure); only the small aggregate is then turned
into one row per race class. That is the same arithmetic as unpivoting
every voter six times and aggregating, with one sixth of the shuffle.

Detailed reports can have about as many groups as voters, and many rows or
columns for each. For them, voters are dealt by district before anything is
widened (:func:`dealt_voters`), so that each task holds few groups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.functions.columns import column_suffix, pad_code, participation_flag
from votegrid.operators.apportion import sum_measures
from votegrid.operators.joins import join_on_fields
from votegrid.operators.reshape import (collect_domains, dimension_values,
                                        metric_columns, multi_pivot)

REGISTERED_STATUSES = ("active", "inactive")
# Race probability column -> (bin_race, bin_race_bipoc) labels of its class.
RACE_PROBABILITY_CLASSES = [
    ("prob_race_white", "White", "White"),
    ("prob_race_black", "Black", "BIPOC"),
    ("prob_race_latinx", "Latinx", "BIPOC"),
    ("prob_race_aapi", "AAPI", "BIPOC"),
    ("prob_race_nativeamerican", "Native American", "BIPOC"),
    ("prob_race_other", "Unknown / Other", "Unknown / Other"),
]
MEASURES = ("regvoters_tot", "regvoters_tot_active", "regvoters_tot_inactive")
# General elections whose participation flags are derived: flag -> (vote
# state column, vote method column).
ELECTIONS = {"e2020g": ("e2020gst", "e2020gvm"), "e2022g": ("e2022gst", "e2022gvm")}
DETAIL_KEYS = ["statecode", "countyname", "countyfips", "congressionaldistrict",
               "statehousedistrict", "statesenatedistrict", "uniqueprecinctcode",
               "precinctname"]
DEMOGRAPHIC_KEYS = ["bin_age", "bin_gender", "bin_partyreg", "partisanshippropensity",
                    "votepropensity", "bin_partisanshippropensity", "bin_votepropensity",
                    "e2020g", "e2022g"]
RACE_KEYS = ["bin_race", "bin_race_bipoc"]
DISTRICT_KEYS = ["statecode", "countyname", "countyfips", "congressionaldistrict",
                 "statehousedistrict", "statesenatedistrict"]
DISTRICT_RACE_KEYS = DISTRICT_KEYS + RACE_KEYS
# Orders in which voters are dealt to tasks: those of the stored tables.
DISTRICT_ORDER = ["statecode", "congressionaldistrict", "countyname", "countyfips",
                  "statehousedistrict", "statesenatedistrict"]
DETAIL_ORDER = ["statecode", "countyname", "congressionaldistrict", "statehousedistrict",
                "statesenatedistrict"]
# Voters of one task in reports that widen them; a voter can become six pivot rows
# of about a kilobyte each.
VOTERS_PER_TASK = 20_000
# Spark writes a shuffle into up to so many parts row by row; for more, each task
# first gathers its rows in memory (spark.shuffle.sort.bypassMergeThreshold).
PARTS_WRITTEN_AT_ONCE = 200
# The demographic dimensions of the district pivot, in column order.
PIVOT_DIMENSIONS = ["bin_gender", "bin_age", "bin_partyreg", "bin_partisanshippropensity",
                    "bin_votepropensity", "e2020g", "e2022g"]
FACT_KEYS = ["statecode", "countyfips", "congressionaldistrict", "bin_race", "bin_race_bipoc"]


def living_registered(voters: DataFrame) -> DataFrame:
    """Voters known to be alive (deceased false; null is not false) with an
    active or inactive registration, with election participation flags."""
    base = voters.where((F.col("deceased") == F.lit(False))
                        & F.col("voterstatus").isin(*REGISTERED_STATUSES))
    for flag, (state_col, method_col) in ELECTIONS.items():
        base = base.withColumn(flag, participation_flag(state_col, "statecode", method_col))
    return base


def dealt_voters(base: DataFrame, order: Sequence[str], most: int = 1) -> DataFrame:
    """Deal voters to tasks by ranges of ``order``, about ``VOTERS_PER_TASK``
    to each however many there are. Groups that contain all these columns
    then lie in one task each and need no further shuffle.

    Large files are read in large pieces. For more than ``PARTS_WRITTEN_AT_ONCE``
    tasks, voters are spread first, so that no task has to gather a whole piece
    in memory. That moves every voter twice. Reports that hold a voter in less
    memory than the pivot avoid it for longer: their tasks take up to ``most``
    times as many voters."""
    voters = base.count()
    tasks = max(min(math.ceil(voters / VOTERS_PER_TASK), PARTS_WRITTEN_AT_ONCE),
                math.ceil(voters / (most * VOTERS_PER_TASK)),
                base.sparkSession.sparkContext.defaultParallelism)
    if tasks > PARTS_WRITTEN_AT_ONCE:
        # Spark would drop the first of two shuffles in a row; this condition always holds.
        base = base.repartition(PARTS_WRITTEN_AT_ONCE, "dwid").where(F.spark_partition_id() >= 0)
    return base.repartitionByRange(tasks, *order)


def expected_by_class(base: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES,
                      order: Sequence[str] = ()) -> DataFrame:
    """Sum race probabilities per group of ``keys`` and race class: one row
    per group and class (even when the sum is 0 or null). The ``_active``
    and ``_inactive`` measures only sum over voters of that status; a sum
    with nothing to add is null. With ``order``, some of the keys, each task's
    rows come in that order; groups are sorted before they become six rows."""
    status = F.col("voterstatus")
    aggs = []
    for i, (prob, _, _) in enumerate(RACE_PROBABILITY_CLASSES):
        p = F.col(prob)
        for m in measures:
            v = (p if m == "regvoters_tot" else
                 F.when(status == ("active" if m.endswith("_active") else "inactive"), p))
            aggs.append(F.sum(v).alias(f"_{i}_{m}"))
    grouped = base.groupBy(*keys).agg(*aggs)
    if order:
        grouped = grouped.sortWithinPartitions(*order)
    classes = F.array(*[F.struct(F.lit(i).alias("_class"), F.lit(race).alias("bin_race"),
                                 F.lit(bipoc).alias("bin_race_bipoc"))
                        for i, (_, race, bipoc) in enumerate(RACE_PROBABILITY_CLASSES)])
    # Each measure is picked by itself, so that Spark leaves out those that a report drops.
    picked = [F.coalesce(*[F.when(F.col("_class") == i, F.col(f"_{i}_{m}"))
                           for i in range(len(RACE_PROBABILITY_CLASSES))]).alias(m)
              for m in measures]
    return grouped.select("*", F.inline(classes)).select(*keys, *RACE_KEYS, *picked)


def voters_by_race_probability(voters: DataFrame) -> DataFrame:
    """Expected living registered voters per detailed district, demographic
    group and race class (19 keys, nulls grouped together), in the order of
    ``DETAIL_ORDER``, as they are stored."""
    base = dealt_voters(living_registered(voters), DETAIL_ORDER + ["uniqueprecinctcode"], most=2)
    out = expected_by_class(base, DETAIL_KEYS + DEMOGRAPHIC_KEYS, order=DETAIL_ORDER)
    return out.select(*DETAIL_KEYS, *RACE_KEYS, *DEMOGRAPHIC_KEYS, *MEASURES)


def precinct_expected_voters(voters: DataFrame) -> DataFrame:
    """Expected living registered voters per precinct and race class."""
    keys = ["statecode", "uniqueprecinctcode", "precinctname"]
    out = expected_by_class(living_registered(voters), keys, ["regvoters_tot"])
    return out.select(*keys, "bin_race", "regvoters_tot")


def _padded_districts(base: DataFrame, pad: str) -> DataFrame:
    return base.withColumn("congressionaldistrict", pad_code("congressionaldistrict", 2, pad))


def district_race_totals(voters: DataFrame, pad: str = "0") -> DataFrame:
    """Expected registered voters per county, congressional and legislative
    district and race class; district codes left-padded to two characters
    ('7' -> '07') to meet census codes. ``pad=' '`` gives space padding."""
    base = _padded_districts(living_registered(voters), pad)
    return expected_by_class(base, DISTRICT_KEYS).select(*DISTRICT_RACE_KEYS, *MEASURES)


def pivot_domains(voters: DataFrame,
                  dimensions: Sequence[str] = PIVOT_DIMENSIONS) -> DataFrame:
    """Distinct non-null values of each pivot dimension among living
    registered voters, with the column-name part each value gets."""
    order = F.create_map(*[x for i, d in enumerate(dimensions)
                           for x in (F.lit(d), F.lit(i))])
    return (dimension_values(living_registered(voters), dimensions)
            .select("dimension", "value",
                    column_suffix(F.col("dimension"), F.col("value")).alias("column_suffix"))
            .orderBy(order[F.col("dimension")], "value"))


def _district_dimension_rows(voters: DataFrame, pad: str, dimensions: Sequence[str],
                             long: bool = False) -> DataFrame:
    """Per district, dimension combination and race class: the measures. All
    rows of a district lie in one task. With ``long``, each dimension counts by
    itself: its name and non-null value stand in place of the combination."""
    base = dealt_voters(_padded_districts(living_registered(voters), pad), DISTRICT_ORDER,
                        most=5 if long else 1)
    if not long:
        return expected_by_class(base, DISTRICT_KEYS + list(dimensions))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    return expected_by_class(base.select("*", F.inline(pairs)).where(F.col("value").isNotNull()),
                             DISTRICT_KEYS + ["dimension", "value"])


def district_profile_long(voters: DataFrame, pad: str = "0",
                          dimensions: Sequence[str] = PIVOT_DIMENSIONS) -> DataFrame:
    """The district pivot in long form: per district, race class, dimension
    and non-null value, the summed measures."""
    rows = _district_dimension_rows(voters, pad, dimensions, long=True)
    return rows.select(*DISTRICT_RACE_KEYS, "dimension", "value", *MEASURES)


def district_pivot(voters: DataFrame, pad: str = "0",
                   domains: Mapping[str, Sequence[str]] | None = None,
                   dimensions: Sequence[str] = PIVOT_DIMENSIONS) -> DataFrame:
    """Wide demographic profile per district and race class: the three
    measures, then ``<measure>_<dimension>_<value>`` for every measure,
    dimension and observed value (0 where no row matches).

    Value domains are discovered by one bounded job unless given. Rows come
    in the order of state and congressional district, as they are stored.
    """
    if domains is None:
        domains = collect_domains(living_registered(voters), dimensions)
    rows = _district_dimension_rows(voters, pad, dimensions)
    wide = multi_pivot(rows, DISTRICT_RACE_KEYS, MEASURES,
                       {d: domains.get(d, []) for d in dimensions})
    return wide.sortWithinPartitions("statecode", "congressionaldistrict")


def _voter_groups(per_district: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return sum_measures(per_district, FACT_KEYS, metrics)


def registration_fact_core(cvap_district: DataFrame, voters: DataFrame,
                           pad: str = "0") -> DataFrame:
    """Apportioned census population beside expected registered voters per
    (state, county, district, race class). Census rows drive the join: voter
    groups without census rows are dropped; census rows without voters get
    null voter columns."""
    voters_v = _voter_groups(district_race_totals(voters, pad), MEASURES)
    return join_on_fields(cvap_district, voters_v, FACT_KEYS, how="left")


def registration_fact(cvap_district: DataFrame, pivot: DataFrame) -> DataFrame:
    """Census population beside every district-pivot metric summed to
    (state, county FIPS, district, race class)."""
    metrics = metric_columns(pivot, DISTRICT_RACE_KEYS)
    return join_on_fields(cvap_district, _voter_groups(pivot, metrics), FACT_KEYS, how="left")


def registration_fact_from_voters(cvap_district: DataFrame, voters: DataFrame,
                                  pad: str = "0",
                                  domains: Mapping[str, Sequence[str]] | None = None,
                                  dimensions: Sequence[str] = PIVOT_DIMENSIONS) -> DataFrame:
    """:func:`registration_fact` without building the district pivot first:
    the voter metrics are pivoted directly at the fact table's grain, which
    gives the same sums from far fewer rows."""
    if domains is None:
        domains = collect_domains(living_registered(voters), dimensions)
    grain = [k for k in FACT_KEYS if k not in RACE_KEYS]
    rows = expected_by_class(_padded_districts(living_registered(voters), pad),
                             grain + list(dimensions))
    voters_v = multi_pivot(rows, FACT_KEYS, MEASURES, {d: domains.get(d, []) for d in dimensions})
    return join_on_fields(cvap_district, voters_v, FACT_KEYS, how="left")


def registration_rate_by_district(core: DataFrame) -> DataFrame:
    """Expected registered voters over CVAP per state, district and race
    (null when either side is null or CVAP is 0; rates above 1 are kept)."""
    out = (core.where(F.col("congressionaldistrict").isNotNull())
           .groupBy("statecode", "congressionaldistrict", "bin_race")
           .agg(F.sum("cvap_est").alias("cvap_est"),
                F.sum("regvoters_tot").alias("regvoters_tot")))
    return out.withColumn("registration_rate",
                          F.when(F.col("cvap_est") != 0,
                                 F.col("regvoters_tot") / F.col("cvap_est")))
