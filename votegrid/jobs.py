"""One entry point per report: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the raw tables it needs from ``tables_dir`` (one
``<table>.parquet`` each) and returns the report as a lazy DataFrame; jobs
that store or publish results write them under the session's shared
working folder (see :mod:`votegrid.session`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votegrid.functions.columns import participation_flag
from votegrid.operators.changes import table_changes
from votegrid.plans import (canvass, census, checks, crosstab, estimates, extracts, fieldwork,
                            followup, lists, registration, tracker)
from votegrid.session import run_folder, stable_folder
from votegrid.sources import seeds
from votegrid.sources.sinks import (content_stamp, input_stamp, is_single_file, materialize_table, read_stored,
                                    stored_bucketed, stored_versions)
from votegrid.sources.tables import SCHEMAS, read_table, table_path
from votegrid.streaming import contact_stream as cs


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --- crosstab ---------------------------------------------------------------

def voter_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.voter_crosstab(*_t(spark, tables_dir, "voters", "voter_districts",
                                       "vote_history"))


def voter_crosstab_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.voter_crosstab(*_t(spark, tables_dir, "voters", "voter_districts",
                                       "vote_history"), by_state=True)


def approx_voter_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosstab.approx_voter_crosstab(*_t(spark, tables_dir, "voters",
                                              "voter_districts", "vote_history"))


# --- canvass ----------------------------------------------------------------


# The as-of date of the canvass reports, unless a job is given another.
CANVASS_AS_OF = "2022-11-01"


def turf_universe_counts(spark, tables_dir):
    return canvass.universe_counts(*_t(spark, tables_dir, "canvass_universe",
                                       "precinct_districts"))


def turf_attempt_counts(spark, tables_dir):
    return canvass.attempt_counts(*_t(spark, tables_dir, "contact_attempts"))


def turf_door_knocks(spark, tables_dir, as_of=CANVASS_AS_OF):
    u, p, a = _t(spark, tables_dir, "canvass_universe", "precinct_districts",
                 "contact_attempts")
    return canvass.door_knocks(u, p, a, as_of=as_of)


def turf_saturation(spark, tables_dir, as_of=CANVASS_AS_OF):
    u, p, a = _t(spark, tables_dir, "canvass_universe", "precinct_districts",
                 "contact_attempts")
    return canvass.turf_saturation(u, p, a, as_of=as_of)


def turf_saturation_by_region(spark, tables_dir, as_of=CANVASS_AS_OF):
    u, p, a = _t(spark, tables_dir, "canvass_universe", "precinct_districts",
                 "contact_attempts")
    return canvass.turf_saturation(u, p, a, as_of=as_of, match_region=True)


def turf_passes(spark, tables_dir):
    return canvass.turf_passes(*_t(spark, tables_dir, "contact_attempts"))


def universes_by_state(spark, tables_dir):
    return canvass.universes_by_state(*_t(spark, tables_dir, "canvass_universe",
                                          "universe_plan"))


def precinct_saturation(spark, tables_dir):
    return canvass.precinct_saturation(*_t(spark, tables_dir, "canvass_universe",
                                           "contact_attempts"))


def daily_door_progress(spark, tables_dir):
    return canvass.daily_door_progress(*_t(spark, tables_dir, "contact_attempts"))


def precinct_hourly_knocks(spark, tables_dir, as_of=CANVASS_AS_OF):
    u, a = _t(spark, tables_dir, "canvass_universe", "contact_attempts")
    return canvass.precinct_hourly_knocks(u, a, as_of=as_of)


def approx_people_attempted(spark, tables_dir):
    return canvass.approx_people_attempted(*_t(spark, tables_dir, "contact_attempts"))


def contact_repeat_audit(spark, tables_dir):
    return canvass.contact_repeat_audit(*_t(spark, tables_dir, "contact_attempts"))


def attempts_outside_universe(spark, tables_dir):
    return canvass.attempts_outside_universe(*_t(spark, tables_dir, "contact_attempts",
                                                 "canvass_universe"))


def universe_precincts_unmatched(spark, tables_dir):
    return canvass.universe_precincts_unmatched(*_t(spark, tables_dir, "canvass_universe",
                                                    "precinct_districts"))


# --- census mart --------------------------------------------------------------

def _mart_folder(spark: SparkSession, tables_dir: str) -> str:
    """Stored mart tables of one input folder, replaced by each rebuild."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_folder(spark, f"mart-{digest}")


def _store(spark: SparkSession, tables_dir: str, name: str, df: DataFrame,
           sort_by=(), key=()) -> DataFrame:
    path = f"{_mart_folder(spark, tables_dir)}/{name}"
    materialize_table(df, path, sort_by=sort_by, key=key)
    return read_stored(spark, path)


def _counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county lookup with every code kept as text."""
    raw = read_table(spark, tables_dir, "fips_counties")
    return raw.select(*[F.col(f.name).cast("string") for f in SCHEMAS["fips_counties"].fields])


def _block_cw(spark, tables_dir, states=census.DEFAULT_STATE_FIPS):
    return census.block_crosswalk(census_blocks(spark, tables_dir, states),
                                  _counties(spark, tables_dir))


def _bg_cw(spark, tables_dir):
    return census.blockgroup_crosswalk(_block_cw(spark, tables_dir))


def _cvap_race(spark, tables_dir):
    return census.cvap_by_race(read_table(spark, tables_dir, "cvap_lines"))


def _cvap_district(spark, tables_dir):
    return census.cvap_by_district(_cvap_race(spark, tables_dir), _bg_cw(spark, tables_dir))


def _voters(spark, tables_dir):
    return read_table(spark, tables_dir, "voters")


def census_blocks(spark, tables_dir, states=census.DEFAULT_STATE_FIPS):
    return census.census_blocks(read_table(spark, tables_dir, "block_districts"), states)


def block_crosswalk(spark, tables_dir):
    return _store(spark, tables_dir, "block_crosswalk", _block_cw(spark, tables_dir),
                  *checks.MART_LAYOUT["block_crosswalk"])


def blockgroup_crosswalk(spark, tables_dir):
    return _store(spark, tables_dir, "blockgroup_crosswalk", _bg_cw(spark, tables_dir),
                  *checks.MART_LAYOUT["blockgroup_crosswalk"])


def cvap_by_race(spark, tables_dir):
    return _store(spark, tables_dir, "cvap_by_race", _cvap_race(spark, tables_dir),
                  *checks.MART_LAYOUT["cvap_by_race"])


def cvap_by_district(spark, tables_dir):
    return _store(spark, tables_dir, "cvap_by_district", _cvap_district(spark, tables_dir),
                  *checks.MART_LAYOUT["cvap_by_district"])


def apportion_population_loss(spark, tables_dir):
    return census.apportion_population_loss(_cvap_race(spark, tables_dir),
                                            _bg_cw(spark, tables_dir))


def blockgroup_split_summary(spark, tables_dir):
    return census.blockgroup_split_summary(_bg_cw(spark, tables_dir))


def block_id_format_check(spark, tables_dir):
    return census.block_id_format_check(read_table(spark, tables_dir, "block_districts"))


def county_lookup_width_check(spark, tables_dir):
    return census.county_lookup_width_check(read_table(spark, tables_dir, "fips_counties"))


def voters_by_race_probability(spark, tables_dir):
    return _store(spark, tables_dir, "voters_by_race_probability",
                  registration.voters_by_race_probability(_voters(spark, tables_dir)),
                  *checks.MART_LAYOUT["voters_by_race_probability"])


def precinct_expected_voters(spark, tables_dir):
    return registration.precinct_expected_voters(_voters(spark, tables_dir))


def district_race_totals(spark, tables_dir):
    return registration.district_race_totals(_voters(spark, tables_dir))


def pivot_domains(spark, tables_dir):
    return registration.pivot_domains(_voters(spark, tables_dir))


def district_profile_long(spark, tables_dir):
    return registration.district_profile_long(_voters(spark, tables_dir))


def district_pivot(spark, tables_dir):
    return _store(spark, tables_dir, "district_pivot",
                  registration.district_pivot(_voters(spark, tables_dir)),
                  *checks.MART_LAYOUT["district_pivot"])


def registration_fact_core(spark, tables_dir):
    core = registration.registration_fact_core(_cvap_district(spark, tables_dir),
                                               _voters(spark, tables_dir))
    return _store(spark, tables_dir, "registration_fact_core", core,
                  *checks.MART_LAYOUT["registration_fact"])


def registration_fact(spark, tables_dir):
    fact = registration.registration_fact_from_voters(_cvap_district(spark, tables_dir),
                                                      _voters(spark, tables_dir))
    return _store(spark, tables_dir, "registration_fact", fact,
                  *checks.MART_LAYOUT["registration_fact"])


def registration_rate_by_district(spark, tables_dir):
    core = registration.registration_fact_core(_cvap_district(spark, tables_dir),
                                               _voters(spark, tables_dir))
    return registration.registration_rate_by_district(core)


# --- mart assertions ----------------------------------------------------------
# Each rule is an aggregation of its own, so a model is stored once and the
# rules read the stored copy.

def block_crosswalk_checks(spark, tables_dir):
    return checks.block_crosswalk_checks(block_crosswalk(spark, tables_dir))


def blockgroup_crosswalk_checks(spark, tables_dir):
    return checks.blockgroup_crosswalk_checks(blockgroup_crosswalk(spark, tables_dir))


def cvap_by_race_checks(spark, tables_dir):
    return checks.cvap_by_race_checks(_cvap_race(spark, tables_dir),
                                      read_table(spark, tables_dir, "cvap_lines"))


def cvap_by_district_checks(spark, tables_dir):
    return checks.cvap_by_district_checks(cvap_by_district(spark, tables_dir),
                                          cvap_by_race(spark, tables_dir))


def race_probability_checks(spark, tables_dir):
    v = _voters(spark, tables_dir)
    return checks.race_probability_checks(registration.voters_by_race_probability(v), v)


def district_pivot_checks(spark, tables_dir):
    v = _voters(spark, tables_dir)
    return checks.district_pivot_checks(registration.district_race_totals(v),
                                        registration.voters_by_race_probability(v), v)


def registration_fact_checks(spark, tables_dir):
    return checks.registration_fact_checks(registration_fact_core(spark, tables_dir),
                                           cvap_by_district(spark, tables_dir))


def _build(spark, tables_dir, target):
    return checks.build_mart(spark, read_table(spark, tables_dir, "block_districts"),
                             _counties(spark, tables_dir),
                             read_table(spark, tables_dir, "cvap_lines"),
                             _voters(spark, tables_dir), target)


def mart_quality_report(spark, tables_dir):
    target = _mart_folder(spark, tables_dir)
    mart, _ = _build(spark, tables_dir, target)
    report = checks.mart_quality_report(mart, read_table(spark, tables_dir, "cvap_lines"),
                                        _voters(spark, tables_dir))
    path = f"{target}/mart_quality_report"
    materialize_table(report.coalesce(1), path)
    return read_stored(spark, path)


def census_mart_build(spark, tables_dir):
    """Build the mart; one row per stored table, in build order, with its row
    count and its failed assertions."""
    target = _mart_folder(spark, tables_dir)
    mart, rows = _build(spark, tables_dir, target)
    report = checks.mart_quality_report(mart, read_table(spark, tables_dir, "cvap_lines"),
                                        _voters(spark, tables_dir))
    materialize_table(report.coalesce(1), f"{target}/mart_quality_report")
    stored = read_stored(spark, f"{target}/mart_quality_report")
    failed = stored.groupBy("model").agg(F.count(F.lit(1)).alias("rules"),
                                         F.count_if(~F.col("passed")).alias("failed_rules"))
    manifest = spark.createDataFrame(
        [(i + 1, name, n, f"{target}/{name}") for i, (name, n) in enumerate(rows.items())],
        "step int, table string, rows bigint, path string")
    return (manifest.join(failed, manifest["table"] == failed["model"], "left")
            .select("step", "table", "rows",
                    F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"),
                    F.coalesce("failed_rules", F.lit(0)).cast("bigint").alias("failed_rules"),
                    "path")
            .orderBy("step"))


# --- lists, extracts and the tracker refresh ------------------------------------

def _reports_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return stable_folder(spark, f"reports-{digest}/{name}")


def threshold_lists(spark, tables_dir):
    return lists.threshold_lists(read_table(spark, tables_dir, "canvass_universe"))


def threshold_list_export(spark, tables_dir):
    return lists.export_threshold_lists(spark, read_table(spark, tables_dir, "canvass_universe"),
                                        _reports_folder(spark, tables_dir, "upload-lists"))


def approx_score_quantiles(spark, tables_dir):
    return lists.approx_score_quantiles(read_table(spark, tables_dir, "canvass_universe"))


def table_extract(spark, tables_dir):
    return extracts.table_extract(read_table(spark, tables_dir, "precinct_districts"),
                                  _reports_folder(spark, tables_dir, "extracts"),
                                  "precinct_districts", n=10)


# Door attempts and people reached per state, as a warehouse query with
# bound parameters.
DOOR_ATTEMPTS_BY_STATE_SQL = """
SELECT statecode,
       count(DISTINCT avccid) AS door_attempts,
       count(DISTINCT dwid) AS people_attempted
FROM {attempts}
WHERE array_contains(:door_types, contacttypeid) AND datecanvassed >= :start
GROUP BY statecode
"""


def warehouse_query_extract(spark, tables_dir):
    params = {"door_types": F.array(*[F.lit(t) for t in canvass.DOOR_CONTACT_TYPES]),
              "start": F.lit(dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc))}
    return extracts.warehouse_extract(spark, DOOR_ATTEMPTS_BY_STATE_SQL,
                                      _reports_folder(spark, tables_dir, "extracts"),
                                      "door_attempts_by_state", params,
                                      {"attempts": read_table(spark, tables_dir, "contact_attempts")})


def turf_tracker_refresh(spark, tables_dir, as_of=CANVASS_AS_OF):
    """Refresh the three tracker tabs; return the stored saturation tab."""
    u, p, a, plan = _t(spark, tables_dir, "canvass_universe", "precinct_districts",
                       "contact_attempts", "universe_plan")
    target = _reports_folder(spark, tables_dir, "turf-tracker")
    tracker.refresh_turf_tracker(u, p, a, plan, target, as_of=as_of)
    return (read_stored(spark, f"{target}/{tracker.SATURATION_TAB}")
            .orderBy(*[F.asc_nulls_last(c) for c in ("state", "region", "uniqueprecinctcode")]))


# --- streaming ------------------------------------------------------------------

# Files of the contact log taken in one batch.
FILES_PER_BATCH = 100


def _contact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact log of ``tables_dir`` as a stream: the table's folder, or,
    when the table is a single file, its parent folder filtered to it."""
    path = table_path(tables_dir, "contact_attempts")
    if is_single_file(spark, path):
        return cs.contact_log_stream(spark, tables_dir, os.path.basename(path), FILES_PER_BATCH)
    return cs.contact_log_stream(spark, path, None, FILES_PER_BATCH)


def _stream_folder(spark: SparkSession, tables_dir: str, name: str, *tables: str) -> str:
    """Where a stream job keeps its progress and results: the same folder on
    every call, so that a call continues where the last one ended.

    A contact log that only gains files keeps its folder. One that is a single file
    starts anew when the file is replaced, since a stream never reads a known
    file again, and so does every job when one of the other ``tables`` changes."""
    stamps = [input_stamp(spark, table_path(tables_dir, "contact_attempts")),
              *(content_stamp(spark, table_path(tables_dir, t)) for t in tables)]
    digest = hashlib.sha1("|".join(stamps).encode()).hexdigest()[:12]
    return stable_folder(spark, f"streams/{name}-{digest}")


def _once(spark: SparkSession, path: str, build) -> DataFrame:
    """The table stored at ``path``, built on the first call only."""
    if not stored_versions(spark, path):
        materialize_table(build(), path)
    return read_stored(spark, path)


def contact_log_ingest(spark, tables_dir):
    run = _stream_folder(spark, tables_dir, "ingest")
    cs.ingest_contact_log(_contact_log(spark, tables_dir), f"{run}/table", f"{run}/progress")
    return spark.read.parquet(f"{run}/table")


def _keep_current(spark, run, counts, report, keep=cs.keep_report_current):
    keep(counts, report, f"{run}/report", f"{run}/progress")
    return read_stored(spark, f"{run}/report")


def turf_attempt_counts_stream(spark, tables_dir):
    counts = cs.fact_counts(cs.attempt_facts(_contact_log(spark, tables_dir)))
    return _keep_current(spark, _stream_folder(spark, tables_dir, "attempt-counts"), counts,
                         cs.attempt_counts_from)


def _people(spark: SparkSession, run: str, build) -> DataFrame:
    """The stored side of a stream-static join on (state, person), bucketed
    like the stream's shuffle so micro-batches never reshuffle it."""
    buckets = spark.sparkContext.defaultParallelism
    name = f"people_{hashlib.sha1(run.encode()).hexdigest()[:12]}_{buckets}"
    return stored_bucketed(spark, build, name, f"{run}/people-{buckets}", ["statecode", "dwid"],
                           buckets)


def _knocks_so_far(spark, tables_dir, run, as_of):
    """The door-knock report of ``as_of``, after taking in what the log has gained."""
    u, p = _t(spark, tables_dir, "canvass_universe", "precinct_districts")
    people = _people(spark, run, lambda: cs.knock_people(u, p))
    doors = _once(spark, f"{run}/doors", lambda: cs.universe_doors(people))
    cs.append_rows(cs.door_hours(_contact_log(spark, tables_dir), people), f"{run}/door-hours",
                   f"{run}/door-progress")
    return cs.door_knocks_as_of(spark.read.parquet(f"{run}/door-hours"), doors, as_of)


def turf_door_knocks_stream(spark, tables_dir, as_of=CANVASS_AS_OF):
    run = _stream_folder(spark, tables_dir, "door-knocks", "canvass_universe", "precinct_districts")
    materialize_table(_knocks_so_far(spark, tables_dir, run, as_of), f"{run}/report")
    return read_stored(spark, f"{run}/report")


def turf_saturation_stream(spark, tables_dir, as_of=CANVASS_AS_OF):
    run = _stream_folder(spark, tables_dir, "saturation", "canvass_universe", "precinct_districts")
    knocks = _knocks_so_far(spark, tables_dir, run, as_of)
    u, p = _t(spark, tables_dir, "canvass_universe", "precinct_districts")
    univ = _once(spark, f"{run}/universe-counts", lambda: canvass.universe_counts(u, p))
    attempted = _keep_current(spark, f"{run}/attempts", cs.fact_counts(cs.attempt_facts(
        _contact_log(spark, tables_dir))), cs.attempt_counts_from)
    materialize_table(canvass.combine_saturation(univ, attempted, knocks), f"{run}/report")
    return read_stored(spark, f"{run}/report").orderBy(
        *[F.asc_nulls_last(c) for c in ("state", "region", "uniqueprecinctcode")])


def turf_passes_stream(spark, tables_dir):
    return _keep_current(spark, _stream_folder(spark, tables_dir, "person-passes"),
                         cs.pass_counts(_contact_log(spark, tables_dir)), cs.passes_from,
                         cs.keep_people_report_current).orderBy(
        *[F.asc_nulls_last(k) for k in ("statecode", "region", "uniqueprecinctcode")])


def daily_door_progress_stream(spark, tables_dir):
    return _keep_current(spark, _stream_folder(spark, tables_dir, "person-days"),
                         cs.day_counts(_contact_log(spark, tables_dir)), canvass.daily_progress_from,
                         cs.keep_people_report_current)


# Door attempts loaded later than this after their hour's end are dropped from
# the hourly knocks; about one in twenty is.
HOURLY_KNOCK_LATENESS_HOURS = 24


def hourly_knocks_watermarked(spark, tables_dir):
    """Hourly door knocks per precinct. Hours within the allowance of the log's
    end are not closed yet and appear when more of the log has arrived."""
    run = _stream_folder(spark, tables_dir, "hourly-knocks", "canvass_universe")
    u = read_table(spark, tables_dir, "canvass_universe")
    households = _people(spark, run, lambda: canvass.canvassable(u)
                         .where(F.col("van_door_hhid").isNotNull())
                         .select("statecode", "uniqueprecinctcode", "dwid", "van_door_hhid"))
    hourly = cs.hourly_knocks_watermarked(_contact_log(spark, tables_dir), households,
                                          HOURLY_KNOCK_LATENESS_HOURS)
    writer = hourly.writeStream.format("parquet").outputMode("append").option(
        "path", f"{run}/report")
    cs.run_available(writer, f"{run}/progress")
    return spark.read.parquet(f"{run}/report")


# --- further reports ----------------------------------------------------------

def cvap_moe_by_district(spark, tables_dir):
    return census.cvap_moe_by_district(read_table(spark, tables_dir, "cvap_lines"),
                                       _bg_cw(spark, tables_dir))


def turf_saturation_rates(spark, tables_dir, as_of=CANVASS_AS_OF):
    u, p, a = _t(spark, tables_dir, "canvass_universe", "precinct_districts",
                 "contact_attempts")
    return canvass.turf_saturation_rates(u, p, a, as_of=as_of)


# --- follow-up ----------------------------------------------------------------

def precinct_pass_gaps(spark, tables_dir):
    return followup.precinct_pass_gaps(*_t(spark, tables_dir, "canvass_universe",
                                           "contact_attempts"))


def turnout_by_contact(spark, tables_dir):
    return followup.turnout_by_contact(*_t(spark, tables_dir, "canvass_universe",
                                           "contact_attempts", "voters"))


def canvasser_productivity(spark, tables_dir):
    return followup.canvasser_productivity(*_t(spark, tables_dir, "canvass_shifts",
                                               "shift_contacts", "contact_attempts",
                                               "canvass_universe"))


def district_assignment_audit(spark, tables_dir):
    return followup.district_assignment_audit(*_t(spark, tables_dir, "voters", "block_precincts",
                                                  "block_districts"))


def registration_gap_by_precinct(spark, tables_dir):
    return followup.registration_gap_by_precinct(_cvap_race(spark, tables_dir),
                                                 *_t(spark, tables_dir, "block_precincts", "voters"))


def turnout_dropoff_by_district(spark, tables_dir):
    return followup.turnout_dropoff_by_district(_voters(spark, tables_dir))


# --- field work ---------------------------------------------------------------

def attempts_on_shift(spark, tables_dir):
    return fieldwork.attempts_on_shift(*_t(spark, tables_dir, "contact_attempts", "shift_contacts",
                                           "canvass_shifts"))


def canvass_sessions(spark, tables_dir):
    return fieldwork.canvass_sessions(*_t(spark, tables_dir, "contact_attempts", "shift_contacts",
                                          "canvass_shifts"))


def time_to_next_pass(spark, tables_dir, as_of=CANVASS_AS_OF):
    return fieldwork.time_to_next_pass(*_t(spark, tables_dir, "contact_attempts"), as_of=as_of)


REACH_WINDOWS = (("2022-01-01", "2022-11-08"), ("2022-09-01", "2022-09-30"), ("2022-10-01", "2022-10-31"))


def people_reached_between(spark, tables_dir, windows=REACH_WINDOWS):
    """Summaries are stored anew by each call; other windows can be answered from them."""
    daily = _store(spark, tables_dir, "daily_people",
                   fieldwork.daily_people(*_t(spark, tables_dir, "contact_attempts", "voters")))
    return fieldwork.people_reached_between(daily, windows)


# --- estimates ----------------------------------------------------------------

def contact_effect_matched(spark, tables_dir):
    return estimates.contact_effect_matched(*_t(spark, tables_dir, "canvass_universe",
                                                "contact_attempts", "voters"))


def district_race_raked(spark, tables_dir):
    return estimates.district_race_raked(_cvap_district(spark, tables_dir),
                                         registration.district_race_totals(_voters(spark, tables_dir)))


def expected_voters_interval(spark, tables_dir):
    return estimates.expected_voters_interval(_voters(spark, tables_dir))


def turnout_score(spark, tables_dir):
    return estimates.turnout_score(*_t(spark, tables_dir, "voters", "vote_history"))


# --- versions and deliveries --------------------------------------------------

def mart_changes(spark, tables_dir):
    """What changed from the district totals of 2020's voters to those of 2022's."""
    voters = _voters(spark, tables_dir)
    old, new = (_store(spark, tables_dir, f"district_race_totals_{year}", registration.district_race_totals(
        voters.where(participation_flag(f"e{year}gst", "statecode", f"e{year}gvm") == "voted")))
        for year in (2020, 2022))
    return table_changes(old, new, registration.DISTRICT_RACE_KEYS, registration.MEASURES)


def county_lookup_seed(spark, tables_dir):
    """The county lookup, delivered as CSV and stored under its declared types."""
    delivered = run_folder(spark, "deliveries/fips_counties")
    seeds.write_seed(_counties(spark, tables_dir), delivered)
    return _store(spark, tables_dir, "fips_counties", seeds.read_typed_seed(spark, delivered))
