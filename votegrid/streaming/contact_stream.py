"""The contact log as a stream, and the canvass reports kept current from it.

Every query here reads the log with its declared schema, keeps its
progress and state under a checkpoint folder, and can be stopped and
restarted at any point: a restart resumes from the last committed batch and
never counts a row twice.

Shapes used:

* **Exact distinct counts** (people attempted) are "facts then counts": each attempt becomes one ``(group, cell, item)``
  fact per cell it satisfies; a streaming de-duplication keeps each fact
  once (state keyed by the fact, spread over all tasks); a streaming count
  per ``(group, cell)`` follows. In complete output mode each trigger emits
  the whole count table, which is one row per precinct and cell, so the
  stored report is simply replaced - replays of a batch are harmless.
* **Door knocks** depend on the report's date, which moves. The stream appends
  each household and hour once; the report of any date is built from those.
* **Passes and contact days** are counted per person in the stream. A batch
  writes the counts of the people it changed; as counts only grow, a person's
  largest one is current. The per-precinct and per-day reports are built from
  those exactly as the batch reports build theirs.
* Re-delivered copies of a contact are removed first by a de-duplication
  on the contact id, whose state lives in the RocksDB state store.

The state stores have no watermark-based eviction: the log's arrival times
are not ordered enough to bound them safely, and a dropped row would be a
wrong count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votegrid.functions.columns import null_default, utc_date, utc_hour, utc_today
from votegrid.plans import canvass
from votegrid.plans.canvass import (CANVASS_START, DOOR_CONTACT_TYPES, PASS_COLUMNS,
                                    PASS_LEVELS, RACE_BIN_CELLS)
from votegrid.sources.sinks import materialize_table, read_stored, stored_versions
from votegrid.sources.tables import read_stream

FACT_KEYS = ["family", "statecode", "region", "uniqueprecinctcode"]
DOOR_KEYS = ["statecode", "uniqueprecinctcode", "van_door_hhid"]
KNOCK_COLUMNS = ["uni_knocks", "uni_doors_ever_knocked"]


def contact_log_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The contact log files under folder ``source`` as a stream with the
    declared schema, in file arrival order."""
    return read_stream(spark, source, "contact_attempts", file_glob, max_files_per_trigger)


def run_available(query_writer, checkpoint: str, state_partitions: int | None = None):
    """Process everything available now, in as many batches as the source's
    rate limit gives, then stop. Progress is committed per batch under
    ``checkpoint``, so rerunning later continues where this run ended.

    A stateful query keeps its number of state partitions from its first
    run; ``state_partitions`` (default: the cluster's default parallelism)
    sets it for a new checkpoint without changing the caller's session.
    """
    spark = SparkSession.active()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    parts = state_partitions or spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(parts))
    try:
        q = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    finally:
        spark.conf.set(key, previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# --- ingest -------------------------------------------------------------------

def ingest_contact_log(stream: DataFrame, table_path: str, checkpoint: str):
    """Append each contact attempt once to the Parquet table at
    ``table_path``. Copies are dropped by contact id."""
    return append_rows(stream.dropDuplicates(["avccid"]), table_path, checkpoint)


# --- facts and counts -----------------------------------------------------------

def _facts(rows: DataFrame, family: str, cells: Sequence[tuple[str, Column | None, Column]],
           region: Column) -> DataFrame:
    """One row per (attempt, satisfied cell): family, group keys, cell, item."""
    options = [F.when(pred, F.struct(F.lit(name).alias("cell"), item.cast("string").alias("item")))
               if pred is not None else
               F.struct(F.lit(name).alias("cell"), item.cast("string").alias("item"))
               for name, pred, item in cells]
    return rows.select(F.lit(family).alias("family"), "statecode",
                       region.cast("string").alias("region"), "uniqueprecinctcode",
                       F.inline(F.array_compact(F.array(*options))))


def attempt_facts(stream: DataFrame, start: str = CANVASS_START,
                  door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Facts behind the attempted-people counts: canvassable door attempts
    since ``start``, per attempt's state, region and precinct."""
    rows = canvass.door_attempts(stream, start, None, door_types).where(
        F.col("is_canvassable") == 1)
    person = F.col("dwid")
    cells = [("ppl_attempted", None, person)]
    cells += [(f"{name}_attempts", F.col(col) == value, person)
              for name, (col, value) in RACE_BIN_CELLS.items()]
    return _facts(rows, "attempts", cells, F.col("region"))


def knock_people(universe: DataFrame, precincts: DataFrame) -> DataFrame:
    """Canvassable universe people of known precincts: the stored side of
    the knock join."""
    known = precincts.select("statecode", "uniqueprecinctcode").distinct()
    return (canvass.canvassable(universe)
            .join(known, ["statecode", "uniqueprecinctcode"], "inner")
            .select("statecode", "uniqueprecinctcode", "dwid", "van_door_hhid"))


def door_hours(stream: DataFrame, people: DataFrame, start: str = CANVASS_START,
               door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Each universe household and UTC hour in which it was tried, once, and the
    first report date that includes it (``since``).

    Reports count attempts up to midnight of their date, so what an hour adds
    does not change when the date moves on."""
    at = F.col("datecanvassed")
    since = F.date_add(utc_date(at - F.make_dt_interval(secs=F.lit(0.000001))), 1)
    rows = (canvass.door_attempts(stream.drop("uniqueprecinctcode"), start, None, door_types)
            .select("statecode", "dwid", utc_hour(at).alias("hour"), since.alias("since"))
            .join(people, ["statecode", "dwid"], "inner")
            .where(F.col("van_door_hhid").isNotNull()))
    return rows.select(*DOOR_KEYS, "hour", "since").dropDuplicates()


def door_knocks_as_of(hours: DataFrame, doors: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """The door-knock report of a date (default today) from stored door hours;
    precincts without knocks yet show 0."""
    end = F.lit(str(as_of if as_of is not None else utc_today())).cast("date")
    knocked = (hours.where(F.col("since") <= end).groupBy(*DOOR_KEYS)
               .agg(F.count_distinct("hour").alias("_hours"))
               .groupBy("statecode", "uniqueprecinctcode")
               .agg(F.sum("_hours").alias("uni_knocks"), F.count(F.lit(1)).alias("uni_doors_ever_knocked")))
    return (doors.join(knocked, ["statecode", "uniqueprecinctcode"], "left")
            .select("statecode", "uniqueprecinctcode", "uni_doors",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in KNOCK_COLUMNS]))


def append_rows(rows: DataFrame, table_path: str, checkpoint: str):
    """Append what the stream has now to the Parquet table at ``table_path``.
    The file sink commits each batch's files atomically in its own log, so
    readers never see a partial batch and a restarted batch is not written twice."""
    return run_available(rows.writeStream.format("parquet").outputMode("append")
                         .option("path", table_path), checkpoint)


def fact_counts(facts: DataFrame) -> DataFrame:
    """Distinct items per (family, group, cell): de-duplicate facts, count."""
    return facts.dropDuplicates([*FACT_KEYS, "cell", "item"]).groupBy(*FACT_KEYS, "cell").agg(
        F.count(F.lit(1)).alias("n"))


def pivot_counts(counts: DataFrame, family: str, keys: Sequence[str],
                 cells: Sequence[str]) -> DataFrame:
    """One row per group of a family, one column per cell, 0 when empty."""
    return (counts.where(F.col("family") == family).groupBy(*keys)
            .agg(*[F.coalesce(F.sum(F.when(F.col("cell") == c, F.col("n"))), F.lit(0))
                   .cast("bigint").alias(c) for c in cells]))


ATTEMPT_COLUMNS = ["ppl_attempted"] + [f"{n}_attempts" for n in RACE_BIN_CELLS]


def attempt_counts_from(counts: DataFrame) -> DataFrame:
    return pivot_counts(counts, "attempts", ["statecode", "region", "uniqueprecinctcode"],
                        ATTEMPT_COLUMNS)


def universe_doors(people: DataFrame) -> DataFrame:
    return people.groupBy("statecode", "uniqueprecinctcode").agg(
        F.count_distinct("van_door_hhid").alias("uni_doors"))


def keep_report_current(counts: DataFrame, report: Callable[[DataFrame], DataFrame],
                        target: str, checkpoint: str):
    """Run the count query; after every batch store all current counts next
    to ``target`` (``<target>_counts``) and replace the report at ``target``
    with ``report(stored counts)``. Building the report from the stored
    counts keeps each batch's plan short, and a replayed batch rewrites the
    same content."""
    counts_path = f"{target.rstrip('/')}_counts"

    def replace(batch: DataFrame, epoch: int) -> None:
        materialize_table(batch, counts_path)
        materialize_table(report(read_stored(batch.sparkSession, counts_path)), target)
    writer = counts.writeStream.outputMode("complete").foreachBatch(replace)
    return run_available(writer, checkpoint)


# --- counts per person --------------------------------------------------------

# After so many batches, the counts that are still current are written together.
BATCHES_TOGETHER = 100


def keep_people_report_current(counts: DataFrame, report: Callable[[DataFrame], DataFrame],
                               target: str, checkpoint: str):
    """Like :func:`keep_report_current`, for counts ``n`` of people, which only grow.

    A batch adds the counts that it changed to ``<target>_changes`` instead of
    writing everybody's again. Now and then all current counts are stored at
    ``<target>_people``, so that readers need only the changes since. A
    replayed batch adds the same counts once more, which changes no maximum."""
    keys = [c for c in counts.columns if c != "n"]

    def current(spark: SparkSession, span: int) -> DataFrame:
        rows = spark.read.schema(counts.schema).parquet(f"{target}_changes/{span}")
        if stored_versions(spark, f"{target}_people"):
            rows = rows.unionByName(read_stored(spark, f"{target}_people"))
        return rows.groupBy(*keys).agg(F.max("n").alias("n"))

    def add(batch: DataFrame, epoch: int) -> None:
        spark, span = batch.sparkSession, epoch // BATCHES_TOGETHER
        if span and epoch % BATCHES_TOGETHER == 0:
            materialize_table(current(spark, span - 1), f"{target}_people")
        batch.write.mode("append").parquet(f"{target}_changes/{span}")
        materialize_table(report(current(spark, span)), target)
    return run_available(counts.writeStream.outputMode("update").foreachBatch(add), checkpoint)


def pass_counts(stream: DataFrame, start: str = CANVASS_START,
                door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Distinct door attempts per state, region, precinct and person."""
    rows = (canvass.door_attempts(stream, start, None, door_types)
            .where((F.col("is_canvassable") == 1) & F.col("uniqueprecinctcode").isNotNull())
            .dropDuplicates(["avccid"]))
    return (rows.groupBy("statecode", "region", "uniqueprecinctcode", "dwid")
            .agg(F.count(F.lit(1)).alias("n")))


def passes_from(counts: DataFrame) -> DataFrame:
    """The passes summary. A region named 'N/A' is shown like a missing one; a
    person in both reaches the levels of the larger count."""
    keys = ["statecode", "region", "uniqueprecinctcode"]
    people = (counts.withColumn("region", null_default("region"))
              .groupBy(*keys, "dwid").agg(F.max("n").alias("n")))
    return people.groupBy(*keys).agg(*(F.count_if(F.col("n") >= level).alias(name)
                                       for level, name in zip(PASS_LEVELS, PASS_COLUMNS)))


def day_counts(stream: DataFrame, start: str = CANVASS_START,
               door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Distinct door attempts per state, UTC day and person."""
    rows = canvass.door_attempts(stream, start, None, door_types).dropDuplicates(["avccid"])
    return (rows.groupBy("statecode", utc_date("datecanvassed").alias("day"), "dwid")
            .agg(F.count(F.lit(1)).alias("n")))


# --- watermarked hourly knocks -------------------------------------------------------

def hourly_knocks_watermarked(stream: DataFrame, households: DataFrame, lateness_hours: int,
                              start: str = CANVASS_START,
                              door_types: Sequence[int] = DOOR_CONTACT_TYPES) -> DataFrame:
    """Households knocked per universe precinct and UTC hour, each hour
    closed (and emitted once, in append mode) after the stream has moved past
    its allowance; the last hours of a log therefore stay open until more
    arrives.

    A row counts if it was loaded at most ``lateness_hours`` after its hour's
    end. That depends on the row alone, so it does not matter how the log is
    cut into files; the watermark waits an hour longer and only closes hours.
    ``households`` holds canvassable universe people with a household. State is
    bounded: both the de-duplication and the counts expire with the watermark.
    """
    hour = utc_hour("datecanvassed")
    in_time = F.col("loaded_at") <= hour + F.make_dt_interval(hours=F.lit(lateness_hours + 1))
    rows = (canvass.door_attempts(stream.drop("uniqueprecinctcode"), start, None, door_types)
            .where(in_time).select("statecode", "dwid", hour.alias("hour"))
            .withWatermark("hour", f"{lateness_hours + 2} hours")
            .join(households, ["statecode", "dwid"], "inner"))
    return (rows.dropDuplicates(["statecode", "uniqueprecinctcode", "hour", "van_door_hhid"])
            .groupBy("statecode", "uniqueprecinctcode", "hour")
            .agg(F.count(F.lit(1)).alias("doors_knocked")))
