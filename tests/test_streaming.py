"""Streaming reports: after a stop and restart from saved progress, the
final result equals the batch report over the whole input."""

import datetime as dt
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from tests.conftest import tables
from votegrid import jobs
from votegrid.plans import canvass
from votegrid.sources.sinks import read_stored, stored_bucketed
from votegrid.sources.tables import read_table
from votegrid.streaming import contact_stream as cs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_log(scale, folder, parts=4):
    """Cut the contact log, in file order, into numbered part files."""
    table = pq.read_table(os.path.join(tables(scale), "contact_attempts.parquet"))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _deliver(chunks, folder, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


def _run_twice(spark, scale, scratch, run_once):
    """Deliver half the files, run; deliver the rest, run again (restart)."""
    src = os.path.join(scratch, "src")
    chunks = _split_log(scale, src)
    _deliver(chunks, src, 0, 2)
    run_once(cs.contact_log_stream(spark, src, max_files_per_trigger=1))
    _deliver(chunks, src, 2, len(chunks))
    run_once(cs.contact_log_stream(spark, src, max_files_per_trigger=1))
    # A further run with nothing new changes nothing.
    run_once(cs.contact_log_stream(spark, src, max_files_per_trigger=1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_keeps_each_attempt_once_across_restarts(spark, scratch, scale):
    out, cp = f"{scratch}/table", f"{scratch}/progress"
    _run_twice(spark, scale, scratch, lambda s: cs.ingest_contact_log(s, out, cp))
    stored = spark.read.parquet(out)
    raw = read_table(spark, tables(scale), "contact_attempts")
    assert stored.count() == raw.select("avccid").distinct().count()
    assert _rows(stored) == _rows(raw.dropDuplicates(["avccid"]))


def _report_case(spark, scratch, scale, counts_of, report, batch, keep=cs.keep_report_current):
    target, cp = f"{scratch}/report", f"{scratch}/progress"
    _run_twice(spark, scale, scratch,
               lambda s: keep(counts_of(s), report, target, cp))
    assert _rows(read_stored(spark, target)) == _rows(batch)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attempt_counts_stream(spark, scratch, scale):
    a = read_table(spark, tables(scale), "contact_attempts")
    _report_case(spark, scratch, scale, lambda s: cs.fact_counts(cs.attempt_facts(s)),
                 cs.attempt_counts_from, canvass.attempt_counts(a))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_passes_stream(spark, scratch, scale, monkeypatch):
    monkeypatch.setattr(cs, "BATCHES_TOGETHER", 2)
    a = read_table(spark, tables(scale), "contact_attempts")
    _report_case(spark, scratch, scale, cs.pass_counts, cs.passes_from, canvass.turf_passes(a),
                 cs.keep_people_report_current)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_progress_stream(spark, scratch, scale):
    a = read_table(spark, tables(scale), "contact_attempts")
    _report_case(spark, scratch, scale, cs.day_counts, canvass.daily_progress_from,
                 canvass.daily_door_progress(a),
                 cs.keep_people_report_current)


def test_a_batch_writes_only_the_people_it_changed(spark, scratch):
    src, target = f"{scratch}/src", f"{scratch}/report"
    log = pq.read_table(os.path.join(tables("sf0.001"), "contact_attempts.parquet"))
    os.makedirs(src)
    sizes = []
    for part in (log.slice(0, len(log) - 10), log.slice(len(log) - 10)):
        _deliver([part], src, 0, 1) if not sizes else pq.write_table(part, f"{src}/part-later.parquet")
        cs.keep_people_report_current(cs.pass_counts(cs.contact_log_stream(spark, src)), cs.passes_from,
                                      target, f"{scratch}/progress")
        sizes.append(spark.read.parquet(f"{target}_changes/0").count())
    assert sizes[0] > 100 and sizes[1] - sizes[0] <= 10
    attempts = read_table(spark, tables("sf0.001"), "contact_attempts")
    assert _rows(read_stored(spark, target)) == _rows(canvass.turf_passes(attempts))


def _tables_with_split_log(scale, scratch):
    """The stored tables as folders, with the contact log still to be delivered."""
    for name in ("canvass_universe", "precinct_districts"):
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(os.path.join(tables(scale), f"{name}.parquet"), f"{scratch}/{name}.parquet/part-0.parquet")
    return _split_log(scale, f"{scratch}/contact_attempts.parquet")


def test_an_attempt_at_midnight_counts_for_that_day(spark):
    """Attempts made up for the test."""
    rows = [(1, "2022-03-01 00:00:00"), (2, "2022-03-01 00:00:01"), (3, "2022-03-01 23:59:59.999999")]
    log = spark.createDataFrame(rows, "dwid long, at string").selectExpr(
        "dwid", "'GA' AS statecode", "'x' AS uniqueprecinctcode", "2 AS contacttypeid",
        "CAST(concat(at, '+00:00') AS timestamp) AS datecanvassed")
    people = spark.createDataFrame([("GA", "p", i, i) for i in (1, 2, 3)],
                                   "statecode string, uniqueprecinctcode string, dwid long, van_door_hhid long")
    hours, doors = cs.door_hours(log, people), cs.universe_doors(people)
    for day, knocks in (("2022-02-28", 0), ("2022-03-01", 1), ("2022-03-02", 3)):
        assert tuple(cs.door_knocks_as_of(hours, doors, day).first()) == ("GA", "p", 3, knocks, knocks)


def test_hourly_knocks_do_not_depend_on_the_cut_into_files(spark, scratch):
    table = pq.read_table(os.path.join(tables("sf0.01"), "contact_attempts.parquet"))
    table = table.sort_by("loaded_at")
    universe = read_table(spark, tables("sf0.01"), "canvass_universe")
    households = (canvass.canvassable(universe).where("van_door_hhid IS NOT NULL")
                  .select("statecode", "uniqueprecinctcode", "dwid", "van_door_hhid"))

    def closed(parts):
        src, step = f"{scratch}/src-{parts}", -(-table.num_rows // parts)
        os.makedirs(src)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), f"{src}/part-{i:03d}.parquet")
            os.utime(f"{src}/part-{i:03d}.parquet", (i + 1, i + 1))  # in order of arrival
        log = cs.contact_log_stream(spark, src, max_files_per_trigger=1)
        out = f"{scratch}/out-{parts}"
        cs.run_available(cs.hourly_knocks_watermarked(log, households, 24).writeStream
                         .format("parquet").outputMode("append").option("path", out),
                         f"{scratch}/progress-{parts}")
        return _rows(spark.read.parquet(out))

    whole = closed(1)
    assert len(whole) > 1000
    assert closed(12) == whole


def test_registered_job_reads_only_new_files(spark, scratch):
    src = f"{scratch}/contact_attempts.parquet"
    chunks = _split_log("sf0.01", src)
    _deliver(chunks, src, 0, 2)
    assert _rows(jobs.turf_passes_stream(spark, scratch)) == _rows(jobs.turf_passes(spark, scratch))
    progress = f"{jobs._stream_folder(spark, scratch, 'person-passes')}/progress".removeprefix("file:")

    def offsets():
        return {f for f in os.listdir(f"{progress}/sources/0") if not f.startswith(".")}

    first = offsets()
    _deliver(chunks, src, 2, 4)
    assert _rows(jobs.turf_passes_stream(spark, scratch)) == _rows(jobs.turf_passes(spark, scratch))
    (new,) = offsets() - first
    with open(f"{progress}/sources/0/{new}") as f:
        assert f.read().count("part-") == 2


def test_stored_side_of_stream_join_is_not_reshuffled(spark, scratch):
    d = tables("sf0.01")
    u, p = (read_table(spark, d, t) for t in ("canvass_universe", "precinct_districts"))
    parts = spark.sparkContext.defaultParallelism
    args = ("knock_people_test", f"{scratch}/people", ["statecode", "dwid"], parts)
    stored_bucketed(spark, lambda: cs.knock_people(u, p), *args)
    spark.sql("DROP TABLE knock_people_test")  # as in a new session
    people = stored_bucketed(spark, None, *args)
    stream = cs.contact_log_stream(spark, d, "contact_attempts.parquet")
    # Treat the stored side as too large to broadcast, as at full scale.
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        q = cs.run_available(cs.door_hours(stream, people)
                             .writeStream.format("noop"), f"{scratch}/progress")
    finally:
        spark.conf.set(key, old)
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        q.explain()
    plan = out.getvalue().splitlines()
    scans = [i for i, line in enumerate(plan) if "Bucketed: true" in line]
    assert scans
    for i in scans:
        depth = len(plan[i]) - len(plan[i].lstrip(" :+-|"))
        for line in reversed(plan[:i]):
            d2 = len(line) - len(line.lstrip(" :+-|"))
            if d2 < depth:
                depth = d2
                assert "Exchange" not in line, "stored side reshuffled"
                if "Join" in line:
                    break
