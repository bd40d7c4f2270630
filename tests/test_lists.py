import glob
import os

import pytest

from tests.conftest import tables
from tests.oracle import assert_same, duck
from votegrid import jobs
from votegrid.plans import canvass_sql, census_sql, lists, tracker
from votegrid.sources.sinks import read_stored
from votegrid.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_threshold_lists_match_sql(spark, scale):
    d = tables(scale)
    assert_same(jobs.threshold_lists(spark, d), duck(d), census_sql.THRESHOLD_LISTS_SQL)


def test_threshold_lists_edge_scores(spark):
    # Scores 0, 1, 2.5 and null: list 1 has two rows, list 2 one, no others.
    rows = [(1, 0.0, "GA"), (2, 1.0, "GA"), (3, 2.5, "GA"), (4, None, "GA"),
            (5, 9.0, "ga"), (None, 9.0, "GA")]
    u = spark.createDataFrame(rows, "vb_smartvan_id long, latino_combined_field_score double, "
                                    "record_state string")
    got = sorted((r.threshold, r.list_name, r.vb_smartvan_id)
                 for r in lists.threshold_lists(u).collect())
    assert got == [(1, "Latinx List > 1", 2), (1, "Latinx List > 1", 3),
                   (2, "Latinx List > 2", 3)]


def _lines(folder):
    """The list's parts joined in order of name."""
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(f) as fh:
            out += fh.read().splitlines()
    return out


def test_export_replaces_written_lists_and_keeps_empty_ones(spark, scratch):
    schema = "vb_smartvan_id long, latino_combined_field_score double, record_state string"
    first = spark.createDataFrame([(1, 1.5, "GA"), (2, 3.0, "GA")], schema)
    out = lists.export_threshold_lists(spark, first, scratch, thresholds=[1, 2, 3])
    assert sorted(map(tuple, out.collect())) == [(1, "Latinx List > 1", 2),
                                                  (2, "Latinx List > 2", 1),
                                                  (3, "Latinx List > 3", 1)]
    # Second run: list 3 is empty, so its earlier copy must survive untouched.
    second = spark.createDataFrame([(7, 2.0, "GA")], schema)
    out2 = lists.export_threshold_lists(spark, second, scratch, thresholds=[1, 2, 3])
    assert sorted(map(tuple, out2.collect())) == [(1, "Latinx List > 1", 1),
                                                   (2, "Latinx List > 2", 1)]
    head = "vb_smartvan_id,latino_combined_field_score"
    assert _lines(f"{scratch}/threshold=1") == [head, "7,2.0"]
    assert _lines(f"{scratch}/threshold=2") == [head, "7,2.0"]
    assert _lines(f"{scratch}/threshold=3") == [head, "2,3.0"]


def test_lists_written_in_parts_have_one_header(spark, scratch):
    schema = "vb_smartvan_id long, latino_combined_field_score double, record_state string"
    rows = spark.createDataFrame([(i, 2.5, "GA") for i in range(60)], schema).repartition(6)
    lists.export_threshold_lists(spark, rows, scratch, thresholds=[1, 2])
    assert len(glob.glob(f"{scratch}/threshold=2/*.csv")) > 2
    lines = _lines(f"{scratch}/threshold=2")
    assert lines[0] == "vb_smartvan_id,latino_combined_field_score"
    assert sorted(lines[1:]) == sorted(f"{i},2.5" for i in range(60))


def test_approx_score_quantiles_rank_bound(spark):
    d = tables("sf0.01")
    u = read_table(spark, d, "canvass_universe")
    scores = sorted(r[0] for r in lists.list_candidates(u)
                    .select("latino_combined_field_score").collect())
    n = len(scores)
    got = jobs.approx_score_quantiles(spark, d).orderBy("q").collect()
    assert [round(r.q, 1) for r in got] == [round(i / 10, 1) for i in range(1, 10)]
    prev = None
    for r in got:
        ranks = [i + 1 for i, s in enumerate(scores) if s == r.score_q]
        assert ranks, "quantile must be an input value"
        assert min(abs(k - r.q * n) for k in ranks) <= 0.01 * n
        assert prev is None or r.score_q >= prev
        prev = r.score_q


def test_table_extract_sample(spark):
    d = tables("sf0.01")
    rows = jobs.table_extract(spark, d).collect()
    full = {tuple(r) for r in read_table(spark, d, "precinct_districts").collect()}
    assert len(rows) == 10 and len(set(map(tuple, rows))) == 10
    assert all(tuple(r) in full for r in rows)


def test_warehouse_query_extract_matches_sql(spark):
    d = tables("sf0.01")
    assert_same(jobs.warehouse_query_extract(spark, d), duck(d),
                canvass_sql.DOOR_ATTEMPTS_BY_STATE_SQL)


def test_tracker_refresh_is_idempotent(spark, scratch):
    d = tables("sf0.01")
    u, p, a, plan = (read_table(spark, d, t) for t in
                     ("canvass_universe", "precinct_districts", "contact_attempts",
                      "universe_plan"))
    first = tracker.refresh_turf_tracker(u, p, a, plan, scratch, as_of="2022-11-01")
    snap = {t: sorted(map(tuple, read_stored(spark, f"{scratch}/{t}").collect()), key=repr)
            for t in first}
    second = tracker.refresh_turf_tracker(u, p, a, plan, scratch, as_of="2022-11-01")
    assert first == second
    for t in first:
        assert sorted(map(tuple, read_stored(spark, f"{scratch}/{t}").collect()), key=repr) == snap[t]
    assert_same(jobs.turf_tracker_refresh(spark, d), duck(d), canvass_sql.TURF_SATURATION_SQL)
    assert first[tracker.PASSES_TAB] == jobs.turf_passes(spark, d).count()
