"""General operators on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from votegrid.functions.columns import column_suffix, pad_code, utc_date, utc_hour
from votegrid.operators.distinct import (approx_conditional_distinct_counts,
                                         conditional_distinct_counts)
from votegrid.operators.funnel import frequency_funnel
from votegrid.operators.joins import join_on_fields
from votegrid.operators.reshape import (collect_domains, multi_pivot, pivot_column_names)


def test_conditional_counts_match_per_cell_distinct(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("a", None, "x"), ("b", 3, None)]
    df = spark.createDataFrame(rows, "g string, id long, c string")
    got = {r.g: r for r in conditional_distinct_counts(
        df, ["g"], "id", {"x": F.col("c") == "x", "y": F.col("c") == "y"}, total="n").collect()}
    assert (got["a"].x, got["a"].y, got["a"].n) == (1, 1, 2)
    assert (got["b"].x, got["b"].y, got["b"].n) == (0, 0, 1)
    approx = {r.g: r for r in approx_conditional_distinct_counts(
        df, ["g"], "id", {"x": F.col("c") == "x"}, total="n").collect()}
    assert (approx["a"].x, approx["a"].n, approx["b"].x, approx["b"].n) == (1.0, 2.0, 0.0, 1.0)


def test_funnel_merges_outer_groups_without_double_counting(spark):
    rows = [("S", None, 1, 10), ("S", "N/A", 1, 11), ("S", None, 2, 12), ("S", None, 2, 13)]
    df = spark.createDataFrame(rows, "s string, r string, id long, ev long")
    out = frequency_funnel(df, ["s", "r"], "id", "ev", [1, 2], ["one", "two"],
                           outer_keys=[("s", F.col("s")), ("r", F.coalesce("r", F.lit("N/A")))])
    row = out.collect()[0]
    # id 1 has one event under each of two inner groups: reaches 1, not 2.
    assert (row.one, row.two) == (2, 1)


def test_multi_pivot_names_and_zero_fill(spark):
    df = spark.createDataFrame([("k", "didnt vote", "65+", 1.0), ("k", "voted", "18-34", 2.0)],
                               "k string, e string, age string, m double")
    domains = collect_domains(df, ["e", "age"])
    assert domains == {"e": ["didnt vote", "voted"], "age": ["18-34", "65+"]}
    row = multi_pivot(df, ["k"], ["m"], domains).collect()[0].asDict()
    assert row == {"k": "k", "m": 3.0, "m_e_didnt_vote": 1.0, "m_e_voted": 2.0,
                   "m_age_18_34": 2.0, "m_age_65": 1.0}
    with pytest.raises(ValueError):
        pivot_column_names(["m"], {"e": ["a b", "a-b"]})


def test_domains_are_sorted_and_without_null(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), ("b", 1), (None, 10)], "d string, e long")
    assert collect_domains(df, ["d", "e"]) == {"d": ["a", "b"], "e": ["1", "10", "2"]}


def test_join_on_fields_keeps_left_keys_and_null_rules(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2)], "k1 string, k2 string, v long")
    right = spark.createDataFrame([("a", None, 10), ("b", "x", 20)], "k1 string, k2 string, w long")
    plain = sorted(tuple(r) for r in join_on_fields(left, right, ["k1", "k2"]).collect())
    assert plain == [("a", None, 1, None), ("b", "x", 2, 20)]
    safe = sorted(tuple(r) for r in join_on_fields(left, right, ["k1", "k2"], null_safe=True).collect())
    assert safe == [("a", None, 1, 10), ("b", "x", 2, 20)]
    with pytest.raises(ValueError):
        join_on_fields(left, right, [])


def test_column_functions(spark):
    df = spark.createDataFrame([("7", "e2020g", "didnt vote")], "cd string, d string, v string")
    row = df.select(pad_code("cd").alias("p"), pad_code(F.lit("123")).alias("t"),
                    column_suffix("d", "v").alias("s"),
                    column_suffix(F.lit("bin_age"), F.lit("65+")).alias("a")).collect()[0]
    assert (row.p, row.t, row.s, row.a) == ("07", "12", "e2020g_didnt_vote", "bin_age_65")


def test_utc_buckets_ignore_session_time_zone(spark):
    import datetime as dt
    ts = dt.datetime(2022, 3, 5, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(utc_date("t").alias("d"),
                        F.unix_seconds(utc_hour("t")).alias("h")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.d == dt.date(2022, 3, 5)
    assert row.h == int(dt.datetime(2022, 3, 5, 23, tzinfo=dt.timezone.utc).timestamp())


def test_approximate_counts_are_exact_when_small(spark):
    ids = [("a", i % 500, "rare" if i % 500 < 3 else "common") for i in range(600)]
    ids += [("b", 1, "common"), ("b", 2, "common"), ("b", 2, "rare")]
    df = spark.createDataFrame(ids, "g string, id long, kind string")
    cells = {"rare": F.col("kind") == "rare", "common": F.col("kind") == "common",
             "none": F.col("kind") == "none"}
    got = {r.g: r for r in approx_conditional_distinct_counts(
        df, ["g"], "id", cells, total="n").collect()}
    assert (got["a"].rare, got["a"].none) == (3.0, 0.0)
    assert abs(got["a"].n - 500) <= 25 and abs(got["a"].common - 497) <= 25
    assert (got["b"].rare, got["b"].common, got["b"].none, got["b"].n) == (1.0, 2.0, 0.0, 2.0)


def test_approximate_counts_stay_within_five_percent(spark):
    ids = spark.range(200_000).selectExpr("id % 2 AS g", "id", "id % 100 < 30 AS some")
    few = spark.range(7).selectExpr("5L AS g", "id", "id < 2 AS some")
    rows = ids.union(few)
    rows = rows.union(rows.where("id % 3 = 0"))  # repeats never count
    got = {r.g: (r.part, r.n) for r in approx_conditional_distinct_counts(
        rows, ["g"], "id", {"part": F.col("some")}, total="n").collect()}
    assert got[5] == (2.0, 7.0)
    for g in (0, 1):
        assert abs(got[g][0] - 30_000) <= 1500 and abs(got[g][1] - 100_000) <= 5000
