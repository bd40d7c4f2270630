import os

import pyarrow.parquet as pq
import pytest

from votegrid.sources.seeds import read_typed_seed
from votegrid.sources.sinks import (materialize_table, publish_report, read_stored,
                                    stored_versions)


def test_seed_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "fips.csv")
    with open(path, "w") as fh:
        # Made-up county lookup rows.
        fh.write("fips_state,fips_county,fips_statecounty,statecode,countyname\n"
                 "04,001,04001,AZ,Apache\n13,121,13121,GA,Fulton\n")
    rows = [tuple(r) for r in read_typed_seed(spark, path).collect()]
    assert rows == [("04", "001", "04001", "AZ", "Apache"), ("13", "121", "13121", "GA", "Fulton")]


def test_stored_table_is_replaced_whole(spark, scratch):
    target = os.path.join(scratch, "t")
    first = materialize_table(spark.range(10).toDF("id"), target, sort_by=["id"])
    assert first.get["rows"] == 10
    held = read_stored(spark, target)
    materialize_table(spark.range(3).toDF("id"), target)
    assert sorted(r.id for r in read_stored(spark, target).collect()) == [0, 1, 2]
    assert held.count() == 10  # a result handed out before stays readable
    materialize_table(spark.range(4).toDF("id"), target)
    assert len(stored_versions(spark, target)) == 2


def test_failed_write_keeps_the_stored_table(spark, scratch):
    target = os.path.join(scratch, "t")
    materialize_table(spark.range(3).toDF("id"), target)
    with pytest.raises(Exception):
        materialize_table(spark.range(3).selectExpr("raise_error('made up') AS id"), target)
    assert read_stored(spark, target).count() == 3
    with pytest.raises(FileNotFoundError):
        read_stored(spark, os.path.join(scratch, "nothing"))


def test_stored_table_is_ordered_across_files(spark, scratch):
    target = os.path.join(scratch, "t")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        materialize_table(spark.range(10_000).selectExpr("id * 7919 % 10007 AS k", "id"), target,
                          sort_by=["k"], key=["id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = stored_versions(spark, target)[-1]
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    keys = [pq.read_table(os.path.join(folder, f))["k"].to_pylist() for f in files]
    assert len(files) > 3
    assert sum(keys, []) == sorted(sum(keys, []))


def test_report_tab_round_trip(spark, scratch):
    df = spark.createDataFrame([("GA", None, 1.5)], "state string, region string, v double")
    assert publish_report(df, scratch, "data") == 1
    assert publish_report(df.limit(0), scratch, "data") == 0
    assert read_stored(spark, os.path.join(scratch, "data")).count() == 0
    assert publish_report(df, scratch, "csv tab", fmt="csv") == 1
    back = read_stored(spark, os.path.join(scratch, "csv tab"), "csv").collect()
    assert [tuple(r) for r in back] == [("GA", None, "1.5")]
