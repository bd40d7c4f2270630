"""Extracts: a quick-look sample of a stored table, and the result of a SQL
query on a warehouse, each published as a report dataset."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from votegrid.sources.sinks import publish_report, read_stored
from votegrid.sources.warehouse import catalog_query


def table_extract(df: DataFrame, target: str, tab: str, n: int = 10,
                  fmt: str = "parquet") -> DataFrame:
    """Publish ``min(n, rows)`` rows of ``df`` (any rows, no order) to
    ``target/tab``, replacing its previous content, and return what was
    written. The limit is the feature: a small sample for a quick look."""
    publish_report(df.limit(n), target, tab, fmt=fmt)
    return read_stored(df.sparkSession, f"{target}/{tab}", fmt)


def warehouse_extract(spark: SparkSession, sql: str, target: str, tab: str,
                      parameters: Mapping[str, Any] | None = None,
                      tables: Mapping[str, DataFrame] | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Run ``sql`` on the session's warehouse catalog, with ``:parameters`` bound
    as values and ``{tables}`` standing for DataFrames, and publish the result to ``target/tab``. For a remote
    database, read with :func:`votegrid.sources.warehouse.jdbc_query` and
    publish that DataFrame instead."""
    result = catalog_query(spark, sql, dict(parameters or {}), **(tables or {}))
    publish_report(result, target, tab, fmt=fmt)
    return read_stored(spark, f"{target}/{tab}", fmt)
