"""Queries against a warehouse: a remote database over JDBC, or the
session's own catalog."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(spark: SparkSession, url: str, sql: str,
               properties: dict[str, str] | None = None,
               partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Use the result of a SQL query on a remote database as a DataFrame.

    With ``partition_column`` and bounds, Spark opens ``num_partitions``
    connections, each reading one slice of the column's range, so a large
    extract is not funnelled through a single task. Without them the query
    is read by one task, which suits small extracts only.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound "
                             "and num_partitions")
        reader = (reader.option("dbtable", f"({sql}) extract_src")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    else:
        reader = reader.option("query", sql)
    return reader.load()


def catalog_query(spark: SparkSession, sql: str,
                  parameters: dict[str, Any] | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL on the session catalog with named parameters bound as values
    (``:name`` placeholders), never pasted into the text. ``{name}`` stands for
    the DataFrame given under that name, without a view in the catalog."""
    return spark.sql(sql, args=parameters or {}, **tables)
