"""Shares of a group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.operators.joins import join_on_fields


def ratio_to_report(df: DataFrame, value: str, by: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: a row's value divided by the total of its group (nulls equal).

    Totals are aggregated first and joined back, so a group's rows, however
    many, never gather in one task. Null when the total is 0 or null.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
    share = F.try_divide(F.col(value).cast("double"), F.col("_total").cast("double"))
    return join_on_fields(df, totals, by, null_safe=True).withColumn(name, share).drop("_total")
