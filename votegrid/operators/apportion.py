"""Moving totals between geographies through a weighted crosswalk."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def weighted_join(values: DataFrame, crosswalk: DataFrame, key: str,
                  weight: str, measures: Sequence[str],
                  crosswalk_columns: Mapping[str, str]) -> DataFrame:
    """Fan each ``values`` row out to every crosswalk row with the same
    non-null ``key`` and scale its measures by the crosswalk weight.

    Rows without a match are kept once with null crosswalk columns and null
    measures (their total is lost downstream, which the quality checks
    measure). ``crosswalk_columns`` maps output names to crosswalk columns.
    The join is an equi-join on ``key``; the optimizer broadcasts the
    crosswalk when its measured size is under the broadcast threshold and
    otherwise shuffles both sides on the key.
    """
    v, c = values.alias("v"), crosswalk.alias("c")
    joined = v.join(c, F.col(f"v.{key}") == F.col(f"c.{key}"), "left")
    kept = [F.col(f"v.{col}") for col in values.columns if col not in measures]
    mapped = [F.col(f"c.{src}").alias(dst) for dst, src in crosswalk_columns.items()]
    scaled = [(F.col(f"c.{weight}") * F.col(f"v.{m}")).alias(m) for m in measures]
    return joined.select(*kept, *mapped, *scaled)


def apportion(values: DataFrame, crosswalk: DataFrame, key: str, weight: str,
              measures: Sequence[str], crosswalk_columns: Mapping[str, str],
              targets: Sequence[str]) -> DataFrame:
    """Weighted join, then sum the scaled measures per target group (nulls
    group together; an all-null sum is null)."""
    joined = weighted_join(values, crosswalk, key, weight, measures, crosswalk_columns)
    return joined.groupBy(*targets).agg(*[F.sum(m).alias(m) for m in measures])


def sum_measures(df: DataFrame, keys: Sequence[str | Column],
                 measures: Sequence[str]) -> DataFrame:
    """Sum every measure to a coarser grain, keeping the measure names."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
