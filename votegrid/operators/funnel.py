"""Frequency funnels: how many entities reached at least k events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency_funnel(df: DataFrame, keys: Sequence[str], entity: str,
                     event: str, levels: Sequence[int], names: Sequence[str],
                     outer_keys: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Count distinct ``event`` per ``(keys, entity)``, then per group count
    the entities with at least ``levels[i]`` events (cumulative levels).

    ``outer_keys`` optionally regroups the summary, e.g. showing a null
    region as 'N/A'. An entity that lands in one outer group from two inner
    groups counts once per level, if either inner count qualifies.

    Every step is an aggregation with map-side partial aggregation; the
    per-entity step shuffles on the entity too, so a hot group is spread.
    """
    per_entity = (df.groupBy(*keys, entity)
                  .agg(F.count_distinct(event).alias("_n")))
    group_names = list(keys)
    if outer_keys:
        group_names = [name for name, _ in outer_keys]
        per_entity = (per_entity
                      .select(*[expr.alias(name) for name, expr in outer_keys],
                              entity, "_n")
                      .groupBy(*group_names, entity)
                      .agg(F.max("_n").alias("_n")))
    return per_entity.groupBy(*group_names).agg(
        *[F.count_if(F.col("_n") >= k).alias(name) for k, name in zip(levels, names)])
