"""Reshaping dimensions from rows to columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votegrid.functions.columns import python_column_suffix


def dimension_values(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Distinct non-null (dimension, value) pairs over several columns, found
    in one scan (values stay text exactly as stored)."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    return (df.select(F.inline(pairs))
            .where(F.col("value").isNotNull())
            .distinct())


def collect_domains(df: DataFrame, dimensions: Sequence[str]) -> dict[str, list[str]]:
    """The sorted values of each dimension, to name pivot columns, in one
    aggregation. Meant for categories: every value becomes columns, so a
    dimension of many values belongs into a table in long form instead.
    Code-point order equals Spark's binary string order."""
    row = df.agg(*(F.collect_set(F.col(d).cast("string")).alias(d) for d in dimensions)).first()
    return {d: sorted(row[d]) for d in dimensions}


def pivot_column_names(measures: Sequence[str], domains: Mapping[str, Sequence[str]]
                       ) -> list[tuple[str, str, str, str]]:
    """(output column, measure, dimension, value) in measure, dimension,
    value order. Raises when two values would produce the same column."""
    out, seen = [], {}
    for m in measures:
        for d, values in domains.items():
            for v in values:
                name = f"{m}_{python_column_suffix(d, v)}"
                if name in seen:
                    raise ValueError(f"values {seen[name]!r} and {(d, v)!r} both "
                                     f"map to column {name}")
                seen[name] = (d, v)
                out.append((name, m, d, v))
    return out


def multi_pivot(df: DataFrame, keys: Sequence[str | Column],
                measures: Sequence[str], domains: Mapping[str, Sequence[str]],
                totals: bool = True) -> DataFrame:
    """Pivot several dimensions independently for several measures, in one
    aggregation: column ``<measure>_<dimension>_<value>`` sums the measure
    over rows whose dimension equals the value, and is 0 when no such row
    has a value. With ``totals`` the plain sums of the measures come first.
    Each cell adds only matching rows and fills 0 once at the end, which is
    cheaper per row than adding an explicit 0 for every other row."""
    aggs = [F.sum(m).alias(m) for m in measures] if totals else []
    for name, m, d, v in pivot_column_names(measures, domains):
        aggs.append(F.coalesce(F.sum(F.when(F.col(d) == F.lit(v), F.col(m))), F.lit(0.0))
                    .alias(name))
    return df.groupBy(*keys).agg(*aggs)


def metric_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Every column that is not a key, in table order."""
    return [c for c in df.columns if c not in set(keys)]
