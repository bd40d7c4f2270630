"""Distinct counts under several predicates at once ("crosstab cells").

Writing one ``count(distinct case when p then id end)`` per cell makes Spark
plan an Expand that copies every input row once per cell before the shuffle.
:func:`conditional_distinct_counts` computes the same numbers in two ordinary
aggregations instead:

1. group by ``(keys, entity)`` keeping one boolean per cell (did any of the
   entity's rows pass?). Partial aggregation collapses repeated rows before
   the shuffle, and because the entity is part of the shuffle key, a group
   holding a large share of all rows is still spread over many tasks.
2. group by ``keys`` counting the true flags. Partial aggregation again means
   every task ships at most one row per group, so a hot group costs one row
   per task, never a whole task's worth of data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _named(keys: Sequence[ColumnOrName]) -> tuple[list[Column], list[str]]:
    cols, names = [], []
    for i, k in enumerate(keys):
        if isinstance(k, str):
            cols.append(F.col(k))
            names.append(k)
        else:
            name = f"_k{i}"
            cols.append(k.alias(name))
            names.append(name)
    return cols, names


def conditional_distinct_counts(df: DataFrame, keys: Sequence[str],
                                entity: str, cells: Mapping[str, Column],
                                total: str | None = None) -> DataFrame:
    """Exact number of distinct non-null ``entity`` values per group of
    ``keys``, once per named predicate in ``cells`` (an empty cell is 0, and
    one entity may count in several cells), plus an optional ``total`` of all
    distinct entities. Null keys form their own groups.

    Output columns: ``keys``, then the cells in order, then ``total``.
    """
    flag_names = [f"_c{i}" for i in range(len(cells))]
    flags = [F.bool_or(F.coalesce(pred, F.lit(False))).alias(name)
             for name, pred in zip(flag_names, cells.values())]
    per_entity = (df.groupBy(*keys, entity)
                  .agg(*flags) if flags else df.select(*keys, entity).distinct())
    present = F.col(entity).isNotNull()
    counts = [F.count_if(present & F.col(f)).alias(name)
              for f, name in zip(flag_names, cells.keys())]
    if total:
        counts.append(F.count(F.col(entity)).alias(total))
    return per_entity.groupBy(*keys).agg(*counts)


def approx_conditional_distinct_counts(df: DataFrame, keys: Sequence[str],
                                       entity: str, cells: Mapping[str, Column],
                                       total: str | None = None,
                                       sketch_bits: int = 14) -> DataFrame:
    """Estimates of :func:`conditional_distinct_counts`, as doubles, in one
    aggregation.

    Each cell of a group has a HyperLogLog sketch of up to
    ``2 ** sketch_bits`` registers. Sketches start as short lists of hashes,
    so small counts are exact and small groups cost little memory. With the
    default size, estimates stay within about 2% of the exact counts. Repeats
    never raise an estimate, and empty cells are 0.
    """
    predicates = {**cells, **({total: F.lit(True)} if total else {})}
    return df.groupBy(*keys).agg(*(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(cell, F.col(entity)), F.lit(sketch_bits)))
        .cast("double").alias(name) for name, cell in predicates.items()))
