"""Differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  tolerance: float = 1e-9) -> DataFrame:
    """Rows 'added', 'removed' and 'changed' from ``old`` to ``new``, by ``keys``.

    Null keys are equal to each other. Numeric ``measures`` that lie no further
    apart than ``tolerance`` times the larger one are the same; ``changed_columns``
    lists the others. Both versions meet in one aggregation by key.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.lit(name).alias("_version"), F.struct(*measures).alias("_values"))

    both = side(old, "old").unionByName(side(new, "new")).groupBy(*keys).agg(
        *(F.max(F.when(F.col("_version") == v, F.col("_values"))).alias(v) for v in ("old", "new")))
    changed = F.array_compact(F.array(*(F.when(_differs(F.col(f"old.{m}"), F.col(f"new.{m}"), tolerance), F.lit(m))
                                        for m in measures)))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    return (both.select(*keys, change.alias("change"),
                        F.when(change == "changed", F.array_join(changed, ",")).alias("changed_columns"))
            .where(F.col("change").isNotNull()))
