"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_fields(left: DataFrame, right: DataFrame, fields: Sequence[str],
                   how: str = "left", null_safe: bool = False,
                   right_columns: Sequence[str] | None = None) -> DataFrame:
    """Join on equality of same-named columns, ANDed.

    Keeps all of ``left``'s columns (its key values, not the right side's)
    and appends ``right_columns`` (default: the right side's non-key
    columns). With ``null_safe`` a null key equals a null key; otherwise
    null keys match nothing.
    """
    if not fields:
        raise ValueError("join_on_fields needs at least one field")
    l, r = left.alias("_l"), right.alias("_r")
    conds = [(F.col(f"_l.{f}").eqNullSafe(F.col(f"_r.{f}")) if null_safe
              else F.col(f"_l.{f}") == F.col(f"_r.{f}")) for f in fields]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    extra = (list(right_columns) if right_columns is not None
             else [c for c in right.columns if c not in set(fields)])
    return l.join(r, cond, how).select(
        *[F.col(f"_l.{c}").alias(c) for c in left.columns],
        *[F.col(f"_r.{c}").alias(c) for c in extra])
