"""Data-quality rules evaluated as Spark jobs.

A rule counts its violations; 0 means pass. Row rules (not null, value
range, boolean expression) on one table are evaluated together in a single
aggregation pass; grouped rules (uniqueness, accepted value sets,
reconciliation against another table) each add one aggregation. The result
of :func:`evaluate` is a small ``(model, rule, failures)`` DataFrame; no rule
brings data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRule:
    """Violated by every row where ``violation`` is true (null is a pass)."""
    name: str
    violation: Column


@dataclass(frozen=True)
class TableRule:
    """Computes its own failure count from the model table."""
    name: str
    failures: object  # Callable[[DataFrame], DataFrame] returning one row, column 'failures'


def not_null(col: str) -> RowRule:
    return RowRule(f"not_null:{col}", F.col(col).isNull())


def accepted_range(col: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> RowRule:
    c, bad = F.col(col), F.lit(False)
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    return RowRule(f"accepted_range:{col}", bad)


def expression(text: str, predicate: Column) -> RowRule:
    """Rows where ``predicate`` is false; a null outcome passes."""
    return RowRule(f"expression:{text}", ~predicate)


def unique(col: str) -> TableRule:
    """Distinct non-null values found on more than one row."""
    def failures(df: DataFrame) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(col).count()
                .agg(F.count_if(F.col("count") > 1).alias("failures")))
    return TableRule(f"unique:{col}", failures)


def unique_combination(cols: Sequence[str], usual: Sequence[str] = ()) -> TableRule:
    """Distinct combinations (nulls equal) found on more than one row.

    ``usual`` names common values of the last column. They are counted side by
    side, in one row for each combination of the other columns, so that far
    fewer rows are shuffled. Any other value is still counted by itself."""
    *others, last = cols

    def failures(df: DataFrame) -> DataFrame:
        if not usual:
            return (df.groupBy(*cols).count()
                    .agg(F.count_if(F.col("count") > 1).alias("failures")))
        is_usual = F.coalesce(F.col(last).isin(*usual), F.lit(False))
        counts = (df.groupBy(*others, is_usual.alias("_usual"),
                             F.when(~is_usual, F.col(last)).alias("_unusual"))
                  .agg(F.count_if(~is_usual).alias("_n"),
                       *[F.count_if(F.col(last) == v).alias(f"_n{i}")
                         for i, v in enumerate(usual)]))
        repeated = [F.count_if(F.col(n) > 1)
                    for n in ("_n", *(f"_n{i}" for i in range(len(usual))))]
        return counts.agg(reduce(lambda x, y: x + y, repeated).alias("failures"))
    return TableRule(f"unique_combination:{','.join(cols)}", failures)


def accepted_values(col: str, values: Sequence[str]) -> TableRule:
    """Distinct non-null values outside the accepted set."""
    def failures(df: DataFrame) -> DataFrame:
        return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
                .agg(F.count_distinct(col).alias("failures")))
    return TableRule(f"accepted_values:{col}", failures)


def reconcile(name: str, aggregate: Column, other: DataFrame,
              other_aggregate: Column, by: Sequence[str],
              other_by: Sequence[str] | None = None,
              tolerance: float | None = None) -> TableRule:
    """Group values (nulls equal) whose totals differ between the model and
    ``other``: by anything when ``tolerance`` is None, else by more than
    ``tolerance * |model total|``. A group missing on one side, or an
    all-null total, counts as 0 there."""
    other_by = list(other_by or by)

    def failures(df: DataFrame) -> DataFrame:
        a = df.groupBy(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(by)]) \
              .agg(aggregate.alias("_a"))
        b = other.groupBy(*[F.col(k).alias(f"_h{i}") for i, k in enumerate(other_by)]) \
                 .agg(other_aggregate.alias("_b"))
        cond = reduce(lambda x, y: x & y,
                      [F.col(f"_g{i}").eqNullSafe(F.col(f"_h{i}")) for i in range(len(by))])
        j = a.join(b, cond, "full")
        av = F.coalesce(F.col("_a").cast("double"), F.lit(0.0))
        bv = F.coalesce(F.col("_b").cast("double"), F.lit(0.0))
        if tolerance is None:
            av = F.coalesce(F.col("_a"), F.lit(0))
            bv = F.coalesce(F.col("_b"), F.lit(0))
            bad = av != bv
        else:
            bad = F.abs(av - bv) > F.lit(tolerance) * F.abs(av)
        return j.agg(F.count_if(bad).alias("failures"))
    return TableRule(f"reconcile:{name}", failures)


def evaluate(model: str, df: DataFrame,
             rules: Sequence[RowRule | TableRule]) -> DataFrame:
    """Violation counts of ``rules`` on ``df``: one row per rule, in order,
    with columns ``model``, ``rule`` and ``failures`` (bigint)."""
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if isinstance(r, RowRule)]
    order = {r.name: i for i, r in enumerate(rules)}
    if row_rules:
        counts = df.agg(*[F.count_if(F.coalesce(r.violation, F.lit(False)))
                          .alias(f"_r{i}") for i, r in enumerate(row_rules)])
        pairs = F.array(*[F.struct(F.lit(r.name).alias("rule"),
                                   F.col(f"_r{i}").alias("failures"))
                          for i, r in enumerate(row_rules)])
        parts.append(counts.select(F.inline(pairs)))
    for r in rules:
        if isinstance(r, TableRule):
            parts.append(r.failures(df).select(F.lit(r.name).alias("rule"),
                                               F.col("failures").cast("bigint")))
    out = reduce(DataFrame.unionByName, parts)
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return (out.select(F.lit(model).alias("model"), "rule",
                       F.col("failures").cast("bigint").alias("failures"),
                       rank[F.col("rule")].alias("_order"))
            .orderBy("_order").drop("_order"))


def with_pass_flag(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("failures") == 0)
