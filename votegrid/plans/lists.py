"""Score-threshold upload lists: nested lists of people whose list score
reaches each threshold, built in one scan and delivered one CSV list per
threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votegrid.functions.columns import list_label
from votegrid.sources.sinks import export_lists

LIST_STATE = "GA"
THRESHOLDS = tuple(range(1, 15))
LIST_BASE_NAME = "Latinx List"
ID_COLUMN = "vb_smartvan_id"
SCORE_COLUMN = "latino_combined_field_score"


def list_candidates(universe: DataFrame, state: str = LIST_STATE) -> DataFrame:
    """Rows in ``state`` (exact text) with a list id and a score; repeats kept."""
    return universe.where((F.col("record_state") == state)
                          & F.col(ID_COLUMN).isNotNull() & F.col(SCORE_COLUMN).isNotNull())


def threshold_lists(universe: DataFrame, state: str = LIST_STATE,
                    thresholds: Sequence[int] = THRESHOLDS,
                    base_name: str = LIST_BASE_NAME) -> DataFrame:
    """One long table of all lists: a candidate row appears once in every
    list whose threshold its score reaches (score >= threshold).

    Each row expands only into the thresholds it reaches (the literal array
    is filtered before it is exploded), so no row is generated and then
    dropped, and there is a single scan for all lists."""
    score = F.col(SCORE_COLUMN)
    reached = F.filter(F.array(*[F.lit(int(t)) for t in thresholds]), lambda t: score >= t)
    return (list_candidates(universe, state)
            .select(F.explode(reached).alias("threshold"), ID_COLUMN, SCORE_COLUMN)
            .select("threshold", list_label(base_name, F.col("threshold")).alias("list_name"),
                    ID_COLUMN, SCORE_COLUMN))


def export_threshold_lists(spark: SparkSession, universe: DataFrame, target: str,
                           state: str = LIST_STATE, thresholds: Sequence[int] = THRESHOLDS,
                           base_name: str = LIST_BASE_NAME) -> DataFrame:
    """Write each non-empty list as CSV (header, id and score) under
    ``target/threshold=<t>``, replacing its earlier copy; an empty list
    writes nothing and its earlier copy stays. Returns one row per written
    list with its row count, counted during the write."""
    lists = threshold_lists(universe, state, thresholds, base_name)
    counts = export_lists(lists, target, "threshold", list(thresholds),
                          [ID_COLUMN, SCORE_COLUMN])
    written = [(int(t), f"{base_name} > {int(t)}", n) for t, n in counts.items() if n > 0]
    return spark.createDataFrame(written, "threshold int, list_name string, rows bigint")


def approx_score_quantiles(universe: DataFrame, state: str = LIST_STATE,
                           quantiles: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the list score among list candidates, to
    choose thresholds. Each returned value occurs in the input, with a rank
    error of at most ``1 / accuracy`` of the row count; the sketch is merged
    across tasks, so no task sees all scores."""
    qs = [float(q) for q in quantiles]
    est = list_candidates(universe, state).agg(
        F.percentile_approx(SCORE_COLUMN, qs, accuracy).alias("_v"))
    return est.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("score_q"))))
