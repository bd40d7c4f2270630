"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary texts.

The models are of expressions: whole words, and runs of five letters within
words, so that a word's new endings are known by its stem. As usual for Kneser-Ney, what counts
is in how many contexts, here texts, an expression occurs, and a discount from
every count goes to a backoff. Both models share that, so expressions too rare
to tell get the same likelihood from both. The difference of the two
log-likelihoods is an expression's evidence. A text is as toxic as the mean,
over all its expressions, of the evidence beyond a margin.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import carried, stored

ORDER = 5
CODE_BITS = 12
DISCOUNT = 2
# Smaller differences come from the texts' languages and subjects.
MARGIN = 1.2
# Tasks receive one bit for each remainder by this prime, set where an expression
# has evidence. Others with the same remainder only cost a look at the evidence.
MARKS = (1 << 26) - 5
STEP = 1 / 8192
CODES_AT_ONCE = 1 << 24


# Words are told from runs by the bit above those of a run.
WORD_BITS = 1 << CODE_BITS * ORDER
_FACTORS = np.random.default_rng(0).integers(1, 1 << 62, 64) | 1


@functools.cache
def _is_letter() -> np.ndarray:
    """For each of the first 65,536 characters, whether it is a letter or digit."""
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


def expressions(text: str | None) -> np.ndarray:
    """A lower-cased text's words, hashed, and each run of five characters within them.

    Runs take twelve bits a character; a word's start and end count as one each.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _is_letter()[np.minimum(codes, (1 << 16) - 1)]
    short = np.where(codes < 2048, codes, 2048 + codes % 2048).astype(np.int64) * letters
    runs = np.zeros(max(0, len(codes) - ORDER + 1), np.int64)
    inside = np.ones(len(runs), bool)
    for i in range(ORDER):
        runs = runs << CODE_BITS | short[i:i + len(runs)]
        if 0 < i < ORDER - 1:
            inside &= letters[i:i + len(runs)]
    starts = np.flatnonzero(letters & ~np.append(False, letters[:-1]))
    if not len(starts):
        return runs[:0]
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.append(0, [*starts, len(codes)])))
    words = np.add.reduceat(short * _FACTORS[place % len(_FACTORS)], starts)
    return np.concatenate([runs[inside], words & WORD_BITS - 1 | WORD_BITS])


KINDS = ("ordinary", "toxic", "ordinary_aside", "toxic_aside")


def count_expressions(examples: DataFrame) -> DataFrame:
    """In how many texts of each kind (``text``, ``kind``, an index of KINDS) each ``expression`` occurs."""
    def tally(parts):
        found, place = np.unique(np.concatenate([e for e, _ in parts]), return_inverse=True)
        kinds = np.repeat([k for _, k in parts], [len(e) for e, _ in parts])
        sums = [np.bincount(place[kinds == kind], minlength=len(found)) for kind in range(len(KINDS))]
        return pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)],
                                          ["expression", *KINDS])

    def count(batches):
        parts, size = [], 0
        for batch in batches:
            for text, kind in zip(batch["text"], batch["kind"].to_pylist()):
                parts.append((np.unique(expressions(text.as_py())), kind))
                size += len(parts[-1][0])
                if size > CODES_AT_ONCE:
                    yield tally(parts)
                    parts, size = [], 0
        if parts:
            yield tally(parts)

    columns = ", ".join(f"{kind} long" for kind in KINDS)
    return (examples.select("text", "kind").mapInArrow(count, f"expression long, {columns}")
            .groupBy("expression").agg(*(F.sum(kind).alias(kind) for kind in KINDS)))


def expression_evidence(counts: DataFrame) -> DataFrame:
    """Each ``expression`` with the log of its toxic over its ordinary likelihood, as ``evidence``.

    ``counts`` has the texts of either kind as ``toxic`` and ``ordinary``.
    """
    sides = ("toxic", "ordinary")
    totals = counts.agg(*(F.sum(s).alias(s) for s in sides),
                        *(F.sum(F.least(s, F.lit(DISCOUNT))).alias(f"{s}_discounts") for s in sides)).first()
    seen = F.col("toxic") + F.col("ordinary")
    shared = seen / F.lit(max(1, (totals["toxic"] or 0) + (totals["ordinary"] or 0)))

    def log_likelihood(side: str):
        kept = F.greatest(F.col(side) - DISCOUNT, F.lit(0))
        return F.log((kept + shared * (totals[f"{side}_discounts"] or 1)) / (totals[side] or 1))

    return counts.select("expression", seen.alias("seen"),
                         (log_likelihood("toxic") - log_likelihood("ordinary")).alias("evidence"))


@dataclass
class ToxicityModel:
    """``evidence`` beyond the margin by ``expression``, and the line that turns its mean into a probability."""

    evidence: DataFrame
    slope: float = 1.0
    offset: float = 0.0


def beyond_margin(counts: DataFrame) -> DataFrame:
    """Every ``expression`` with more evidence than the margin, and by how much, as ``evidence``."""
    return stored(expression_evidence(counts).where(F.col("evidence") > MARGIN)
                  .select("expression", (F.col("evidence") - MARGIN).alias("evidence")), "toxicity-evidence")


def _marks(evidence: DataFrame) -> np.ndarray:
    """The bits of all expressions with evidence, 64 to a number."""
    mark = F.col("expression") % MARKS
    found = (evidence.select(F.floor(mark / 64).alias("place"), (mark % 64).cast("int").alias("bit"))
             .groupBy("place").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    marks = np.zeros(MARKS // 64 + 1, np.int64)
    marks[found["place"]] = found["bits"]
    return marks


def mean_evidence(docs: DataFrame, evidence: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its columns but the text, and ``mean``: the evidence per expression of the whole text.

    Texts without expressions have none. Only expressions that may have
    evidence, once for each text, are joined to it.
    """
    marks = _marks(evidence)

    @F.arrow_udf("struct<size: long, hits: array<struct<expression: long, times: long>>>")
    def find(texts: pa.Array) -> pa.Array:
        sizes, hits, times = [], [], []
        for value in texts:
            found = expressions(value.as_py())
            mark = found % MARKS
            hit, n = np.unique(found[marks[mark >> 6] >> (mark & 63) & 1 == 1], return_counts=True)
            sizes.append(len(found))
            hits.append(hit)
            times.append(n)
        ends = np.cumsum([0, *map(len, hits)], dtype=np.int32)
        flat = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (hits, times)]
        lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, ["expression", "times"]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), lists], ["size", "hits"])

    # Both joins are shuffled, as either side may grow with the texts.
    rows = stored(docs.select(carried(docs, text, ["mean"]), find(F.col(f"`{text}`")).alias("found"))
                  .withColumn("_id", F.monotonically_increasing_id()), "toxicity-found")
    sums = (rows.select("_id", F.inline("found.hits")).join(evidence.hint("merge"), "expression")
            .groupBy("_id").agg(F.sum(F.col("evidence") * F.col("times")).alias("_sum")))
    return rows.join(sums.hint("merge"), "_id", "left").select(
        "_row.*", F.coalesce(F.col("_sum") / F.col("found.size"), F.lit(0.0)).alias("mean"))


def _fit_line(means: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on mean evidence, both kinds of labels weighing the same."""
    weights = weights / np.where(labels == 1, weights[labels == 1].sum(), weights[labels == 0].sum())
    scale = max(means.std(), 1e-6)
    x, beta = np.stack([means / scale, np.ones(len(means))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * beta
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta += np.linalg.solve(curve, slope)
    return beta[0] / scale, beta[1]


def train(examples: DataFrame, text: str = "text", label: str = "toxic",
          key: str = "doc_id") -> ToxicityModel | None:
    """Learn from texts labelled 1 (toxic) or 0; other labels and null texts are passed over.

    A quarter of the texts, chosen by key, settle which evidence from the others
    means even odds; then the expressions of all texts count. None without both
    kinds of labels.
    """
    rows = examples.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").cast("int").alias("toxic"),
                           (F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(4)) == 0).alias("aside")
                           ).where("text is not null and toxic in (0, 1)")
    kind = F.col("toxic") + 2 * F.col("aside").cast("int")
    counts = stored(count_expressions(rows.withColumn("kind", kind)), "toxicity-counts")
    found = (mean_evidence(rows.where("aside"), beyond_margin(counts))
             .select("toxic", F.round(F.col("mean") / STEP).alias("step"))
             .groupBy("toxic", "step").count().toPandas())
    if found["toxic"].nunique() < 2:
        return None
    slope, offset = _fit_line(found["step"].to_numpy() * STEP, found["toxic"].to_numpy(),
                              found["count"].to_numpy().astype(float))
    everything = counts.select("expression", *(
        (F.col(side) + F.col(f"{side}_aside")).alias(side) for side in ("toxic", "ordinary")))
    return ToxicityModel(beyond_margin(everything), float(slope), float(offset))


def score(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Every row with its columns but the text, and: ``score``, from 0 to 1; ``predicted``, 1 from 0.5 on.

    Empty and null texts have no evidence, and without a model every score is 0.
    An input column named like a result is replaced by it.
    """
    rows = docs.select(carried(docs, text, ["score", "predicted"]), F.col(f"`{text}`").alias("_text"))
    if model is None:
        return rows.select("_row.*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    line = F.col("mean") * model.slope + model.offset
    return (mean_evidence(rows, model.evidence, "_text").select("_row.*", (1 / (1 + F.exp(-line))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
