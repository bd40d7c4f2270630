"""Language identification by sparse logistic regression.

Texts are weighted counts of character n-grams (TF-IDF). One linear model per
language is trained with follow-the-regularised-leader, whose elastic-net
penalty leaves most weights at zero, and a temperature fitted on texts set
aside turns scores into honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import draw, drawn

# Hashed n-grams of one to three characters.
FEATURES = 1 << 16
LONGEST = 3
CHARS_AT_ONCE = 1 << 20
# The model is fitted on about this many texts, shared equally by the languages.
SAMPLE_TEXTS = 6000
UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole lower-cased text, and how often each occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    counts = np.zeros(FEATURES, np.int64)
    for begin in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[begin:begin + CHARS_AT_ONCE + LONGEST - 1]
        grams = np.zeros(len(part) + 1, np.uint64)
        for n in range(1, LONGEST + 1):
            grams = grams[:-1] * np.uint64(0x100000001B3) + part[n - 1:] + np.uint64(n)
            mixed = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            counts += np.bincount(mixed[:CHARS_AT_ONCE].astype(np.int64), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def weighted(found: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF values of unit length."""
    values = (1 + np.log(counts)) * rarity[found]
    return values / max(np.sqrt((values ** 2).sum()), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass
class FollowTheLeader:
    """Online multinomial logistic regression with an elastic-net penalty."""

    classes: int
    rate: float = 2.0
    smooth: float = 1.0
    l1: float = 0.02
    l2: float = 0.02

    def __post_init__(self) -> None:
        self.sums = np.zeros((FEATURES, self.classes))
        self.squares = np.zeros((FEATURES, self.classes))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The leader: what would have served best so far, under the penalty."""
        sums = self.sums[at]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((self.smooth + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = _softmax(values @ weights)
        error[label] -= 1
        slope = values[:, None] * error
        before = self.squares[at]
        self.squares[at] = before + slope ** 2
        self.sums[at] += slope - (np.sqrt(self.squares[at]) - np.sqrt(before)) / self.rate * weights


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which the labels are likeliest.

    One more label counts as wrong than was seen, so that a model without
    errors does not become certain of everything.
    """
    def loss(t: float) -> float:
        shares = np.log(_softmax(scores / t) + 1e-12)
        return -shares[np.arange(len(labels)), labels].sum() - shares.mean()

    return float(min(np.geomspace(0.02, 5, 80), key=loss)) if len(labels) else 1.0


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    warmth: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and zero without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        found, counts = ngram_counts(text)
        shares = _softmax(weighted(found, counts, self.rarity) @ self.weights[found] / self.warmth)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _document_counts(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each feature occurs."""
    def count(batches):
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["feature", "texts"])

    totals = (texts.select("text").mapInArrow(count, "feature long, texts long")
              .groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas())
    counts = np.zeros(FEATURES)
    counts[totals["feature"]] = totals["texts"]
    return counts


def train(examples: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          sample_texts: int = SAMPLE_TEXTS, passes: int = 3) -> LanguageModel:
    """Learn to tell the languages of ``examples`` apart.

    The n-grams' document frequencies are counted over all examples. The
    weights are fitted on about ``sample_texts`` of them, the same ones in
    every run; every tenth is set aside for the temperature. Rows without text
    or language teach nothing; without any example, every prediction is ``und``.
    """
    rows = examples.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("language"),
                           draw(F.col(f"`{key}`")).alias("draw")
                           ).where("text is not null and language is not null")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count()
             .orderBy(F.desc("count")).limit(sample_texts).collect()}
    languages = sorted(sizes)
    documents = _document_counts(rows)
    rarity = np.log((1 + sum(sizes.values())) / (1 + documents)) + 1
    if not languages:
        return LanguageModel([], rarity, np.zeros((FEATURES, 0)))

    quota = sample_texts // len(languages)
    chances = rows.sparkSession.createDataFrame(
        [(name, drawn(quota, n)) for name, n in sizes.items()],
        "language string, most long")

    def features(batches):
        for batch in batches:
            found = [ngram_counts(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["language"], batch["draw"], pa.array([f.astype("<u2").tobytes() for f, _ in found]),
                 pa.array([c.astype("<f4").tobytes() for _, c in found])],
                ["language", "draw", "found", "counts"])

    sample = (rows.join(F.broadcast(chances), "language").where("draw < most")
              .select("language", "draw", "text")
              .mapInArrow(features, "language string, draw long, found binary, counts binary")
              .toPandas().sort_values(["draw", "found"]))
    texts = [(np.frombuffer(f, "<u2"), np.frombuffer(c, "<f4"), languages.index(name))
             for name, f, c in zip(sample["language"], sample["found"], sample["counts"])]
    texts = [(f, weighted(f, c, rarity), label) for f, c, label in texts]
    leader = FollowTheLeader(len(languages))
    for _ in range(passes):
        for i, (found, values, label) in enumerate(texts):
            if i % 10:
                leader.learn(found, values, label)
    weights = leader.weights()
    aside = texts[::10]
    scores = np.array([values @ weights[found] for found, values, _ in aside]).reshape(-1, len(languages))
    warmth = temperature(scores, np.array([label for *_, label in aside], int))
    return LanguageModel(languages, rarity, weights.astype(np.float32), warmth)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing columns of these names.

    Whole texts count. A text that is null or has no letter is ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*others, predict(F.col(f"`{text}`")).alias("_found"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"),
                              "score": F.col("_found.score")}).drop("_found")
