"""Phrases whose words occur together more often than apart, by dynamic itemset counting.

The corpus is scanned shard by shard, round and round, and phrases of all lengths
are counted in the same scans. A phrase becomes active once all shorter phrases
within it have reached the threshold, and is counted until every shard was
scanned once since. Scans count phrases by their hashes, which are few bytes and
quickly sorted. What was reached is known to all tasks as a table of hashed slots.
Phrases that share a hash or a slot cost some counting, but change no result: in the
end, those that may have reached the threshold are counted once more by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count as counting

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votegrid.llm.common import UPPER, stored
from votegrid.session import run_folder

SHARDS = 2
# Words numbered at once, or those of one longer text.
WORDS_AT_ONCE = 1_000_000
# Hashes of phrases that a task sorts at once.
HASHES_AT_ONCE = 4_000_000
# Counts by words leave a task in parts of so many rows.
ROWS_AT_ONCE = 50_000
# Hashes are dealt by their range, at least to so many parts, each for so many words of the corpus.
LEAST_PARTS = 64
WORDS_A_PART = 1 << 22
# Slots for all phrases that may reach the threshold, within these bounds.
SLOTS_A_ROW = 1 << 16
MOST_SLOTS = 1 << 26
UNDETERMINED = "und"
# A-Z in lower case; what ends a piece becomes a full stop.
ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
PLAIN = bytes.maketrans(UPPER.encode() + ENDS, UPPER.lower().encode() + b"." * len(ENDS))
MIX = np.uint64(0x9E3779B97F4A7C15)
NUMBERED = "shard int, lang string, size long, words binary, hashes binary, numbers binary"
HASHED = "words int, part int, hashes binary, counts binary, first binary, reached binary, latest int"
COUNTED = "lang string, words int, phrase string, count long"


def joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases followed by one more word."""
    mixed = (before ^ (before >> np.uint64(29))) * MIX + word
    return mixed ^ (mixed >> np.uint64(32))


def word_hashes(words: list) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def ranges(hashes: np.ndarray, size: int) -> np.ndarray:
    """In which of ``size`` equal ranges, a power of two, each hash lies."""
    return (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)


class Vocabulary(dict):
    """Numbers words as they are met; the piece end is 0."""

    def __init__(self) -> None:
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(docs: DataFrame, shards: int) -> DataFrame:
    """The words of all texts as numbers, with the words and their hashes for each run of texts."""
    def run(batches):
        vocabulary, held, size, shard = Vocabulary(), {}, 0, TaskContext.get().partitionId()

        def flush():
            words, hashes = b"\n".join(vocabulary), word_hashes(list(vocabulary)).tobytes()
            for lang, parts in held.items():
                numbers = np.concatenate(parts)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard % shards, "lang": lang, "size": np.count_nonzero(numbers), "words": words,
                    "hashes": hashes, "numbers": numbers.tobytes()}], kinds)

        kinds = pa.schema([("shard", pa.int32()), ("lang", pa.string()), ("size", pa.int64()),
                           ("words", pa.binary()), ("hashes", pa.binary()), ("numbers", pa.binary())])
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found = text.as_py().encode().translate(PLAIN).replace(b".", b" . ").split()
                held.setdefault(lang, []).append(np.fromiter(
                    map(vocabulary.__getitem__, [*found, b"."]), np.int32, len(found) + 1))
                size += len(found)
                if size >= WORDS_AT_ONCE:
                    yield from flush()
                    vocabulary, held, size, shard = Vocabulary(), {}, 0, shard + 1
        yield from flush()

    return docs.mapInArrow(run, NUMBERED)


def open_phrases(lang: str, numbers: np.ndarray, hashes: np.ndarray, longest: int,
                 reached: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1, 2, ... words, the phrases of which all shorter parts were reached.

    Gives the places of their first words, their hashes and the scan in which the last
    of their parts was reached. ``reached`` holds for each slot the last scan, from 1 on,
    in which one of its phrases reached the threshold, or 0.
    """
    at, word = np.flatnonzero(numbers), hashes[numbers]
    found, since = joined(word_hashes([lang]), word[at]), np.zeros(len(at), np.uint8)
    for n in range(1, longest + 1):
        yield at, found, since
        own = reached[ranges(found, len(reached))]
        since = np.where(own > 0, np.maximum(own, since), 0).astype(np.uint8)
        here = np.zeros(len(numbers) + 1, np.uint8)
        here[at] = since
        longer = np.flatnonzero((since > 0) & (here[at + 1] > 0))
        at = at[longer]
        if n == longest or not len(at):
            return
        found, since = joined(found[longer], word[at + n]), np.maximum(since[longer], here[at + 1])


def counted_hashes(words: int, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """How often each hash occurs, in one row for each part of their range."""
    hashes.sort()
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    counts, hashes = np.diff(first, append=len(hashes)).astype(np.uint32), hashes[first]
    ends = np.searchsorted(ranges(hashes, parts), np.arange(parts + 1)).tolist()
    rows = [(part, hashes[i:j].tobytes(), counts[i:j].tobytes())
            for part, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
    part, found, counts = zip(*rows)
    none = pa.nulls(len(rows), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([words] * len(rows), pa.int32()), pa.array(part, pa.int32()), pa.array(found, pa.binary()),
         pa.array(counts, pa.binary()), none, none, pa.nulls(len(rows), pa.int32())],
        ["words", "part", "hashes", "counts", "first", "reached", "latest"])


def _scan(shard: DataFrame, longest: int, scan: int, shards: int, reached: np.ndarray, parts: int) -> DataFrame:
    """Counts of the active phrases in one shard, by their hashes."""
    known = shard.sparkSession.sparkContext.broadcast(reached)

    def run(batches):
        held = {n: [] for n in range(1, longest + 1)}
        for batch in batches:
            for lang, hashes, numbers in zip(batch["lang"].to_pylist(), batch["hashes"], batch["numbers"]):
                phrases = open_phrases(lang, np.frombuffer(numbers.as_buffer(), np.int32),
                                       np.frombuffer(hashes.as_buffer(), np.uint64), longest, known.value)
                for n, (_, found, since) in enumerate(phrases, 1):
                    # Words are counted in the first round, longer phrases in the one after their parts were reached.
                    if n > 1:
                        found = found[since >= max(scan - shards, 0)]
                    elif scan > shards:
                        continue
                    held[n].append(found)
                    if sum(map(len, held[n])) >= HASHES_AT_ONCE:
                        yield counted_hashes(n, np.concatenate(held[n]), parts)
                        held[n] = []
        for n, found in held.items():
            if any(map(len, found)):
                yield counted_hashes(n, np.concatenate(found), parts)

    return shard.select("lang", "hashes", "numbers").mapInArrow(run, HASHED)


def _added(totals: DataFrame | None, counts: DataFrame, scan: int, shards: int, least: int) -> DataFrame:
    """Totals after one more scan, up to ``least``: ``counts``, ``first`` scan seen, and scan in which it ``reached`` that.

    Phrases that were counted in every shard and stayed below the threshold go. Those that share
    a slot may be counted in a shard twice, and so reach the threshold too early, but never too late.
    """
    def add(group: pa.Table) -> pa.Table:
        def column(name: str, kind: type, otherwise: int = 0) -> np.ndarray:
            return np.concatenate([np.frombuffer(value.as_buffer(), kind) if value.is_valid
                                   else np.full(len(hashes.as_buffer()) // 8, otherwise, kind)
                                   for hashes, value in zip(group["hashes"], group[name])])

        hashes = column("hashes", np.uint64)
        order = np.argsort(hashes)
        hashes = hashes[order]
        start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        total = np.minimum(np.add.reduceat(column("counts", np.uint32)[order].astype(np.int64), start), least)
        first = np.minimum.reduceat(column("first", np.uint8, scan)[order], start)
        reached = np.maximum.reduceat(column("reached", np.uint8)[order], start)
        reached[(reached == 0) & (total >= least)] = scan
        kept = (reached > 0) | (scan - first.astype(int) < shards - 1)
        columns = [hashes[start], total.astype(np.uint32), first, reached]
        return pa.table([group["words"][:1], group["part"][:1],
                         *(pa.array([c[kept].tobytes()], pa.binary()) for c in columns),
                         pa.array([int(reached.max())], pa.int32())],
                        ["words", "part", "hashes", "counts", "first", "reached", "latest"])

    both = counts if totals is None else counts.unionByName(totals.where(F.octet_length("hashes") > 0))
    return both.groupBy("words", "part").applyInArrow(add, HASHED)


def _slots(totals: DataFrame, size: int) -> np.ndarray:
    """The last scan in which a phrase of each slot reached the threshold."""
    def place(batches):
        for batch in batches:
            for hashes, reached in zip(batch["hashes"], batch["reached"]):
                reached = np.frombuffer(reached.as_buffer(), np.uint8)
                at = ranges(np.frombuffer(hashes.as_buffer(), np.uint64)[reached > 0], size)
                first, last = int(at[0]), int(at[-1])
                slots = np.zeros(last - first + 1, np.uint8)
                np.maximum.at(slots, at - first, reached[reached > 0])
                rows = range(0, len(slots), SLOTS_A_ROW)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + i for i in rows], pa.int64()),
                     pa.array([slots[i:i + SLOTS_A_ROW].tobytes() for i in rows], pa.binary())], ["slot", "slots"])

    table = np.zeros(size, np.uint8)
    rows = totals.where("latest > 0").select("hashes", "reached").mapInArrow(place, "slot long, slots binary")
    for row in rows.toLocalIterator():
        part = table[row.slot:row.slot + len(row.slots)]
        np.maximum(part, np.frombuffer(row.slots, np.uint8), out=part)
    return table


def phrase_counts(lang: str, numbers: np.ndarray, hashes: np.ndarray, words: list[bytes], longest: int,
                  reached: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases of ``numbers`` whose slots were ``reached``, by their words."""
    def batch(n: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        size = len(counts)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, size), pa.repeat(pa.scalar(n, pa.int32()), size), phrases, pa.array(counts, pa.int64())],
            ["lang", "words", "phrase", "count"])

    yield batch(0, pa.array([""]), np.array([np.count_nonzero(numbers)]))
    texts = phrases = pa.array(words, pa.binary()).cast(pa.string())
    label = numbers.astype(np.int64)  # of each place's phrase among those of its length
    for n, (at, found, _) in enumerate(open_phrases(lang, numbers, hashes, longest, reached), 1):
        at = at[reached[ranges(found, len(reached))] > 0]
        keys = label[at] if n == 1 else label[at] * len(words) + numbers[at + n - 1]
        keys, label[at], counts = np.unique(keys, return_inverse=True, return_counts=True)
        if n == 1:
            phrases = texts.take(pa.array(keys))
        else:
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(keys // len(words))),
                                                  texts.take(pa.array(keys % len(words))), " ")
        yield batch(n, phrases, counts)


def _named(texts: DataFrame, longest: int, reached: np.ndarray) -> DataFrame:
    """Counts of the phrases that may have reached the threshold, one row for each run of texts."""
    known = texts.sparkSession.sparkContext.broadcast(reached)

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                numbers, hashes, words = (batch[name][row].as_buffer() for name in ("numbers", "hashes", "words"))
                for found in phrase_counts(batch["lang"][row].as_py(), np.frombuffer(numbers, np.int32),
                                           np.frombuffer(hashes, np.uint64), words.to_pybytes().split(b"\n"),
                                           longest, known.value):
                    yield from (found.slice(i, ROWS_AT_ONCE) for i in range(0, len(found), ROWS_AT_ONCE))

    return texts.select("lang", "numbers", "hashes", "words").mapInArrow(run, COUNTED)


def frequent_phrases(docs: DataFrame, longest: int, least: int, shards: int = SHARDS, text: str = "text",
                     language: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, with their ``count``.

    A-Z count as lower case. Words are separated by blanks and tabs; phrases do not
    go on across ``.,;:!?`` or line ends. A null language is ``und``; null texts have
    no words. Rows with 0 ``words`` hold the number of words of each language.
    """
    if longest * shards > 255:
        raise ValueError("scans are numbered up to 255")
    spark = docs.sparkSession
    path = run_folder(spark, "corpus/phrase-shards")
    rows = docs.select(F.coalesce(F.col(f"`{language}`"), F.lit(UNDETERMINED)).alias("lang"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    _numbered(rows, shards).write.partitionBy("shard").parquet(path, compression="zstd")
    texts = spark.read.schema(NUMBERED).parquet(path)
    size, parts, slots = texts.agg(F.sum("size")).first()[0] or 0, LEAST_PARTS, SLOTS_A_ROW
    while parts * WORDS_A_PART < size:
        parts *= 2
    while 2 * slots <= min(MOST_SLOTS, size // least):
        slots *= 2
    totals, reached = None, np.zeros(slots, np.uint8)
    for scan in counting(1):
        shard = texts.where(F.col("shard") == (scan - 1) % shards)
        counts = _scan(shard, longest, scan, shards, reached, parts)
        totals = stored(_added(totals, counts, scan, shards, least), "phrase-totals", "zstd")
        latest = totals.where(F.col("words") < longest).agg(F.max("latest")).first()[0] or 0
        reached = _slots(totals, slots)
        if scan >= max(shards, latest + shards):
            break
    named = _named(texts, longest, reached).groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return stored(named.where((F.col("count") >= least) | (F.col("words") == 0)), "frequent-phrases", "zstd")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int | None = None,
                 within: int = 50, shards: int = SHARDS, text: str = "text", language: str = "lang") -> DataFrame:
    """Phrases of each language, ranked by how much their parts keep to each other.

    A phrase that occurs ``a`` times is cut after each of its words but the last; with
    ``l`` and ``r`` occurrences of the two parts its score is a million times a * a / (l * r),
    rounded down, at the cut where that is least (of equal ones, the earliest). Phrases go if
    a longer one holds them in at least ``within`` percent of their occurrences. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``:
    the first ``most`` of each language, or all. Scores are exact for up to 10**15 occurrences.
    See :func:`frequent_phrases` for what counts as a phrase.
    """
    found = frequent_phrases(docs, longest, least, shards, text, language)
    phrases = found.where("words > 1").withColumnRenamed("count", "a")
    part = found.where("words > 0").select("lang", F.col("phrase").alias("part"), "count")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "head", "count": "l"}), ["lang", "head"])
            .join(part.withColumnsRenamed({"part": "tail", "count": "r"}), ["lang", "tail"]))
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (a * a), "below": left * right})
    scored = (cuts.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))

    # Every shorter phrase that a longer one holds, with the most frequent of those that do.
    held = phrases.where("words > 2").select("lang", "a", F.split("phrase", " ").alias("all"), "words")
    held = held.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    held = held.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    held = (held.groupBy("lang", F.array_join(F.slice("all", F.col("start"), F.col("size")), " ").alias("phrase"))
            .agg(F.max("a").alias("longer")))
    kept = scored.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    words = found.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase",
                                             "a", "l", "r", "n", "score")
