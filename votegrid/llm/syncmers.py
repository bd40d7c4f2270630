"""Document fingerprints from closed syncmers.

A run of characters is an anchor when the smallest of its inner substrings
lies at one of its ends. That depends on the run alone, so equal passages have
equal anchors wherever they stand. A fingerprint holds all anchors and their
places, and so grows with its text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INNER = 8
# A run is a whole number of inner substrings long. About 2 in 26 places
# are anchors, so that a fingerprint is shorter than its text.
RUN = 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Hexadecimal digits of an anchor: its hash, then its distance from the anchor before.
HASH_DIGITS, STEP_DIGITS = 8, 2
DIGITS = HASH_DIGITS + STEP_DIGITS
KEYS_A_PART = 100
CHARS_AT_ONCE = 1 << 23


def _scattered(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * FACTOR
    return h ^ h >> np.uint64(29)


def _whole(text: str) -> tuple[np.ndarray, np.ndarray]:
    digest = hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()
    return np.zeros(1, np.int64), np.array([int.from_bytes(digest[:4])], np.uint64)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of a text's closed syncmers, in order of position.

    A text shorter than a run is one anchor; an empty text has none.
    """
    if len(text) < RUN:
        return _whole(text) if text else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    inner = np.zeros(len(codes) - INNER + 1, np.uint64)
    for i in range(INNER):
        inner = inner * FACTOR + codes[i:i + len(inner)]
    inner = _scattered(inner)
    width, span, least = RUN - INNER, 1, inner
    while span <= width:  # the least of so many neighbours, doubled until all of a run are covered
        step = min(span, width + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    at = np.flatnonzero((inner[:-width] == least) | (inner[width:] == least))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(0, RUN, INNER):
        hashes = _scattered(hashes + inner[at + i])
    return at, hashes >> np.uint64(32)


def fingerprint(text: str) -> str:
    """All anchors in order, each as DIGITS hexadecimal digits: its hash, then how far it is from the last.

    The first one's distance is from before the text. A text without anchors is one as a whole.
    """
    at, hashes = anchors(text)
    if text and not len(at):
        at, hashes = _whole(text)
    steps = np.diff(at, prepend=-1).astype(np.uint64)
    digits = (hashes << np.uint64(4 * STEP_DIGITS) | steps).astype(">u8").tobytes().hex().encode()
    return np.frombuffer(digits, np.uint8).reshape(-1, 16)[:, -DIGITS:].tobytes().decode()


def _by_hash(print_: str) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint's hashes in rising order, repeats numbered above their 32 bits, and their ranks in the text."""
    digits = np.frombuffer(print_.encode(), np.uint8).reshape(-1, DIGITS)[:, :HASH_DIGITS].tobytes().decode()
    hashes = np.frombuffer(bytes.fromhex(digits), ">u4").astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes, place = hashes[order], np.arange(len(order))
    first = np.diff(hashes, prepend=-1) != 0
    repeat = place - np.maximum.accumulate(np.where(first, place, 0))
    return hashes << 31 | repeat, order


def _likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    (left, left_order), (right, right_order) = a, b
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    place = np.searchsorted(right, left).clip(max=len(right) - 1)
    both = right[place] == left
    matched = right_order[place[both]][np.argsort(left_order[both])]
    in_order = len(matched)
    if (np.diff(matched) < 0).any():  # then the longest run of shared anchors in the same order
        rising: list[int] = []
        for x in matched.tolist():
            if not rising or x > rising[-1]:
                rising.append(x)
            else:
                rising[bisect_left(rising, x)] = x
        in_order = len(rising)
    return in_order / (len(left) + len(right) - len(matched))


def likeness(a: str, b: str) -> float:
    """The share of two texts' anchors that both have, in the same order, from 0 to 1.

    Repeats of an anchor are paired first with first, second with second.
    Empty texts are alike.
    """
    return _likeness(_by_hash(a), _by_hash(b))


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double")
ROWS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                  ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                  ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _part(rows: DataFrame, parts: int) -> Column:
    """Which of so many ranges of about equally many rows a row's ``key`` is in; null is in the first."""
    share = min(1.0, KEYS_A_PART * parts / max(1, rows.count()))
    keys = np.sort(rows.select("key").where("key is not null").sample(share, 0).toPandas()["key"].to_numpy(np.int64))
    bounds = np.unique(keys[np.arange(1, parts) * len(keys) // parts]) if len(keys) else keys

    @F.arrow_udf("int")
    def place(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, values.to_numpy(zero_copy_only=False), "right"), pa.int32())

    return place(F.coalesce("key", F.lit(-1 << 63)))


def compare_with_next(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and with the next document.

    Next is by ascending key, and after the last comes the first; the copy has
    its last half replaced by the next document's beginning. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    and the likenesses ``near_edited`` and ``near_next``. Null texts count as
    empty, a null key comes first, and repeated rows stand next to each other.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = _part(rows, parts)

    # Every part also gets a copy of the first document of the next.
    firsts = sorted(rows.groupBy(part.alias("part")).agg(F.min(F.struct("key")).alias("first")).collect())
    following = docs.sparkSession.createDataFrame(
        [(p, after.key) for (p, _), (_, after) in zip(firsts, firsts[1:] + firsts[:1])], "part int, first long")
    copies = (rows.join(F.broadcast(following), F.col("key").eqNullSafe(F.col("first")))
              .groupBy("part").agg(F.min("text").alias("text")))
    dealt = rows.select(part.alias("part"), F.lit(False).alias("copy"), "key", "text").unionByName(
        copies.select("part", F.lit(True).alias("copy"), F.lit(None).cast("long").alias("key"), "text"))

    def compare(batches):
        before, held, size = None, [], 0
        for batch in batches:
            for doc, value in zip(batch["key"].to_pylist(), batch["text"]):
                value = value.as_py()
                own = fingerprint(value)
                sorted_own = _by_hash(own)
                if before:
                    last, last_text, last_print, last_sorted = before
                    edited = half_replaced(last_text, value)
                    changed = fingerprint(edited)
                    held.append({"doc_id": last, "n_chars": len(last_text), "fingerprint": last_print,
                                 "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
                                 "edited_fingerprint": changed,
                                 "near_edited": _likeness(last_sorted, _by_hash(changed)),
                                 "near_next": _likeness(last_sorted, sorted_own)})
                    size += len(last_text)
                    if size > CHARS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(held, ROWS)
                        held, size = [], 0
                before = doc, value, own, sorted_own
        yield pa.RecordBatch.from_pylist(held, ROWS)

    return (dealt.repartitionById(parts, "part").sortWithinPartitions("copy", "key", "text")
            .select("key", "text").mapInArrow(compare, COMPARED))
