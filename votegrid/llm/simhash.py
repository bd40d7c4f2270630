"""Near-duplicates by SimHash, compared bit plane by bit plane.

Fingerprints that differ in few bits agree on most of their bytes, so they
meet in a bucket of fingerprints that share those bytes. Within buckets the
fingerprints are stored vertically, one word per bit and 64 of them, and
distances of 64 pairs are counted at once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import carried, chosen, marks, stored

BITS = 64
HASH_SEED = 42
RESULTS = ("fingerprint", "component_id")
ROWS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included, with A-Z lower-cased.

    A bit is set if more than half of the shingles' hashes have it. A text of
    fewer words is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    ends = range(max(1, len(words) - shingle_words + 1)) if words else ()
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                          for i in ends), "<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # very long texts in parts
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def lanes(rows: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, one lane each."""
    padded = np.zeros((*rows.shape[:-1], -(-rows.shape[-1] // 64) * 64), bool)
    padded[..., :rows.shape[-1]] = rows
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def moved(planes: np.ndarray, words: np.ndarray, by: int) -> np.ndarray:
    """The given words of ``planes`` as if all lanes had moved down by ``by``."""
    whole, rest = words + by // 64, np.uint64(by % 64)
    low = planes[..., whole] >> rest
    return low | planes[..., whole + 1] << (np.uint64(64) - rest) if rest else low


def close_pairs(planes: np.ndarray, ends: np.ndarray, apart: int, radius: int) -> np.ndarray:
    """Rows i whose distance from row i + ``apart`` of their bucket is at most ``radius``.

    ``planes`` has spare words at its end; ``ends`` is where each row's bucket
    ends. Differing bits are added into binary counters held across planes,
    carries rippling upwards; words in which no pair can be close any more are
    left out of the remaining planes.
    """
    open_ = lanes(np.arange(len(ends)) + apart < ends)
    words = np.flatnonzero(open_)
    open_ = open_[words]
    counters = [np.zeros(len(words), np.uint64) for _ in range((radius + 1).bit_length())]
    for plane in range(BITS):
        carry = planes[plane, words] ^ moved(planes[plane], words, apart)
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        open_ &= ~carry
        over, equal = np.zeros_like(open_), ~np.zeros_like(open_)
        for i in reversed(range(len(counters))):
            if not radius >> i & 1:
                over |= equal & counters[i]
                equal &= ~counters[i]
            else:
                equal &= counters[i]
        open_ &= ~over
        if plane % 8 == 7 and not open_.all():
            left = open_ != 0
            words, open_, counters = words[left], open_[left], [c[left] for c in counters]
        if not len(words):
            return words
    found = np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(found)
    return words[at] * 64 + lane


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``roots`` holds the first row of every row's group."""
    while len(a):
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def bucket_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close fingerprints of each bucket, at most one for each fingerprint.

    Both arrays are sorted by bucket.
    """
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
    sizes = np.diff(np.append(first, len(buckets)))
    company = np.repeat(sizes > 1, sizes)
    prints, sizes = prints[company], sizes[sizes > 1]
    ends = np.repeat(np.cumsum(sizes), sizes)
    roots = np.arange(len(prints))
    if len(prints):
        bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
        spare = np.zeros((BITS, int(sizes.max()) // 64 + 2), np.uint64)
        planes = np.concatenate([lanes(bits.astype(bool)), spare], axis=1)
        pairs: list[tuple[np.ndarray, np.ndarray]] = []
        for apart in range(1, int(sizes.max())):
            near = close_pairs(planes, ends, apart, radius)
            pairs.append((near, near + apart))
            if sum(len(a) for a, _ in pairs) > PAIRS_AT_ONCE:
                roots, pairs = merge(roots, *map(np.concatenate, zip(*pairs))), []
        if pairs:
            roots = merge(roots, *map(np.concatenate, zip(*pairs)))
    linked = roots != np.arange(len(prints))
    return prints[linked], prints[roots[linked]]


def _links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints within ``radius`` bits, enough to connect them.

    With at most ``radius`` differing bits, all but ``radius`` bytes agree.
    Each choice of those bytes makes buckets of its own, none of more than
    256 ** radius fingerprints.
    """
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    rows = prints.select("print", F.explode(F.array(*map(F.lit, signed))).alias("mask"))
    rows = rows.select(F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"),
                       "print")

    def compare(batches):
        buckets, held = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def links(buckets, held):
            a, b = bucket_links(buckets, held, radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            waiting.append((batch["bucket"].to_numpy(), batch["print"].to_numpy()))
            if sum(len(b) for b, _ in waiting) >= ROWS_AT_ONCE:
                buckets, held = (np.concatenate(x) for x in zip((buckets, held), *waiting))
                waiting = []
                whole = np.searchsorted(buckets, buckets[-1])  # the last bucket may go on
                yield links(buckets[:whole], held[:whole])
                buckets, held = buckets[whole:], held[whole:]
        yield links(*(np.concatenate(x) for x in zip((buckets, held), *waiting)))

    return (rows.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each ``node`` of the links (``a``, ``b``), as ``root``.

    Every round hangs the larger neighbours of each node, then the smaller
    ones, onto the least of them, until the links are stars around the roots.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")),
                   "component-links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return links
        seen = state
        sides = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = sides.groupBy("node").agg(F.min("root").alias("least"))
        larger = (sides.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        larger = stored(larger, "component-links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root > least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        links = stored(smaller.unionByName(least.select("node", F.col("least").alias("root"))).distinct(),
                       "component-links")


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or by way of others.

    Returns every row with its columns but the text, and: ``fingerprint``, 16
    hexadecimal digits; ``component_id``, the smallest key of its group, itself
    included. Null texts count as empty, and texts without words are alike.
    Repeated rows share a group; null keys are passed over unless a group has
    no other. An input column named like a result is replaced by it.
    """
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = stored(docs.select(carried(docs, text, RESULTS), F.col(f"`{key}`").alias("_key"),
                              prints(F.col(f"`{text}`")).alias("print")), "near-prints")
    distinct = stored(rows.groupBy("print").agg(F.min("_key").alias("first")), "near-distinct")
    roots = connected(_links(distinct, radius)).withColumnRenamed("node", "print")
    groups = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(groups.join(firsts, "root").select("print", "component_id"), "near-groups")
    return rows.join(groups, "print").select(
        "_row.*", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int, radius: int, text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """The documents with the smallest key of their group, with all their columns.

    Rows are told apart by key and text, so a key's other texts are not touched.
    Of rows with the same key and text, one stays.
    """
    marked = near_duplicates(marks(docs, text, key), shingle_words, radius, "_text", "_gone")
    return chosen(docs, marked, F.col("_gone").eqNullSafe(F.col("component_id")), text, key)
