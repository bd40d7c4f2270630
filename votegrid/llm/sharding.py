"""Sharding by best-fit-decreasing bin packing.

Equal texts form a group that is not divided. Groups enter the fullest shard
that still has room, largest first.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import carried, running_start, stored

# Small groups are bundled by a hash of their text into this many parcels a
# shard, and a group larger than such a parcel travels alone. The packing thus
# handles a few hundred items a shard, whatever the size of the table.
PARCELS = 256
RESULTS = ("size", "shard", "slot")


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item, opening a shard only when none has room.

    Open shards are kept in order of room left, so the tightest fit is found
    by bisection. An item larger than ``capacity`` gets a shard of its own.
    """
    room: list[tuple[int, int]] = []
    shards, opened = [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect.bisect_left(room, (sizes[item], -1))
        if at < len(room):
            left, shard = room.pop(at)
        else:
            left, shard = capacity, opened
            opened += 1
        shards[item] = shard
        bisect.insort(room, (left - sizes[item], shard))
    return shards


def fill_evenly(sizes: Sequence[int], shards: int) -> list[int]:
    """Pack with the smallest capacity found that needs at most ``shards`` shards."""
    low = max([1, -(-sum(sizes) // shards), *sizes])
    high = max(low, -(-sum(sizes) // shards) + max([0, *sizes]))
    while low < high:
        middle = (low + high) // 2
        if max([-1, *best_fit_decreasing(sizes, middle)]) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, low)


def pack_shards(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns every row with its columns but the text, and: ``size``, the bytes
    of the text in UTF-8 plus one for its end (null: one); ``shard``, from 0;
    ``slot``, its gapless place there, from 0. Equal texts share a shard,
    unless together they exceed a shard's even share; then they are dealt out
    by their keys. An input column named like a result is replaced by it.
    """
    content = F.col(f"`{text}`")
    rows = stored(docs.select(
        carried(docs, text, RESULTS), F.xxhash64(F.col(f"`{key}`")).alias("_spread"),
        (F.coalesce(F.octet_length(content), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64(content).alias("group")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    even, parcel = max(1, total // shards), max(1, total // (shards * PARCELS))

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    large = stored(groups.where(F.col("bytes") > parcel).select(
        "group", F.when(F.col("bytes") > even, F.ceil(F.col("bytes") / parcel))
        .otherwise(1).alias("pieces")), "shard-large-groups")
    rows = rows.join(F.broadcast(large), "group", "left")
    item = F.when(F.col("pieces").isNull(),
                  F.struct(F.lit(0).alias("of"), F.pmod("group", F.lit(shards * PARCELS)).alias("n"))
                  ).otherwise(F.struct(F.col("group").alias("of"),
                                       F.pmod("_spread", F.col("pieces")).alias("n")))
    rows = rows.withColumn("of", item["of"]).withColumn("n", item["n"])

    items = rows.groupBy("of", "n").agg(F.sum("size").alias("bytes")).orderBy("of", "n").collect()
    packed = fill_evenly([r.bytes for r in items], shards)
    plan = docs.sparkSession.createDataFrame(
        [(r.of, r.n, s) for r, s in zip(items, packed)], "of long, n long, shard int")
    rows = rows.join(F.broadcast(plan), ["of", "n"]).withColumn("_one", F.lit(1).cast("long"))
    placed = running_start(rows.select("_row", "_spread", "size", "shard", "_one"),
                           ["shard"], ["_spread"], "_one", "slot")
    return placed.select("_row.*", "size", "shard", F.col("slot").cast("long").alias("slot"))
