"""Token files with keyed access.

A shard file holds the raw ids of its documents one after another, then an
index: a minimal perfect hash that maps each key to its record without
storing the keys' order, and a fingerprint that tells foreign keys apart.

Layout, all little-endian: ids (16 bits each); per record its key and its
first id (64 bits each); per index slot its record and fingerprint (32 bits
each); the hash's bits, each level filled up to whole words of 64; per word the
number of bits set in earlier ones (32 bits each); the sizes of the levels; and last
the numbers of ids, records, slots, words and levels (64 bits each).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votegrid.llm.common import stored
from votegrid.llm.tokens import text_encoder
from votegrid.session import run_folder

NO_KEY = np.iinfo(np.int64).min
SLOTS_PER_KEY = 2


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit hash of each key, another one for each level."""
    h = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


@dataclass
class PerfectHash:
    """A minimal perfect hash: each of n distinct keys gets its own slot from 0 to n - 1.

    On each level, keys that alone hash to a bit set it and are done; the
    others go on to the next. A key's slot is the number of bits set before:
    those of earlier words, which are stored, and those of its own word.
    """

    sizes: Sequence[int]
    words: np.ndarray
    earlier: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], [np.zeros(0, "<u8")]
        while len(keys):
            size = SLOTS_PER_KEY * len(keys)
            at = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=-(-size // 64) * 64) == 1
            sizes.append(size)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        words = np.concatenate(words)
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(sizes, words, (np.cumsum(counts) - counts).astype("<u4"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was not built in."""
        found, open_, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = mixed(keys[open_], level) % np.uint64(size)
            place, bit = first + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))
            word = self.words[place]
            hit = word & bit != 0
            before = np.bitwise_count(word & (bit - np.uint64(1)))
            found[open_[hit]] = self.earlier[place[hit]].astype(np.int64) + before[hit]
            open_, first = open_[~hit], first - (-size // 64)
        return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, -2) >> np.uint64(32)).astype("<u4")


def index_bytes(keys: np.ndarray, starts: np.ndarray, n_ids: int) -> bytes:
    """What follows the ids in a shard file. The first of several equal keys is indexed."""
    distinct, first = np.unique(keys, return_index=True)
    hashed = PerfectHash.build(distinct)
    slots = np.zeros(len(distinct), [("record", "<u4"), ("fingerprint", "<u4")])
    at = hashed.slots(distinct)
    slots["record"][at], slots["fingerprint"][at] = first, fingerprints(distinct)
    return b"".join([keys.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), slots.tobytes(),
                     hashed.words.tobytes(), hashed.earlier.tobytes(), np.array(hashed.sizes, "<i8").tobytes(),
                     np.array([n_ids, len(keys), len(distinct), len(hashed.words), len(hashed.sizes)],
                              "<i8").tobytes()])


class TokenShard:
    """A shard file opened for reading by key.

    A file on a mounted disk is mapped, so that only the parts in use are read; one
    in another store is read whole when it is opened.
    """

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        with pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name) as f:
            raw = f.read_buffer()
        at, n_ids, records, slots, words, levels = 0, *np.frombuffer(raw, "<i8", 5, len(raw) - 40).tolist()

        def part(kind, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(raw, kind, count, at)
            at += found.nbytes
            return found

        self.ids = part("<u2", n_ids)
        self.keys, self.starts = part("<i8", records), part("<i8", records)
        self.slots = part([("record", "<u4"), ("fingerprint", "<u4")], slots)
        bits, earlier = part("<u8", words), part("<u4", words)
        self.hash = PerfectHash(part("<i8", levels).tolist(), bits, earlier)

    def records(self, keys: np.ndarray) -> np.ndarray:
        """The first record of each key; -1 where the shard has none."""
        at = self.hash.slots(keys)
        known = at >= 0
        known[known] = self.slots["fingerprint"][at[known]] == fingerprints(keys[known])
        found = np.full(len(keys), -1)
        found[known] = self.slots["record"][at[known]]
        return found

    def read(self, record: int) -> np.ndarray:
        end = self.starts[record + 1] if record + 1 < len(self.starts) else None
        return self.ids[self.starts[record]:end]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, words_only: bool = False,
                      folder: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write all documents' ids, each with ``end_id`` after it, in ascending order of key.

    ``folder`` (by default a new one in the shared working folder) must be
    reachable from all executors. Returns one row per file: ``path``,
    ``records``, ``tokens`` and ``start``, the ids in earlier files. A null
    text has only the end id; a null key comes first. Rows with equal keys are
    neighbours in the file. A task that runs again replaces its file whole.
    """
    folder = folder or run_folder(docs.sparkSession, "corpus/token-files")
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))

    def write(batches):
        encoder = text_encoder(tokenizer_file, words_only, words_kept=800_000)
        end = np.array([end_id], "<u2").tobytes()
        task = TaskContext.get()
        path = f"{folder}/shard-{task.partitionId():06d}.tokens"
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(name.rpartition("/")[0])
        draft, n_ids, keys, starts = f"{name}.{task.taskAttemptId()}", 0, [], []
        with files.open_output_stream(draft) as out:
            for batch in batches:
                keys.append(batch["key"].fill_null(NO_KEY).to_numpy())
                for found in encoder.all(value.as_py() or "" for value in batch["text"]):
                    ids = found + end
                    out.write(ids)
                    starts.append(n_ids)
                    n_ids += len(ids) // 2
            if starts:
                out.write(index_bytes(np.concatenate(keys), np.array(starts), n_ids))
        if starts:
            files.move(draft, name)
            yield pa.RecordBatch.from_pydict({"shard": pa.array([task.partitionId()], pa.int32()),
                                              "path": [path], "records": [len(starts)],
                                              "tokens": [n_ids]})
        else:
            files.delete_file(draft)

    written = stored(rows.repartitionByRange("key").sortWithinPartitions("key")
                     .mapInArrow(write, "shard int, path string, records long, tokens long"),
                     "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", "records", "tokens",
                          F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read every document of the files back by its key: ``doc_id``, ``start``, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                shard = TokenShard(path)
                first = shard.records(shard.keys)
                # Equal keys follow each other, after the one in the index.
                records = (first + np.arange(len(first)) - np.searchsorted(shard.keys, shard.keys)).tolist()
                for i in range(0, len(records), 1000):
                    some = records[i:i + 1000]
                    keys = shard.keys[some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_KEY), pa.array(base + shard.starts[some]),
                         pa.array([shard.read(r).astype("<u4").tobytes() for r in some], pa.binary())],
                        ["doc_id", "start", "ids"])

    spread = shards.sparkSession.sparkContext.defaultParallelism * 4
    return shards.repartition(spread).mapInArrow(read, "doc_id long, start long, ids binary")
