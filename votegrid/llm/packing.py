"""Mixture-controlled packing of token streams into sequences.

Each source is a queue of documents. Deficit round-robin serves the queues: in
every window a queue earns its share of the window's tokens and hands out whole
documents while it has tokens to its credit; what the last one overdraws is
carried to the next windows. The windows form one stream, which is cut into
sequences, so documents are cut at the ends of sequences only; only the very
last sequence is padded.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votegrid.llm.common import stored
from votegrid.llm.tokens import release_memory, text_encoder

WINDOW_TOKENS = 1 << 16
WINDOWS_AT_ONCE = 1 << 12
PIECES = ("doc_id long, start long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The documents' ids, each with its place among its source's tokens in its chunk of the table."""
    def encode(batches):
        encoder = text_encoder(tokenizer_file)
        end, chunk = np.array([end_id], "<u2").tobytes(), TaskContext.get().partitionId()
        served: dict[str | None, int] = {}
        for batch in batches:
            sources, ids, places, sizes = batch["source"].to_pylist(), [], [], []
            for source, found in zip(sources, encoder.all(t.as_py() or "" for t in batch["text"])):
                ids.append(found + end)
                sizes.append(len(ids[-1]) // 2)
                places.append(served.get(source, 0))
                served[source] = places[-1] + sizes[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array([chunk] * len(ids), pa.int32()),
                 pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "chunk", "place", "tokens", "ids"])
        sources = ids = batch = None
        release_memory()

    return docs.mapInArrow(encode, "doc_id long, source string, chunk int, place long, tokens long, ids binary")


def serving_windows(tokens: DataFrame, window_tokens: int = WINDOW_TOKENS,
                    targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """Add ``window``, in which deficit round-robin serves each document.

    ``tokens`` has ``source``, ``chunk``, ``place`` (tokens of the source before the
    document in its chunk) and ``tokens``. A document is served in the window in which
    its source's credit passes the tokens before it. Without ``targets`` a source's
    share is that of the whole table, so no queue runs dry early; each begins
    at a window of its own and goes round once, which spreads small sources. Sources in
    ``targets`` get these shares of a window from the first one on, until they are dry.
    """
    spark = tokens.sparkSession
    chunks = stored(tokens.groupBy("source", "chunk").agg(F.sum("tokens").alias("sum")), "pack-chunks")
    windows = max(1, round((chunks.agg(F.sum("sum")).first()[0] or 0) / window_tokens))
    before = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    queues = chunks.select(
        F.col("source").alias("_source"), F.col("chunk").alias("_chunk"),
        F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_base"),
        (F.sum("sum").over(Window.partitionBy("source")) / windows).alias("_share"))
    wanted = spark.createDataFrame([(s, float(t) * window_tokens) for s, t in (targets or {}).items() if t > 0],
                                   "_target_source string, _target double")
    queues = stored(queues.join(wanted, F.col("_source").eqNullSafe(F.col("_target_source")), "left")
                    .drop("_target_source"), "pack-queues")
    earlier = F.col("_base") + F.col("place")
    turn = F.least(F.floor(earlier / F.col("_share")), F.lit(windows - 1))
    window = F.when(F.col("_target").isNotNull(), F.floor(earlier / F.col("_target"))).otherwise(
        F.pmod(turn + F.pmod(F.xxhash64("source"), F.lit(windows)), F.lit(windows)))
    match = F.col("source").eqNullSafe(F.col("_source")) & (F.col("chunk") == F.col("_chunk"))
    return tokens.join(queues, match).select(*tokens.columns, window.alias("window"))


def _window_starts(served: DataFrame) -> DataFrame:
    """The tokens before each window, summed over runs of windows first."""
    sums = stored(served.groupBy("window").agg(F.sum("tokens").alias("sum"))
                  .withColumn("run", F.floor(F.col("window") / WINDOWS_AT_ONCE)), "pack-windows")

    def earlier(order):
        return F.coalesce(F.sum("sum").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    runs = sums.groupBy("run").agg(F.sum("sum").alias("sum")).select(
        "run", earlier(Window.orderBy("run")).alias("base"))
    inside = sums.select("run", "window", earlier(Window.partitionBy("run").orderBy("window")).alias("inside"))
    return inside.join(runs, "run").select("window", (F.col("base") + F.col("inside")).alias("window_start"))


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024,
                   text: str = "text", key: str = "doc_id", source: str = "source",
                   window_tokens: int = WINDOW_TOKENS,
                   targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens that keep the sources' mixture.

    A document is its text's ids and ``end_id``; a null text has only that. A
    null source is a source of its own. Returns one row per piece: ``doc_id``;
    ``start``, its document's ids before it; ``ids``, as little-endian 32-bit
    integers; ``doc_tokens``; ``sequence_id`` and ``offset``, its place. Every
    sequence but the last is full. Repeated rows are packed as often as they
    occur. ``targets`` names sources with their shares of the tokens, from 0 to 1; once one is
    dry, the others go on with their own shares. Other sources keep their share of the table.
    """
    tokens = stored(_encoded(docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"),
                                         F.col(f"`{source}`").cast("string").alias("source"),
                                         F.col(f"`{text}`").alias("text")),
                             tokenizer_file, end_id), "pack-tokens")
    served = serving_windows(tokens, window_tokens, targets)
    order = (Window.partitionBy("window").orderBy("source", "chunk", "place")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = served.join(_window_starts(served), "window").select(
        "doc_id", "ids", (F.col("window_start") + F.coalesce(F.sum("tokens").over(order), F.lit(0))).alias("at"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, place, ids in zip(batch["doc_id"].to_pylist(), batch["at"].to_pylist(), batch["ids"]):
                ids = np.frombuffer(ids.as_buffer(), "<u2").astype("<u4")
                begin, end = 0, length - place % length
                while begin < len(ids):
                    at = place + begin
                    rows.append((doc, begin, ids[begin:end].tobytes(), len(ids), at // length, at % length))
                    begin, end = end, end + length
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.binary(),
                                                          pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, PIECES)
