"""How two tokenizers cut the same texts, and which of their tokens match.

Every distinct text is tokenised and aligned once, however many documents
hold it. Both tokenizers are applied to a blank and the text; a pair of tokens
is linked where their bytes overlap. Texts travel in chunks: a chunk's pairs are
counted before they are shuffled, and the counts of the whole corpus come back
as one row per chunk.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from votegrid.llm.common import carried, stored
from votegrid.llm.tokens import RecentWords, byte_values, joined_words, portions, release_memory, text_encoder

# Pieces never go on across a blank that follows another character.
BLANKS_AND_WORD = re.compile(r" +[^ ]*")
BLANK_PIECE = "▁"
WORDS_KEPT = 300_000
# A chunk's links are held in memory, and its distinct pairs return to it.
LINKS_AT_ONCE = 2_000_000
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
RESULTS = (*MEASURES, "groups")
NOTHING = (0, 0, 0, b"", "")


def glued(parts: pa.Array, chosen: np.ndarray) -> bytes:
    """The chosen ones of ``parts``, one after the other."""
    found = parts.take(pa.array(chosen)).buffers()[2]
    return found.to_pybytes() if found else b""


class Aligner:
    """Aligns whole texts; each tokenizer sees a word once while it is in use."""

    def __init__(self, byte_level_file: str, piece_file: str):
        self.first = text_encoder(byte_level_file)
        self.second = SentencePieceProcessor(model_file=piece_file)
        values, vocabulary = byte_values(), self.first.tokenizer.get_vocab()
        special = self.first.tokenizer.get_added_tokens_decoder()
        first_bytes = {i: t.encode() if i in special else bytes(map(values.__getitem__, t))
                       for t, i in vocabulary.items()}
        self.first_bytes = [first_bytes.get(i, b"") for i in range(max(first_bytes) + 1)]
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.vocab_size())]
        if any(b" " in p.lstrip(b" ") for p in self.second_bytes):
            raise ValueError("pieces that go on across a blank are not supported")
        self.blank = self.second.piece_to_id(BLANK_PIECE)
        self.known = RecentWords(self._learn, WORDS_KEPT)
        self.first_sizes, self.second_sizes = (np.array(list(map(len, parts))) for parts in
                                               (self.first_bytes, self.second_bytes))
        # Ids as text, each with what may follow it: more of its side, or the next side or group.
        self.labels = pa.array([f"{i}{after}".encode() for side, afters in
                                ((self.first_bytes, ",|"), (self.second_bytes, ",;"))
                                for i in range(len(side)) for after in afters], pa.large_binary())
        self.first_parts, self.second_parts = (pa.array(parts, pa.large_binary()) for parts in
                                               (self.first_bytes, self.second_bytes))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(BLANK_PIECE, " ").encode()

    def _learn(self, words: list[str]) -> Iterator[bytes]:
        """The pieces of each word, which begins with a blank; nothing has none."""
        found = self.second.encode([word[1:] for word in words], num_threads=1)
        return (array("H", [self.blank] if word == " " else ids).tobytes() for word, ids in zip(words, found))

    def _pieces(self, texts: list[str]) -> Iterator[bytes]:
        """The pieces of each text, which begins with a blank."""
        found = joined_words([text for text in texts if "  " not in text], self.known)
        return (b"".join(self.known(BLANKS_AND_WORD.findall(text))) if "  " in text else next(found)
                for text in texts)

    def __call__(self, text: str | None) -> tuple:
        """Numbers of first and second tokens and of groups, the linked pairs of ids, and the groups' text."""
        return next(self.all([text or ""]))

    def all(self, texts: Iterable[str]) -> Iterator[tuple]:
        """The same for each text; new words of several texts are cut together."""
        for spaced in portions(f" {text}" for text in texts):
            for text, *ids in zip(spaced, self.first.all(spaced), self._pieces(spaced)):
                yield self._aligned(text.encode(), *(np.frombuffer(i, "<u2").astype(np.int64) for i in ids))

    def _aligned(self, whole: bytes, a: np.ndarray, b: np.ndarray) -> tuple:
        if whole == b" " or glued(self.first_parts, a) != whole or glued(self.second_parts, b) != whole:
            return NOTHING
        a_ends, b_ends = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        a_last, b_last = np.zeros((2, len(whole) + 1), bool)
        a_last[a_ends] = b_last[b_ends] = True
        # Between two neighbouring ends of any kind lies what one pair of tokens shares.
        ends, both = np.flatnonzero(a_last | b_last), a_last & b_last
        pairs = np.stack([a[np.cumsum(a_last)[ends - 1]], b[np.cumsum(b_last)[ends - 1]]], axis=1)
        # Groups in turn, the first side before the second; both sides' tokens are in order.
        group = np.cumsum(both)
        order = np.argsort(np.concatenate([2 * group[a_ends - 1], 2 * group[b_ends - 1] + 1]), kind="stable")
        labels = np.concatenate([2 * a + both[a_ends], 2 * (len(self.first_bytes) + b) + both[b_ends]])[order]
        line = glued(self.labels, labels)[:-1].decode()
        return len(a), len(b), int(group[-1]), pairs.astype("<u2").tobytes(), line


@functools.lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The aligner of this Python process, which keeps its words from task to task."""
    return Aligner(byte_level_file, piece_file)


ALIGNED = ("chunk long, digest string, n_a long, n_b long, n_groups long, groups string, "
           "links binary, pairs binary, documents binary")


def _chunk_rows(chunk: int, texts: list[tuple]) -> pa.RecordBatch:
    """A row for each text, whose links are places among the chunk's distinct pairs, and one for the pairs."""
    sizes = [len(links) // 4 for *_, links in texts]
    pairs, places = np.unique(np.frombuffer(b"".join(t[-1] for t in texts), "<u4"), return_inverse=True)
    documents, own = np.zeros(len(pairs), np.int64), []
    for (_, copies, *_), n, end in zip(texts, sizes, np.cumsum(sizes).tolist()):
        linked = places[end - n:end].astype("<u4")
        # A pair counts once for each document of each text that links it.
        documents[np.unique(linked)] += copies
        own.append(linked.tobytes())
    n = len(texts)
    digests, _, a, b, groups, lines, _ = zip(*texts)
    columns = [[chunk] * (n + 1), [*digests, None], [*a, None], [*b, None], [*groups, None], [*lines, None],
               [*own, None], [None] * n + [pairs.tobytes()], [None] * n + [documents.tobytes()]]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      [c.split()[0] for c in ALIGNED.split(", ")])


def _aligned_texts(texts: DataFrame, files: tuple[str, str], digest_only: bool) -> DataFrame:
    """Each distinct text aligned, in chunks of bounded size, beside the chunks' counts of pairs."""
    def run(batches):
        aligned, chunk = aligner(*files), TaskContext.get().partitionId() << 32
        held, links = [], 0
        for batch in batches:
            found = aligned.all(text.as_py() for text in batch["text"])
            for digest, copies, (a, b, groups, pairs, line) in zip(
                    batch["digest"].to_pylist(), batch["copies"].to_pylist(), found):
                if digest_only and line:
                    line = hashlib.sha256(line.encode()).hexdigest()
                held.append((digest, copies, a, b, groups, line, pairs))
                links += len(pairs) // 4
                if links >= LINKS_AT_ONCE:
                    yield _chunk_rows(chunk, held)
                    held, links, chunk = [], 0, chunk + 1
                    release_memory()
        if held:
            yield _chunk_rows(chunk, held)
        held = []
        release_memory()

    return texts.mapInArrow(run, ALIGNED)


def _chunk_pairs(rows: DataFrame) -> DataFrame:
    """One row for each distinct pair of each chunk, with its documents there."""
    def run(batches):
        for batch in batches:
            for chunk, pairs, documents in zip(batch["chunk"].to_pylist(), batch["pairs"], batch["documents"]):
                found = np.frombuffer(pairs.as_buffer(), "<u2").astype(np.int32).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), chunk)), pa.array(np.arange(len(found), dtype=np.int32)),
                     pa.array(found[:, 0]), pa.array(found[:, 1]),
                     pa.array(np.frombuffer(documents.as_buffer(), "<i8"))],
                    ["chunk", "place", "a", "b", "documents"])

    return rows.mapInArrow(run, "chunk long, place int, a int, b int, documents long")


def pair_counts(pairs: DataFrame) -> DataFrame:
    """In how many documents each pair is linked, and whether that is the most of its first token."""
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def _measured(left: pa.Table, right: pa.Table) -> pa.Table:
    """A chunk's texts with the sums over their links, from the chunk's counted pairs."""
    place = right["place"].to_numpy()
    count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    count[place], best[place] = right["count"].to_numpy(), right["best"].to_numpy()
    rows = []
    for links in left["links"]:
        own = np.frombuffer(links.as_buffer(), "<u4")
        rows.append((len(own), int(best[own].sum()), int(count[own].sum())))
    sums = [pa.array(c, pa.int64()) for c in zip(*rows)]
    kept = left.select(["digest", "n_a", "n_b", "n_groups"])
    for name, values in zip(("n_links", "n_best", "count_sum"), sums):
        kept = kept.append_column(name, values)
    return kept.append_column("groups", left["groups"])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text",
                 digest_only: bool = False) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in every document.

    Returns every row with its columns but the text, and: ``n_a`` and ``n_b``,
    the tokens of each; ``n_groups``, the stretches between places where tokens of
    both end; ``n_links``, the pairs of tokens that share bytes; ``n_best``, those
    of them that no other partner of their first token exceeds in documents;
    ``count_sum``, the documents that hold each link's pair, summed; and ``groups``,
    the ids of each stretch as ``a1,a2|b1;a3|b2,b3`` (with ``digest_only`` its
    SHA-256). Null and empty texts, and texts that a tokenizer does not give back
    byte by byte, have zeros and an empty ``groups``. Repeated rows each count as a
    document. An input column named like a result is replaced by it.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = docs.select(body.alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    rows = stored(_aligned_texts(texts.select(F.sha2("text", 256).alias("digest"), "text", "copies"),
                                 (byte_level_file, piece_file), digest_only), "align-texts", "zstd")
    pairs = stored(_chunk_pairs(rows.where("pairs is not null").select("chunk", "pairs", "documents")),
                   "align-pairs", "zstd")
    counted = (pairs.select("chunk", "place", "a", "b").join(pair_counts(pairs), ["a", "b"])
               .select("chunk", "place", "count", "best"))
    measures = (rows.where("digest is not null").select("chunk", "digest", "n_a", "n_b", "n_groups",
                                                        "links", "groups")
                .groupBy("chunk").cogroup(counted.groupBy("chunk"))
                .applyInArrow(_measured, "digest string, n_a long, n_b long, n_groups long, n_links long, "
                                         "n_best long, count_sum long, groups string"))
    kept = docs.select(carried(docs, text, RESULTS), F.sha2(body, 256).alias("digest"))
    return kept.join(stored(measures, "align-measures"), "digest").select("_row.*", *RESULTS)
