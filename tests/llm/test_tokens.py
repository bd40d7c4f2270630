"""Token ids, files and packing: exact round trips."""

import os
import random
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from votegrid.llm import packing, token_files, tokens
from votegrid.llm.tokens import RecentWords, TextEncoder, joined_words, text_encoder

FILES = [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]


def _whole(folder, name):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name,words_only", FILES)
def test_words_give_the_ids_of_whole_texts(tokenizers, name, words_only):
    encode, whole = text_encoder(os.path.join(tokenizers, name), words_only), _whole(tokenizers, name)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from("ab'sΣς \n\t\r\xa0\x1c\x85\u2003!.1é\u0301ßİ𝒳"), max_size=30))
    def check(text):
        assert np.frombuffer(encode(text), "<u2").tolist() == whole(text)

    check()


def _own_mb():
    """Memory that this process alone holds."""
    with open("/proc/self/smaps_rollup") as lines:
        return next(int(line.split()[1]) / 1024 for line in lines if line.startswith("Private_Dirty"))


def test_freed_memory_goes_back_to_the_system():
    held = [bytes(2000) for _ in range(50_000)]
    full = _own_mb()
    held = held[-1:]  # the last one keeps the heap from shrinking by itself
    tokens.release_memory()
    assert len(held) == 1 and _own_mb() < full - 60


def test_new_words_are_learned_in_portions(monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_AT_ONCE", 3)
    asked = []

    def learn(words):
        asked.append(len(words))
        return [word.upper() for word in words]

    known = RecentWords(learn, 100)
    assert list(known(list("abcdefgh"))) == list("ABCDEFGH")
    assert asked == [3, 3, 2]


def test_each_distinct_word_is_looked_up_once():
    asked = []

    def known(words):
        asked.extend(words)
        return (f"<{word}>".encode() for word in words)

    found = list(joined_words(["a b b a b", "", "b", "a b"], known))
    assert found == [b"<a>< b>< b>< a>< b>", b"<>", b"<b>", b"<a>< b>"]
    assert sorted(w for w in asked if w.startswith(" ")) == [" a", " b"]


def test_new_words_are_encoded_together(tokenizers):
    encoder = TextEncoder(os.path.join(tokenizers, "byte_bpe_50k.json"), words_only=False, words_kept=1000)
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    text = " ".join(a + b + "é" for a in "abcdefghij" for b in "klmnopqrst") + ", a1 b2."
    assert np.frombuffer(encoder(text), "<u2").tolist() == _whole(tokenizers, "byte_bpe_50k.json")(text)
    assert len(encoder.tokenizer.mock_calls) < 10


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_perfect_hash_is_minimal(n):
    keys = np.array(random.Random(n).sample(range(-10**12, 10**12), n), np.int64)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys).tolist()) == list(range(n))


def test_documents_are_found_by_key(tmp_path):
    keys = np.array(random.Random(5).sample(range(10**12), 5000), np.int64)
    starts = np.arange(5000) * 3
    path = tmp_path / "one.tokens"
    ids = (np.arange(15_000) % 60_000).astype("<u2")
    path.write_bytes(ids.tobytes() + token_files.index_bytes(keys, starts, len(ids)))
    shard = token_files.TokenShard(path.as_uri())
    for record in (0, 17, 4999):
        assert shard.records(keys[[record]]).tolist() == [record]
        assert shard.read(record).tolist() == ids[3 * record:3 * record + 3].tolist()


def test_token_files_return_every_document(odd_documents, no_documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    shards = token_files.write_token_files(odd_documents, path, end_id=1, words_only=True)
    whole, start = _whole(tokenizers, "word_bpe_49k.json"), 0
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    read = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    for row, got in zip(rows, read, strict=True):
        ids = [*whole(row.text), 1]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)
    shard = token_files.TokenShard(shards.first().path)
    assert (shard.records(np.arange(10**6, 10**6 + 500)) == -1).all()  # keys of no document
    empty = token_files.write_token_files(no_documents, path, end_id=1)
    assert token_files.read_token_files(empty).count() == 0


def test_packed_pieces_cover_every_document(odd_documents, no_documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces = packing.pack_sequences(odd_documents, path, end_id=0, length=64).collect()
    whole = _whole(tokenizers, "byte_bpe_50k.json")
    for row in odd_documents.where("doc_id is not null and doc_id <> 9").collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*whole(row.text), 0]
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for sequence, parts in sequences.items():
        filled = 0
        for offset, size in sorted(parts):
            assert offset == filled
            filled += size
        assert filled == 64 or sequence == max(sequences)
    assert packing.pack_sequences(no_documents, path, end_id=0).count() == 0


def _served(spark, sources, targets=None):
    """Tokens of each source in each window, for made-up documents of 1 to 90 tokens."""
    rng, rows = random.Random(3), []
    for source, count in sources.items():
        places = [0, 0]
        for i in range(count):
            size = rng.randint(1, 90)
            rows.append((source, i % 2, places[i % 2], size))
            places[i % 2] += size
    table = spark.createDataFrame(rows, "source string, chunk int, place long, tokens long")
    found = packing.serving_windows(table, 1000, targets).collect()
    windows = defaultdict(lambda: defaultdict(int))
    for r in found:
        windows[r.source][r.window] += r.tokens
    assert len(found) == len(rows)
    return windows, sum(r[3] for r in rows) / 1000


def test_round_robin_holds_the_mixture_in_every_window(spark):
    served, count = _served(spark, {"a": 3000, None: 1500, "b": 400, "c": 1})
    for source in ("a", None, "b"):
        share = sum(served[source].values()) / round(count)
        assert all(abs(served[source][w] - share) < 90 for w in range(round(count)))


def test_round_robin_follows_targets_until_a_source_is_dry(spark):
    served, _ = _served(spark, {"a": 1000, None: 1000}, {"a": 0.75, None: 0.25})
    last = max(served["a"])
    assert all(abs(served["a"][w] - 750) < 90 for w in range(last))
    assert all(abs(served[None][w] - 250) < 90 for w in range(max(served[None])))
    assert max(served[None]) > 2 * last


def test_documents_are_cut_at_the_ends_of_sequences_only(spark, tokenizers):
    # Made-up texts of many small sources.
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('word ', cast(id % 50 as int)) as text",
                                       "cast(id % 200 as string) as source")
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces = packing.pack_sequences(docs, path, end_id=0, length=64, window_tokens=512).collect()
    assert len(pieces) < 600 + len({p.sequence_id for p in pieces})
    assert all(p.start == 0 or p.offset == 0 for p in pieces)
