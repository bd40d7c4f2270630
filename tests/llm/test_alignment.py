"""Token alignment against whole texts encoded and aligned in plain Python."""

import hashlib
import os
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from votegrid.llm import alignment, jobs

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(tokenizers):
    """Ids and byte ranges of a whole text under both tokenizers, or None if its bytes differ."""
    first = Tokenizer.from_file(os.path.join(tokenizers, FILES[0]))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(tokenizers, FILES[1]))
    letters = {v: k for k, v in alignment.byte_values().items()}
    decode = {c: b for b, c in letters.items()}

    def spans(ids, parts):
        at, found = 0, []
        for i, part in zip(ids, parts):
            found.append((i, at, at + len(part)))
            at += len(part)
        return found

    def cut(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_parts = [bytes(decode[c] for c in first.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        whole = (" " + text).encode()
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return None
        return spans(a, a_parts), spans(b, b_parts)

    return cut


def _groups(a, b):
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    starts = [0, *ends[:-1]]
    return ";".join(",".join(str(i) for i, s, e in a if s >= x and e <= y) + "|"
                    + ",".join(str(i) for i, s, e in b if s >= x and e <= y) for x, y in zip(starts, ends))


def _links(a, b):
    return [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


def test_units_give_the_tokens_of_whole_texts(plain, tokenizers):
    align = alignment.aligner(*(os.path.join(tokenizers, f) for f in FILES))

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.text(st.sampled_from("ab'sthe  \n\t\r\xa0\x1c\x85 ▁!.1é́ß𝒳<s>|\0"), max_size=25))
    def check(text):
        a, b, groups, links, line = align(text)
        found = plain(text)
        if found is None:
            assert (a, b, groups, links, line) == alignment.NOTHING
        else:
            assert (a, b) == tuple(map(len, found)) and line == _groups(*found)
            assert len(links) // 4 == len(_links(*found)) and groups == line.count(";") + 1

    check()


def _expected(rows, plain):
    """Measures per row from all pairs of tokens."""
    cuts = [plain(r.text or "") for r in rows]
    links = [_links(*c) if c else [] for c in cuts]
    count = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for row, c, found in zip(rows, cuts, links):
        line = _groups(*c) if c else ""
        yield (row.doc_id or -1, len(c[0]) if c else 0, len(c[1]) if c else 0, line.count("|") if line else 0,
               len(found), sum(count[p] == most[p[0]] for p in found), sum(count[p] for p in found), line)


def test_counting_a_chunk_takes_little_memory():
    """Links made up for the test: 200 texts with 2000 of them each."""
    links = np.random.default_rng(0).integers(0, 5000, (200, 2000)).astype("<u4")
    texts = [(str(i), i % 3 + 1, 1, 1, 1, "x", own.tobytes()) for i, own in enumerate(links)]
    tracemalloc.start()
    counted = alignment._chunk_rows(0, texts).to_pylist()[-1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * links.size
    expected = Counter()
    for i, own in enumerate(links.tolist()):
        expected.update(dict.fromkeys(own, i % 3 + 1))
    pairs, documents = np.frombuffer(counted["pairs"], "<u4"), np.frombuffer(counted["documents"], "<i8")
    assert dict(zip(pairs.tolist(), documents.tolist())) == expected


def test_alignment_of_odd_rows(odd_documents, no_documents, tokenizers, plain, monkeypatch):
    short = odd_documents.where("doc_id is null or doc_id <> 8").withColumnRenamed("size", "chunk")
    files = [os.path.join(tokenizers, f) for f in FILES]
    got = alignment.align_tokens(short, *files)
    assert got.columns == ["doc_id", "lang", "source", "chunk", "_part", *alignment.RESULTS]
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    found = sorted((r.doc_id or -1, *(r[n] for n in names)) for r in got.collect())
    # Group texts of byte tokens contain "|" only as separators, so they can be counted.
    assert found == sorted(_expected(short.collect(), plain))
    long = alignment.align_tokens(odd_documents.where("doc_id = 8"), *files).first()
    assert long.n_groups > 20_000 and long.n_links == long.count_sum == long.n_best
    assert alignment.align_tokens(no_documents, *files).count() == 0


def test_job_hashes_the_groups(spark, documents, plain, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    documents.limit(40).unionByName(documents.limit(3)).write.parquet(path)
    rows = spark.read.parquet(path).collect()
    got = sorted(tuple(r) for r in jobs.aligned_tokens(spark, str(tmp_path)).collect())
    expected = sorted((*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "")
                      for r in _expected(rows, plain))
    assert [(max(g[0], 0) or -1, *g[1:]) for g in got] == expected
