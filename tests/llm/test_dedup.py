"""Exact and near duplicates against plain Python."""

import numpy as np
import xxhash

from votegrid.llm import exact_dedup, simhash


def test_exact_duplicates_of_odd_rows(odd_documents, no_documents):
    found = exact_dedup.exact_duplicates(odd_documents)
    assert found.columns == ["doc_id", "lang", "source", "size", "_part", "keep_id", "group_size", "kept"]
    got = sorted(((r.doc_id or 0), r.keep_id, r.group_size, r.kept) for r in found.collect())
    assert got == [(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True), (4, 4, 1, True),
                   (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True), (8, 8, 1, True), (9, 9, 2, True),
                   (9, 9, 2, True), (10, 10, 1, True)]
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def test_exact_duplicates_are_those_of_plain_python(spark, documents):
    """Beside a whole table, texts made up for the test: equal lengths, equal beginnings."""
    made = [(-i, "same beginning " * 30 + "abcdefgh"[i % 8], None) for i in range(1, 21)]
    made += [(-i, f"{i:04}", None) for i in range(100, 120)]
    docs = documents.select("doc_id", "text", "lang").union(spark.createDataFrame(made, "a long, b string, c string"))
    groups = {}
    for r in docs.collect():
        groups.setdefault((r.text or "").encode().lower(), []).append(r.doc_id)
    wanted = {d: (max(ids), len(ids), d == max(ids)) for ids in groups.values() for d in ids}
    found = exact_dedup.exact_duplicates(docs)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == wanted


def test_only_texts_with_company_are_hashed_in_full(spark, monkeypatch):
    """Texts made up for the test: all of one length, and one pair with equal beginnings."""
    texts = [f"{i:03}" + "x" * 300 for i in range(200)] + ["000" + "x" * 299 + "y"]
    kept = {}
    monkeypatch.setattr(exact_dedup, "stored", lambda df, name: kept.setdefault(name, df.cache()))
    exact_dedup.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count()
    hashed = kept["dedup-contents"].where("content not like 'alone-%'")
    assert sorted(r._key for r in hashed.collect()) == [0, 200]


def test_one_of_repeated_rows_stays(odd_documents):
    for left in (exact_dedup.without_duplicates(odd_documents), simhash.one_of_each(odd_documents, 3, 2)):
        assert [r.doc_id for r in left.collect()].count(9) == 1


def test_documents_that_stay_keep_their_columns(documents):
    left = exact_dedup.without_duplicates(documents)
    assert left.columns == documents.columns
    texts = [r.text.encode().lower() for r in documents.collect()]
    assert left.count() == len(set(texts))


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42)
              for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    found = simhash.near_duplicates(odd_documents, shingle_words=3, radius=2)
    rows = {r.doc_id: r for r in found.collect()}
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert all(int(rows[d].fingerprint, 16) == _plain_fingerprint(t) for d, t in texts.items())
    assert rows[2].component_id == 1 and rows[None].component_id == 1
    assert {rows[d].component_id for d in (5, 6, 7)} == {5}
    assert rows[7].fingerprint == "0" * 16
    assert simhash.near_duplicates(no_documents, 3, 2).count() == 0


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(1)
    # Made-up fingerprints: chains in which neighbours differ in one or two bits.
    prints = set()
    for start in rng.integers(0, 1 << 63, 40, dtype=np.int64).tolist():
        for _ in range(12):
            prints.add(start)
            for bit in rng.integers(0, 63, rng.integers(1, 5)).tolist():
                start ^= 1 << bit
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 2:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r.node: r.root for r in simhash.connected(simhash._links(table, 2)).collect()}
    assert {p: found.get(p, p) for p in prints} == {p: find(p) for p in prints}


def test_buckets_of_many_lanes():
    rng = np.random.default_rng(2)
    base = np.int64(0x1234567890ABCDEF)
    prints = base ^ (np.int64(1) << rng.integers(0, 16, 300)) ^ (np.int64(1) << rng.integers(0, 16, 300))
    prints = np.unique(prints)
    a, b = simhash.bucket_links(np.zeros(len(prints), np.int64), prints, 2)
    assert len(a) == len(prints) - 1 and len(set(b.tolist())) == 1
