"""Mixing and sharding on made-up rows and on whole tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from votegrid.llm import mixing, sharding


def _plain_targets(sizes, weights, share, most):
    """Share by weight; fix who is above its limit; share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left = {}, set(order)
    total = share * sum(sizes.values())
    while left:
        rate = (total - sum(targets.values())) / sum(weight[s] for s in left)
        above = {s for s in left if rate * weight[s] > most * sizes[s]}
        if not above:
            return targets | {s: rate * weight[s] for s in left}
        targets |= {s: most * sizes[s] for s in above}
        left -= above
    return targets


def test_targets_are_filled_like_water(spark):
    sizes = {"a": 1000, "B": 10, "é": 500, None: 40, "z": 0, "b": 700}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2).collect()}
    assert got == pytest.approx(_plain_targets(sizes, (5, 2, 1), 1.5, 2))


def test_permutation_reaches_every_index_once(spark):
    for size in (1, 2, 7, 100):
        rows = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit(3)).alias("to"))
        assert sorted(r.to for r in rows.collect()) == list(range(size))


def test_mix_meets_its_targets(documents, odd_documents, no_documents):
    for docs in (documents, odd_documents):
        placed, spans = mixing.mix_sources(docs, (5, 2, 1), 1.5, 2)
        rows = mixing.words_taken(placed, spans).collect()
        assert len(rows) == docs.count()
        sums = defaultdict(int)
        for r in rows:
            sums[r.source] += r.taken
            assert r.taken <= 2 * r.size
        assert all(abs(sums[r.source] - r.target) < 1 for r in rows)
    assert mixing.mixed_documents(no_documents, (5, 2, 1)).count() == 0


def test_mixed_documents_hold_the_words_taken(documents):
    placed, spans = mixing.mix_sources(documents, (5, 2, 1), 1.5, 2)
    taken = {r.doc_id: r.taken for r in mixing.words_taken(placed, spans).collect()}
    texts = {r.doc_id: r.text.split() for r in documents.collect()}
    words = defaultdict(int)
    mixed = mixing.mixed_documents(documents, (5, 2, 1), 1.5, 2)
    assert mixed.columns == documents.columns
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert len(r.text.split()) < len(texts[r.doc_id]) or r.text.split() == texts[r.doc_id]
    assert {d: n for d, n in taken.items() if n} == dict(words)


def test_each_shard_is_a_mix(documents, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 16)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1 << 13)
    placed, spans = mixing.mix_sources(documents, (5, 2, 1), 1.5, 2)
    drawn = (spans.join(placed.select("source_no", "source").distinct(), "source_no")
             .groupBy("shard", "source").agg(F.sum("words").alias("words")))
    drawn = {(r.shard, r.source): r.words for r in drawn.collect()}
    mixed = mixing.mixed_documents(documents, (5, 2, 1), 1.5, 2, shard="part")
    assert mixed.columns == [*documents.columns, "part"]
    found = defaultdict(int)
    for r in mixed.collect():
        found[r.part, r.source] += len(r.text.split())
    assert found == drawn
    # Each source's share of a shard is near its share of the mix.
    shards, whole = defaultdict(int), defaultdict(int)
    for (shard, source), words in drawn.items():
        shards[shard] += words
        whole[source] += words
    assert len(shards) > 5
    for source, words in whole.items():
        share = words / sum(whole.values())
        for shard, size in shards.items():
            spread = (share * (1 - share) / (size / 16)) ** 0.5
            assert abs(drawn.get((shard, source), 0) / size - share) < 6 * spread


def test_best_fit_takes_the_tightest_room():
    assert sharding.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert max(sharding.fill_evenly([7, 7, 7, 1, 1, 1], 3)) == 2
    assert sharding.fill_evenly([], 4) == []


def test_shards_are_even_and_keep_copies_together(documents, odd_documents, no_documents):
    shards = defaultdict(list)
    rows = sharding.pack_shards(documents, 4).collect()
    assert len(rows) == documents.count()
    for r in rows:
        shards[r.shard].append((r.slot, r.size))
    sizes = [sum(size for _, size in s) for s in shards.values()]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert all(sorted(slot for slot, _ in s) == list(range(len(s))) for s in shards.values())
    where, texts = {r.doc_id: r.shard for r in rows}, defaultdict(set)
    for r in documents.collect():
        texts[r.text].add(where[r.doc_id])
    assert all(len(s) == 1 for s in texts.values())
    assert sharding.pack_shards(odd_documents, 4).count() == odd_documents.count()
    assert sharding.pack_shards(no_documents, 4).count() == 0


def test_a_group_larger_than_a_shard_is_dealt_out(spark):
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text"))
    sizes = [r["count"] for r in sharding.pack_shards(copies, 4).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 100
