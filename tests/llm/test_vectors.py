"""Near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from tests.conftest import tables
from votegrid.llm import jobs, vectors


def _plain(rows, least):
    """Links and smallest reachable key by all pairs, for rows of (key, vector)."""
    def usable(v):
        return v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)

    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    good = [i for i, (_, v) in enumerate(rows) if usable(v)]
    for length in {len(rows[i][1]) for i in good}:
        own = [i for i in good if len(rows[i][1]) == length]
        m = np.array([rows[i][1] for i in own], float)
        m /= np.linalg.norm(m, axis=1, keepdims=True)
        for a, b in np.argwhere(np.triu(m @ m.T >= least, 1)):
            links[own[a]] += 1
            links[own[b]] += 1
            root[find(own[b])] = find(own[a])
    groups = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            groups[find(i)] = min(groups.get(find(i), key), key)
    return sorted((str(key), n, str(groups.get(find(i)))) for i, ((key, _), n) in enumerate(zip(rows, links)))


def _got(table):
    return sorted((str(r.vec_id), r.n_links, str(r.component_id)) for r in table.collect())


@pytest.fixture()
def small_parts(monkeypatch):
    """Several cells, slices and blocks also for few rows."""
    for name, value in {"VECTORS_PER_CELL": 60, "SLICE_VALUES": 700, "BLOCK": 16}.items():
        monkeypatch.setattr(vectors, name, value)


def test_groups_chains_and_copies(spark, small_parts):
    """Made-up vectors: dense groups, chains of neighbours, copies, and others by chance."""
    rng = np.random.default_rng(5)
    rows = [rng.normal(size=8) for _ in range(500)]
    dense = rng.normal(size=8)
    rows += [dense + rng.normal(size=8) * 0.02 for _ in range(200)]
    rows += [dense + rng.normal(size=8) * 0.25 for _ in range(200)]
    rows += [rows[0]] * 60
    rows = [(i, v.tolist()) for i, v in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    got, expected = _got(vectors.near_vectors(table, 0.9)), _plain(rows, 0.9)
    found, there = sum(n for _, n, _ in got), sum(n for _, n, _ in expected)
    assert 0.99 * there <= found <= there
    assert all(a[1] <= b[1] for a, b in zip(got, expected))
    assert _got(vectors.near_vectors(table, 0.98)) == _plain(rows, 0.98)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (9, [1.0, -0.0]), (8, [2.0, 0.0]), (8, [2.0, 0.0]), (7, [1.0, 0.1]), (7, [-1.0, 0.0]),
            (None, [1.0, 0.0]), (10, [1.0, 0.0, 0.0]), (11, [1e30, 0.0, 0.0]), (None, None)]
    table = spark.createDataFrame([(k, v, "x", True) for k, v in rows],
                                  "vec_id long, embedding array<float>, vector string, kept boolean")
    found = vectors.near_vectors(table)
    assert found.columns == ["vec_id", "vector", "n_links", "component_id", "kept"]
    assert _got(found) == _plain(rows, 0.9)
    assert {r.vec_id for r in found.where("not kept").collect()} == {8, 9, 11, None}
    assert vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_tables(spark, scale):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables(scale)}/embeddings.parquet").collect()]
    assert _got(jobs.near_embeddings(spark, tables(scale))) == _plain(rows, 0.9)
