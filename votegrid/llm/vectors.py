"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products within them.

A vector lives in the cell of its nearest centre and also visits cells whose
centres are almost as near, so close vectors on both sides of a border meet.
No two centres are close to each other, so a dense group of near copies has
one cell. Members of such a group that lie within half the linking angle of the
centre all link with each other; they are counted, not compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import carried, draw, drawn, stored
from votegrid.llm.simhash import connected, merge

# The centres are fitted on a sample of about this many values, whatever the table's size.
SAMPLE_VALUES = 3_000_000
SAMPLED_PER_CELL = 10
VECTORS_PER_CELL = 1000
MOST_CELLS = 4096
PASSES = 6
# Centres with a higher cosine become one.
APART = 0.7
# How much farther, as a cosine, a visited centre may be than the nearest one.
REACH = 0.1
# Values of a cell's rows that meet in one task, and rows of one product.
SLICE_VALUES = 1_300_000
BLOCK = 2048
SAFETY = 1e-9
RESULTS = ("n_links", "component_id", "kept")


def unit_vectors(values: pa.Array) -> np.ndarray:
    """Vectors with equally many parts as rows of length one, in double precision."""
    if not len(values):
        return np.empty((0, 1))
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)  # keeps squares within range
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: at most ``cells`` centres of length one, none close to another."""
    centres = sample[:cells]
    for _ in range(PASSES):
        centres = _apart(centres)
        nearest = np.concatenate([(sample[i:i + BLOCK] @ centres.T).argmax(axis=1)
                                  for i in range(0, len(sample), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1)
        order = np.argsort(-np.bincount(nearest, minlength=len(centres)), kind="stable")
        order = order[sizes[order] > SAFETY]
        centres = sums[order] / sizes[order, None]
    return _apart(centres)


def _apart(centres: np.ndarray) -> np.ndarray:
    """The centres without those close to an earlier one that stays."""
    close, kept = centres @ centres.T > APART, np.zeros(len(centres), bool)
    for i in range(len(centres)):
        kept[i] = not (close[i, :i] & kept[:i]).any()
    return centres[kept]


def _placed(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """One row for each cell that a vector lives in or visits, with all its cells, home first."""
    def run(batches):
        for batch in batches:
            units = unit_vectors(batch["vector"])
            for i in range(0, len(units), BLOCK):
                cosines = units[i:i + BLOCK] @ centres.T
                best = cosines.max(axis=1)
                row, cell = np.nonzero(cosines >= best[:, None] - REACH)
                near = cosines[row, cell]
                order = np.lexsort((-near, row))
                row, cell, near = row[order], cell[order].astype(np.int32), near[order]
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                sizes = np.diff(np.append(first, len(row)))
                cells = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(cell))
                home = np.zeros(len(row), bool)
                home[first] = True
                taken = pa.array(row + i)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(taken), batch["copies"].take(taken), pa.array(cell), pa.array(near),
                     pa.array(home), cells.take(pa.array(np.repeat(np.arange(len(first)), sizes))),
                     batch["vector"].take(taken)],
                    ["id", "copies", "cell", "cosine", "home", "cells", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "copies", "vector").mapInArrow(
        run, f"id long, copies long, cell int, cosine double, home boolean, cells array<int>, vector {kind}")


def _visits(cells: list[np.ndarray], others: np.ndarray) -> np.ndarray:
    """Which of ``others`` each row's cells contain."""
    rows = np.repeat(np.arange(len(cells)), list(map(len, cells)))
    found = np.zeros((len(cells), len(others)), bool)
    flat = np.concatenate(cells) if cells else np.empty(0, np.int32)
    at = np.searchsorted(others, flat).clip(max=len(others) - 1)
    right = others[at] == flat
    found[rows[right], at[right]] = True
    return found


def compare(group: pa.Table, least: float) -> pa.Table:
    """Links among the rows of one cell's task: their number for each vector, and enough to connect them.

    Rows of two sides are compared with each other, those of a single side among
    themselves. Two vectors that live in other cells are left to those, and a pair
    that meets in both its cells counts in the lower one.
    """
    group = group.sort_by([("side", "ascending"), ("id", "ascending")])
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    side, home, cell = group["side"].to_numpy(), group["home"].to_numpy(), group["cell"][0].as_py()
    units = unit_vectors(group["vector"].combine_chunks())
    cells = [np.array(c, np.int32) for c in group["cells"].to_pylist()]
    homes = np.array([c[0] for c in cells], np.int32)
    lower = np.unique(np.append(homes[homes < cell], -1))  # cells that count a pair before this one
    at = np.searchsorted(lower, homes).clip(max=len(lower) - 1)
    visits = _visits(cells, lower)
    split = int(np.searchsorted(side, 1))
    two = group["sides"][0].as_py() == 2
    links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i in range(0, split if two else len(ids), BLOCK):
        rows = slice(i, min(i + BLOCK, split) if two else i + BLOCK)
        for j in range(split if two else i, len(ids), BLOCK):
            columns = slice(j, j + BLOCK)
            near = units[rows] @ units[columns].T >= least
            if not two and i == j:
                near = np.triu(near, 1)
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            # One of the two must live here, and the other's home must not have counted them.
            met = np.where(home[a], (homes[b] < cell) & visits[a, at[b]], (homes[a] < cell) & visits[b, at[a]])
            counted = (home[a] | home[b]) & ~met
            a, b = a[counted], b[counted]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            roots = merge(roots, a, b)
    return pa.table({"id": ids, "links": links, "root": ids[roots]}).filter(pa.array(links > 0))


def _links(placed: DataFrame, least: float, slice_rows: int) -> DataFrame:
    """For every vector of a link: ``links``, to add up, and ``root``, a vector that it is connected with."""
    # Two vectors within half the linking angle of the centre link. One farther from it
    # than that and the linking angle together links with none of them.
    half = math.acos(least) / 2
    core = F.col("home") & (F.col("cosine") >= math.cos(half) + SAFETY)
    placed = placed.withColumn("core", core)
    cores = (placed.where("core").groupBy("cell")
             .agg(F.sum("copies").alias("together"), F.min("id").alias("root")))
    dense = (placed.where("core").join(cores, "cell")
             .select("id", (F.col("together") - F.col("copies")).alias("links"), "root"))

    # Both kinds of rows are cut into slices, so that no task gets a whole crowded cell.
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("core")) / slice_rows).cast("int").alias("slices"),
        F.ceil(F.count_if("core") / slice_rows).cast("int").alias("core_slices"))
    rows = placed.join(F.broadcast(sizes), "cell")  # at most one row for each of MOST_CELLS cells
    own = F.pmod(F.xxhash64("id"), F.when(F.col("core"), F.col("core_slices")).otherwise(F.col("slices"))).cast("int")
    rows = rows.withColumn("own", own)

    def task(first: Column, second: Column, side: Column, sides: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"), side.alias("side"), sides.alias("sides"))

    others = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: task(
        F.least(s, F.col("own")), F.greatest(s, F.col("own")), (s < F.col("own")).cast("int"),
        F.when(s == F.col("own"), F.lit(1)).otherwise(F.lit(2))))
    reach = math.cos(min(3 * half, math.pi)) - SAFETY
    to_core = F.when((F.col("core_slices") > 0) & (F.col("cosine") >= reach), F.transform(
        F.sequence(F.lit(0), F.greatest(F.col("core_slices"), F.lit(1)) - 1),
        lambda s: task(F.lit(-1), s, F.lit(0), F.lit(2)))).otherwise(F.slice(others, 1, 0))
    tasks = F.when(F.col("core"), F.array(task(F.lit(-1), F.col("own"), F.lit(1), F.lit(2)))
                   ).otherwise(F.concat(others, to_core))
    rows = rows.select("id", "copies", "cell", "home", "cells", "vector", F.explode(tasks).alias("task")
                       ).select("*", "task.*").drop("task")
    found = rows.groupBy("cell", "first", "second").applyInArrow(
        lambda group: compare(group, least), "id long, links long, root long")
    return dense.unionByName(found)


def _linked(distinct: DataFrame, parts: int, least: float) -> DataFrame:
    """Links among the distinct vectors that have ``parts`` parts."""
    vectors = distinct.where(F.size("vector") == parts)
    n, most = vectors.count(), max(1, SAMPLE_VALUES // parts)
    order = draw(F.col("_hash0"))
    sample = (vectors.where(order < drawn(most, n)).select(order.alias("draw"), "vector")
              .toArrow().sort_by("draw"))
    cells = max(1, min(MOST_CELLS, n // VECTORS_PER_CELL, len(sample) // SAMPLED_PER_CELL))
    centres = fit_centres(unit_vectors(sample["vector"].combine_chunks()), cells)
    placed = stored(_placed(vectors, centres), "vector-cells")
    return _links(placed, least, max(1, SLICE_VALUES // parts))


def near_vectors(vectors: DataFrame, least: float = 0.9, vector: str = "embedding",
                 key: str = "vec_id") -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and group them by their links.

    Returns every row with its columns but the vector, and: ``n_links``, the other
    rows linked with it directly; ``component_id``, the smallest key reachable by
    links, itself included; ``kept``, whether that is its own. No link is returned
    below ``least``; pairs in which neither vector visits the other's cell are missed.
    Vectors that are null, empty or zero, or hold null or non-finite parts, link with
    nothing, and neither do vectors of different lengths. Equal vectors are compared
    once. Repeated rows each count; null keys are passed over unless a group has no
    other. An input column named like a result is replaced by it.
    """
    parts = F.col(f"`{vector}`")
    usable = (F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(parts, lambda x: x != 0))
    # Hashes take 0.0 and -0.0 for equal, like sums with zero.
    content = [F.xxhash64(F.lit(seed), parts) for seed in (1, 2)]
    rows = stored(vectors.select(carried(vectors, vector, RESULTS), F.col(f"`{key}`").cast("long").alias("_key"),
                                 *(F.when(usable, c).alias(f"_hash{i}") for i, c in enumerate(content)),
                                 F.when(usable, parts).alias("vector")), "vector-rows")
    distinct = (rows.where("vector is not null").groupBy("_hash0", "_hash1")
                .agg(F.min("_key").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    distinct = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "vector-distinct")
    found = rows.sparkSession.createDataFrame([], "id long, links long, root long")
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        found = found.unionByName(_linked(distinct, length, least))
    found = stored(found, "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (distinct.drop("vector").join(links, "id", "left")
              .join(roots.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    firsts = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(groups.join(firsts, "root").select(
        "_hash0", "_hash1", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    component = F.when(F.col("_hash0").isNull(), F.col("_key")).otherwise(F.col("component_id"))
    return rows.drop("vector").join(groups, ["_hash0", "_hash1"], "left").select(
        "_row.*", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("_key").eqNullSafe(component).alias("kept"))
