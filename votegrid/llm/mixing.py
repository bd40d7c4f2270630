"""Mixing sources to target weights, in blocks of words.

Each source's documents are laid end to end and cut into blocks of equal
length. The mix takes blocks in a pseudorandom order of its own for every
source, deals them out to its shards, and documents learn what was taken of
them by joining on the block's index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votegrid.llm.common import WORD, running_start, stored

BLOCK_WORDS = 256
SHARD_WORDS = 1 << 20
PERMUTATION_ROUNDS = 16
SLOTS_AT_ONCE = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_repeats: float) -> DataFrame:
    """Add ``target`` to one row (``source``, ``source_size``) per source.

    The sources, in order with null last, take the weights in turn and share
    ``share`` times all words by weight. No target exceeds ``most_repeats``
    times its source; the others share the excess by weight, until none does.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size") * F.lit(float(most_repeats))))
    # Sources reach their limits in order of limit per weight. The words left
    # to each next one per unit of weight rise until the first that stays
    # below its limit, so the largest such rate is the one all others get.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    left = wanted - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    rows = rows.withColumn("rate", left / F.sum("weight").over(later))
    target = F.least(F.col("most"), F.col("weight") * F.max("rate").over(everything))
    return rows.withColumn("target", target).drop("most", "rate", "weight")


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, at ``index``.

    Each round pairs the indices off around a random centre and swaps a random
    half of the pairs, so every round is a permutation for any size.
    """
    def round_(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*seed, r), size) - x, size)
        swap = F.pmod(F.xxhash64(*seed, r, F.greatest(x, other)), F.lit(2)) == 1
        return F.when(swap, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index.cast("long"), round_)


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """One row per block taken: source number, block, words taken from its start, shard.

    A source is taken whole as often as its target allows, then in part. The
    draw of a shard for every slot makes each shard's counts multinomial,
    given that the sources keep their totals.
    """
    # Few rows become many here, so their own size must not decide on the tasks.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / BLOCK_WORDS)
    passes = (sources.where("source_size > 0").select("source_no", size, wanted.alias("wanted"),
              F.sum(wanted).over(Window.partitionBy()).alias("all_wanted"),
              F.explode(F.sequence(F.lit(0), F.floor(wanted / size))).alias("pass"))
              .withColumn("words", F.least(size, F.col("wanted") - F.col("pass") * size))
              .where("words > 0"))
    slots = F.ceil(F.col("words") / BLOCK_WORDS)
    runs = (passes.withColumn("slots", slots)
            .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1,
                                                      F.lit(SLOTS_AT_ONCE).cast("long"))))
            .repartition(tasks, "source_no", "pass", "first"))
    rows = runs.withColumn("slot", F.explode(F.sequence("first", F.least(
        F.col("slots"), F.col("first") + SLOTS_AT_ONCE) - 1)))
    # The source's last block may be short; it keeps the last place.
    whole = blocks - 1
    block = F.when(F.col("slot") < whole, permuted(
        F.col("slot"), F.greatest(whole, F.lit(1)), F.lit(seed), F.col("source_no"), F.col("pass"))
        ).otherwise(F.col("slot"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("all_wanted") / SHARD_WORDS))
    return rows.select("source_no", block.alias("block"),
                       F.least(F.lit(BLOCK_WORDS), F.col("words") - F.col("slot") * BLOCK_WORDS)
                       .cast("long").alias("taken_to"), "pass",
                       F.pmod(F.xxhash64(F.lit(seed), "source_no", "pass", "slot"), shards)
                       .alias("shard"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0,
                most_repeats: float = 2, seed: int = 0, text: str = "text", key: str = "doc_id",
                source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Choose words of all documents so that sources meet their target weights.

    Returns two tables. ``documents``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``content``, a hash of the text, and
    ``source_no`` and ``start``, its place among its source's words. ``spans``: the words that the mix takes,
    as ``source_no``, ``start``, ``pass`` (0 for a first copy), ``shard``,
    ``first_word`` and ``words``, one row for each block a document lies in.
    Null texts have no words and nothing is taken of them; a null source is a
    source like any other. Rows may repeat, each counts. Reruns agree.
    """
    rows = stored(docs.select(
        F.col(f"`{key}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")
        .alias("size"), F.xxhash64(F.col(f"`{text}`")).alias("content")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(sizes, weights, share, most_repeats).withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))),
        "mix-sources")
    known = rows.join(sources.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = stored(running_start(known, ["source_no"], ["doc_id", "size"], "size", "start"),
                    "mix-places")

    end = F.col("start") + F.col("size")
    pieces = (placed.where("size > 0").select(
        "source_no", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                             F.floor((end - 1) / BLOCK_WORDS))).alias("block")))
    begin = F.col("block") * BLOCK_WORDS
    first = F.greatest(F.col("start"), begin)
    last = F.least(F.col("end"), begin + F.col("taken_to"))
    # Both sides grow with the corpus; neither may be broadcast.
    spans = (pieces.join(_slots(sources, seed).hint("merge"), ["source_no", "block"])
             .where(last > first)
             .select("source_no", "start", "pass", "shard",
                     (first - F.col("start")).alias("first_word"), (last - first).alias("words")))
    return placed, spans


def words_taken(placed: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with ``taken``, the number of its words in the mix, repeats counted."""
    taken = spans.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    # An empty document starts where the next one does, and takes nothing.
    join = [F.col("p.source_no") == F.col("t.source_no"), F.col("p.start") == F.col("t.start"),
            F.col("p.size") > 0]
    return (placed.alias("p").join(taken.alias("t"), join, "left")
            .select("p.*", F.coalesce("t.taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0,
                    most_repeats: float = 2, seed: int = 0, text: str = "text",
                    key: str = "doc_id", source: str = "source", shard: str | None = None) -> DataFrame:
    """The documents of the mix, with all their columns: a row for each time one is taken.

    A document taken whole keeps its text as it is; one that lies partly in
    blocks not taken keeps its other words, joined by blanks. Documents of
    which nothing is taken are left out. Rows repeated with the same key and
    text all get what the first of them takes.

    With ``shard``, a column of this name tells the output shard of each row, to
    write the mix by. Each shard then is a mix of its own: it draws its blocks from
    all sources by their shares, and a document whose blocks went to several
    shards has a row with its words in each.
    """
    placed, spans = mix_sources(docs, weights, share, most_repeats, seed, text, key, source)
    first = (placed.where("size > 0").groupBy("doc_id", "content")
             .agg(F.min_by(F.struct("source_no", "start", "size"), F.struct("source_no", "start")).alias("at"))
             .select("doc_id", "content", "at.*"))
    taken = (spans.groupBy("source_no", "start", "pass", *(["shard"] if shard else []))
             .agg(F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("parts"),
                  F.sum("words").alias("taken")))
    chosen = (first.join(taken, ["source_no", "start"])
              .select(F.col("doc_id").alias("_key"), "content", *(["shard"] if shard else []),
                      F.when(F.col("taken") < F.col("size"), F.col("parts")).alias("parts")))
    # In a struct, the input's columns cannot clash with those of the mix.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"),
                       F.col(f"`{key}`").alias("_id"), F.col(f"`{text}`").alias("_body"))
    words = F.regexp_extract_all("_body", F.lit(WORD), F.lit(0))
    some = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")))), " ")
    match = F.col("_id").eqNullSafe(F.col("_key")) & (F.xxhash64("_body") == F.col("content"))
    taken_text = F.when(F.col("parts").isNull(), F.col("_body")).otherwise(some)
    return rows.join(chosen, match).select(*(
        taken_text.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != shard),
        *([F.col("shard").alias(shard)] if shard else []))
