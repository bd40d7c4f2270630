"""Exact duplicates by progressive refinement.

Rows are first grouped by length, then by a hash of their first characters;
only rows that still have company are read and hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votegrid.llm.common import ascii_lower, carried, chosen, marks, stored

PREFIX_CHARS = 256
RESULTS = ("keep_id", "group_size", "kept")


def _crowded(heads: DataFrame) -> DataFrame:
    """The prefix hashes that several rows of one length share.

    The table grows with the number of such groups. It is stored, so that Spark
    sees its size when it chooses between sending it to all tasks and a shuffle.
    """
    lengths = heads.groupBy("length").count().where("count > 1").select("length")
    prefixes = heads.join(lengths, "length", "left_semi").groupBy("by_prefix").count()
    return stored(prefixes.where("count > 1").select("by_prefix"), "dedup-crowded")


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Find documents whose texts are equal once A-Z are lower-cased.

    Returns every row with its columns but the text, and: ``keep_id``, the
    largest key among the equal texts; ``group_size``, their number; ``kept``,
    whether this row is the one that stays. Null texts count as empty. Rows
    repeated with the same key and text are one document and share its fate; a
    row without a key stays only if no equal text has one. An input column
    named like a result is replaced by it.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    length = F.octet_length(content)
    by_prefix = F.xxhash64(length, ascii_lower(F.substring(content, 1, PREFIX_CHARS)))
    crowded = _crowded(stored(docs.select(length.alias("length"), by_prefix.alias("by_prefix")), "dedup-heads"))

    rows = docs.select(carried(docs, text, RESULTS), F.col(f"`{key}`").alias("_key"),
                       content.alias("_text"), by_prefix.alias("by_prefix"))
    rows = rows.join(crowded.withColumn("company", F.lit(True)), "by_prefix", "left")
    # A row without company is its own group; no other row has both its length and its prefix hash.
    digest = F.when(F.col("company"), F.sha2(ascii_lower(F.col("_text")), 256))
    rows = stored(rows.select("_row", "_key", F.coalesce(
        digest, F.concat_ws("-", F.lit("alone"), F.octet_length("_text"), "by_prefix")).alias("content")), "dedup-contents")

    groups = (rows.groupBy("content")
              .agg(F.max("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    rows = rows.join(groups, "content", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("_key")).otherwise(F.col("keep_id"))
    return rows.select("_row.*", keep.alias("keep_id"),
                       F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                       F.col("_key").eqNullSafe(keep).alias("kept"))


def without_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that stay, with all their columns.

    Rows are told apart by key and text, so a key's other texts are not touched.
    Of rows with the same key and text, one stays.
    """
    marked = exact_duplicates(marks(docs, text, key), "_text", "_gone")
    return chosen(docs, marked, F.col("kept"), text, key)
