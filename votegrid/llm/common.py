"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votegrid.session import run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DRAWS = 1 << 62
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder in the shared working folder and read it back.

    Later steps then read the rows instead of computing them again, also when
    an executor is lost, and Spark knows the true size of the table.
    """
    path = run_folder(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def draw(*keys: Column) -> Column:
    """A pseudorandom whole number below DRAWS, the same in every run."""
    return F.pmod(F.xxhash64(*keys), F.lit(DRAWS))


def drawn(wanted: int, of: int) -> int:
    """The draws below this are expected to be ``wanted`` of ``of`` rows, however many those are."""
    return min(DRAWS, DRAWS * wanted // max(of, 1))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def carried(docs: DataFrame, text: str, results: Sequence[str]) -> Column:
    """The input columns that a result keeps, as one struct column.

    That is all but the text and columns named like one of the results. In a
    struct they cannot clash with columns that an operator adds for itself.
    """
    gone = {c.lower() for c in (text, *results)}
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns if c.lower() not in gone)).alias("_row")


def marks(docs: DataFrame, text: str, key: str) -> DataFrame:
    """What tells a row from others, its key (``_gone``) and a hash of its text (``_content``), beside its ``_text``."""
    return docs.select(F.col(f"`{key}`").alias("_gone"), F.col(f"`{text}`").alias("_text"),
                       F.xxhash64(F.col(f"`{text}`")).alias("_content"))


def chosen(docs: DataFrame, marked: DataFrame, kept: Column, text: str, key: str) -> DataFrame:
    """The rows of ``docs`` for whose :func:`marks` ``kept`` holds, null keys included; one of equal marks."""
    rows = marked.groupBy("_gone", "_content").agg(F.bool_or(kept).alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    # Most rows stay and have no equal, so only the others are joined.
    others = stored(rows.where(~F.col("_kept") | (F.col("_rows") > 1)), "marked-rows")
    same = docs[f"`{key}`"].eqNullSafe(F.col("_gone")) & F.xxhash64(docs[f"`{text}`"]).eqNullSafe(F.col("_content"))
    repeated = docs.join(others.where("_kept"), same, "left_semi").dropDuplicates([key, text])
    return docs.join(others, same, "left_anti").unionByName(repeated)


def running_start(rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                  out: str, spread: int = 1024) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows placed before this one in its group.

    Rows are placed by a hash of ``order``, in ``spread`` parts a group, so no
    task sorts a whole group: each part is summed on its own, then the parts'
    totals are. Columns of ``group`` must not be null.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(spread)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (parts.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
             .select(*group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    inside = (Window.partitionBy(*group, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (parts.join(bases, [*group, "_part"])
            .withColumn(out, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_part", "_base"))
