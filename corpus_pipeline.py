"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns what it
keeps of them; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votegrid.llm import exact_dedup, language, mixing, packing, simhash
from votegrid.llm.common import stored

# Mixed-language texts score about a half; below this the model is guessing.
LEAST_CONFIDENCE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach."""
    found = language.identify(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")),
                              language.train(docs))
    return found.where(F.col("score") >= LEAST_CONFIDENCE).select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts with close fingerprints, keep the document with the smallest id."""
    return simhash.one_of_each(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources meet their weights."""
    mixed = mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most_repeats=2)
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens that keep the sources' mixture."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_sequences(docs, tokenizer, end_id=0, length=1024)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next begins."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
