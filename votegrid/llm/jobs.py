"""One entry point per corpus job: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the whole table it works on and returns what its operator
decided, with digests in place of texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votegrid.llm import (alignment, collocations, exact_dedup, language, mixing, packing, sharding, simhash, syncmers,
                          token_files, toxicity, url_filter, vectors)
from votegrid.llm.common import ascii_lower


def _read(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet").select(*columns)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, with the SHA-256 of every normalised text."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    return exact_dedup.exact_duplicates(docs.withColumn("text_sha256", digest))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document by a mix half as large again as the corpus."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text", "source")
    placed, spans = mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most_repeats=2)
    return mixing.words_taken(placed, spans).select("doc_id", "size", "source_size", "target",
                                                    "taken", "source")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes; equal texts share a shard."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    checked = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return (sharding.pack_shards(checked, shards=16)
            .withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int")))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back by key."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    shards = token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), end_id=1,
                                           words_only=True)
    return token_files.read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens that keep the sources' mixture."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text", "source")
    pieces = packing.pack_sequences(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, length=1024)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in at most two bits."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    return simhash.near_duplicates(docs, shingle_words=3, radius=2)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and with the next document."""
    return syncmers.compare_with_next(_read(spark, tables_dir, "documents", "doc_id", "text"))


# Verdicts on hosts with their subdomains, by how the path starts.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on every page's URL; pages that no rule names are allowed."""
    pages = _read(spark, tables_dir, "pages", "page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, otherwise="allow").drop("url")


def _fold(folds: int):
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text").withColumn("held_out", _fold(5) == 0)
    labels = _read(spark, tables_dir, "labels", "doc_id", "toxic").where(_fold(5) != 0)
    # Labels may be as many as the documents, so they are never broadcast.
    model = toxicity.train(docs.where(~F.col("held_out")).join(labels.hint("merge"), "doc_id"))
    return toxicity.score(docs, model)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned outside the held-out fold."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", _fold(3) == 1)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of two tokenizers matched in every document, with a digest of the matches."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    found = alignment.align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"),
                                   digest_only=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    table = _read(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return vectors.near_vectors(table, least=0.9).select("vec_id", "n_links", "component_id", "kept")


def ranked_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    docs = _read(spark, tables_dir, "documents", "text", "lang")
    return collocations.collocations(docs, longest=3, least=10, most=2000)
