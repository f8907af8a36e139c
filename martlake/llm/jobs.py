"""Named jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds ``documents(doc_id, text, lang, source, n_chars)``,
``embeddings(vec_id, embedding)`` and ``pages(page_id, url, html)`` as Parquet.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names unless a path
is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martlake.llm import (html_text, language_id, mixing, near_duplicates, packing, quality_rules, record_files,
                          secrets, sharding, top_k, web_archive)
from martlake.session import new_work_dir, saved


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document whose five-word shingles overlap with another's by 0.8."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8192 words."""
    return packing.pack(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    return quality_rules.quality_rules(read(spark, tables_dir, "documents")).drop("host", "text_hash")


def document_languages(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    The other third, chosen by a checksum of the id, is marked as ``held_out``
    for measuring accuracy.
    """
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.fit(docs.where(~held_out), vocabulary_file or tokenizer_path("piece_bpe_32k.model"))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those of the three plain kinds.

    Spans are written as ``kind:start:end`` in order of their start.
    """
    found = secrets.with_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.BASE), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each ``every``-th vector with all others, in steps of 1/256.

    Vectors with a null, infinite or undefined component take no part.  One that
    does not fit 64 bits in these steps is an error.
    """
    def steps(x: Column) -> Column:
        x = 256 * x.cast("double")
        return (F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), None).when(F.abs(x) < 2.0**63, F.floor(x))
                .otherwise(F.raise_error(F.lit("a vector component is too large")).cast("long")))

    scaled = F.transform("embedding", steps)
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", scaled.alias("vector"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                        end_id: int = 1) -> DataFrame:
    """Write all documents as token ids to record files; size, place and checksum of each as read back."""
    folder = new_work_dir(spark, "tokens")
    index = record_files.write_records(read(spark, tables_dir, "documents"), folder,
                                       tokenizer_file or tokenizer_path("word_bpe_49k.json"), end_id)
    return record_files.token_digests(saved(index, "token-index"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archive files; size, digest and kind of each record as read back."""
    index = web_archive.write_archive(read(spark, tables_dir, "pages"), new_work_dir(spark, "archive"))
    return web_archive.archived_pages(saved(index, "archive-index"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    documents, pieces = mixing.mix(read(spark, tables_dir, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.with_text(read(spark, tables_dir, "pages"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document on a ring of eight shards that hold equally many, and its number there."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.sharded(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                         F.lit(None).cast("int").alias("grown_shard"))
