"""From raw documents to packed training sequences, one stage at a time.

``STAGES`` lists ``(name, function)``; each function takes the session, the
documents its predecessor kept and the folder of tables.  :func:`run` writes
each stage's result as a table and reads it again for the next one, so a lost
executor repeats part of a stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martlake.llm.mixing import mix, mixed_texts
from martlake.llm.near_duplicates import near_duplicates
from martlake.llm.packing import pack
from martlake.llm.quality_rules import quality_rules, without_common_lines
from martlake.llm.secrets import redacted
from martlake.session import saved


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines common on their host.

    Null and empty texts fail.  Any column name may occur, here and in the other stages.
    """
    return with_length(without_common_lines(docs, quality_rules(docs))).select(docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: that with the smallest id, or any if none has an id.

    Texts that are null or have no word are no duplicates of each other and stay.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    key, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    rows = saved(docs.toDF(*names).withColumn("row", F.monotonically_increasing_id()), "rows")
    classes = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col(text).alias("text"))).select(
        F.col("doc_id").alias("row"), "class_id")
    first = F.min(F.struct(F.col(key).isNull(), key, "row"))["row"]
    kept = rows.select("row", key).join(classes, "row").groupBy("class_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select(names).toDF(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; null and empty texts stay as they are."""
    return with_length(redacted(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source its share of the mix; a document comes as often as the mix uses it.

    Texts without a word are in no mix.  Rows without a source form one.
    """
    return with_length(mixed_texts(docs, mix(docs)[1]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences; a text without an id goes by a negative number made from its hash."""
    named = F.coalesce(F.col("doc_id").cast("long"), -1 - F.shiftrightunsigned(F.xxhash64("text"), 1))
    return pack(docs.withColumn("doc_id", named))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
