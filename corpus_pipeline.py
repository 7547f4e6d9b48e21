"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names the steps in order. Each is a function of the session, the
documents that the step before it left, and the folder of tables; each result is
written to the shared folder and read again, so a lost executor or a stopped run
costs one step at most. All steps but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.dart_minhash import near_duplicates
from tributary.llm.exact_dedup import exact_duplicates
from tributary.llm.mixing import mix_sources
from tributary.llm.packing import pack_documents
from tributary.llm.quality import good_documents, train, training_labels
from tributary.session import scratch_path
from tributary.sources.tables import read_table

#: Stands for a null doc_id in joins.
NO_ID = -(1 << 63)


def _chosen(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that the decisions keep."""
    kept = decisions.where("kept").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_kept"))
    return docs.withColumn("_kept", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))).join(kept, "_kept", "left_semi")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; it is trained on the labels in the folder."""
    return good_documents(docs, train(docs, training_labels(spark, sf_dir)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside.

    Rows are told apart by doc_id and text, so of two rows with one doc_id each
    stays or goes by its own text. Of rows with one doc_id whose texts differ in
    white space alone, the longest stays.
    """
    kept = exact_duplicates(docs).where("kept").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_sha256").alias("_text"))
    bare = F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\x0c\r", "")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"), F.sha2(bare, 256).alias("_text"),
                       F.struct(*docs.columns).alias("_row"), F.struct(F.length("text"), "text").alias("_size"))
    chosen = rows.join(kept, ["_id", "_text"], "left_semi").groupBy("_id", "_text").agg(F.max_by("_row", "_size").alias("_row"))
    return chosen.select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates; rows that repeat a doc_id are one document."""
    return _chosen(docs, near_duplicates(docs)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target shares."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token windows of equal length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
