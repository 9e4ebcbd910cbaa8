"""From raw documents to training sequences, in stages that are each written before the next begins.

A stage takes ``(spark, docs, table_dir)``.  All but the last return documents with the columns they came with, further
columns of any name included.  A null text counts as empty: the quality rules reject it.  Repeated rows are treated alike
up to the near-duplicate stage, which keeps one of them.  An empty table passes through every stage as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import jobs, mixing, near_dedup, quality
from keelson.llm.texts import saved
from keelson.plans.tables import load


# Texts in one language have a greater share of words that no other language explains better; halves of two have less.
LEAST_AGREEMENT = 0.68


def whole_rows(docs: DataFrame) -> DataFrame:
    """Id and text of the documents beside their whole rows, whose columns may then have any names."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_quality(docs, keep=docs.columns).where("kept").select("passed.*")


def keep_identified(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents in one of the languages learned: not those without letters, nor those torn between languages."""
    found = jobs.with_language(whole_rows(docs), docs, agreement=True)
    return found.where((F.col("lang_pred") != "und") & (F.col("agreement") >= LEAST_AGREEMENT)).select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of every group of near duplicates, and one of repeated rows."""
    kept = near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = whole_rows(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return rows.withColumn("digest", F.xxhash64("text")).dropDuplicates(["doc_id", "digest"]).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The sources at their target weights; documents of wanted sources repeat."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return jobs.pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_distinct),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = load(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
