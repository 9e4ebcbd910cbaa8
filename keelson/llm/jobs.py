"""The operators applied to the tables ``documents`` and ``pages``, with production parameters.

Each job takes ``(spark, table_dir)``.  Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (fill_in_middle, fingerprints, html_text, language_id, lm_scoring, mixing, near_dedup, packing,
                         periodic_runs, quality, simhash_dedup, token_counts, url_filters)
from keelson.plans.tables import load

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def in_fold(parts: int) -> Column:
    """One of ``parts`` folds of the documents, by a checksum of the id's text; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2, F.lit(False))


def pack_sequences(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode(), capacity=1024, end_id=2)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens."""
    return pack_sequences(load(spark, table_dir, "documents"))


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(load(spark, table_dir, "pages"))


def with_language(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``docs`` with their predicted language, learned from ``labelled`` documents outside the held-out fold."""
    model = language_id.learn(labelled, F.when(~in_fold(4), F.col("lang")))
    return language_id.identify_languages(docs, model, **options)


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = load(spark, table_dir, "documents")
    found = with_language(docs.select("doc_id", "text", in_fold(4).alias("held_out")), docs)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out from learning."""
    return lm_scoring.score_texts(load(spark, table_dir, "documents"), in_fold(7))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document: weights 5, 2, 1 in turn, one and a half times all
    words, no document more than twice."""
    return mixing.mix_sources(load(spark, table_dir, "documents"), weights=(5, 2, 1), share=1.5, repeats=2)


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge_quality(load(spark, table_dir, "documents"))


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(load(spark, table_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Block or allow verdict for the URL of every page."""
    return url_filters.judge_urls(load(spark, table_dir, "pages"), BLOCKED, ALLOWED)


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by runs of two words."""
    return near_dedup.near_duplicates(load(spark, table_dir, "documents"), shingle=2, percent=80)


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents, compared with an edited form and the next document."""
    return fingerprints.compare_with_edits(load(spark, table_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one and digests of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    found = found.withColumns({"longest": longest, "lines": F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))})
    length, start, period = (F.col("longest")[c] for c in ("length", "before", "finer"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-start).alias("start"), length.alias("length"),
                        (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
                        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def fingerprint_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints of runs of three words."""
    return simhash_dedup.simhash_groups(load(spark, table_dir, "documents"), shingle=3, distance=2)


def middle_moved(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document prepared for fill-in-the-middle training, as digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(load(spark, table_dir, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(rebuilt, 256).alias("restored_sha256"))
