"""Token counts through a cache of text digests.

A text is encoded once, however often it occurs and however often the job runs.  The cache is a Parquet folder of
(``digest``, ``tokenizer``, ``n_tokens``); the tokenizer's own digest is part of the key, so a new version of the
file never meets counts of the old one.  Only distinct texts that the cache lacks are encoded and appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import join_each, saved
from keelson.session import fresh_dir

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, model: bytes, cache: str | None = None, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text with a SentencePiece ``model``, without begin or end tokens.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  ``cache`` is
    the cache folder, made if missing; without it the run starts a new one in the shared folder.

    A null text counts as empty, which has no tokens; repeated rows are encoded once and returned as often as they
    occur; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    cache = cache or fresh_dir(spark, "token-counts")
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pd.DataFrame]):
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            counts = [len(encoder.encode(t)) for t in batch["text"]]
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": version, "n_tokens": counts})

    # Copies go before the shuffle, in each task, so a text with very many copies is no burden.
    distinct = docs.select(digest.alias("digest"), text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    try:
        distinct = distinct.join(stored(), "digest", "left_anti")
    except AnalysisException:  # no cache yet
        pass
    distinct.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    rows = saved(docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")), "digests")
    copies = rows.groupBy("digest").agg(F.count("*").alias("n"))
    # Two runs at the same time may both have stored a text.
    counts = saved(stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).join(copies, "digest"), "token-counts-used")
    return join_each(rows, counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
