"""Keep an article cell table and its search postings in step with a stream of article updates.

Each micro-batch parses the update records (JSON objects with a non-empty string ``id``, and
``title`` / ``content`` strings), picks the winning record per id in the batch (greatest
``timestamp, partition, offset``) and writes three folders for that batch: ``versions``,
``cells`` (family ``article``) and ``postings`` (terms of title and content).  A batch folder is
replaced when the batch is replayed, so restarts change nothing; readers fold all batches, so
the winner per id is exact however records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.json import json_string, parse_object
from keelson.operators.search import build_postings
from keelson.streaming.records import complete_snapshots

FAMILY = "article"


def parse_updates(records: DataFrame) -> DataFrame:
    """``id, title, content, _order`` for valid article updates."""
    v = parse_object("value")
    staged = records.select(v.alias("_v"), F.struct(F.col("timestamp").cast("timestamp").alias("timestamp"),
                                                    "partition", "offset").alias("_order"))
    out = staged.select(json_string(F.col("_v"), "id").alias("id"), json_string(F.col("_v"), "title").alias("title"),
                        json_string(F.col("_v"), "content").alias("content"), "_order")
    return out.filter(F.col("id").isNotNull() & (F.col("id") != ""))


def _winners(updates: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("title", "content", "_order"), "_order").alias("_w")
    return updates.groupBy("id").agg(best).select("id", "_w.title", "_w.content", "_w._order")


class ArticleIndex:
    """The article table at ``path``: versions, cells and postings, one folder per batch.

    With ``snapshot_every=n`` every n-th batch also folds the versions into
    ``version_snapshots/_upto=i``, so reading the current documents costs the newest snapshot plus
    the batches after it.
    """

    def __init__(self, path: str, snapshot_every: int | None = None):
        self.path = path
        self.snapshot_every = snapshot_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        win = _winners(parse_updates(batch)).persist()
        win.write.mode("overwrite").parquet(f"{self.path}/versions/_batch={batch_id}")
        ts = F.unix_millis(F.col("_order.timestamp"))
        cells = win.select(F.col("id").alias("rowkey"), F.lit(FAMILY).alias("family"),
                           F.explode(F.array(F.struct(F.lit("title").alias("q"), F.col("title").alias("v")),
                                             F.struct(F.lit("content").alias("q"), F.col("content").alias("v")))).alias("c"),
                           ts.alias("ts"), "_order")
        cells.select("rowkey", "family", F.col("c.q").alias("qualifier"), F.col("c.v").alias("value"), "ts", "_order") \
             .write.mode("overwrite").parquet(f"{self.path}/cells/_batch={batch_id}")
        postings = build_postings(win, "id", ["title", "content"]).join(win.select("id", "_order"), "id")
        postings.write.mode("overwrite").parquet(f"{self.path}/postings/_batch={batch_id}")
        win.unpersist()
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._winners_upto(batch.sparkSession, batch_id).write.mode("overwrite").parquet(
                f"{self.path}/version_snapshots/_upto={batch_id}")

    def _winners_upto(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Winning version per id over the batches up to ``upto`` (all when None)."""
        snaps = [i for i in complete_snapshots(spark, f"{self.path}/version_snapshots") if upto is None or i < upto]
        v = self._read(spark, "versions")
        if snaps:
            v = v.filter(F.col("_batch") > snaps[-1])
        if upto is not None:
            v = v.filter(F.col("_batch") <= upto)
        v = v.select("id", "title", "content", "_order")
        if snaps:
            v = v.unionByName(spark.read.parquet(f"{self.path}/version_snapshots/_upto={snaps[-1]}")
                              .select("id", "title", "content", "_order"))
        best = v.groupBy("id").agg(F.max_by(F.struct("title", "content", "_order"), "_order").alias("_w"))
        return best.select("id", "_w.title", "_w.content", "_w._order")

    def _read(self, spark: SparkSession, part: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{part}")

    def documents(self, spark: SparkSession) -> DataFrame:
        """Current ``id, title, content``: the winning record per id over all batches."""
        return self._winners_upto(spark).select("id", "title", "content")

    def current_order(self, spark: SparkSession) -> DataFrame:
        return self._winners_upto(spark).select("id", "_order")

    def cells(self, spark: SparkSession) -> DataFrame:
        """Current cells (NULL values mean no cell)."""
        c = self._read(spark, "cells")
        cur = self.current_order(spark).withColumnRenamed("id", "rowkey")
        return (c.join(cur, ["rowkey", "_order"], "left_semi").filter(F.col("value").isNotNull())
                 .select("rowkey", "family", "qualifier", "value", "ts").distinct())

    def postings(self, spark: SparkSession) -> DataFrame:
        """Current postings ``field, term, id, tf, doc_len``."""
        p = self._read(spark, "postings")
        return (p.join(self.current_order(spark), ["id", "_order"], "left_semi")
                 .select("field", "term", "id", "tf", "doc_len").distinct())


def compare_postings(kept: DataFrame, articles: DataFrame) -> DataFrame:
    """Postings ``kept`` up to date beside those built afresh from the current ``articles``.

    One row per posting of either side: ``field, term, id``, the counts of both (null where a side lacks
    the posting) and ``same``.
    """
    def named(postings: DataFrame, side: str) -> DataFrame:
        return postings.select("field", "term", "id", F.col("tf").alias(f"{side}_tf"), F.col("doc_len").alias(f"{side}_len"))

    both = named(kept, "kept").join(named(build_postings(articles, "id", ["title", "content"]), "rebuilt"), ["field", "term", "id"], "full")
    same = (F.col("kept_tf") == F.col("rebuilt_tf")) & (F.col("kept_len") == F.col("rebuilt_len"))
    return both.withColumn("same", F.coalesce(same, F.lit(False)))


def latest_articles(records: DataFrame, topic: str = "article_updates") -> DataFrame:
    """Current ``id, title, content`` of a whole log, read at once."""
    return _winners(parse_updates(records.filter(F.col("topic") == topic))).select("id", "title", "content")


def sync_index(stream: DataFrame, index: ArticleIndex, checkpoint: str, topic: str = "article_updates") -> StreamingQuery:
    """Run the update stream into ``index`` over all available input."""
    updates = stream.filter(F.col("topic") == topic)
    return (updates.writeStream.foreachBatch(index.write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
