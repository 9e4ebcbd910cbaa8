"""Mixing sources to target weights.

Every source gets a target number of words from its weight.  Targets above what a source can give at
the allowed number of repeats are cut, and the excess goes to the others.  The words of a source are
laid out in shards of bounded size, each in seeded order.  The mix has a fixed number of blocks of equally many words,
which Sainte-Lague apportionment hands out to the shards of all sources: a shard with target ``t`` competes with the
quotients ``t/1, t/3, t/5, ...``, and the highest quotients of all win a block each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.texts import n_words, saved
from keelson.operators.ranking import ordinal


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Add ``target`` to a table (``source``, ``source_size``) of one row per source.

    Sources in code-point order, null last, take the weights in turn.  The targets add up to ``share``
    times all words; none exceeds ``repeats`` times its source.  The windows here see one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = (sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
              .withColumn("most", F.col("source_size") * float(repeats))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * float(share)))
    # Words per unit of weight if just the sources that fill up earlier are at their limit.
    by_level = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.col("budget") - before) / sharing)
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))
    level = F.min(fits).over(everything)["level"]
    return (levels.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))))
            .select("source", "source_size", "n_docs", "target"))


def apportion(shards: DataFrame, block: int) -> DataFrame:
    """Hand out blocks of ``block`` words to ``shards`` (columns ``source``, ``shard``, ``share``: their targets in words).

    Adds ``blocks``; they add up to all shares in blocks, rounded.  Few quotients need to be compared: two divisors give
    every shard a quota such that all quotas together are surely not above, and surely not below, the number of
    blocks.  Only the quotients between the two are ranked, about two a shard, in range partitions.
    """
    words, n = shards.agg(F.coalesce(F.sum("share"), F.lit(0.0)), F.count("*")).first()
    total = math.floor(words / block + 0.5)

    def rounded(blocks: float):
        return F.floor(F.col("share") * (blocks / words) + 0.5) if words and blocks > 0 else F.lit(0).cast("long")

    between = saved(shards.withColumns({"sure": rounded(total - n / 2), "most": rounded(total + n / 2)}), "mix-quotas")
    rest = total - (between.agg(F.sum("sure")).first()[0] or 0)
    k = F.explode(F.sequence(F.col("sure") + 1, F.col("most")))
    quotients = between.where("most > sure").select("source", "shard", "share", k.alias("k")).withColumn("quotient", F.col("share") / (2 * F.col("k") - 1))
    won = (ordinal(quotients, [F.desc("quotient"), "source", "shard", "k"]).where(F.col("pos") <= rest)
           .groupBy(F.col("source").alias("of"), F.col("shard").alias("in_shard")).agg(F.count("*").alias("won")))
    same = between["source"].eqNullSafe(won["of"]) & (between["shard"] == won["in_shard"])
    return between.join(won, same, "left").select("source", "shard", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("blocks"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2,
                keep: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                most_block: int = 32, shard_words: int = 200_000, shard_docs: int = 2000, seed: int = 17) -> DataFrame:
    """How many words the mix takes of every document.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken``: whole
    copies, and for one document at most in each shard a part of a copy.  ``keep`` names further columns to
    pass on as ``kept``.  Blocks have ``most_block`` words, or fewer, so that the smallest target is at least 16 blocks.
    Reruns with the same ``seed`` agree.

    A null or empty text has no words and none are taken; null is a source of its own; repeated rows count as
    often as they occur; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"),
                       F.struct(*[F.col(c) for c in keep] or [F.lit(0).alias("none")]).alias("kept"))
    sized = saved(rows.select("id", "source", "size"), "mix-sizes")
    if not keep:
        rows = sized.withColumn("kept", F.lit(0))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    plan = saved(source_targets(sizes, weights, share, repeats), "mix-targets").withColumnRenamed("source", "of")
    shards = F.ceil(F.greatest(F.col("source_size") / shard_words, F.col("n_docs") / shard_docs, F.lit(1)))
    place = F.xxhash64(F.lit(seed), "id")

    def dealt(docs: DataFrame) -> DataFrame:
        return (docs.join(plan, docs["source"].eqNullSafe(plan["of"])).drop("of")
                .withColumn("place", place).withColumn("shard", F.pmod(F.xxhash64("place"), shards)))

    parts = dealt(sized).groupBy("source", "shard").agg(
        (F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))).alias("share"))
    least = plan.agg(F.min(F.when(F.col("target") > 0, F.col("target")))).first()[0] or 0
    block = max(1, min(most_block, int(least / 16)))
    quotas = apportion(parts, block).select(F.col("source").alias("of"), F.col("shard").alias("in_shard"), (F.col("blocks") * block).alias("quota"))
    given = dealt(rows)
    given = given.join(quotas, given["source"].eqNullSafe(quotas["of"]) & (given["shard"] == quotas["in_shard"]))
    shard = Window.partitionBy("source", "shard")
    line = shard.orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    given = (given.withColumn("shard_size", F.sum("size").over(shard))
             .withColumn("start", F.sum("size").over(line) - F.col("size")))
    # The whole shard is taken equally often, and the first words of the seeded order once more.
    words = F.least(F.col("quota"), F.floor(F.col("shard_size") * float(repeats)))
    whole = F.greatest("shard_size", F.lit(1))
    part = F.least(F.greatest(words % whole - F.col("start"), F.lit(0)), F.col("size"))
    taken = F.floor(words / whole) * F.col("size") + part
    out = given.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"), "kept")
    return out if keep else out.drop("kept")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: each document as often as it is taken.

    Texts stay whole: a copy of which only a part is taken counts if that is at least half of it.  ``options`` are those
    of :func:`mix_sources`.
    """
    mix = mix_sources(docs, keep=docs.columns, **options).where("taken > 0")
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    return mix.select("kept", F.explode(F.array_repeat(F.lit(0), copies))).select("kept.*")
