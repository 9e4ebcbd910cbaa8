"""Block and allow lists for URLs, held in a cascade of Bloom filters.

A Bloom filter never misses a listed key but lets some others pass.  The keys that can be asked for are
known: those of the corpus at hand.  So the second filter holds the corpus keys that wrongly pass the first, the
third the listed keys that pass the second, and so on until none is wrong.  A key is listed if it passes
an odd number of filters in a row.  The answer is exact for every key of the corpus, and the cascade is
small enough to travel with the query: its size follows the lists, and the corpus only by its logarithm.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import let, saved


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def url_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """The rules that would fit a URL: the host and its parent domains, each with the beginnings of the path
    that are as long as some rule's path."""
    labels = F.split(host, r"\.")
    domains = let(labels, lambda x: F.transform(x, lambda _, i: F.array_join(F.slice(x, i + 1, F.size(x)), ".")))
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull())
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(keys)


def slots(key: Column, level: int, hashes: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * 64 + i)), F.lit(bits)) for i in range(hashes)]


def bloom_filter(keys: DataFrame, n_keys: int, level: int, error: float, max_bits: int):
    """A test (key column -> boolean column) that holds for all ``keys`` and wrongly for ``error`` of others."""
    bits = max(64, math.ceil(-n_keys * math.log(error) / math.log(2) ** 2 / 64) * 64)
    hashes = max(1, round(bits / max(n_keys, 1) * math.log(2)))
    hashes = min(hashes, math.ceil(-math.log2(error)))
    if bits > max_bits:
        raise ValueError(f"a filter of {n_keys} keys takes {bits} bits, more than {max_bits}; split the lists or join them")
    slot = F.explode(F.array(*slots(F.col("key"), level, hashes, bits)))
    filled = (keys.select(slot.alias("slot")).groupBy((F.col("slot") / 64).cast("long").alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))
    held = [0] * (bits // 64)
    for row in filled.collect():  # at most bits / 64 rows
        held[row["at"]] = row["bits"]
    # Folded into one constant array when the query is planned.
    filter_words = F.split(F.lit(",".join(map(str, held))), ",").cast("array<bigint>")

    def passes(key: Column) -> Column:
        hit = F.lit(True)
        for s in slots(key, level, hashes, bits):
            hit &= F.getbit(F.get(filter_words, (s / 64).cast("int")), (s % 64).cast("int")) == 1
        return hit

    return passes


def filter_cascade(universe: DataFrame, listed: Sequence[str], max_bits: int = 1 << 26):
    """An exact membership test (key column -> boolean column) for the keys of ``universe`` (column ``key``).

    ``listed`` is the caller's list; no filter may exceed ``max_bits``.
    """
    spark = universe.sparkSession
    known = spark.createDataFrame([(k, True) for k in sorted(set(listed))], "key string, listed boolean")
    keys = (universe.select("key", F.lit(False).alias("listed")).unionByName(known)
            .groupBy("key").agg(F.bool_or("listed").alias("listed")))
    keys = saved(keys, "url-keys")
    n_in, n_out = len(set(listed)), keys.where("not listed").count()
    levels = []
    held = True
    while n_in:
        # The first filter lets about as many others pass as there are listed keys.
        error = min(0.5, max(n_in / max(n_out, 1), 1e-9)) / 2 if not levels else 1 / 16
        passes = bloom_filter(keys.where(F.col("listed") == held), n_in, len(levels), error, max_bits)
        levels.append(passes)
        keys = keys.where((F.col("listed") == held) | passes(F.col("key")))
        # Next come the others that wrongly passed; those held here are what that filter must not let pass.
        held = not held
        n_in = keys.where(F.col("listed") == held).count()

    def is_listed(key: Column) -> Column:
        verdict = F.lit(len(levels) % 2 == 1)
        for depth in reversed(range(len(levels))):
            verdict = F.when(levels[depth](key), verdict).otherwise(F.lit(depth % 2 == 1))
        return verdict

    return is_listed


def judge_urls(pages: DataFrame, blocked: Sequence[str], allowed: Sequence[str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every URL by rules such as ``example.com/de/``: a host and the beginning of a path.

    A rule fits its host and all subdomains.  The longest fitting rule decides; in both lists, a rule blocks.
    URLs that no rule fits are allowed.  Returns the id, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``block`` or ``allow``).

    A null URL, or one without ``://``, has an empty host and path and is allowed.  Repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    lengths = sorted({len(r) - r.index("/") for r in [*blocked, *allowed]})
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"))
    universe = rows.select(F.explode("keys").alias("key")).distinct()
    on_block, on_allow = filter_cascade(universe, blocked), filter_cascade(universe, allowed)

    def longest(test) -> Column:
        hits = F.filter("keys", test)
        return F.array_max(F.transform(hits, lambda k: F.struct(F.length(k).alias("length"), k.alias("rule"))))

    rows = rows.withColumns({"blocking": longest(on_block), "allowing": longest(on_allow)})
    blocks = F.coalesce(F.col("blocking.length"), F.lit(0)) >= F.coalesce(F.col("allowing.length"), F.lit(1))
    return rows.select(F.col("id").alias(id_col), "host", "path",
                       F.when(blocks, F.col("blocking.rule")).otherwise(F.col("allowing.rule")).alias("rule"),
                       F.when(blocks, "block").otherwise("allow").alias("verdict"))
