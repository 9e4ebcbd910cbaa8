"""Near duplicates by SimHash fingerprints and an index of them in Gray order.

1. A text's fingerprint has 64 bits; each is the majority of that bit in the hashes of its word runs.
2. The distinct fingerprints are sorted by Gray rank.  Neighbours in that order share most leading bits, and where a
   leading bit changes it is one bit only.  They are cut into leaves of bounded size.
3. A node of the index keeps what all fingerprints below it have in common: the bits that are set in all, and those
   clear in all.  Sixteen neighbours make a node of the next level, up to one root.
4. The index is joined with itself from the root down.  The shared bits in which two nodes differ add up on the way;
   as soon as they exceed the allowed distance, everything below the pair is pruned.  Only pairs of leaves that
   remain are compared fingerprint by fingerprint, so no link is lost.
5. Links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.near_dedup import connected_components
from keelson.llm.texts import join_each, saved, word_list
from keelson.operators.ranking import ordinal

SEED = 42
FAN_BITS = 4  # 16 nodes make one of the next level


def simhash(text: str | None, size: int) -> int:
    """Majority of the hashes of all runs of ``size`` words, repeats included; a shorter text is one run, none is zero."""
    found = word_list(text)
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(min(size, len(found))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[i:i + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in the Gray sequence, as a signed number in the same order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2**63))


def leaves(codes: DataFrame, size: int) -> DataFrame:
    """The fingerprints ``code`` in leaves of at most ``size``: ``node`` (number in Gray order), ``codes``, ``ones``, ``zeros``."""
    def cut(batches: Iterator[pd.DataFrame]):
        rest = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            rank, code = (np.concatenate(both) for both in zip(rest, (batch["rank"], batch["code"])))
            whole = len(code) // size * size
            yield leaf_rows(rank[:whole], code[:whole])
            rest = rank[whole:], code[whole:]
        yield leaf_rows(*rest)

    def leaf_rows(rank: np.ndarray, code: np.ndarray) -> pd.DataFrame:
        parts = [code[i:i + size] for i in range(0, len(code), size)]
        return pd.DataFrame({"low": rank[::size], "codes": [part.tobytes() for part in parts],
                             "ones": [np.bitwise_and.reduce(part) for part in parts],
                             "zeros": [~np.bitwise_or.reduce(part) for part in parts]})

    n = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = codes.select("code", gray_rank(F.col("code")).alias("rank")).repartitionByRange(n, "rank").sortWithinPartitions("rank")
    return ordinal(ranked.mapInPandas(cut, "low long, codes binary, ones long, zeros long"), ["low"], name="node", start=0)


def close_leaves(index: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a`` <= ``b``) of leaves whose shared bits differ in at most ``distance`` places."""
    levels, top = [index.select("node", "ones", "zeros")], index.count()
    while top > 1:
        levels.append(levels[-1].groupBy(F.shiftright("node", FAN_BITS).alias("node"))
                      .agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")))
        top = -(-top >> FAN_BITS)
    pairs = levels[-1].select(F.col("node").alias("a"), F.col("node").alias("b"))
    differing = F.bit_count(F.col("ones_a").bitwiseAND(F.col("zeros_b")).bitwiseOR(F.col("zeros_a").bitwiseAND(F.col("ones_b"))))
    for level in reversed(levels[:-1]):
        for side in "ab":
            below = level.select(F.shiftright("node", FAN_BITS).alias(side), F.col("node").alias(f"node_{side}"),
                                 F.col("ones").alias(f"ones_{side}"), F.col("zeros").alias(f"zeros_{side}"))
            pairs = pairs.join(below, side)
        pairs = (pairs.where((F.col("node_a") <= F.col("node_b")) & (differing <= distance))
                 .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    return pairs


def spanning_links(a: np.ndarray, b: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of two leaves as all their links of at most ``distance`` bits do.

    Dense groups have up to as many links as pairs; every fingerprint gives one at most here, to the first of ``a`` that
    it is connected with.
    """
    close = np.bitwise_count(a[:, None] ^ b) <= distance
    if not close.any():
        return a[:0], a[:0]
    none = len(a)
    first = np.arange(none)
    while True:
        first_b = np.where(close, first[:, None], none).min(axis=0)
        first_a = np.minimum(first, np.where(close, first_b, none).min(axis=1))
        if (first_a == first).all():
            break
        first = first_a
    linked_a, linked_b = first != np.arange(none), first_b < none
    return np.concatenate([a[linked_a], b[linked_b]]), np.concatenate([a[first[linked_a]], a[first_b[linked_b]]])


def close_links(codes: DataFrame, distance: int, leaf_size: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``code`` as all pairs of at most ``distance`` bits do."""
    index = saved(leaves(codes, leaf_size), "gray-leaves")

    def compare(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for a, b in zip(batch["codes_a"], batch["codes_b"]):
                yield pd.DataFrame(dict(zip("ab", spanning_links(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), distance))))

    n = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = close_leaves(index, distance).repartition(n, "a", "b")
    for side in "ab":
        pairs = pairs.join(index.select(F.col("node").alias(side), F.col("codes").alias(f"codes_{side}")), side)
    return pairs.select("codes_a", "codes_b").mapInPandas(compare, "a long, b long").where("a != b")


def simhash_groups(docs: DataFrame, shingle: int = 5, distance: int = 2, leaf_size: int = 256,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints over runs of ``shingle`` words differ in at most ``distance`` bits.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (smallest id reachable over links).
    A shorter text is a single run.

    A text that is null, empty or without words has fingerprint zero and is linked like any other.  Rows that repeat a
    text, or an id and text, share their group.  A null id is the smallest only where all ids of a group are null.  An
    empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def code(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "code": [simhash(text, shingle) for text in batch["text"]]})

    coded = saved(rows.mapInPandas(code, f"id {rows.schema['id'].dataType.simpleString()}, code long"), "simhashes")
    codes = saved(coded.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("n")), "codes")
    found = saved(connected_components(close_links(codes, distance, leaf_size)), "simhash-components")
    member = codes.join(found.withColumnRenamed("id", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    groups = join_each(member.select("code", "component", F.col("n").alias("copies")), least, "component")
    grouped = join_each(coded, groups.select("code", "component_id", F.col("copies").alias("n")), "code")
    return grouped.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
