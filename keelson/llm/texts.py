"""Helpers shared by the text operators: word patterns, word hashes and written intermediate tables."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import fresh_dir

# A word is a run of characters other than ASCII white space; ``bytes.split()`` cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation, and gives the
    planner the table's true size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_each(rows: DataFrame, facts: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key`` and their number ``n`` in ``rows``.

    A key that holds more than a thousandth of all ``rows`` (``total``) would burden one task.  There are at most a
    thousand such keys, so their facts are broadcast; all others meet by a shuffle.  Null keys match nothing.
    """
    total = facts.agg(F.sum("n")).first()[0] or 0 if total is None else total
    busy = F.broadcast(facts.where(F.col("n") * 1000 > total))
    others = rows.join(busy.select(key), key, "left_anti").join(facts.where(F.col("n") * 1000 <= total), key)
    return rows.join(busy, key).unionByName(others).drop("n")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_runs(hashes: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` (a power of two) neighbours in an array of hashes.

    Runs of two are hashed first, two of those make a run of four, and so on.  An array shorter than a run
    has none.
    """
    def joined(half: int):
        return lambda x: F.transform(F.slice(x, 1, F.greatest(F.size(x) - half, F.lit(0))),
                                     lambda h, i: F.xxhash64(h, F.get(x, i + half)))

    half = 1
    while half < size:
        hashes = let(hashes, joined(half))
        half *= 2
    return hashes


def n_words(text: Column) -> Column:
    """Number of words, counted without building them."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "x")
    return F.length(F.regexp_replace(squeezed, SPACE, "")).cast("long")


def word_list(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 with A-Z lower-cased (``bytes.lower`` changes nothing else)."""
    return text.encode().lower().split() if text else []


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words; a shorter text is one run."""
    found = word_list(text)
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    runs = np.zeros(count, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)
