"""Near-duplicate documents: MinHash, banding, confirmed links and connected components.

1. A document is the set of its word runs.  Copies with the same set are represented by the smallest id.
2. Many universal hash functions give each set its minima; documents that share all minima of a band meet in
   a bucket.  A bucket links every member to its smallest one, so a large bucket costs as much as many small ones.
3. Documents connected through buckets form a family.  Each member is compared with the family's first document,
   then the members that are not near it with all others, in blocks of bounded size.  The signatures (one byte of
   each minimum) rule out clear misses; every link is confirmed on the full sets.
4. Confirmed links are joined into components by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import join_each, saved, shingle_set

# A pair is compared in full unless its signatures agree this much less than the threshold asks.  With 224 hashes
# that is more than four standard deviations.
MARGIN = 0.12


class MinHasher:
    """Minima of a set under ``bands * rows`` multiply-add hash functions on 32 bits."""

    def __init__(self, bands: int, rows: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.rows = rows
        self.factor = rng.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = rng.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        low = np.full(len(self.factor), 2**32 - 1, np.uint32)
        for i in range(0, len(values), 512):
            block = values[i:i + 512] * self.factor
            block += self.shift
            np.minimum(low, block.min(axis=0), out=low)
        return low

    def bands(self, minima: np.ndarray) -> list[int]:
        """A signed 64-bit key for each band."""
        parts = minima.reshape(-1, self.rows)
        return [xxhash.xxh3_64_intdigest(part.tobytes(), seed=i) - 2**63 for i, part in enumerate(parts)]


def sketches(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``): the set's size and digest, the signature and the band keys."""
    id_type = docs.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]):
        hasher = MinHasher(bands, rows)
        for batch in batches:
            out = []
            for text in batch["text"]:
                found = shingle_set(text, shingle)
                if len(found):
                    low = hasher.minima(found)
                    out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), low.astype(np.uint8).tobytes(), hasher.bands(low)))
                else:
                    out.append((0, None, None, None))
            rows_out = pd.DataFrame(out, columns=["n_shingles", "digest", "signature", "bands"])
            rows_out.insert(0, "id", batch["id"].array)
            yield rows_out

    return docs.mapInPandas(sketch, f"id {id_type}, n_shingles long, digest binary, signature binary, bands array<long>")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with the edges (``a``, ``b``): one row (``id``, ``component``) for every node but the
    smallest of each component, which names it.

    Every large-star step links a node's larger neighbours to its smallest neighbour, every small-star step
    its smaller ones.  The number of rounds grows with the logarithm of the graph's size.  Neighbours are joined
    with their minimum and never gathered, so a node may have any number of them.
    """
    def starred(edges: DataFrame, total: int) -> DataFrame:
        low = edges.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        return join_each(edges, low, "u", total).withColumn("m", F.least("u", "m"))

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    # u > v in every edge.
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    now = state(edges)
    while now[0]:
        both_ways = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = starred(both_ways, 2 * now[0]).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large, "links")
        small = starred(large, now[0]).select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                        F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = saved(small.select("e.u", "e.v").where("u != v").distinct(), "links")
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def near(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    small, large = sorted((len(a), len(b)))
    if 100 * small < percent * large:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def agreement(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity; single bytes agree by chance once in 256 times."""
    return ((others == signature).mean(axis=-1) - 1 / 256) * 256 / 255


def confirmed_links(families: DataFrame, shingle: int, percent: int, block: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every family (``id``, ``family``, ``signature``, ``text``) as its true links do."""
    id_type = families.schema["id"].dataType.simpleString()
    least = percent / 100 - MARGIN

    def with_first(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            known = {}
            close = []
            for row in batch.itertuples(index=False):
                fits = row.id == row.family
                if not fits and agreement(np.frombuffer(row.signature, np.uint8), np.frombuffer(row.first_signature, np.uint8)) >= least:
                    if row.family not in known:
                        known = {row.family: shingle_set(row.first_text, shingle)}
                    fits = near(shingle_set(row.text, shingle), known[row.family], percent)
                close.append(fits)
            yield pd.DataFrame({"id": batch["id"], "family": batch["family"], "close": close})

    firsts = families.where("id = family").select(F.col("id").alias("first"), F.col("signature").alias("first_signature"),
                                                  F.col("text").alias("first_text"))
    compared = saved(families.join(firsts, F.col("family") == F.col("first")).drop("first")
                     .mapInPandas(with_first, f"id {id_type}, family {id_type}, close boolean"), "near-first")

    # Families with members that are not near the first: those against all, in a grid of blocks.
    spread = (compared.groupBy("family").agg(F.count("*").alias("n"), F.count_if(~F.col("close")).alias("n_far"))
              .where("n_far > 0 and n > 2").withColumnRenamed("family", "of"))
    columns, lines = F.ceil(F.col("n") / block).cast("int"), F.ceil(F.col("n_far") / block).cast("int")
    open_rows = (compared.withColumnRenamed("id", "member").withColumnRenamed("family", "in_family")
                 .join(spread, F.col("in_family") == F.col("of")).withColumns({"columns": columns, "lines": lines}))
    rows = families.join(open_rows, F.col("id") == F.col("member"))
    mine = F.xxhash64("id")
    as_member = rows.select("family", "id", "close", "signature", "text", F.lit(False).alias("asks"),
                            F.pmod(mine, "columns").cast("int").alias("column"), F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("line"))
    as_asker = rows.where("not close").select("family", "id", "close", "signature", "text", F.lit(True).alias("asks"),
                                              F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
                                              F.pmod(mine, "lines").cast("int").alias("line"))

    def within_block(group: pd.DataFrame) -> pd.DataFrame:
        members, askers = group[~group["asks"]].reset_index(drop=True), group[group["asks"]]
        found = []
        if len(members) and len(askers):
            ids, texts = members["id"].tolist(), members["text"].tolist()
            signatures = np.frombuffer(b"".join(members["signature"]), np.uint8).reshape(len(ids), -1)
            sets: dict = {}
            # Members near the first document are one component already.
            root = {i: (None if c else i) for i, c in zip(ids, members["close"])}
            root[None] = None

            def find(x):
                while root.setdefault(x, x) != x:
                    x = root[x]
                return x

            for i, signature, text in zip(askers["id"].tolist(), askers["signature"], askers["text"]):
                own = None
                alike = agreement(np.frombuffer(signature, np.uint8), signatures)
                for j in np.argsort(-alike, kind="stable").tolist():
                    if alike[j] < least:
                        break
                    if find(ids[j]) == find(i):
                        continue
                    own = shingle_set(text, shingle) if own is None else own
                    if j not in sets:
                        sets[j] = shingle_set(texts[j], shingle)
                    if near(own, sets[j], percent):
                        found.append((i, ids[j]))
                        # None, the first document's component, stays a root.
                        a, b = find(i), find(ids[j])
                        root[a if a is not None else b] = b if a is not None else a
        return pd.DataFrame(found, columns=["a", "b"])

    others = (as_member.unionByName(as_asker).groupBy("family", "column", "line")
              .applyInPandas(within_block, f"a {id_type}, b {id_type}"))
    return compared.where("close and id != family").select(F.col("id").alias("a"), F.col("family").alias("b")).unionByName(others)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, bands: int = 32, rows: int = 7,
                    id_col: str = "doc_id", text_col: str = "text", block: int = 1000) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs share at least ``percent`` of their union.

    Returns the id, ``n_shingles`` (size of the set), ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that document).  A shorter text is a single run.  With 32 bands of 7 rows, a pair at just
    80 percent is missed once in 1,800 times, and closer ones less often.

    Texts without words, or null, are linked with nothing and kept.  Rows that repeat an id and text share
    their group and verdict.  An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = saved(sketches(source, shingle, bands, rows), "sketches")
    copies = saved(sketched.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "copies")
    firsts = copies.select(F.col("first").alias("id"), "digest")
    distinct = sketched.join(firsts, ["id", "digest"], "left_semi")

    in_band = distinct.select("id", F.explode("bands").alias("band"))
    buckets = in_band.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    stars = in_band.join(buckets, "band").where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    families = connected_components(stars)
    families = families.unionByName(families.select(F.col("component").alias("id"), "component").distinct())
    families = (families.withColumnRenamed("component", "family")
                .join(distinct.select("id", "signature").dropDuplicates(["id"]), "id"))
    texts = saved(source.join(families, "id").dropDuplicates(["id"]), "families")
    found = connected_components(confirmed_links(texts, shingle, percent, block)).withColumnRenamed("id", "near")

    grouped = (sketched.select("id", "n_shingles", "digest").join(copies, "digest", "left")
               .join(found, F.col("first") == F.col("near"), "left"))
    component = F.coalesce("component", "first", "id")
    return grouped.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                          F.col("id").eqNullSafe(component).alias("kept"))
