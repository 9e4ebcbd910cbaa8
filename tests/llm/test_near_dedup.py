"""Groups are checked against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keelson.llm.near_dedup import connected_components, near_duplicates
from tests.llm.conftest import PLAIN


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def groups_by_all_pairs(texts, size, percent):
    """Smallest id reachable over links, by comparing everything with everything."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    component = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[b] < component[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True
    return component


def test_same_groups_as_comparing_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for family in range(12):
        text = [rng.choice(words) for _ in range(150)]
        for _ in range(12):  # a chain: far members are linked through those between
            texts[len(texts)] = " ".join(text)
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, block in ((2, 1000), (5, 4)):
        found = near_duplicates(docs, shingle=size, block=block).collect()
        assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(texts, size, 80)
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t, size)) for i, t in texts.items()}


def test_odd_rows(odd_documents, no_documents):
    found = near_duplicates(odd_documents, shingle=2)
    assert found.count() == odd_documents.count()
    by_id = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in found.collect()}
    assert by_id[3, 0] == (3, True) and by_id[4, 0] == (4, True) and by_id[5, 0] == (5, True)
    n = len(shingles(PLAIN, 2))
    assert by_id[2, n] == (1, False) and by_id[1, n] == (1, True)
    assert near_duplicates(no_documents).collect() == []


def test_components_of_a_long_chain_and_a_wide_star(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1500).select(F.lit(1000).cast("long").alias("a"), F.col("id").alias("b"))
    found = {r.id: r.component for r in connected_components(chain.unionByName(star)).collect()}
    assert found == {**{i: 1 for i in range(2, 301)}, **{i: 1000 for i in range(1001, 1500)}}
