"""Fingerprints and groups are compared with plain loops over all bits and pairs."""

from __future__ import annotations

import random

import xxhash

from keelson.llm.simhash_dedup import close_links, simhash, simhash_groups
from tests.llm.conftest import PLAIN


def groups_by_all_pairs(codes, distance):
    """The smallest member of every code's group."""
    group = {c: c for c in codes}

    def root(c):
        while group[c] != c:
            c = group[c]
        return c

    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {c: root(c) for c in codes}


def test_bits_are_majorities():
    words = PLAIN.lower().split()
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash(PLAIN, 3) % 2**64 == expected
    assert simhash(" Two\tWORDS ", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_the_index_loses_no_link(spark):
    rng = random.Random(4)
    codes = set()
    for _ in range(20):  # chains of close codes, and a dense group
        code = rng.getrandbits(64)
        for _ in range(25):
            codes.add(code)
            code ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    codes |= {sum(1 << bit for bit in rng.sample(range(12), 4)) for _ in range(300)}
    codes = sorted(c - 2**64 if c >= 2**63 else c for c in codes)
    table = spark.createDataFrame([(c,) for c in codes], "code long")
    for distance in (1, 2):
        links = [(r.a, r.b) for r in close_links(table, distance, 8).collect()]
        group = {c: c for c in codes}
        for _ in codes:
            changed = False
            for a, b in links:
                low = min(group[a], group[b])
                changed |= group[a] != low or group[b] != low
                group[a] = group[b] = low
            if not changed:
                break
        assert group == groups_by_all_pairs(codes, distance)


def test_groups_of_documents(spark, odd_documents, no_documents):
    near = PLAIN.replace("Tuesday", "Monday")
    rows = [(5, PLAIN * 9), (3, PLAIN * 8 + near), (9, PLAIN * 9), (4, "something else altogether"), (8, None), (7, "")]
    found = {r.doc_id: r.component_id for r in simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()}
    assert (simhash(PLAIN * 9, 3) ^ simhash(PLAIN * 8 + near, 3)).bit_count() <= 2
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 8: 7, 7: 7}
    odd = simhash_groups(odd_documents)
    assert odd.columns == ["doc_id", "fingerprint", "component_id"] and odd.count() == odd_documents.count()
    assert {r.component_id for r in odd.collect() if r.doc_id in (3, 4, 5)} == {3}
    assert simhash_groups(no_documents).collect() == []
