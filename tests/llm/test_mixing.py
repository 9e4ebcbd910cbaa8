from __future__ import annotations

import random
from collections import Counter, defaultdict

from keelson.llm.mixing import apportion, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, size string"


def shared_out(sizes, weights, share, repeats):
    """Targets by handing out the rest again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        level = rest / max(sum(weight[s] for s in sizes if s not in full), 1e-9)
        more = {s for s in sizes if s not in full and level * weight[s] > repeats * sizes[s]}
        if not more:
            return {s: repeats * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= more


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = []
    for source, n in {"a": 40, "b": 900, "c": 500, None: 80, "é": 300}.items():
        rows += [(len(rows) + i, "w " * rng.randrange(200), source, 1, "x") for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs, shard_words=20_000).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    source_of = {r[0]: r[2] for r in rows}
    for r in found:
        sizes[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = shared_out(sizes, (5, 2, 1), 1.5, 2)
    for r in found:
        assert abs(r.target - targets[source_of[r.doc_id]]) < 1e-3 and r.source_size == sizes[source_of[r.doc_id]]
    for source, target in targets.items():
        assert abs(taken[source] - target) < 0.01 * target + 50
    again = mix_sources(docs.repartition(7), shard_words=20_000)
    assert sorted(again.collect()) == sorted(found)


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(9)
    for n, block in ((1, 32), (7, 32), (60, 32), (60, 5000)):
        shares = {(rng.choice(["a", "b", None]), i): rng.choice([0.0, 3.5, 40.0, rng.random() * 9000]) for i in range(n)}
        table = spark.createDataFrame([(s, i, share) for (s, i), share in shares.items()], "source string, shard long, share double")
        found = {(r.source, r.shard): r.blocks for r in apportion(table, block).collect()}
        expected = dict.fromkeys(shares, 0)
        for _ in range(int(sum(shares.values()) / block + 0.5)):
            expected[max(shares, key=lambda x: (shares[x] / (2 * expected[x] + 1), x[0] is None, [-ord(c) for c in x[0] or ""], -x[1]))] += 1
        assert found == expected


def test_small_sources_come_near_their_targets(spark):
    rows = [(i, "five words are in here", f"s{i}", 1, "x") for i in range(5)] + [(9, "w " * 33, "t", 1, "x"), (10, "w " * 9000, "u", 1, "x")]
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        assert abs(r.taken - r.target) <= max(1, 0.05 * r.target)


def test_the_mix_holds_whole_documents(spark):
    docs = spark.createDataFrame([(i, f"  one{i}\ttwo\n three four  five " * 9, "ab"[i % 2], 1, "x") for i in range(50)], SCHEMA)
    rows = {r.doc_id: r for r in docs.collect()}
    mix = mix_sources(docs).collect()
    assert any(r.taken % r.size for r in mix)  # some quota ends inside a document
    found = mixed_documents(docs).collect()
    assert all(r == rows[r.doc_id] for r in found)
    assert Counter(r.doc_id for r in found) == {r.doc_id: n for r in mix if (n := (2 * r.taken + r.size) // (2 * r.size))}


def test_odd_rows(odd_documents, no_documents):
    found = mix_sources(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r.taken == 0 for r in found if r.doc_id in (3, 4, 5))
    assert mixed_documents(odd_documents).columns == odd_documents.columns
    assert mix_sources(no_documents).collect() == [] and mixed_documents(no_documents).collect() == []
