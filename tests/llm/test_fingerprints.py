from __future__ import annotations

import hashlib
import random

from keelson.llm.fingerprints import compare_with_edits, fingerprint_documents, likeness, order_marks


def test_edited_texts_and_neighbours(spark):
    texts = {5: "abcdefg hij", 9: "XY", 2: None, 7: "🎉é漢字 end", 3: "", 1: "the first of all"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    order = sorted(texts, reverse=True)
    for r in compare_with_edits(docs).collect():
        text = texts[r.doc_id] or ""
        following = texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(text) // 2
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_likeness_falls_with_edits_and_moves(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    few, many = words.copy(), words.copy()
    for i in rng.sample(range(300), 5):
        few[i] = "changed"
    for i in rng.sample(range(300), 90):
        many[i] = "changed"
    moved = words[150:] + words[:150]
    other = [f"v{i}" for i in range(300)]
    rows = [(n, " ".join(words), " ".join(t)) for n, t in enumerate([words, few, many, other, moved])]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    same, a_few, a_lot, nothing, swapped = [r[1] for r in df.select("n", likeness(order_marks(df["a"]), order_marks(df["b"]))).orderBy("n").collect()]
    assert same == 1 > a_few > a_lot > nothing == 0
    assert 0.2 < swapped < 0.9  # the same words, in another order


def test_repeated_passages_are_told_apart(spark):
    once, twice = "a b c d e f", "a b c d e f a b c d e f"
    marks = spark.createDataFrame([(once,), (twice,)], "t string")
    found = [r[0] for r in marks.select(order_marks(marks["t"])).collect()]
    assert found[0] != found[1] and len(found[1]) > len(found[0])


def test_odd_rows(odd_documents, no_documents):
    found = fingerprint_documents(odd_documents).collect()
    by_text = {}
    for r in found:
        by_text.setdefault(r.doc_id, []).append(r.fingerprint)
    assert by_text[1][0] == by_text[1][1] == by_text[2][0] != ""
    assert by_text[3] == by_text[4] == by_text[5] == [""]
    assert compare_with_edits(odd_documents).count() == odd_documents.count()
    assert fingerprint_documents(no_documents).collect() == [] and compare_with_edits(no_documents).collect() == []
