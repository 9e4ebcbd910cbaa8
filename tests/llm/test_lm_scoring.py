"""Counts and base scores are checked against plain Python, the model by held-out texts and its normalisation."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm.lm_scoring import LogBilinear, Scorer, Vocabulary, n_classes, score_texts, train_on_all


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def check(docs, **options):
    """Compare all but the model's own score with a plain count over the training texts."""
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False)).alias("out")).collect()
    known = Counter(w for r in rows if not r.out for w in tokens(r.text))
    n = sum(known.values())
    wanted = sorted((len(tokens(r.text)), sum(w in known for w in tokens(r.text)), r.out,
                     round(sum(math.log10((known[w] + 1) / (n + len(known) + 1)) for w in tokens(r.text)), 6)) for r in rows)
    found = score_texts(docs, F.col("doc_id") % 4 == 1, **options).collect()
    assert {r.train_tokens for r in found} <= {n} and all(math.isfinite(r.score) for r in found)
    got = sorted((r.n_tokens, r.n_known, r.held_out, round(r.base_score, 6)) for r in found)
    assert [g[:3] for g in got] == [w[:3] for w in wanted]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in wanted])
    return found


def test_word_order_makes_held_out_texts_likelier(spark):
    rng = random.Random(6)
    follow = {f"w{i}": [f"w{(i * 7 + j) % 60}" for j in range(3)] for i in range(60)}

    def text():
        word, out = "w0", []
        for _ in range(80):
            word = rng.choice(follow[word])
            out.append(word)
        return " ".join(out) + f" rare{rng.randrange(300)}"

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    for head in (10_000, 70):  # all words in the table, or the rare ones joined
        held_out = [r for r in check(docs, head_words=head) if r.held_out]
        assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    check(odd_documents, head_words=0)
    assert score_texts(no_documents, F.lit(False)).collect() == []
    assert {r.score for r in score_texts(odd_documents, F.lit(True)).collect()} == {0.0}


def test_probabilities_of_all_classes_add_up_to_one():
    model = LogBilinear(np.ones(12))
    rng = np.random.default_rng(0)
    model.train([rng.integers(0, 12, 50) for _ in range(20)])
    start = rng.integers(0, 12, 6)
    last = [model.log10_probabilities([np.append(start, c)])[-1] for c in range(12)]
    assert sum(10.0 ** x for x in last) == pytest.approx(1, abs=1e-4)


def test_sums_of_contexts_that_recur_are_made_once():
    model = LogBilinear(np.ones(12))
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 12, n) for n in (1, 40, 70, 90)]
    model.train(texts, least=20_000)

    def plain(text):
        vectors = model.inputs[np.append([12] * 4, text)]
        for i, c in enumerate(text, 4):
            scores = model.outputs @ sum(vectors[i - k] * model.weights[k - 1] for k in range(1, 5)) + model.bias
            yield (scores[c] - np.log(np.exp(scores).sum())) / math.log(10)

    wanted = pytest.approx([x for text in texts for x in plain(text)], abs=1e-4)
    for places in (1, 20):  # contexts that take each other's place, or room for all
        scorer = Scorer(model, places)
        assert [*scorer(texts)] == wanted
        made = []
        scorer.log_sums = lambda before, make=scorer.log_sums: made.append(len(before[0])) or make(before)
        assert [*scorer(texts)] == wanted
    assert made == [0]


def test_every_training_text_changes_the_model(spark):
    """One text among thousands holds the only pairs of two classes."""
    vocabulary = Vocabulary([(b"a", 9), (b"b", 9), (b"c", 9), (b"\n", 9)], 4, {}, np.zeros(5))

    def trained(last):
        texts = ["a c " * 4] * 6000 + [last]
        rows = [(i, bytearray(vocabulary.look_up(text)[1].astype(np.uint16))) for i, text in enumerate(texts)]
        model = LogBilinear(np.ones(5))
        train_on_all(spark.createDataFrame(rows, "row long, classes binary").coalesce(1), 54_000, model, rounds=1)
        return model.log10_probabilities([np.array([0, 1] * 20)]).sum()

    assert trained("a b " * 500) > trained("a c " * 500) + 1


def test_classes_grow_with_the_vocabulary():
    assert n_classes(1000) < n_classes(10 ** 6) < n_classes(10 ** 8)
