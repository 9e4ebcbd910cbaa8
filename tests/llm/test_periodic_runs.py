"""Runs are compared with a search over every period and place."""

from __future__ import annotations

import random

import pytest

from keelson.llm.periodic_runs import find_runs, runs_of


def runs_by_search(words, least=6, times=4):
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        for stop in range(len(words) - period + 1):
            if stop == len(words) - period or words[stop] != words[stop + period]:
                length = stop + period - start
                part = words[start:start + length]
                if (stop > start and length >= max(least, times * period)
                        and not any(part[p:] == part[:-p] for p in range(1, period))):
                    found.append((start, length, period))
                start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts(rng, n):
    for _ in range(n):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(70))]
        for _ in range(rng.randrange(4)):
            start, period = rng.randrange(70), rng.randrange(1, 13)
            for i in range(start + period, min(len(words), start + rng.randrange(3, 9) * period)):
                words[i] = words[i - period]
        yield words


def test_same_runs_as_a_search_over_all_periods():
    for words in texts(random.Random(5), 3000):
        assert runs_of([w.encode() for w in words]) == runs_by_search(words), words
        assert runs_of([w.encode() for w in words], 2, 5) == runs_by_search(words, 2, 5), words


def test_runs_and_collapsed_text(spark):
    rows = [(1, "so we  sing sing\tsing sing sing sing loud"), (2, "a b c d " * 4), (3, "a b " * 3), (4, "x " * 100_000),
            (5, "one\x1ctwo " * 6)]
    found = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed)
             for r in find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ([(2, 6, 1)], "so we sing loud"), 2: ([(0, 16, 4)], "a b c d"), 3: ([], "a b a b a b"),
                     4: ([(0, 100_000, 1)], "x"), 5: ([(0, 6, 1)], "one\x1ctwo")}


def test_odd_rows(odd_documents, no_documents):
    found = find_runs(odd_documents)
    assert found.columns == ["doc_id", "runs", "collapsed"] and found.count() == odd_documents.count()
    by_id = {r.doc_id: r for r in found.collect()}
    assert all(by_id[i].runs == [] and by_id[i].collapsed == "" for i in (3, 4, 5))
    assert len(by_id[7].runs) == 1 and by_id[None].collapsed == "no id here"
    assert find_runs(no_documents).collect() == []
    with pytest.raises(ValueError):
        find_runs(odd_documents, times=3)
