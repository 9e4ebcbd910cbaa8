"""Counts are checked against plain Python; cut-offs by their effect on planted documents."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.llm.quality import judge_quality

SPACE = " \t\n\x0b\x0c\r"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed)


def found_counts(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in df.collect())


def test_odd_rows(odd_documents, no_documents):
    wanted = sorted((r.doc_id is None, r.doc_id or 0, *counts(r.text)) for r in odd_documents.collect())
    assert found_counts(judge_quality(odd_documents)) == wanted
    assert judge_quality(no_documents).collect() == []


def test_counts_of_random_texts(spark):
    texts = []

    @settings(max_examples=400, database=None)
    @given(st.lists(st.sampled_from(["a", "b", "é", "🎉#", "\n", "a b a b a b a b ", "\x0b", "\x85", " ", "c\n"]), max_size=60))
    def gather(parts):
        texts.append(" ".join(parts))

    gather()
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert found_counts(judge_quality(docs)) == [(False, i, *counts(t)) for i, t in enumerate(texts)]


def test_junk_in_a_third_of_a_group_does_not_widen_its_limits(spark):
    rng = random.Random(8)

    def text(mark=""):
        return " ".join(rng.choice(["river", "house", "green", "of", "the"]) + str(rng.randrange(99)) + mark for _ in range(50))

    junk = text("###")
    rows = [(i, text(), "en", "web") for i in range(400)] + [(i, text("###"), "en", "web") for i in range(400, 500)]
    rows += [(i, junk, "en", "web") for i in range(500, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in judge_quality(docs).where("kept").collect()) == list(range(400))


def test_groups_that_differ_more_have_wider_limits(spark):
    rng = random.Random(6)

    def text(length):
        return " ".join("abcdefghijklmnopqrstuvwxyz"[rng.randrange(26)] + "x" * (length - 1) + str(rng.randrange(9)) for _ in range(100))

    # Mean word lengths around 8: all within 0.2 of it in one source, up to 3 away in the other.
    rows = [(i, text(7) + " y" * (i % 3), "en", "even") for i in range(300)] + [(i, text(4 + i % 7), "en", "mixed") for i in range(300, 600)]
    docs = spark.createDataFrame(rows + [(600, text(14), "en", "even"), (601, text(14), "en", "mixed")],
                                 "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_quality(docs).where("not kept").collect()] == [600]


def test_texts_that_repeat_each_word_go(spark):
    rng = random.Random(3)

    def text(times):
        return " ".join(f"{w} " * times for w in (f"word{rng.randrange(9999)}" for _ in range(60 // times)))

    rows = [(i, text(1), "en", "web") for i in range(300)] + [(300, text(5), "en", "web"), (301, "a aa b bb " + text(1), "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_quality(docs).where("not kept").collect()] == [300]


def test_outliers_of_their_group_go_and_clean_documents_stay(spark):
    rng = random.Random(4)

    def text(mark=""):
        return ".\n".join(" ".join(rng.choice(["river", "house", "green", "of", "the", "walking"]) + str(rng.randrange(99)) + mark for _ in range(12)) for _ in range(5))

    rows = [(i, text(), "en", "plain") for i in range(300)] + [(i, text("#$"), "en", "code") for i in range(300, 600)]
    rows += [(600, text("#$"), "en", "plain"), (601, "a line of its own\n" * 2 + text(), "en", "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_quality(docs).where("not kept").collect()] == [600]
