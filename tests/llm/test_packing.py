"""Packing is checked by rebuilding every document from its pieces."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keelson.llm.packing import best_fit, byte_level_encoder, cut, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary)


def check_packed(rows, texts, tokenizer, capacity):
    """``texts``: (id, text) pairs; every one must come back whole, and no sequence may overlap or have gaps."""
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    wanted = defaultdict(list)
    for i, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for n, size in enumerate(cut(len(ids), capacity)):
            wanted[i].append((n, at, size, zlib.crc32(ids[at:at + size].tobytes())))
            at += size
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in wanted.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_come_back_whole(odd_documents, tokenizer, vocabulary):
    texts = [(r.doc_id, r.text) for r in odd_documents.collect()]
    check_packed(pack_documents(odd_documents, vocabulary, 64).collect(), texts, tokenizer, 64)


def test_sequences_are_nearly_full_after_several_rounds(spark, tokenizer, vocabulary):
    rng = random.Random(3)
    texts = [(i, "word " * rng.randint(1, 25)) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(12)
    found = pack_documents(docs, vocabulary, 64, items_per_task=50, fan_in=2).collect()
    used = check_packed(found, texts, tokenizer, 64)
    assert used <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_no_documents(no_documents, vocabulary):
    assert pack_documents(no_documents, vocabulary).collect() == []


@pytest.fixture(scope="module")
def encode(vocabulary):
    return byte_level_encoder(vocabulary)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t\x85\u00a0\u180e\u2028'st1"))))
def test_encoder_gives_the_ids_of_the_vocabulary_file(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(1, 50), min_size=1))
def test_best_fit_overfills_no_bin_and_leaves_no_two_that_fit_together(lengths):
    bins = best_fit(np.array(lengths), 50)
    filled = np.bincount(bins, weights=lengths)
    assert filled.max() <= 50
    low = np.sort(filled)[:2]
    assert len(low) < 2 or low.sum() > 50
