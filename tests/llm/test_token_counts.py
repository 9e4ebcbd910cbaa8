from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from keelson.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_counts_are_those_of_the_library(odd_documents, no_documents, model):
    encoder = SentencePieceProcessor(model_proto=model)
    wanted = sorted((len((r.text or "").encode()), len(encoder.encode(r.text or ""))) for r in odd_documents.collect())
    found = count_tokens(odd_documents, model, limit=30).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in found) == wanted
    assert all(r.over_limit == (r.n_tokens > 30) for r in found)
    assert count_tokens(no_documents, model).collect() == []


def test_only_new_texts_are_encoded_and_appended(spark, model, tmp_path):
    cache = str(tmp_path / "counts")

    def run(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = {r.doc_id: r.n_tokens for r in count_tokens(docs, model, cache).collect()}
        return found, spark.read.parquet(cache).count()

    first, stored = run(["one", "two words", "one"])
    assert first[0] == first[2] and stored == 2
    assert run(["two words", "one"]) == ({0: first[1], 1: first[0]}, 2)
    assert run(["one", "something new"])[1] == 3
