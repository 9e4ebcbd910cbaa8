from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import SCHEMA, document


@pytest.fixture(scope="module")
def corpus(spark, odd_documents):
    rng = random.Random(9)
    rows = []
    for lang, stems in {"en": ["river", "the", "with", "house"], "de": ["fluss", "der", "mit", "haus"]}.items():
        for i in range(60):
            text = " ".join(rng.choice(stems) + rng.choice("aeiou") + rng.choice("bcdfg") for _ in range(80))
            rows.append(document(100 + len(rows), text, lang, f"s{i % 3}"))
    rows.append((999, rows[0][1] + " more", *rows[0][2:]))
    return spark.createDataFrame(rows, SCHEMA).unionByName(odd_documents)


def test_every_stage_takes_what_the_one_before_kept(spark, corpus, tmp_path):
    docs, kept = corpus, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, None).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        kept.append({r.doc_id for r in docs.select("doc_id").distinct().collect()})
        if i < 4:
            assert docs.columns == corpus.columns
    good, known, distinct, mixed, packed = kept
    assert set(range(100, 220)) <= good and not {3, 4, 5, 6} & good
    assert known == good and distinct == known - {2, 999}
    assert mixed <= distinct and packed == mixed


def test_texts_half_in_another_language_go(spark, corpus):
    texts = {r.doc_id: r.text for r in corpus.where("doc_id between 100 and 219").collect()}
    mixed = [document(1000 + i, texts[100 + i] + " " + texts[160 + i]) for i in range(20)]
    docs = corpus.where("doc_id between 100 and 219").unionByName(spark.createDataFrame(mixed, SCHEMA).withColumn("lang", F.lit(None).cast("string")))
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, None).collect()} == set(texts)


def test_further_columns_of_any_name_come_back_as_they_were(spark, corpus):
    names = ["score", "lang_pred", "_text", "agreement", "digest", "kept_id"]
    docs = corpus.where("doc_id between 100 and 140").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for stage in (corpus_pipeline.keep_identified, corpus_pipeline.keep_distinct):
        assert sorted(stage(spark, docs, None).collect()) == sorted(docs.collect())


def test_no_documents(spark, no_documents):
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, None)
        assert docs.collect() == []


def test_run_over_a_table_folder(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert packed.where("offset = 0").count() == packed.select("sequence_id").distinct().count() > 0
