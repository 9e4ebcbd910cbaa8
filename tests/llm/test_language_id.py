from __future__ import annotations

from pyspark.sql import functions as F

from keelson.llm.language_id import identify_languages, learn

TEXTS = {
    "en": "The boat left the harbour early in the morning and came back with the fish that they had caught",
    "de": "Das Boot verließ den Hafen früh am Morgen und kam mit den Fischen zurück, die sie gefangen hatten",
    "fr": "Le bateau a quitté le port tôt le matin et il est revenu avec les poissons qu'ils avaient pêchés",
}


def test_known_and_unseen_words(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(TEXTS.items())], "doc_id long, text string, lang string")
    model = learn(docs, F.col("lang"))
    asked = [("the boat", "en"), ("MORGEN", "de"), ("poissons", "fr"), ("caughting herself", "en"), ("Fischhafen", "de"), ("revenait", "fr")]
    found = identify_languages(spark.createDataFrame(asked, "text string, wanted string"), model).collect()
    assert [r.lang_pred for r in found] == [w for _, w in asked]
    assert all(1 / 3 < r.score <= 1 for r in found)


def test_odd_rows(odd_documents, no_documents):
    model = learn(odd_documents, F.col("lang"))
    found = identify_languages(odd_documents, model)
    assert found.columns == [*odd_documents.columns, "lang_pred", "score"]
    unknown = {r.doc_id for r in found.where("lang_pred = 'und' and score = 0").collect()}
    assert unknown == {3, 4, 5, 8}
    assert identify_languages(no_documents, model).collect() == []
    nothing = learn(no_documents, F.col("lang"))
    assert {(r.lang_pred, r.score) for r in identify_languages(odd_documents, nothing).collect()} == {("und", 0.0)}


def test_a_bounded_model_still_tells_languages(spark):
    rows = [(i, t, lang) for i, (lang, t) in enumerate(list(TEXTS.items()) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn(docs, F.col("lang"), per_language=10, max_words=5, max_grams=60)
    assert all(len(names) <= 180 for names, _ in model["units"].values())
    found = identify_languages(docs, model)
    assert found.where("lang_pred = lang").count() == len(rows)


def test_numbers_and_fractions_have_no_language(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(TEXTS.items())], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([("½ ² 12 _ !",), ("½ a",)], "text string")
    assert [r.lang_pred == "und" for r in identify_languages(asked, learn(docs, F.col("lang"))).collect()] == [True, False]
