"""Language identification: words first, shorter and shorter character n-grams for unseen words.

The model holds log frequencies per language: of words, and of the character n-grams of all words.  A known word
scores by its own frequencies.  An unseen one scores by its longest n-grams that are known, at a discount for each
step down.  The language with the highest sum over all words wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
ORDERS = (5, 4, 3, 2, 1)
UNKNOWN = "und"


def letter_words(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word, with its borders marked."""
    bounded = f"<{word}>" if n > 1 else word
    return [bounded[i:i + n] for i in range(len(bounded) - n + 1)]


def learn(docs: DataFrame, label: Column, per_language: int = 5000, max_words: int = 50_000, max_grams: int = 20_000,
          id_col: str = "doc_id", text_col: str = "text") -> dict:
    """Learn a model from about ``per_language`` documents of every language, picked by a hash of their id.

    ``label`` gives the language, null for documents not to learn from.  The model keeps the ``max_words`` most
    frequent words and ``max_grams`` most frequent n-grams of each length, per language.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), label.alias("lang")).where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return {"langs": [], "units": {}}
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], per_language / r["count"])])
    sample = labelled.where(share < wanted[F.col("lang")]).select("lang", "text")

    def count_words(batches: Iterator[pd.DataFrame]):
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.setdefault(lang, Counter()).update(letter_words(text))
        yield pd.DataFrame([(lang, 0, w, c) for lang, own in counts.items() for w, c in own.items()], columns=["lang", "n", "unit", "c"])

    def count_grams(batches: Iterator[pd.DataFrame]):
        counts: Counter = Counter()
        for batch in batches:
            for lang, word, c in zip(batch["lang"], batch["unit"], batch["c"]):
                for n in ORDERS:
                    for g in grams(word, n):
                        counts[lang, n, g] += c
        yield pd.DataFrame([(*k, c) for k, c in counts.items()], columns=["lang", "n", "unit", "c"])

    schema = "lang string, n int, unit string, c long"
    total = F.sum("c").alias("c")
    by_word = sample.mapInPandas(count_words, schema).groupBy("lang", "n", "unit").agg(total)
    by_gram = by_word.mapInPandas(count_grams, schema).groupBy("lang", "n", "unit").agg(total)
    rank = F.row_number().over(Window.partitionBy("lang", "n").orderBy(F.desc("c"), "unit"))
    most = F.when(F.col("n") == 0, max_words).otherwise(max_grams)
    top = by_word.unionByName(by_gram).withColumn("rank", rank).where(F.col("rank") <= max(max_words, max_grams)).where(F.col("rank") <= most)
    found = top.select("lang", "n", "unit", "c").toArrow()  # bounded by max_words and max_grams per language

    langs = sorted(r["lang"] for r in sizes)
    units = {}
    for n in (0, *ORDERS):
        part = found.filter(pc.equal(found["n"], n)).combine_chunks()
        names = pc.unique(part["unit"])
        counts = np.zeros((len(names), len(langs)), np.float32)
        counts[pc.index_in(part["unit"], names).to_numpy(), pc.index_in(part["lang"], pa.array(langs, pa.string())).to_numpy()] = part["c"].to_numpy()
        units[n] = names, np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts)))
    return {"langs": langs, "units": units}


class LanguageScorer:
    """Scores texts; remembers the scores of up to ``max_seen`` unseen words."""

    def __init__(self, model: dict, discount: float = 0.4, max_seen: int = 500_000):
        self.langs = model["langs"]
        self.units = {n: (dict(zip(names.to_pylist(), range(len(names)))), logs) for n, (names, logs) in model["units"].items()}
        self.step, self.max_seen = math.log(discount), max_seen
        self.seen: dict[str, np.ndarray] = {}

    def back_off(self, word: str) -> np.ndarray:
        score = self.seen.get(word)
        if score is None:
            score = np.zeros(len(self.langs), np.float32)
            for depth, n in enumerate(ORDERS, 1):
                places, logs = self.units[n]
                found = [places[g] for g in grams(word, n) if g in places]
                if found:
                    score = logs[found].mean(axis=0) + self.step * depth
                    break
            if len(self.seen) >= self.max_seen:
                self.seen.clear()
            self.seen[word] = score
        return score

    def predict(self, text: str | None) -> tuple[str, float, float]:
        counts = Counter(letter_words(text)) if text else None
        # Words may also be made of number signs such as fractions.
        if not counts or not self.langs or not any(c.isalpha() for w in counts for c in w):
            return UNKNOWN, 0.0, 0.0
        places, logs = self.units[0]
        at = np.fromiter((places.get(w, -1) for w in counts), np.int64, len(counts))
        times = np.fromiter(counts.values(), np.float32, len(counts))
        each = logs[at]
        for j, (word, i) in enumerate(zip(counts, at.tolist())):
            if i < 0:
                each[j] = self.back_off(word)
        total = times @ each
        chances = np.exp(total - total.max())
        best = int(total.argmax())
        agreeing = times @ (each[:, best] >= each.max(axis=1)) / times.sum()
        return self.langs[best], float(chances[best] / chances.sum()), float(agreeing)


def identify_languages(docs: DataFrame, model: dict, text_col: str = "text", agreement: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the language's probability among those learned) to ``docs``.

    The score is near 1 for all but the shortest texts, as it weighs all words together.  With ``agreement``, a column of
    that name has the share of words that no other language explains better; it is low for texts in several languages.

    Whole texts are read.  A text that is null or has no letter is ``und`` with score and agreement 0.  Columns of ``docs`` with the
    names of the results are replaced.
    """
    added = ["lang_pred", "score"] + ["agreement"] * agreement
    kept = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the limits in learn()

    @F.pandas_udf("lang_pred string, score double, agreement double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            yield pd.DataFrame([scorer.predict(t) for t in batch], columns=["lang_pred", "score", "agreement"])

    return docs.select(*kept, predict(F.col(text_col)).alias("_found")).select(*kept, *[f"_found.{c}" for c in added])
