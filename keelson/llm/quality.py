"""Quality rules with cut-offs learned from the documents themselves.

Measures such as the share of symbols differ between languages and sources, so no fixed cut-off suits all.
Quantile sketches (KLL) summarise every measure per language and source.  Sketches merge: groups too small to
judge take the cut-offs of their language, or of all documents.  A document is rejected when a measure lies
far outside the usual range of its group.  How far is told by the outer quantile on the other side of the median, which
junk on this side does not reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.texts import SPACE, WORD, let, n_words, saved, word_runs, words

SYMBOLS = "#*$%&|<>"

# Lines added to a text's own when its share of repeated lines is taken: one repeated line of three says little.
MORE_LINES = 3

# A word that the next one repeats.
SAME_WORD = rf"(?<!{WORD[:-1]})({WORD}+)(?={SPACE}+\1(?!{WORD[:-1]}))"

# Measures, and the distance from the median that a single word or line of a short text can make.
MEASURES = {"symbol_share": 0.04, "upper_share": 0.01, "word_length": 0.5, "dup_line_share": 0.3, "same_word_share": 0.05}

# Quantiles this far from the ends tell how much the documents of a group differ.
OUTER = 0.1


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of a text that need no list of its words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    n_lines = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("different")))
    return {
        "n_words": n_words(text),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_upper": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        "n_same_words": F.regexp_count(text, F.lit(SAME_WORD)).cast("long"),
        "lines": n_lines,
    }


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the measures to a table with the counts; they are null for a text without words."""
    chars = F.nullif(F.col("word_chars"), F.lit(0))
    return docs.withColumns({
        "n_dup_lines": (F.col("lines.all") - F.col("lines.different")).cast("long"),
        "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars,
        "word_length": chars / F.col("n_words"),
        "same_word_share": F.when(chars > 0, F.col("n_same_words") / F.col("n_words")),
        "dup_line_share": F.when(chars > 0, (F.col("lines.all") - F.col("lines.different")) / (F.col("lines.all") + MORE_LINES)),
    })


def repeated_words(text: Column, window: int = 8) -> Column:
    """Number of words in windows of ``window`` words that the text holds twice or more.

    Windows are compared by 64-bit hashes.  Only texts with a repeated window are looked at closer: their
    windows are sorted, equal neighbours found, and the words that these cover counted.
    """
    def covered(runs: Column) -> Column:
        found = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            twice = F.filter(s, lambda e, j: F.coalesce(F.get(s, j - 1)["h"] == e["h"], F.lit(False))
                             | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda e: e["i"]))

        def total(p: Column) -> Column:
            reach = F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(window)), F.lit(window)))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return let(let(found, positions), total)

    runs = word_runs(F.transform(words(text), lambda w: F.xxhash64(w)), window)
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0)).cast("long")


def cut_offs(docs: DataFrame, width: float, min_docs: int) -> DataFrame:
    """Lowest and highest accepted value of every measure, per ``lang`` and ``source``."""
    sketched = docs.groupBy("lang", "source").agg(
        F.count("symbol_share").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    groups = saved(sketched, "quality-sketches")

    def merged(*keys):
        return groups.where("n > 0").groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def limits(df, name):
        def around(m):
            low, mid, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (OUTER, 0.5, 1 - OUTER))
            return F.struct(mid.alias("mid"), (mid - low).alias("below"), (high - mid).alias("above"))

        return df.where("n > 0").select(*[c for c in ("lang", "source") if c in df.columns], (F.col("n") >= min_docs).alias(f"{name}_enough"),
                         F.struct(*[around(m).alias(m) for m in MEASURES]).alias(name))

    own, by_lang, overall = limits(groups, "own"), limits(merged("lang"), "by_lang"), limits(merged(), "overall")
    by_lang = by_lang.withColumnRenamed("lang", "l")
    # One row per language and source on either side.
    both = own.join(by_lang, own["lang"].eqNullSafe(by_lang["l"])).crossJoin(F.broadcast(overall))
    chosen = F.when(F.col("own_enough"), F.col("own")).when(F.col("by_lang_enough"), F.col("by_lang")).otherwise(F.col("overall"))

    def far(m, side, least):
        # No group is wider than its language.
        of_lang = F.when(F.col("by_lang_enough"), F.col("by_lang")[m][side])
        return F.greatest(F.least(F.col("chosen")[m][side], of_lang) * width, F.lit(least))

    limits = F.struct(*[F.struct((F.col("chosen")[m]["mid"] - far(m, "above", least)).alias("low"),
                                 (F.col("chosen")[m]["mid"] + far(m, "below", least)).alias("high")).alias(m) for m, least in MEASURES.items()])
    return both.withColumn("chosen", chosen).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), limits.alias("limits"))


def judge_quality(docs: DataFrame, keep: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source", width: float = 10, min_docs: int = 200,
                  min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Counts and verdict for every document.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``kept``; ``keep`` names further columns to pass on as ``passed``.  Documents with fewer
    than ``min_words`` words, or more than ``max_repeated`` percent of them in repeated windows, fail the base
    rules.  The others are kept unless a measure is further from the median of their language and source than ``width``
    times the distance between the median and the outer tenth on its other side.  Groups of less than ``min_docs``
    documents take the limits of their language, or of all documents.

    The documents are read twice: for the sketches, and to be judged.  A null text counts as empty and fails;
    null languages and sources form groups of their own; repeated rows are judged alike; an empty table gives
    an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                       F.col(text_col).alias("text"), F.struct(*[F.col(c) for c in keep or []] or [F.lit(0).alias("none")]).alias("passed"))
    counted = with_measures(rows.withColumns(text_counts(F.col("text"))))
    limits = saved(cut_offs(counted, width, min_docs), "quality-limits")
    judged = counted.withColumn("n_repeat_words", repeated_words(F.col("text"))).join(
        limits, counted["lang"].eqNullSafe(limits["of_lang"]) & counted["source"].eqNullSafe(limits["of_source"]), "left")
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(F.col(m).between(F.col("limits")[m]["low"], F.col("limits")[m]["high"]), F.lit(True))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    out = judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & usual).alias("kept"), "passed")
    return out if keep else out.drop("passed")
