"""Word counting over line-oriented text.

A line's words are its parts between single spaces: inner and leading empty parts are kept and
trailing empty parts dropped, so an empty line gives one empty word and a line of only spaces
gives none.  Words keep case, punctuation and Unicode as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import lines_of, split_fields


def corpus_lines(df: DataFrame, text_col: str) -> DataFrame:
    """One row per ``\\n``-separated line of ``text_col``; NULL text gives no lines."""
    return df.select(F.explode(lines_of(text_col)).alias("line"))


def explode_tokens(lines: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """One ``(word, one=1)`` row per word occurrence, not summed."""
    return lines.select(F.explode(split_fields(col, sep)).alias("word"), F.lit(1).alias("one"))


def word_count(lines: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """``word, cnt`` (partial counts are combined before the shuffle)."""
    return (lines.select(F.explode(split_fields(col, sep)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_length_count(lines: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """``word, len, cnt`` with ``len`` in Unicode code points."""
    return word_count(lines, col, sep).select("word", F.length("word").cast("int").alias("len"), "cnt")


def filter_field_count(df: DataFrame, col: str, sep: str, n: int) -> DataFrame:
    """Rows whose ``col`` has exactly ``n`` ``sep``-separated fields (trailing empty fields dropped)."""
    return df.filter(F.size(split_fields(col, sep)) == n)
