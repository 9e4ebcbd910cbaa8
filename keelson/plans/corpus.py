"""Word counts over the article corpus: the lines of ``articles.content`` split at ``\\n``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import words as W
from keelson.operators.cells import rows_to_cells as to_cells
from keelson.operators.custom import flat_map_rows as run_per_row
from keelson.operators.ranking import ordinal
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources import cellstore
from keelson.sources.text import write_delimited, write_hash_partitioned

ARTICLE_FAMILY = "article"
ARTICLE_TS = 1777593600000
# Article field -> cell qualifier.
ARTICLE_QUALIFIERS = {"title": "title", "time": "published", "from": "source", "readCount": "read_count",
                      "content": "content"}


def lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.corpus_lines(load(spark, table_dir, "articles").select("content"), "content")


def explode_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.explode_tokens(lines(spark, table_dir))


def word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word counts, also written as ``word TAB cnt`` lines ordered by word."""
    counts = W.word_count(lines(spark, table_dir)).checkpoint(eager=True)
    write_delimited(counts, fresh_dir(spark, "word_count"), order_by=["word"])
    return counts


def word_length_count(spark: SparkSession, table_dir: str) -> DataFrame:
    return W.word_length_count(lines(spark, table_dir))


def word_count_desc(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = W.word_count(lines(spark, table_dir))
    return ordinal(counts, [F.desc("word")]).select("pos", "word", "cnt")


def word_count_hash_partitioned(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word counts written to three outputs by a stable hash of the word, each sorted by word."""
    counts = W.word_count(lines(spark, table_dir)).checkpoint(eager=True)
    out = write_hash_partitioned(counts, fresh_dir(spark, "word_count_buckets"), ["word"], 3)
    return out.select("word", "cnt", "bucket")


def _words_of_row(rec: dict):
    line = rec["line"]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        parts = [""]
    for p in parts:
        yield {"word": p, "one": 1}


def flat_map_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """User code (plain Python per record) splitting each line into ``(word, 1)`` records."""
    return run_per_row(lines(spark, table_dir), _words_of_row, "word string, one int")


def rows_to_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Articles stored as cells in family ``article`` keyed by id, written to the article table."""
    arts = load(spark, table_dir, "articles")
    cells = to_cells(arts, "id", ARTICLE_QUALIFIERS, ARTICLE_FAMILY, ARTICLE_TS)
    return cellstore.write_cells(cells, fresh_dir(spark, "article_cells")).select(
        "rowkey", "family", "qualifier", "value", "ts")


_TOKENS = """(SELECT unnest(CASE WHEN l = '' THEN [''] WHEN regexp_replace(l, ' +$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(l, ' +$', ''), ' ') END) AS word
  FROM (SELECT unnest(string_split(content, chr(10))) AS l FROM articles WHERE content IS NOT NULL))"""

EXPLODE_TOKENS_SQL = f"SELECT word, 1 AS one FROM {_TOKENS}"
WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM {_TOKENS} GROUP BY word"
WORD_LENGTH_COUNT_SQL = f"SELECT word, CAST(length(word) AS INTEGER) AS len, count(*) AS cnt FROM {_TOKENS} GROUP BY word"
WORD_COUNT_DESC_SQL = f"SELECT row_number() OVER (ORDER BY word DESC) AS pos, word, cnt FROM ({WORD_COUNT_SQL})"
ROWS_TO_CELLS_SQL = f"""
SELECT rowkey, 'article' AS family, qualifier, max(value) AS value, {ARTICLE_TS}::BIGINT AS ts FROM (
  SELECT id AS rowkey, 'title' AS qualifier, title AS value FROM articles UNION ALL
  SELECT id, 'time', published FROM articles UNION ALL SELECT id, 'from', source FROM articles UNION ALL
  SELECT id, 'readCount', read_count FROM articles UNION ALL SELECT id, 'content', content FROM articles)
WHERE value IS NOT NULL GROUP BY rowkey, qualifier
"""
