"""Article jobs: workbook import into a searchable cell store, and title search with content fetch.

Articles are stored as cells (family ``article``, row key = article id) and indexed by a title
postings table.  Searching the titles and fetching each hit's content is a join of the ten best
hits (broadcast: at most ten rows) with the content cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import tokens
from keelson.operators import search as S
from keelson.operators.cells import rows_to_cells
from keelson.plans.tables import load
from keelson.sources import cellstore
from keelson.sources.workbooks import read_workbooks

WORKBOOK_COLUMNS = ["id", "title", "from", "time", "readCount", "content"]
FAMILY = "article"
IMPORT_TS = 1777593600000
# Cell qualifier -> workbook column.
CELL_FIELDS = {"title": "title", "from": "from", "time": "time", "readCount": "readCount", "content": "content"}


def import_workbooks(spark: SparkSession, workbook_dir: str, out_dir: str) -> DataFrame:
    """Read every data row of the workbooks, write a title index and the article cells.

    Rows that share an id are one article, each field the greatest of theirs; rows without an id are left out.
    Returns the rows read (one per data row, empty cells as NULL).
    """
    rows = read_workbooks(spark, workbook_dir, WORKBOOK_COLUMNS).checkpoint(eager=True)
    merged = (rows.filter(F.col("id").isNotNull()).groupBy("id")
              .agg(*[F.max(c).alias(c) for c in WORKBOOK_COLUMNS if c != "id"]).checkpoint(eager=True))
    S.write_index(merged, "id", ["title"], f"{out_dir}/title_index")
    cellstore.write_cells(rows_to_cells(merged, "id", CELL_FIELDS, FAMILY, IMPORT_TS), f"{out_dir}/cells")
    return rows


def search_imported(spark: SparkSession, store_dir: str, text: str, size: int = 10) -> DataFrame:
    """Search the titles that :func:`import_workbooks` indexed in ``store_dir`` and fetch the content of the best hits."""
    hits = S.search_index(spark, f"{store_dir}/title_index", "id", "title", text, size)
    return S.fetch_cells(hits, spark.read.parquet(f"{store_dir}/cells"), (FAMILY, "content"))


def first_title_token(docs: DataFrame) -> DataFrame:
    """``qtext``: the first title token of the smallest id whose title has a token."""
    with_tokens = docs.select("id", tokens(F.col("title")).alias("_t")).filter(F.size("_t") > 0)
    return with_tokens.orderBy("id").limit(1).select(F.col("_t")[0].alias("qtext"))


def search_then_fetch(spark: SparkSession, table_dir: str, size: int = 10) -> DataFrame:
    """Rank titles by BM25 for a keyword, then fetch each hit's content cell by id."""
    articles = load(spark, table_dir, "articles")
    titles = articles.groupBy("id").agg(F.max("title").alias("title")).checkpoint(eager=True)
    hits = S.match_query(titles, "id", "title", first_title_token(titles), "qtext", size).checkpoint(eager=True)
    return fetch_articles(articles, hits)


def fetch_articles(articles: DataFrame, hits: DataFrame) -> DataFrame:
    """Content of the ranked ``hits``; only their articles are turned into cells."""
    wanted = articles.select("id", "content").join(F.broadcast(hits.select("id")), "id", "left_semi")
    return S.fetch_cells(hits, rows_to_cells(wanted, "id", {"content": "content"}, FAMILY, IMPORT_TS), (FAMILY, "content"))


def search_sql(docs: str) -> str:
    """The search as SQL over the table expression ``docs`` (id, title, content)."""
    from keelson.plans.docindex import TOKENS_SQL, bm25_sql
    keyword = f"SELECT t[1] AS qtext FROM (SELECT id, {TOKENS_SQL.format(c='title')} AS t FROM {docs}) WHERE len(t) > 0 ORDER BY id LIMIT 1"
    hits = bm25_sql(docs, "id", "title", keyword)
    return f"SELECT h.rnk, h.id, h.score, d.content FROM ({hits}) h JOIN {docs} d USING (id) WHERE d.content IS NOT NULL"


SEARCH_THEN_FETCH_SQL = search_sql("(SELECT id, max(title) AS title, max(content) AS content FROM articles GROUP BY id)")
