"""Full-text search over document tables: postings, term, wildcard and ranked (BM25) queries.

Text fields are analysed by :func:`keelson.functions.text.tokens` (lower-cased; each Han
character alone; runs of other letters and digits).  Keyword fields compare exactly.  Predicates
are plain ``Column`` expressions that compose with ``&`` and ``|``; a condition on a missing
(NULL) field is false.

Ranked search never gathers the corpus: postings are filtered to the query's terms (a broadcast
of at most the query's tokens), corpus statistics are one aggregated row, and the top hits are a
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.text import tokens, wildcard_to_like

K1 = 1.2
B = 0.75


def build_postings(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Term-frequency table ``field, term, <id_col>, tf, doc_len`` over non-NULL field values."""
    parts = []
    for f in fields:
        toks = docs.filter(F.col(f).isNotNull()).select(
            F.lit(f).alias("field"), F.col(id_col), tokens(F.col(f)).alias("_t"))
        parts.append(toks.select("field", id_col, F.size("_t").cast("long").alias("doc_len"),
                                 F.explode("_t").alias("term")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return (allp.groupBy("field", "term", id_col)
                .agg(F.count(F.lit(1)).alias("tf"), F.first("doc_len").alias("doc_len"))
                .select("field", "term", id_col, "tf", "doc_len"))


def term_query(field: str, term: str) -> Column:
    """Documents whose analysed ``field`` has a token equal to ``term`` (the term is not analysed)."""
    return F.coalesce(F.array_contains(tokens(F.col(field)), F.lit(term)), F.lit(False))


def keyword_query(field: str, value) -> Column:
    """Exact match on a keyword field."""
    return F.coalesce(F.col(field) == F.lit(value), F.lit(False))


def wildcard_query(field: str, pattern: str) -> Column:
    """A token of the analysed ``field`` matches ``pattern`` (``*`` any run, ``?`` one character)."""
    like = wildcard_to_like(pattern)
    return F.coalesce(F.exists(tokens(F.col(field)), lambda t: t.like(like)), F.lit(False))


def range_query(field: str, gte=None, gt=None, lte=None, lt=None) -> Column:
    """Range with open or closed ends; NULL never matches."""
    c = F.col(field)
    cond = F.lit(True)
    if gte is not None:
        cond = cond & (c >= F.lit(gte))
    if gt is not None:
        cond = cond & (c > F.lit(gt))
    if lte is not None:
        cond = cond & (c <= F.lit(lte))
    if lt is not None:
        cond = cond & (c < F.lit(lt))
    return F.coalesce(cond, F.lit(False))


def bool_query(must: Sequence[Column] = (), should: Sequence[Column] = (), must_not: Sequence[Column] = ()) -> Column:
    """AND of ``must``, NOT of ``must_not``; ``should`` (OR) filters only when there is no ``must``."""
    cond = F.lit(True)
    for m in must:
        cond = cond & F.coalesce(m, F.lit(False))
    for m in must_not:
        cond = cond & ~F.coalesce(m, F.lit(False))
    if should and not must:
        any_ = F.lit(False)
        for s in should:
            any_ = any_ | F.coalesce(s, F.lit(False))
        cond = cond & any_
    return cond


def query_terms(text: DataFrame, col: str) -> DataFrame:
    """Distinct analysed tokens of the query text(s) in ``col``."""
    return text.select(F.explode(tokens(F.col(col))).alias("term")).distinct()


def field_lengths(docs: DataFrame, field: str) -> DataFrame:
    """One row: ``n_docs`` with a non-NULL ``field`` and their mean number of tokens ``avgdl``."""
    return (docs.filter(F.col(field).isNotNull()).select(F.size(tokens(F.col(field))).alias("dl"))
            .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl")))


def write_index(docs: DataFrame, id_col: str, fields: Sequence[str], path: str, buckets: int = 256) -> None:
    """Store the postings of ``fields`` in ``path``, laid out by term, so that a search reads only its own terms.

    Every field has ``buckets`` folders, and a term's hash tells its folder.  Rows are sorted by term, so within a
    folder the Parquet statistics rule out most of the rest.  Range partitions cut the postings of a frequent term
    into several files.
    """
    term_bucket = F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int")
    order = ["field", "bucket", "term", id_col]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (build_postings(docs, id_col, fields).withColumn("bucket", term_bucket)
     .repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("field", "bucket").parquet(f"{path}/postings"))
    lengths = [field_lengths(docs, f).select(F.lit(f).alias("field"), "n_docs", "avgdl", F.lit(buckets).alias("buckets"),
                                             F.lit(id_col).alias("id_col"), F.lit(docs.schema[id_col].dataType.simpleString()).alias("id_type"))
               for f in fields]
    reduce(DataFrame.unionByName, lengths).write.mode("overwrite").parquet(f"{path}/fields")


def stored_postings(spark: SparkSession, path: str, field: str, text: str) -> DataFrame:
    """Postings of the tokens of ``text`` in ``field``, from an index written by :func:`write_index`.

    The tokens are known before the postings are read, so only their folders are listed and scanned.
    """
    about = spark.read.parquet(f"{path}/fields").filter(F.col("field") == field).first()
    asked = (spark.range(1).select(F.explode(F.array_distinct(tokens(F.lit(text)))).alias("term"))
             .withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(about["buckets"])).cast("int")).collect())
    schema = f"term string, `{about['id_col']}` {about['id_type']}, tf long, doc_len long, field string, bucket int"
    return spark.read.schema(schema).parquet(f"{path}/postings").filter(
        (F.col("field") == field) & F.col("bucket").isin(sorted({r.bucket for r in asked}))
        & F.col("term").isin([r.term for r in asked]))


def search_index(spark: SparkSession, path: str, id_col: str, field: str, text: str, size: int = 10) -> DataFrame:
    """Ranked full-text search of ``field`` for ``text`` in an index written by :func:`write_index`."""
    postings = stored_postings(spark, path, field, text)
    lengths = spark.read.parquet(f"{path}/fields").filter(F.col("field") == field).select("n_docs", "avgdl")
    return top_hits(bm25(postings, id_col, field, postings.select("term"), corpus=lengths), id_col, size)


def bm25(postings: DataFrame, id_col: str, field: str, terms: DataFrame, docs: DataFrame | None = None,
         corpus: DataFrame | None = None) -> DataFrame:
    """BM25 score (``k1=1.2``, ``b=0.75``) of every document sharing a term with ``terms``.

    ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``; ``N`` and the mean length count every document
    with a non-NULL field (from ``docs`` or their :func:`field_lengths` ``corpus`` when given, which also counts
    documents without tokens).
    Scores are rounded to 6 places so ties compare exactly.
    """
    p = postings.filter(F.col("field") == field)
    if corpus is None and docs is not None:
        corpus = field_lengths(docs, field)
    elif corpus is None:
        lengths = p.select(id_col, F.col("doc_len").alias("dl")).distinct()
        corpus = lengths.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    hits = p.join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # corpus is one row; df has at most one row per query term.
    scored = (hits.join(F.broadcast(df), "term").crossJoin(F.broadcast(corpus))
              .withColumn("idf", F.log(1 + (F.col("n_docs") - F.col("df") + 0.5) / (F.col("df") + 0.5)))
              .withColumn("part", F.col("idf") * F.col("tf") * (K1 + 1)
                          / (F.col("tf") + K1 * (1 - B + B * F.col("doc_len") / F.col("avgdl")))))
    return scored.groupBy(id_col).agg(F.round(F.sum("part"), 6).alias("score"))


def top_hits(scores: DataFrame, id_col: str, size: int = 10) -> DataFrame:
    """The ``size`` best hits: score descending, then id ascending, with ``rnk`` from 1."""
    order = [F.desc("score"), F.asc(id_col)]
    best = scores.orderBy(*order).limit(size)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rnk"), id_col, "score")


def match_query(docs: DataFrame, id_col: str, field: str, text: DataFrame, text_col: str,
                size: int = 10, postings: DataFrame | None = None) -> DataFrame:
    """Ranked full-text search of ``field`` for the query text(s) in ``text``."""
    postings = postings if postings is not None else build_postings(docs, id_col, [field])
    return top_hits(bm25(postings, id_col, field, query_terms(text, text_col), docs), id_col, size)


def get_documents(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents whose id is in ``ids`` (a semi-join, so repeated probe ids return one row)."""
    return docs.join(ids.select(id_col).distinct(), id_col, "left_semi")


def match_all(docs: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """The first ``size`` documents in id order, with ``pos`` from 1."""
    best = docs.orderBy(id_col).limit(size)
    return best.withColumn("pos", F.row_number().over(Window.orderBy(id_col)).cast("int"))


def search_then_fetch(docs: DataFrame, cells: DataFrame, field: str, text: DataFrame, text_col: str,
                      column: tuple[str, str], size: int = 10, id_col: str = "id",
                      postings: DataFrame | None = None) -> DataFrame:
    """Rank ``field`` for the query text, then fetch cell ``column = (family, qualifier)`` of each
    hit by ``rowkey = id``; hits without that cell are dropped.  The hits side has at most
    ``size`` rows and is broadcast."""
    hits = match_query(docs.select(id_col, field), id_col, field, text, text_col, size, postings)
    return fetch_cells(hits, cells, column, id_col)


def fetch_cells(hits: DataFrame, cells: DataFrame, column: tuple[str, str], id_col: str = "id") -> DataFrame:
    """Add one cell to each of a few ranked ``hits``, which are broadcast."""
    fam, qual = column
    values = cells.filter((F.col("family") == fam) & (F.col("qualifier") == qual)).select(
        F.col("rowkey").alias(id_col), F.col("value").alias(qual))
    return values.join(F.broadcast(hits), id_col).select("rnk", id_col, "score", qual)
