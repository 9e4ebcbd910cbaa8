"""Person document index built from the ``person_docs`` write feed, and searches over it.

Every search runs on the current documents, i.e. the result of :func:`apply_document_writes`.
``name`` is an analysed text field; ``doc_id``, ``phone`` and ``product_from`` are keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import tokens
from keelson.operators import documents as D
from keelson.operators import search as S
from keelson.operators.ranking import paginate as page_of
from keelson.operators.ranking import top_k
from keelson.plans.tables import load
from keelson.session import fresh_dir


def parsed_writes(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.parse_documents(load(spark, table_dir, "person_docs"))


def current_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.apply_writes(parsed_writes(spark, table_dir))


def parse_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed rows per write; writes with invalid bodies are also kept aside with doc_id and seq."""
    parsed = parsed_writes(spark, table_dir).checkpoint(eager=True)
    parsed.filter(~F.col("valid")).select("doc_id", "seq").write.mode("overwrite").parquet(
        fresh_dir(spark, "document_quarantine"))
    return parsed.select("doc_id", "seq", "op", "valid", *D.PERSON_FIELDS)


def apply_document_writes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replay the feed; invalid writes are quarantined and the index is written keyed by doc_id."""
    parsed = parsed_writes(spark, table_dir).checkpoint(eager=True)
    out = fresh_dir(spark, "document_index")
    parsed.filter(~F.col("valid")).select("doc_id", "seq", "op").write.mode("overwrite").parquet(f"{out}/quarantine")
    docs = D.apply_writes(parsed)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id").write.mode("overwrite").parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def document_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every state that each document has had, for audits and look-backs."""
    return D.document_history(D.parse_documents(load(spark, table_dir, "person_docs"), keep=["written_at"]))


def upsert_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.upsert_documents(parsed_writes(spark, table_dir))


def patch_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.patch_documents(parsed_writes(spark, table_dir))


def delete_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.delete_documents(parsed_writes(spark, table_dir))


def delete_where(spark: SparkSession, table_dir: str) -> DataFrame:
    return D.delete_where(current_documents(spark, table_dir), S.range_query("age", gte=25))


def get_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents whose id ends in '7', plus an id that is absent."""
    docs = current_documents(spark, table_dir)
    probes = (docs.select("doc_id").filter(F.col("doc_id").endswith("7"))
              .unionByName(spark.range(1).select(F.lit("p999999999").alias("doc_id"))))
    return docs.join(probes.distinct(), "doc_id", "left_semi")


def match_all(spark: SparkSession, table_dir: str, size: int = 11) -> DataFrame:
    docs = current_documents(spark, table_dir).select("doc_id")
    return top_k(docs, [F.asc("doc_id")], size, "pos").select(F.col("pos").cast("int"), "doc_id")


def range_query(spark: SparkSession, table_dir: str) -> DataFrame:
    docs = current_documents(spark, table_dir)
    return docs.filter(S.range_query("age", gte=20, lt=25)).select("doc_id")


def paginate(spark: SparkSession, table_dir: str, offset: int = 6, size: int = 3) -> DataFrame:
    docs = current_documents(spark, table_dir).select("doc_id", "age")
    return page_of(docs, [F.desc_nulls_last("age"), F.asc("doc_id")], offset, size).select("pos", "doc_id", "age")


def bool_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """``(20 <= age < 25 AND phone present) OR 'p000000002' <= doc_id <= 'p000000006'``."""
    docs = current_documents(spark, table_dir)
    young_with_phone = S.bool_query(must=[S.range_query("age", gte=20, lt=25), F.col("phone").isNotNull()])
    id_range = S.range_query("doc_id", gte="p000000002", lte="p000000006")
    return docs.filter(S.bool_query(should=[young_with_phone, id_range])).select("doc_id")


def build_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    return S.build_postings(current_documents(spark, table_dir), "doc_id", ["name", "product_from"])


def most_common_name_term(docs: DataFrame) -> DataFrame:
    """The name token found in the most documents (ties: smallest), as a one-row ``term`` table."""
    per_doc = docs.select("doc_id", F.explode(F.array_distinct(tokens(F.col("name")))).alias("term"))
    counts = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(1).select("term")


def document_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of the current documents, materialised once (checkpointed) for searches that read them several times."""
    return current_documents(spark, table_dir).select("doc_id", "name").checkpoint(eager=True)


def term_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents whose name has the token shared by the most documents."""
    docs = document_names(spark, table_dir)
    term = most_common_name_term(docs)
    hits = docs.select("doc_id", F.explode(F.array_distinct(tokens(F.col("name")))).alias("term"))
    # The term table has exactly one row.
    return hits.join(F.broadcast(term), "term", "left_semi").select("doc_id")


def wildcard_query(spark: SparkSession, table_dir: str) -> DataFrame:
    docs = current_documents(spark, table_dir)
    return docs.filter(S.wildcard_query("name", "?ao*")).select("doc_id")


def match_query(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top ten documents for the name of the first named document (smallest id), by BM25."""
    docs = document_names(spark, table_dir)
    query = docs.filter(F.col("name").isNotNull()).orderBy("doc_id").limit(1)
    return S.match_query(docs, "doc_id", "name", query, "name", 10)


_PARSED_SQL = r"""
WITH w AS (
  SELECT doc_id, seq, op, body,
         CASE WHEN op = 'delete' THEN true
              ELSE coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) END AS valid
  FROM person_docs),
x AS (SELECT doc_id, seq, op, valid, valid AND op <> 'delete' AS live,
             CASE WHEN valid AND op <> 'delete' THEN body END AS jb FROM w)
SELECT doc_id, seq, op, valid,
  CASE WHEN live AND json_type(jb, '$.name') = 'VARCHAR' THEN json_extract_string(jb, '$.name') END AS name,
  CASE WHEN live AND json_type(jb, '$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(jb, '$.age') AS INTEGER)
       WHEN live AND json_type(jb, '$.age') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.age'), '^[0-9]+$')
       THEN TRY_CAST(json_extract_string(jb, '$.age') AS INTEGER) END AS age,
  CASE WHEN live AND json_type(jb, '$.phone') = 'VARCHAR' THEN json_extract_string(jb, '$.phone') END AS phone,
  CASE WHEN live AND json_type(jb, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN TRY_CAST(json_extract_string(jb, '$.price') AS DOUBLE)
       WHEN live AND json_type(jb, '$.price') = 'VARCHAR' AND regexp_matches(json_extract_string(jb, '$.price'), '^-?[0-9]+(\.[0-9]+)?$')
       THEN TRY_CAST(json_extract_string(jb, '$.price') AS DOUBLE) END AS price,
  CASE WHEN live AND json_type(jb, '$.product_from') = 'VARCHAR' THEN json_extract_string(jb, '$.product_from') END AS product_from,
  coalesce(live AND json_exists(jb, '$.name'), false) AS has_name, coalesce(live AND json_exists(jb, '$.age'), false) AS has_age,
  coalesce(live AND json_exists(jb, '$.phone'), false) AS has_phone, coalesce(live AND json_exists(jb, '$.price'), false) AS has_price,
  coalesce(live AND json_exists(jb, '$.product_from'), false) AS has_product_from
FROM x
"""

PARSE_DOCUMENTS_SQL = f"SELECT doc_id, seq, op, valid, name, age, phone, price, product_from FROM ({_PARSED_SQL})"


def _replay_sql(where: str, exists: str, updates: bool) -> str:
    idx = "(op = 'index' AND valid)"
    cols = []
    for f in ["name", "age", "phone", "price", "product_from"]:
        sets = f"{idx} OR (op = 'update' AND valid AND has_{f})" if updates else idx
        cols.append(f"arg_max_null({f}, seq) FILTER (WHERE {sets}) AS {f}")
    setters = f"{idx} OR (op = 'update' AND valid)" if updates else idx
    return f"""SELECT doc_id, name, age, phone, price, product_from, last_seq FROM (
  SELECT doc_id, {', '.join(cols)}, max(seq) FILTER (WHERE {setters}) AS last_seq, {exists} AS ex
  FROM ({_PARSED_SQL}) WHERE {where} GROUP BY doc_id) WHERE ex"""


_RESET_EXISTS = "coalesce(arg_max_null(op = 'index', seq) FILTER (WHERE (op = 'index' AND valid) OR op = 'delete'), false)"
APPLY_DOCUMENT_WRITES_SQL = _replay_sql("true", _RESET_EXISTS, True)
_STATES = ", ".join(f"""last_value(CASE WHEN op = 'index' OR (op = 'update' AND has_{f}) THEN {{'v': {f}}} END IGNORE NULLS) OVER w AS s_{f}"""
                    for f in D.PERSON_FIELDS)
DOCUMENT_HISTORY_SQL = f"""
WITH p AS (SELECT x.*, d.written_at FROM ({_PARSED_SQL}) x JOIN person_docs d USING (seq) WHERE valid),
s AS (SELECT *, {_STATES}, coalesce(last_value(CASE WHEN op <> 'update' THEN op = 'index' END IGNORE NULLS)
        OVER (PARTITION BY doc_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS existed
      FROM p WINDOW w AS (PARTITION BY doc_id ORDER BY seq)),
a AS (SELECT *, lead(seq) OVER (PARTITION BY doc_id ORDER BY seq) AS to_seq FROM s WHERE op = 'index' OR existed)
SELECT doc_id, seq, to_seq, written_at, {', '.join(f's_{f}.v' for f in D.PERSON_FIELDS)} FROM a WHERE op <> 'delete'
"""
UPSERT_DOCUMENTS_SQL = _replay_sql("op = 'index' AND valid", "true", False)
PATCH_DOCUMENTS_SQL = _replay_sql("op <> 'delete'", "coalesce(bool_or(op = 'index' AND valid), false)", True)
DELETE_DOCUMENTS_SQL = _replay_sql("op <> 'update'", _RESET_EXISTS, False)
_CUR = f"({APPLY_DOCUMENT_WRITES_SQL})"
DELETE_WHERE_SQL = f"SELECT * FROM {_CUR} WHERE NOT coalesce(age >= 25, false)"
GET_DOCUMENTS_SQL = f"SELECT * FROM {_CUR} WHERE ends_with(doc_id, '7') OR doc_id = 'p999999999'"
MATCH_ALL_SQL = f"SELECT CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS pos, doc_id FROM {_CUR} QUALIFY pos <= 11"
RANGE_QUERY_SQL = f"SELECT doc_id FROM {_CUR} WHERE age >= 20 AND age < 25"
PAGINATE_SQL = f"""SELECT pos, doc_id, age FROM (SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, doc_id) AS pos,
  doc_id, age FROM {_CUR}) WHERE pos BETWEEN 7 AND 9"""
BOOL_QUERY_SQL = f"""SELECT doc_id FROM {_CUR}
WHERE coalesce(age >= 20 AND age < 25 AND phone IS NOT NULL, false) OR (doc_id >= 'p000000002' AND doc_id <= 'p000000006')"""

# Analysed tokens of a text column: Han characters alone, other letter/digit runs (DuckDB form).
TOKENS_SQL = r"regexp_extract_all(regexp_replace(lower({c}), '(\p{{Han}})', ' \1 ', 'g'), '[\p{{L}}\p{{N}}]+')"

BUILD_POSTINGS_SQL = f"""
SELECT field, term, doc_id, count(*) AS tf, any_value(dl) AS doc_len FROM (
  SELECT 'name' AS field, doc_id, unnest(t) AS term, len(t) AS dl FROM (SELECT doc_id, {TOKENS_SQL.format(c='name')} AS t
    FROM {_CUR} WHERE name IS NOT NULL)
  UNION ALL
  SELECT 'product_from', doc_id, unnest(t), len(t) FROM (SELECT doc_id, {TOKENS_SQL.format(c='product_from')} AS t
    FROM {_CUR} WHERE product_from IS NOT NULL))
GROUP BY field, term, doc_id
"""

_DOC_TERMS = f"(SELECT DISTINCT doc_id, unnest({TOKENS_SQL.format(c='name')}) AS term FROM {_CUR})"

TERM_QUERY_SQL = f"""
SELECT DISTINCT doc_id FROM {_DOC_TERMS}
WHERE term = (SELECT term FROM {_DOC_TERMS} GROUP BY term ORDER BY count(*) DESC, term LIMIT 1)
"""

WILDCARD_QUERY_SQL = f"""
SELECT doc_id FROM {_CUR} WHERE len(list_filter({TOKENS_SQL.format(c='name')}, lambda x: x LIKE '_ao%')) > 0
"""


def bm25_sql(docs: str, id_col: str, field: str, query_sql: str, size: int = 10) -> str:
    """BM25 top hits (k1 1.2, b 0.75) of ``field`` in ``docs`` for the text selected by ``query_sql``."""
    toks = TOKENS_SQL.format(c=field)
    return f"""
WITH d AS (SELECT {id_col} AS id, {toks} AS toks FROM {docs} WHERE {field} IS NOT NULL),
q AS (SELECT DISTINCT unnest({TOKENS_SQL.format(c='qtext')}) AS term FROM ({query_sql})),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
p AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl FROM (SELECT id, unnest(toks) AS term, len(toks) AS dl FROM d)
      GROUP BY id, term),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rnk, id AS {id_col}, score FROM (
  SELECT p.id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))), 6) AS score
  FROM p JOIN q USING (term) JOIN df USING (term), stats GROUP BY p.id)
QUALIFY rnk <= {size}
"""


MATCH_QUERY_SQL = bm25_sql(_CUR, "doc_id", "name",
                           f"SELECT name AS qtext FROM {_CUR} WHERE name IS NOT NULL ORDER BY doc_id LIMIT 1")


def document_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes whose body is not one JSON object, kept out of the index: doc_id, seq, op."""
    return parsed_writes(spark, table_dir).filter(~F.col("valid")).select("doc_id", "seq", "op")


DOCUMENT_QUARANTINE_SQL = f"SELECT doc_id, seq, op FROM ({_PARSED_SQL}) WHERE NOT valid"
