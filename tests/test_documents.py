import pytest

from keelson.operators import documents as D
from keelson.operators import search as S
from keelson.plans import docindex as X
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (X.parse_documents, X.PARSE_DOCUMENTS_SQL), (X.apply_document_writes, X.APPLY_DOCUMENT_WRITES_SQL),
    (X.upsert_documents, X.UPSERT_DOCUMENTS_SQL), (X.patch_documents, X.PATCH_DOCUMENTS_SQL),
    (X.delete_documents, X.DELETE_DOCUMENTS_SQL), (X.delete_where, X.DELETE_WHERE_SQL),
    (X.get_documents, X.GET_DOCUMENTS_SQL), (X.match_all, X.MATCH_ALL_SQL), (X.range_query, X.RANGE_QUERY_SQL),
    (X.paginate, X.PAGINATE_SQL), (X.bool_query, X.BOOL_QUERY_SQL), (X.build_postings, X.BUILD_POSTINGS_SQL),
    (X.term_query, X.TERM_QUERY_SQL), (X.wildcard_query, X.WILDCARD_QUERY_SQL), (X.match_query, X.MATCH_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


@pytest.fixture()
def small_docs(spark):
    # Made-up documents a, b, c for the search cases.
    writes = [("a", 1, "index", '{"name": "Red Kite", "age": "20"}'), ("b", 2, "index", '{"name": "山水画", "age": 25}'),
              ("c", 3, "index", '{"name": "red 山"}')]
    df = spark.createDataFrame(writes, "doc_id string, seq long, op string, body string")
    return D.apply_writes(D.parse_documents(df))


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_search_small_cases(spark, small_docs):
    assert _ids(small_docs.filter(S.range_query("age", gte=20, lt=25))) == ["a"]
    assert _ids(small_docs.filter(S.term_query("name", "red"))) == ["a", "c"]
    assert _ids(small_docs.filter(S.term_query("name", "Red"))) == []
    assert _ids(small_docs.filter(S.term_query("name", "山水画"))) == []
    assert _ids(small_docs.filter(S.wildcard_query("name", "k?t*"))) == ["a"]
    assert _ids(D.delete_where(small_docs, S.range_query("age", gte=25))) == ["a", "c"]
    q = spark.createDataFrame([("山水",)], "q string")
    hits = S.match_query(small_docs, "doc_id", "name", q, "q", 10)
    assert [r.doc_id for r in hits.orderBy("rnk").collect()] == ["b", "c"]


def test_patch_keeps_fields_and_upsert_replaces(spark):
    writes = [("a", 1, "index", '{"name": "Red Kite", "age": "20"}'), ("a", 2, "update", '{"age": 21}'),
              ("a", 3, "delete", None), ("x", 4, "update", '{"age": 1}'), ("b", 5, "index", '{"name": 7}'),
              ("b", 6, "update", '{"name": "ok"')]
    parsed = D.parse_documents(spark.createDataFrame(writes, "doc_id string, seq long, op string, body string"))
    assert rows_of(D.patch_documents(parsed).select("doc_id", "name", "age", "last_seq")) == \
        [("a", "Red Kite", 21, 2), ("b", None, None, 5)]
    assert rows_of(D.apply_writes(parsed).select("doc_id", "name", "last_seq")) == [("b", None, 5)]
    assert [r.valid for r in parsed.orderBy("seq").collect()] == [True, True, True, True, True, False]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql_and_ends_in_the_current_documents(spark, request, folder):
    d = request.getfixturevalue(folder)
    history = X.document_history(spark, d).checkpoint()
    assert_matches_sql(history, d, X.DOCUMENT_HISTORY_SQL)
    current = history.filter("to_seq is null").selectExpr("doc_id", "name", "age", "phone", "price", "product_from", "from_seq")
    assert rows_of(current) == rows_of(X.current_documents(spark, d))
