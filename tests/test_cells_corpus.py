import pytest
from pyspark.sql import functions as F

from keelson.operators import cells as C
from keelson.plans import celltable as X
from keelson.plans import corpus as K
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (X.scan_cells, X.SCAN_CELLS_SQL), (X.get_cells, X.GET_CELLS_SQL), (X.scan_range, X.SCAN_RANGE_SQL),
    (X.filter_rowkey, X.FILTER_ROWKEY_SQL), (X.filter_family, X.FILTER_FAMILY_SQL),
    (X.filter_qualifier, X.FILTER_QUALIFIER_SQL), (X.filter_value, X.FILTER_VALUE_SQL),
    (X.filter_rows_by_column, X.FILTER_ROWS_BY_COLUMN_SQL),
    (X.filter_qualifier_prefixes, X.FILTER_QUALIFIER_PREFIXES_SQL),
    (X.filter_row_and_cell, X.FILTER_ROW_AND_CELL_SQL), (X.latest_versions, X.LATEST_VERSIONS_SQL),
    (X.count_rows, X.COUNT_ROWS_SQL), (X.cells_to_rows, X.CELLS_TO_ROWS_SQL), (X.delete_cells, X.DELETE_CELLS_SQL),
    (X.expire_versions, X.EXPIRE_VERSIONS_SQL), (X.export_cells, X.EXPORT_CELLS_SQL),
    (X.copy_table, X.COPY_TABLE_SQL), (X.bulk_load, X.BULK_LOAD_SQL), (X.index_lookup, X.INDEX_LOOKUP_SQL),
    (K.explode_tokens, K.EXPLODE_TOKENS_SQL), (K.word_count, K.WORD_COUNT_SQL),
    (K.word_length_count, K.WORD_LENGTH_COUNT_SQL), (K.word_count_desc, K.WORD_COUNT_DESC_SQL),
    (K.flat_map_rows, K.EXPLODE_TOKENS_SQL), (K.rows_to_cells, K.ROWS_TO_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_hash_buckets_are_stable(spark, sf001):
    a = {r.word: r.bucket for r in K.word_count_hash_partitioned(spark, sf001).collect()}
    b = {r.word: r.bucket for r in K.word_count_hash_partitioned(spark, sf001).collect()}
    assert a == b and set(a.values()) <= {0, 1, 2}
    assert {r.word: r.cnt for r in K.word_count(spark, sf001).collect()} == \
        {r.word: r.cnt for r in K.word_count_hash_partitioned(spark, sf001).collect()}


SMALL = [("r1", "core", "name", 1, "Eve"), ("r1", "core", "name", 2, "Ada"), ("r1", "core", "age", 1, "30"),
         ("r10", "core", "name", 1, "Ben"), ("r10", "extra", "city", 1, "Essen"), ("r2", "core", "age", 1, "41")]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, "rowkey string, family string, qualifier string, ts long, value string")


def _ids(df):
    return sorted((r.rowkey, r.family, r.qualifier, r.ts) for r in df.collect())


def _want(*ns):
    return sorted(tuple(SMALL[n - 1][:4]) for n in ns)


def test_small_cell_cases(small):
    cur = C.scan_cells(small)
    assert _ids(cur) == _want(2, 3, 4, 5, 6)
    assert _ids(C.scan_range(cur, "r1", "r2")) == _want(2, 3, 4, 5)
    assert _ids(C.filter_rowkey(cur, "R1")) == _want(2, 3, 4, 5)
    assert _ids(C.filter_family(cur, "ext")) == _want(5)
    assert _ids(C.filter_qualifier(cur, "nam")) == _want(2, 4)
    assert _ids(C.filter_value(cur, "e")) == _want(4, 5)
    assert _ids(C.filter_rows_by_column(cur, "core", "name", "Ada")) == _want(2, 3, 6)
    assert _ids(C.filter_rows_by_column(cur, "core", "name", "Ada", drop_missing=True)) == _want(2, 3)
    assert _ids(C.filter_qualifier_prefixes(cur, ["ag", "ci"])) == _want(3, 5, 6)
    assert _ids(C.filter_all(cur, ("core", "name", "Ada"), C.qualifier_prefixes(["ag", "ci"]))) == _want(3, 6)
    newest = small.filter((F.col("rowkey") == "r1") & (F.col("qualifier") == "name"))
    assert _ids(C.scan_cells(C.delete_cells(small, newest=newest))) == _want(1, 3, 4, 5, 6)


def test_rows_to_cells_then_back_is_identity(spark):
    wide = spark.createDataFrame([("1", "Ann", "30"), ("2", None, "41")], "id string, name string, age string")
    cells = C.rows_to_cells(wide, "id", {"name": "name", "age": "age"}, "info", 5)
    back = C.cells_to_rows(cells, [("name", "info", "name", "string"), ("age", "info", "age", "string")])
    assert rows_of(back) == [("1", "Ann", "30"), ("2", None, "41")]
