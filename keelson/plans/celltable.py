"""Jobs over the exported cell table ``cells`` (one row per cell version, values as text).

Rows carry families ``info`` (name, age, sex, city), ``contact`` (phone, email, addr) and
``stats`` (visits, score, last_login), with different column sets per row and several versions
per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import cells as C
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources import cellstore

# Typed view over the cells: column name, family, qualifier, type.
ROW_MAPPING = [
    ("name", "info", "name", "string"), ("age", "info", "age", "int"), ("sex", "info", "sex", "string"),
    ("city", "info", "city", "string"), ("phone", "contact", "phone", "string"),
    ("email", "contact", "email", "string"), ("addr", "contact", "addr", "string"),
    ("visits", "stats", "visits", "bigint"), ("score", "stats", "score", "double"),
    ("last_login", "stats", "last_login", "bigint"),
]

COPY_TS = 1777593600000
SPLIT_KEYS = ("Vip", "u", "vip")


def _cells(spark, table_dir) -> DataFrame:
    return load(spark, table_dir, "cells")


def _current(spark, table_dir) -> DataFrame:
    return C.scan_cells(_cells(spark, table_dir))


def scan_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    return _current(spark, table_dir)


def get_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Family ``info`` of the row keys ending in '7', plus a key that matches nothing."""
    cells = _cells(spark, table_dir)
    probes = (cells.select("rowkey").filter(F.col("rowkey").endswith("7"))
              .unionByName(cells.sparkSession.range(1).select(F.lit("absent_row").alias("rowkey"))))
    return C.get_cells(C.scan_cells(cells), probes, family="info")


def scan_range(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.scan_range(_current(spark, table_dir), "u20260310", "u20260320")


def filter_rowkey(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_rowkey(_current(spark, table_dir), "VIP")


def filter_family(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_family(_current(spark, table_dir), "TACT")


def filter_qualifier(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_qualifier(_current(spark, table_dir), "Nam")


def filter_value(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_value(_current(spark, table_dir), "ZH")


def filter_rows_by_column(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_rows_by_column(_current(spark, table_dir), "info", "sex", "F")


def filter_qualifier_prefixes(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_qualifier_prefixes(_current(spark, table_dir), ["ag", "ci"])


def filter_row_and_cell(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.filter_all(_current(spark, table_dir), ("info", "sex", "F"), C.qualifier_prefixes(["ag", "ci"]))


def latest_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.latest_versions(_cells(spark, table_dir), 3)


def count_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.count_rows(_cells(spark, table_dir))


def cells_to_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.cells_to_rows(_current(spark, table_dir), ROW_MAPPING)


def delete_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delete the newest info:name versions, all contact:phone versions, and rows starting with 't'."""
    cells = _cells(spark, table_dir)
    keys = cells.select(*C.CELL)
    return C.delete_cells(
        cells,
        newest=keys.filter((F.col("family") == "info") & (F.col("qualifier") == "name")),
        columns=keys.filter((F.col("family") == "contact") & (F.col("qualifier") == "phone")),
        rows=keys.select("rowkey").filter(F.col("rowkey").startswith("t")))


def expire_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    return C.expire_versions(_cells(spark, table_dir), as_of=1775347200000, ttl=604800000,
                             min_versions=1, max_versions=3)


def export_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    return cellstore.export_cells(_current(spark, table_dir), fresh_dir(spark, "export_cells"))


def copy_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current cells written to a new table, every cell stamped with one timestamp."""
    copy = C.copy_cells(_current(spark, table_dir), COPY_TS)
    return cellstore.write_cells(copy, fresh_dir(spark, "copy_table")).select(*C.CURRENT_COLUMNS)


def bulk_load(spark: SparkSession, table_dir: str) -> DataFrame:
    return cellstore.bulk_load(_cells(spark, table_dir), fresh_dir(spark, "bulk_load"), SPLIT_KEYS)


def index_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows found through an index on info:city, probed with the cities of rows starting with 't'."""
    current = _current(spark, table_dir)
    index = C.build_index(current, "info", "city")
    probes = index.filter(F.col("rowkey").startswith("t")).select("value")
    return C.index_lookup(current, index, probes)


_CUR = """(SELECT rowkey, family, qualifier, arg_max(value, ts) AS value, max(ts) AS ts
           FROM cells GROUP BY rowkey, family, qualifier)"""
_VER = "(SELECT DISTINCT rowkey, family, qualifier, ts, value FROM cells)"

SCAN_CELLS_SQL = f"SELECT * FROM {_CUR}"
GET_CELLS_SQL = f"SELECT * FROM {_CUR} WHERE family = 'info' AND (ends_with(rowkey, '7') OR rowkey = 'absent_row')"
SCAN_RANGE_SQL = f"SELECT * FROM {_CUR} WHERE rowkey >= 'u20260310' AND rowkey < 'u20260320'"
FILTER_ROWKEY_SQL = f"SELECT * FROM {_CUR} WHERE contains(lower(rowkey), 'vip')"
FILTER_FAMILY_SQL = f"SELECT * FROM {_CUR} WHERE contains(lower(family), 'tact')"
FILTER_QUALIFIER_SQL = f"SELECT * FROM {_CUR} WHERE contains(lower(qualifier), 'nam')"
FILTER_VALUE_SQL = f"SELECT * FROM {_CUR} WHERE contains(lower(value), 'zh')"
_PASS = f"""rowkey NOT IN (SELECT rowkey FROM {_CUR} WHERE family = 'info' AND qualifier = 'sex' AND value <> 'F')"""
FILTER_ROWS_BY_COLUMN_SQL = f"SELECT * FROM {_CUR} WHERE {_PASS}"
FILTER_QUALIFIER_PREFIXES_SQL = f"SELECT * FROM {_CUR} WHERE starts_with(qualifier, 'ag') OR starts_with(qualifier, 'ci')"
FILTER_ROW_AND_CELL_SQL = f"""SELECT * FROM {_CUR}
WHERE {_PASS} AND (starts_with(qualifier, 'ag') OR starts_with(qualifier, 'ci'))"""
LATEST_VERSIONS_SQL = f"""SELECT *, CAST(row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC)
AS INTEGER) AS version FROM {_VER} QUALIFY version <= 3"""
COUNT_ROWS_SQL = "SELECT count(DISTINCT rowkey) AS rows FROM cells"
_NUM = "CASE WHEN regexp_matches({c}, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST({c} AS DOUBLE) END"
_INT = "CASE WHEN regexp_matches({c}, '^-?[0-9]+$') THEN TRY_CAST({c} AS {t}) END"
CELLS_TO_ROWS_SQL = f"""
SELECT rowkey, max(value) FILTER (WHERE family='info' AND qualifier='name') AS name,
  {_INT.format(c="max(value) FILTER (WHERE family='info' AND qualifier='age')", t="INTEGER")} AS age,
  max(value) FILTER (WHERE family='info' AND qualifier='sex') AS sex,
  max(value) FILTER (WHERE family='info' AND qualifier='city') AS city,
  max(value) FILTER (WHERE family='contact' AND qualifier='phone') AS phone,
  max(value) FILTER (WHERE family='contact' AND qualifier='email') AS email,
  max(value) FILTER (WHERE family='contact' AND qualifier='addr') AS addr,
  {_INT.format(c="max(value) FILTER (WHERE family='stats' AND qualifier='visits')", t="BIGINT")} AS visits,
  {_NUM.format(c="max(value) FILTER (WHERE family='stats' AND qualifier='score')")} AS score,
  {_INT.format(c="max(value) FILTER (WHERE family='stats' AND qualifier='last_login')", t="BIGINT")} AS last_login
FROM {_CUR} GROUP BY rowkey
"""
DELETE_CELLS_SQL = f"""
WITH v AS (SELECT * FROM {_VER} WHERE NOT starts_with(rowkey, 't') AND NOT (family = 'contact' AND qualifier = 'phone'))
SELECT * FROM v WHERE NOT (family = 'info' AND qualifier = 'name'
  AND ts = (SELECT max(ts) FROM v v2 WHERE v2.rowkey = v.rowkey AND v2.family = v.family AND v2.qualifier = v.qualifier))
"""
EXPIRE_VERSIONS_SQL = f"""
SELECT rowkey, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) AS n FROM {_VER})
WHERE n <= 3 AND (ts >= 1775347200000 - 604800000 OR n <= 1)
"""
EXPORT_CELLS_SQL = f"SELECT rowkey || chr(9) || family || chr(9) || qualifier || chr(9) || value || chr(9) || ts AS line FROM {_CUR}"
COPY_TABLE_SQL = f"SELECT rowkey, family, qualifier, value, {COPY_TS}::BIGINT AS ts FROM {_CUR}"
BULK_LOAD_SQL = f"""
SELECT *, CAST((rowkey >= 'Vip')::INT + (rowkey >= 'u')::INT + (rowkey >= 'vip')::INT AS INTEGER) AS region FROM {_VER}
"""
INDEX_LOOKUP_SQL = f"""
WITH cur AS {_CUR}, idx AS (SELECT value AS city, rowkey FROM cur WHERE family = 'info' AND qualifier = 'city')
SELECT * FROM cur WHERE rowkey IN (SELECT rowkey FROM idx WHERE city IN (SELECT city FROM idx WHERE starts_with(rowkey, 't')))
"""


def rows_by_age(spark: SparkSession, table_dir: str) -> DataFrame:
    """People aged 20 to 24, asked for in SQL through the typed row view ``cell_rows``."""
    C.register_row_view(_current(spark, table_dir), ROW_MAPPING, "cell_rows")
    return spark.sql("SELECT * FROM cell_rows WHERE age >= 20 AND age < 25")


ROWS_BY_AGE_SQL = f"SELECT * FROM ({CELLS_TO_ROWS_SQL}) WHERE age >= 20 AND age < 25"
