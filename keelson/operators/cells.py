"""Versioned wide-column cell tables.

A cell table has one row per cell version: ``rowkey, family, qualifier, ts, value``.  The current
cell of ``(rowkey, family, qualifier)`` is its version with the greatest ``ts``.  Rows are sparse:
each row key has its own set of columns.

Order of operations matters: versions are resolved first, then row conditions (which look at a
whole row), then cell conditions.  Filters on the key columns commute with version resolution,
so Spark pushes them below the aggregation into the Parquet scan; filters on values do not and
stay above it, so an old version that matched never comes back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["rowkey", "family", "qualifier"]
VERSION = CELL + ["ts"]
CURRENT_COLUMNS = ["rowkey", "family", "qualifier", "value", "ts"]
VERSION_COLUMNS = ["rowkey", "family", "qualifier", "ts", "value"]


def versions(cells: DataFrame) -> DataFrame:
    """Distinct versions (a line exported twice counts once)."""
    return cells.select(*VERSION_COLUMNS).distinct()


def scan_cells(cells: DataFrame) -> DataFrame:
    """Current cells: newest version of each cell (a partial aggregate, safe for hot rows)."""
    return (cells.groupBy(*CELL)
                 .agg(F.max_by("value", "ts").alias("value"), F.max("ts").alias("ts"))
                 .select(*CURRENT_COLUMNS))


def _ci_contains(col: str, text: str) -> Column:
    return F.lower(F.col(col)).contains(text.lower())


def filter_rowkey(current: DataFrame, text: str) -> DataFrame:
    """Cells of rows whose key contains ``text``, ignoring case."""
    return current.filter(_ci_contains("rowkey", text))


def filter_family(current: DataFrame, text: str) -> DataFrame:
    return current.filter(_ci_contains("family", text))


def filter_qualifier(current: DataFrame, text: str) -> DataFrame:
    return current.filter(_ci_contains("qualifier", text))


def filter_value(current: DataFrame, text: str) -> DataFrame:
    """Cells (not rows) whose current value contains ``text``, ignoring case."""
    return current.filter(_ci_contains("value", text))


def qualifier_prefixes(prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("qualifier").startswith(p)
    return cond


def filter_qualifier_prefixes(current: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    return current.filter(qualifier_prefixes(prefixes))


def scan_range(cells_or_current: DataFrame, start: str | None = None, stop: str | None = None,
               prefix: str | None = None) -> DataFrame:
    """Rows with ``start <= rowkey < stop`` in code-point order (open ends allowed) or a key prefix."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("rowkey") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("rowkey") < F.lit(stop))
    if prefix is not None:
        cond = cond & F.col("rowkey").startswith(prefix)
    return cells_or_current.filter(cond)


def rows_failing_column(current: DataFrame, family: str, qualifier: str, value: str) -> DataFrame:
    """Row keys whose current ``family:qualifier`` exists and differs from ``value``."""
    return (current.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)
                           & ~F.col("value").eqNullSafe(F.lit(value)))
                   .select("rowkey").distinct())


def filter_rows_by_column(current: DataFrame, family: str, qualifier: str, value: str,
                          drop_missing: bool = False) -> DataFrame:
    """Every current cell of rows whose ``family:qualifier`` equals ``value``.

    Rows without that column pass unless ``drop_missing``.
    """
    if drop_missing:
        passing = (current.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)
                                  & (F.col("value") == value)).select("rowkey").distinct())
        return current.join(passing, "rowkey", "left_semi")
    return current.join(rows_failing_column(current, family, qualifier, value), "rowkey", "left_anti")


def filter_all(current: DataFrame, row_filter: tuple[str, str, str], cell_filter: Column,
               drop_missing: bool = False) -> DataFrame:
    """Row condition on whole rows, then the cell condition on what remains."""
    fam, qual, val = row_filter
    return filter_rows_by_column(current, fam, qual, val, drop_missing).filter(cell_filter)


def get_cells(current: DataFrame, keys: DataFrame, family: str | None = None,
              qualifier: str | None = None) -> DataFrame:
    """Current cells of the row keys in ``keys`` (column ``rowkey``), optionally one family/column."""
    out = current
    if family is not None:
        out = out.filter(F.col("family") == family)
    if qualifier is not None:
        out = out.filter(F.col("qualifier") == qualifier)
    return out.join(keys.select("rowkey").distinct(), "rowkey", "left_semi")


def latest_versions(cells: DataFrame, max_versions: int | dict[str, int] = 3, version_col: str = "version",
                    default_versions: int = 1) -> DataFrame:
    """Newest versions of every cell with ``version`` 1 for the newest.

    ``max_versions`` is one limit for all families or a ``family -> limit`` mapping (families not
    listed keep ``default_versions``).  The filtered ``row_number`` is planned as a per-cell limit.
    """
    w = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
    if isinstance(max_versions, dict):
        limit = F.lit(default_versions)
        for fam, n in max_versions.items():
            limit = F.when(F.col("family") == fam, F.lit(n)).otherwise(limit)
    else:
        limit = F.lit(max_versions)
    return (versions(cells).withColumn(version_col, F.row_number().over(w).cast("int"))
                           .filter(F.col(version_col) <= limit))


def count_rows(cells: DataFrame) -> DataFrame:
    """Number of distinct row keys."""
    return cells.agg(F.count_distinct("rowkey").alias("rows"))


def upsert_cells(cells: DataFrame, puts: DataFrame, max_versions: int) -> DataFrame:
    """Add put versions; a put at an existing ``ts`` replaces that version; keep the newest N."""
    puts = puts.select(*VERSION_COLUMNS)
    kept = versions(cells).join(puts.select(*VERSION).distinct(), VERSION, "left_anti")
    merged = kept.unionByName(puts.dropDuplicates(VERSION))
    return latest_versions(merged, max_versions).drop("version")


def delete_cells(cells: DataFrame, newest: DataFrame | None = None, columns: DataFrame | None = None,
                 rows: DataFrame | None = None) -> DataFrame:
    """Remove the newest version of the cells in ``newest`` (the next older becomes current), all
    versions of the cells in ``columns`` and every cell of the row keys in ``rows``."""
    out = versions(cells)
    if rows is not None:
        out = out.join(rows.select("rowkey").distinct(), "rowkey", "left_anti")
    if columns is not None:
        out = out.join(columns.select(*CELL).distinct(), CELL, "left_anti")
    if newest is not None:
        targets = out.join(newest.select(*CELL).distinct(), CELL, "left_semi")
        newest_versions = targets.groupBy(*CELL).agg(F.max("ts").alias("ts"))
        out = out.join(newest_versions, VERSION, "left_anti")
    return out


def expire_versions(cells: DataFrame, as_of: int, ttl: int, min_versions: int = 1,
                    max_versions: int = 3) -> DataFrame:
    """Keep version ``n`` (1 = newest) when ``n <= max_versions`` and it is within the TTL or
    among the newest ``min_versions``."""
    n = F.col("version")
    return (latest_versions(cells, max_versions)
            .filter((F.col("ts") >= F.lit(as_of - ttl)) | (n <= min_versions))
            .drop("version"))


def copy_cells(current: DataFrame, ts: int) -> DataFrame:
    """Current cells re-stamped with one timestamp."""
    return current.withColumn("ts", F.lit(ts).cast("long"))


def cells_to_rows(current: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """One row per row key with a typed column per ``(name, family, qualifier, type)``.

    A missing cell gives NULL; numeric text that is not a plain decimal of the type gives NULL.
    """
    aggs = []
    for name, fam, qual, _typ in mapping:
        pick = F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))
        aggs.append(F.max(pick).alias(name))
    wide = current.groupBy("rowkey").agg(*aggs)
    cols = [F.col("rowkey")]
    for name, _fam, _qual, typ in mapping:
        cols.append(plain_number(F.col(name), typ).alias(name) if typ != "string" else F.col(name))
    return wide.select(*cols)


def register_row_view(current: DataFrame, mapping: Sequence[tuple[str, str, str, str]], name: str) -> DataFrame:
    """Register :func:`cells_to_rows` as a temporary SQL view ``name`` and return it, so the cell
    table can be queried as typed rows (``SELECT * FROM name WHERE age > 30``)."""
    view = cells_to_rows(current, mapping)
    view.createOrReplaceTempView(name)
    return view


def plain_number(c: Column, typ: str) -> Column:
    """Text as ``typ`` when it is a plain decimal (``-12``, ``3.5``), else NULL."""
    pattern = "^-?[0-9]+\\z" if typ in ("int", "bigint", "long") else "^-?[0-9]+(\\.[0-9]+)?\\z"
    return F.when(c.rlike(pattern), c.try_cast(typ))


def rows_to_cells(df: DataFrame, rowkey: str, mapping: dict[str, str], family: str, ts: int) -> DataFrame:
    """Wide records to cells: one cell per mapped field (``qualifier -> column``).

    A NULL field gives no cell; records sharing a row key give one cell per qualifier holding the
    greatest of their values.
    """
    stack = F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("value"))
                                for q, c in mapping.items()]))
    cells = (df.select(F.col(rowkey).cast("string").alias("rowkey"), stack.alias("_c"))
               .select("rowkey", "_c.qualifier", "_c.value")
               .filter(F.col("value").isNotNull() & F.col("rowkey").isNotNull()))
    return (cells.groupBy("rowkey", "qualifier").agg(F.max("value").alias("value"))
                 .select("rowkey", F.lit(family).alias("family"), "qualifier", "value",
                         F.lit(ts).cast("long").alias("ts")))


def build_index(current: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Secondary index ``value -> rowkey`` over one column's current values."""
    return (current.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
                   .select("value", "rowkey"))


def index_lookup(current: DataFrame, index: DataFrame, values: DataFrame) -> DataFrame:
    """Every current cell of rows whose indexed value is one of ``values`` (column ``value``)."""
    keys = index.join(values.select("value").distinct(), "value", "left_semi").select("rowkey").distinct()
    return current.join(keys, "rowkey", "left_semi")


def region_of(split_keys: Sequence[str]) -> Column:
    """Region number of a row key: how many split keys are <= it (code-point order)."""
    r = F.lit(0)
    for k in split_keys:
        r = r + F.when(F.col("rowkey") >= F.lit(k), 1).otherwise(0)
    return r.cast("int")
