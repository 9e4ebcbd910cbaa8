"""Cell tables on storage: bulk load into key-range regions, text export, table copies.

A stored cell table is a Parquet folder partitioned by ``region`` (a key range between split
keys).  Inside a region rows are range-partitioned and sorted by ``rowkey, family, qualifier,
ts desc``, so range scans read few files and row groups (min/max statistics on ``rowkey``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.cells import VERSION_COLUMNS, region_of, versions
from keelson.sources.text import write_delimited



def _order():
    return [F.col("region"), F.col("rowkey"), F.col("family"), F.col("qualifier"), F.desc("ts")]


def bulk_load(cells: DataFrame, path: str, split_keys: Sequence[str]) -> DataFrame:
    """Create or replace the table at ``path`` from all distinct cell versions; returns it.

    Rerunning gives the same table: the write replaces the folder and duplicates are removed.
    """
    spark = cells.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = versions(cells).withColumn("region", region_of(split_keys))
    (staged.repartitionByRange(n, *_order()).sortWithinPartitions(*_order())
           .write.mode("overwrite").partitionBy("region").parquet(path))
    return read_cell_table(spark, path)


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*VERSION_COLUMNS, "region")


def write_cells(cells: DataFrame, path: str) -> DataFrame:
    """Write cells as a new table (replacing ``path``), sorted by cell key; returns it."""
    order = [F.col("rowkey"), F.col("family"), F.col("qualifier"), F.desc("ts")]
    n = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
    return cells.sparkSession.read.parquet(path)


def export_lines(current: DataFrame) -> DataFrame:
    """``line = rowkey TAB family TAB qualifier TAB value TAB ts`` per current cell."""
    return current.select("rowkey", "family", "qualifier",
                          F.concat_ws("\t", "rowkey", "family", "qualifier", F.coalesce("value", F.lit("")),
                                      F.col("ts").cast("string")).alias("line"))


def export_cells(current: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the export lines ordered by rowkey, family, qualifier; returns the
    lines read back."""
    lines = export_lines(current)
    write_delimited(lines, path, order_by=["rowkey", "family", "qualifier"], columns=["line"])
    return current.sparkSession.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
