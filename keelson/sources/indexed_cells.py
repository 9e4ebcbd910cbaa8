"""A stored cell table with a stored index on one of its columns, changed batch by batch.

Both are logs of numbered batches in which the newest batch wins.  A batch is first written to the cells and then to the
index, which takes its changes from the cells of that batch.  A batch that is delivered again changes nothing, and
one whose second write is missing, because the job stopped between the two, is finished before the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import cells as C
from keelson.streaming.records import UpsertLog


class IndexedCells:
    """The cell table at ``path`` with an index from the current values of ``family:qualifier`` to row keys.

    Batches have increasing numbers.  With ``snapshot_every=n`` every n-th batch also stores the state of both, so that
    reading costs the newest state and the batches after it.
    """

    def __init__(self, path: str, family: str, qualifier: str, snapshot_every: int | None = None):
        self.column = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        self.stored_cells = UpsertLog(f"{path}/cells", C.VERSION, snapshot_every)
        self.stored_index = UpsertLog(f"{path}/index", ["rowkey"], snapshot_every)

    def put(self, cells: DataFrame, batch_id: int) -> None:
        """Add versions; one at an existing time replaces that version."""
        self._apply(cells.groupBy(*C.VERSION).agg(F.max("value").alias("value")).withColumn("deleted", F.lit(False)), batch_id)

    def delete_newest(self, cells: DataFrame, batch_id: int) -> None:
        """Delete the newest version of each of ``cells``; the next older one becomes current."""
        spark = cells.sparkSession
        if not self.stored_cells.batch_ids(spark):
            return
        newest = C.scan_cells(self._versions(spark, batch_id - 1).join(cells.select(*C.CELL).distinct(), C.CELL, "left_semi"))
        self._apply(newest.select(*C.VERSION, F.lit(None).cast("string").alias("value"), F.lit(True).alias("deleted")), batch_id)

    def catch_up(self, spark: SparkSession) -> None:
        """Finish the batches that reached the cells and not the index."""
        for batch_id in sorted(set(self.stored_cells.batch_ids(spark)) - set(self.stored_index.batch_ids(spark))):
            self._index_batch(spark, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """Current cells of the table."""
        return C.scan_cells(self._versions(spark))

    def entries(self, spark: SparkSession) -> DataFrame:
        """``value, rowkey`` of every row that has the indexed column."""
        return self.stored_index.current(spark).filter(F.col("ts").isNotNull()).select("value", "rowkey")

    def lookup(self, values: DataFrame) -> DataFrame:
        """Current cells of the rows whose indexed value is one of ``values`` (column ``value``)."""
        spark = values.sparkSession
        keys = self.entries(spark).join(values.select("value").distinct(), "value", "left_semi").select("rowkey")
        # Whole rows are chosen before their versions are resolved.
        stored = self.stored_cells.current(spark).join(keys, "rowkey", "left_semi")
        return C.scan_cells(stored.filter(~F.col("deleted")))

    def _versions(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        return self.stored_cells.current(spark, upto).filter(~F.col("deleted"))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        self.catch_up(spark)
        if batch_id not in self.stored_cells.batch_ids(spark):
            # Sorted by column, so that the index reads little more than the cells of its own column.
            self.stored_cells.write(changes.sortWithinPartitions("family", "qualifier", "rowkey"), batch_id)
            self._index_batch(spark, batch_id)

    def _index_batch(self, spark: SparkSession, batch_id: int) -> None:
        """New entries of the rows whose indexed column changed in a batch.

        A put is compared with the entry that the index holds.  Only rows that lost a version are looked up in the cells.
        """
        changed = spark.read.parquet(f"{self.stored_cells.path}/batches/_batch={batch_id}").filter(self.column)
        lost = changed.filter("deleted").select("rowkey").distinct()
        older = C.scan_cells(self._versions(spark, batch_id).filter(self.column).join(lost, "rowkey", "left_semi"))
        entries = lost.join(older.select("rowkey", "value", "ts"), "rowkey", "left")

        puts = C.scan_cells(changed.join(lost, "rowkey", "left_anti")).select("rowkey", "value", "ts")
        if self.stored_index.batch_ids(spark):
            held = self.stored_index.current(spark, batch_id - 1).select("rowkey", F.col("ts").alias("held"))
            puts = (puts.join(held, "rowkey", "left").filter(F.col("held").isNull() | (F.col("ts") >= F.col("held")))
                    .drop("held"))
        self.stored_index.write(entries.unionByName(puts), batch_id)
