"""Structured Streaming jobs over partitioned message logs.

Records have the shape ``topic, partition, offset, key, value, timestamp`` (plus producer ids
where producers retry).  Operators take any DataFrame of that shape - a Kafka source when
deployed, a file stream in tests - and are the same for batch and streaming input where the
semantics allow.

Sinks are exactly-once: append outputs use the file sink, whose commit log makes a restarted
batch invisible until it completes; updated aggregates go through :class:`UpsertLog`, which
writes every micro-batch to its own folder, so a replayed batch overwrites itself and the current
state is the newest row per key.  Checkpoints hold the read positions and operator state, so a
stopped job resumes where it stopped.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value"]


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file or folder at ``path`` (a single file is matched by a one-file glob)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


def consume_records(stream: DataFrame, topics: Sequence[str] | None = None,
                    partitions: Sequence[int] | None = None) -> DataFrame:
    """Records of the chosen topics (and partitions) with key and value as text."""
    out = stream
    if topics:
        out = out.filter(F.col("topic").isin(*topics))
    if partitions:
        out = out.filter(F.col("partition").isin(*partitions))
    return out.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def to_records(df: DataFrame, topic: str, key: str | Column | None, value_cols: Sequence[str], sep: str = "\t") -> DataFrame:
    """Rows as ``topic, key, value`` text records; the value joins ``value_cols`` with ``sep``."""
    k = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key).cast("string")
    v = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in value_cols])
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), v.alias("value"))


def route_records(df: DataFrame, n: int, rule: str | Column = "hash", key: str = "key",
                  seq: str | None = None, fixed: int = 0) -> DataFrame:
    """Add ``partition`` in ``0..n-1``.

    ``hash``: a stable hash of the key, so equal keys land together on every run; ``round_robin``:
    ``seq mod n``; ``fixed``: one partition; a ``Column``: any rule, e.g. a seeded hash of a record
    id in place of a random choice, so retries pick the same partition.
    """
    if isinstance(rule, Column):
        part = rule
    elif rule == "hash":
        part = F.pmod(F.xxhash64(F.col(key)), F.lit(n))
    elif rule == "round_robin":
        part = F.pmod(F.col(seq), F.lit(n))
    elif rule == "fixed":
        part = F.lit(fixed)
    else:
        raise ValueError(f"unknown routing rule {rule!r}")
    return df.withColumn("partition", part.cast("int"))


def write_append(stream: DataFrame, sink: str | None, checkpoint: str, fmt: str = "parquet",
                 max_batches: int | None = None, options: Mapping[str, str] | None = None) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once commits, or to another sink that ``options`` describe.

    Runs over all available input.  With ``max_batches=1`` it is stopped after one micro-batch; the
    next run with the same checkpoint goes on behind it.
    """
    writer = (stream.writeStream.format(fmt).options(**({"path": sink} if sink else {}), **(options or {}))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if max_batches is None:
        return writer.trigger(availableNow=True).start()
    if max_batches != 1:
        raise ValueError("only a single micro-batch can be asked for")
    # The first batch starts at once, the second would start after the interval.
    query = writer.trigger(processingTime="36500 days").start()
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    return query


def publish_records(records: DataFrame, sink: str | None, checkpoint: str | None = None, fmt: str = "parquet",
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``topic, key, value`` records to ``sink`` and return what the sink holds.

    A streaming input runs with a checkpoint; a batch input is one write.  A file sink holds every record exactly once.
    For a broker (with its connector on the classpath) there is no path: pass ``sink=None``, ``fmt="kafka"``, a
    ``checkpoint`` for streams, and ``options`` with ``kafka.bootstrap.servers``, other producer settings such as
    ``kafka.acks``, and ``subscribe``, the topics to read back.  A broker may hold a record twice after a retry.
    """
    spark, options = records.sparkSession, dict(options or {})
    recs = records.select("topic", "key", "value")
    if recs.isStreaming:
        write_append(recs, sink, checkpoint or f"{sink}/_checkpoint", fmt, options=options).awaitTermination()
    else:
        # A broker's topics may exist; a folder must be new.
        recs.write.mode("errorifexists" if sink else "append").format(fmt).options(**options).save(sink)
    return spark.read.format(fmt).options(**options).load(sink)


def complete_snapshots(spark: SparkSession, folder: str, prefix: str = "_upto=") -> list[int]:
    """Ids ``i`` of the ``_upto=i`` sub-folders of ``folder`` (or another ``prefix``) that hold a finished write."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class UpsertLog:
    """Exactly-once sink for updated aggregates: one folder per micro-batch, newest row per key wins.

    Writing batch ``i`` replaces folder ``batches/_batch=i``, so a batch replayed after a restart
    changes nothing.  With ``snapshot_every=n`` every n-th batch also writes the folded state to
    ``snapshots/_upto=i``; :meth:`current` then reads the newest complete snapshot plus the
    batches after it, so reading stays bounded on a long-running stream.  Snapshots are
    recomputed identically when their batch is replayed.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int | None = None):
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batches/_batch={batch_id}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(batch.sparkSession, batch_id)

    def snapshot_ids(self, spark: SparkSession) -> list[int]:
        """Batch ids of the complete snapshots."""
        return complete_snapshots(spark, f"{self.path}/snapshots")

    def batch_ids(self, spark: SparkSession) -> list[int]:
        """Ids of the batches that were written whole."""
        return complete_snapshots(spark, f"{self.path}/batches", "_batch=")

    def _fold(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        snaps = [i for i in self.snapshot_ids(spark) if upto is None or i < upto]
        base = snaps[-1] if snaps else None
        log = spark.read.parquet(f"{self.path}/batches")
        if base is not None:
            log = log.filter(F.col("_batch") > base)
        if upto is not None:
            log = log.filter(F.col("_batch") <= upto)
        cols = [c for c in log.columns if c not in self.keys and c != "_batch"]
        if base is not None:
            snap = spark.read.parquet(f"{self.path}/snapshots/_upto={base}").withColumn("_batch", F.lit(base))
            log = log.unionByName(snap.select(*log.columns))
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), "_batch").alias("_r"))
        return newest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in cols])

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        self._fold(spark, upto).write.mode("overwrite").parquet(f"{self.path}/snapshots/_upto={upto}")

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current state: newest row per key over all committed batches, or those up to ``upto``."""
        return self._fold(spark, upto)


def run_updates(aggregated: DataFrame, sink: UpsertLog, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregation in update mode into an :class:`UpsertLog` over all input."""
    return (aggregated.writeStream.outputMode("update").foreachBatch(sink.write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def partition_progress(records: DataFrame) -> DataFrame:
    """Next offset to read per topic partition: highest offset seen plus one (stateful)."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def not_yet_read(offsets: DataFrame) -> Column:
    """Records at or after the saved ``next`` offset of their partition, and all of partitions without one.

    The offsets, one row per topic partition, become plain comparisons.  File sources take them into the scan and skip
    the row groups that were read before.
    """
    keep = F.lit(True)
    for topic, partition, after in offsets.select("topic", "partition", "next").collect():
        keep &= (F.col("topic") != topic) | (F.col("partition") != partition) | (F.col("offset") >= after)
    return keep


def starting_offsets(offsets: DataFrame, partitions: DataFrame, reset: str = "earliest") -> str:
    """The option ``startingOffsets`` of a broker source: it then delivers nothing before the saved offsets.

    ``partitions`` lists every ``topic`` and ``partition`` to be read, as a broker asks for; those without a saved
    ``next`` offset start at the ``earliest`` or ``latest`` record.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError(f"unknown reset policy {reset!r}")
    unsaved = {"earliest": -2, "latest": -1}[reset]
    found: dict[str, dict[str, int]] = {}
    for topic, partition, after in (partitions.select("topic", "partition").distinct().join(offsets, ["topic", "partition"], "left")
                                    .select("topic", "partition", "next").orderBy("topic", "partition").collect()):
        found.setdefault(topic, {})[str(partition)] = unsaved if after is None else after
    return json.dumps(found)


def resume_from_offsets(records: DataFrame, offsets: DataFrame, reset: str = "earliest",
                        log_end: DataFrame | None = None) -> DataFrame:
    """Records at or after the saved ``next`` offset of their partition.

    Partitions without a saved offset start at the earliest record (``reset="earliest"``), at
    the end of the log as it was when the job started (``"latest"``: pass ``log_end`` with the
    next offset per partition at start-up; without it those partitions are skipped), or make the
    job fail (``"none"``).  ``offsets`` and ``log_end`` have one row per topic partition; they become filters of
    the scan (:func:`not_yet_read`).  For a broker source, pass :func:`starting_offsets` to the reader instead.
    """
    if reset not in ("earliest", "latest", "none"):
        raise ValueError(f"unknown reset policy {reset!r}")
    saved = offsets.select("topic", "partition", "next")
    if reset == "latest" and log_end is not None:
        ends = log_end.select("topic", "partition", F.col("next").alias("_end"))
        saved = (saved.join(ends, ["topic", "partition"], "full")
                      .select("topic", "partition", F.coalesce("next", "_end").alias("next")))
    resumed = records.filter(not_yet_read(saved))
    if reset == "earliest":
        return resumed
    known = F.broadcast(saved.select("topic", "partition", F.lit(True).alias("_saved")))
    resumed = resumed.join(known, ["topic", "partition"], "left")
    if reset == "none":
        missing = F.raise_error(F.lit("no saved offset for a partition")).cast("boolean")
        return resumed.filter(F.coalesce("_saved", missing)).drop("_saved")
    return resumed.filter("_saved").drop("_saved")


def first_sends(records: DataFrame, id_cols: Sequence[str] = ("producer_id", "producer_seq")) -> DataFrame:
    """Per send id, the position of its first copy: smallest ``(topic, partition, offset)``.

    Exact for late records too; state holds one row per send id.  For bounded state on an
    unbounded log use :func:`dedupe_within` instead.
    """
    first = F.min(F.struct("topic", "partition", "offset")).alias("_f")
    return records.groupBy(*id_cols).agg(first).select(*id_cols, "_f.topic", "_f.partition", "_f.offset")


def dedupe_within(records: DataFrame, id_cols: Sequence[str], event_time: str, delay: str) -> DataFrame:
    """Drop resends arriving within ``delay`` of their event time; state is bounded by the delay
    (records later than the watermark are dropped by Spark)."""
    return (records.withColumn(event_time, F.col(event_time).cast("timestamp"))
                   .withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(id_cols)))


def _unseen(ranges: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``numbers`` outside ``ranges`` (rows of first and last, ascending), each once, and the ranges with them."""
    values, first = np.unique(numbers, return_index=True)
    at = np.searchsorted(ranges[:, 0], values, side="right") - 1
    new = (at < 0) | (values > ranges[at, 1]) if len(ranges) else np.ones(len(values), bool)
    both = np.concatenate([ranges, np.stack([values[new]] * 2, axis=1)])
    both = both[np.argsort(both[:, 0])]
    apart = both[1:, 0] > both[:-1, 1] + 1
    edge = np.ones(min(1, len(both)), bool)
    return first[new], np.stack([both[np.concatenate([edge, apart])][:, 0], both[np.concatenate([apart, edge])][:, 1]], axis=1)


def drop_resends(records: DataFrame, block: int = 4096) -> DataFrame:
    """The first copy of every send (``producer_id``, ``producer_seq``) of a stream, however late a copy comes.

    Producers number their sends, so the state holds ranges of the numbers seen: one range per ``block`` of them, and one
    more for every gap.  It does not grow with each send.  A busy producer's blocks are separate groups and so run in
    separate tasks.
    """
    columns = records.schema
    of_block = F.floor(F.col("producer_seq") / block)

    def unseen(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), np.int64)
        for batch in batches:
            new, ranges = _unseen(ranges, batch["producer_seq"].to_numpy(np.int64))
            yield batch.iloc[new][columns.names]
        state.update((ranges.tobytes(),))

    return (records.withColumn("_block", of_block).groupBy("producer_id", "_block")
            .applyInPandasWithState(unseen, columns, "ranges binary", "append", "NoTimeout"))


def retain_records(records: DataFrame, as_of: str, retention: str) -> DataFrame:
    """Records with ``timestamp >= as_of - retention`` (e.g. ``"7 days"``)."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {retention}")
    return records.filter(F.col("timestamp") >= cutoff)


def compact_records(records: DataFrame) -> DataFrame:
    """Newest record (greatest offset) per topic, partition and non-NULL key."""
    newest = F.max_by(F.struct(*[c for c in records.columns if c not in ("topic", "partition", "key")]), "offset")
    return (records.filter(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
                   .agg(newest.alias("_r")).select("topic", "partition", "key", "_r.*"))


def _utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    secs = F.unix_seconds(ts.cast("timestamp"))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def page_view_terms(records: DataFrame) -> DataFrame:
    """Page-view records with ``window_start`` (hour of the timestamp) and the searched ``term``:
    third tab field with one leading ``[`` and one trailing ``]`` removed."""
    parts = F.split(F.col("value"), "\t", -1)
    raw = F.get(parts, 2)
    term = F.regexp_replace(F.regexp_replace(raw, "^\\[", ""), "\\]\\z", "")
    return (records.filter(F.col("topic") == "page_views")
                   .withColumn("_parts", parts).filter(F.size("_parts") >= 3)
                   .select(_utc_hour(F.col("timestamp")).alias("window_start"),
                           term.alias("term"), "producer_id", "producer_seq"))


def term_counts(records: DataFrame, resend_delay: str | None = None) -> DataFrame:
    """Distinct sends per ``(window_start, term)``; resends are dropped before counting.

    By default late records count in full; a stream remembers the sends as ranges (:func:`drop_resends`).  With
    ``resend_delay`` (e.g. ``"6 hours"``) resends are matched only within that delay of their
    event time, which bounds the streaming state; records later than the watermark are dropped.
    """
    views = page_view_terms(records.withColumn("timestamp", F.col("timestamp").cast("timestamp")))
    if resend_delay:
        views = (views.withColumn("_event", F.col("window_start")).withWatermark("_event", resend_delay)
                      .dropDuplicatesWithinWatermark(["producer_id", "producer_seq"]).drop("_event"))
    elif views.isStreaming:
        # Hours travel as numbers, which no time zone changes.
        views = drop_resends(views.withColumn("window_start", F.unix_seconds("window_start")))
        views = views.withColumn("window_start", F.timestamp_seconds("window_start"))
    else:
        views = views.dropDuplicates(["producer_id", "producer_seq"])
    return views.groupBy("window_start", "term").agg(F.count(F.lit(1)).alias("cnt"))
