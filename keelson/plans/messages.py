"""Jobs over the broker message log ``messages``, run as streams where the job is a stream.

Streaming jobs read the log with a file stream, run over everything available with a checkpoint
in the shared folder, and return what their sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.tables import load, table_path
from keelson.session import fresh_dir
from keelson.streaming import records as R
from keelson.streaming.index_sync import ArticleIndex, compare_postings, latest_articles
from keelson.streaming.index_sync import sync_index as run_sync
from keelson.streaming.visits import user_views, visits

AS_OF = "2026-03-31T00:00:00Z"
# Updated-aggregate sinks fold their batches into a snapshot every this many micro-batches.
SNAPSHOT_EVERY = 100


def _stream(spark, table_dir, max_files=None) -> DataFrame:
    return R.table_stream(spark, table_path(table_dir, "messages"), max_files)


def _run_append(spark, stream: DataFrame, label: str) -> DataFrame:
    out = fresh_dir(spark, label)
    R.write_append(stream, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/sink")


def _run_updates(spark, aggregated: DataFrame, keys, label: str) -> DataFrame:
    out = fresh_dir(spark, label)
    sink = R.UpsertLog(f"{out}/sink", keys, snapshot_every=SNAPSHOT_EVERY)
    R.run_updates(aggregated, sink, f"{out}/checkpoint").awaitTermination()
    return sink.current(spark)


def consume_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record of the page_views and order_events topics, key and value as text."""
    return _run_append(spark, R.consume_records(_stream(spark, table_dir), ["page_views", "order_events"]), "consume")


def process_with_checkpoint(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the log to a sink; the job is stopped after its first batch and restarted from its
    checkpoint, and the sink still holds every record exactly once."""
    return copy_with_restart(spark, table_path(table_dir, "messages"), fresh_dir(spark, "copy_stream"))


def copy_with_restart(spark: SparkSession, log_path: str, out: str) -> DataFrame:
    """Copy one batch of a log to ``out/sink``, stop, and copy the rest in a second run."""
    for batches in (1, None):
        stream = R.consume_records(R.table_stream(spark, log_path, max_files_per_trigger=1))
        R.write_append(stream, f"{out}/sink", f"{out}/checkpoint", max_batches=batches).awaitTermination()
    return spark.read.parquet(f"{out}/sink")


def partition_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    return _run_updates(spark, R.partition_progress(_stream(spark, table_dir)), ["topic", "partition"], "progress")


def dedupe_retries(spark: SparkSession, table_dir: str) -> DataFrame:
    """One record per send (producer id and sequence): its first copy in log order."""
    firsts = R.first_sends(_stream(spark, table_dir))
    state = _run_updates(spark, firsts, ["producer_id", "producer_seq"], "dedupe")
    return state.select("topic", "partition", "offset")


def stream_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly page-view term counts, each send counted once, kept as running streaming state."""
    counts = R.term_counts(_stream(spark, table_dir))
    return _run_updates(spark, counts, ["window_start", "term"], "term_counts")


def page_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visits from the page-view stream: views are stored once each, also over restarts, and grouped as they stand."""
    return visits(_run_append(spark, user_views(_stream(spark, table_dir)), "page_visits"))


def sync_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Article cells and postings maintained from the article_updates stream; current documents."""
    out = fresh_dir(spark, "article_index")
    index = ArticleIndex(f"{out}/table", snapshot_every=SNAPSHOT_EVERY)
    run_sync(_stream(spark, table_dir), index, f"{out}/checkpoint").awaitTermination()
    return index.documents(spark)


def check_postings(spark: SparkSession, log_path: str, files_per_batch: int) -> DataFrame:
    """Keep the article index in step with a log of several files, batch by batch, and compare its postings
    with those of the log's final articles."""
    out = fresh_dir(spark, "article_index")
    index = ArticleIndex(f"{out}/table", snapshot_every=SNAPSHOT_EVERY)
    run_sync(R.table_stream(spark, log_path, files_per_batch), index, f"{out}/checkpoint").awaitTermination()
    return compare_postings(index.postings(spark), latest_articles(spark.read.parquet(log_path)))


def retain_records(spark: SparkSession, table_dir: str) -> DataFrame:
    msgs = load(spark, table_dir, "messages")
    return R.retain_records(msgs, AS_OF, "7 days").select("topic", "partition", "offset")


def compact_records(spark: SparkSession, table_dir: str) -> DataFrame:
    return R.compact_records(load(spark, table_dir, "messages")).select("topic", "partition", "offset", "key")


def route_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Search-log records keyed by user, routed to 4 partitions by a stable key hash."""
    recs = load(spark, table_dir, "search_log").select(F.col("user_id").alias("key"))
    return R.route_records(recs, 4, "hash", key="key").select("key", "partition")


CONSUME_RECORDS_SQL = """SELECT topic, "partition", "offset", key, value FROM messages
WHERE topic IN ('page_views', 'order_events')"""
PROCESS_WITH_CHECKPOINT_SQL = 'SELECT topic, "partition", "offset", key, value FROM messages'
PARTITION_PROGRESS_SQL = 'SELECT topic, "partition", max("offset") + 1 AS next_offset FROM messages GROUP BY ALL'
DEDUPE_RETRIES_SQL = """SELECT topic, "partition", "offset" FROM messages
QUALIFY row_number() OVER (PARTITION BY producer_id, producer_seq ORDER BY topic, "partition", "offset") = 1"""
RETAIN_RECORDS_SQL = """SELECT topic, "partition", "offset" FROM messages
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-31 00:00:00+00' - INTERVAL 7 DAY"""
COMPACT_RECORDS_SQL = """SELECT topic, "partition", max("offset") AS "offset", key FROM messages
WHERE key IS NOT NULL GROUP BY topic, "partition", key"""
STREAM_TERM_COUNTS_SQL = r"""
WITH v AS (SELECT DISTINCT ON (producer_id, producer_seq) timestamp, string_split(value, chr(9)) AS f
           FROM messages WHERE topic = 'page_views'),
t AS (SELECT timezone('UTC', date_trunc('hour', timestamp)) AS window_start,
             regexp_replace(regexp_replace(f[3], '^\[', ''), '\]$', '') AS term FROM v WHERE len(f) >= 3)
SELECT window_start, term, count(*) AS cnt FROM t GROUP BY ALL
"""
PAGE_VISITS_SQL = """
WITH v AS (SELECT string_split(value, chr(9))[2] AS u, nullif(string_split(value, chr(9))[4], '') AS host, timestamp AS t,
                  (producer_id, producer_seq) AS send FROM messages WHERE topic = 'page_views'),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY u ORDER BY t) >= INTERVAL 30 MINUTE, true) AS fresh FROM v WHERE u <> ''),
n AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY u ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT u, timezone('UTC', min(t)), timezone('UTC', max(t)), count(DISTINCT send), count(DISTINCT host) FROM n GROUP BY u, visit
"""
SYNC_INDEX_SQL = """
WITH u AS (SELECT json(value) AS j, timestamp, "partition", "offset" FROM messages
           WHERE topic = 'article_updates' AND json_valid(value)),
o AS (SELECT * FROM u WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' AND json_extract_string(j, '$.id') <> '')
SELECT json_extract_string(j, '$.id') AS id,
       CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
       CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content') END AS content
FROM o QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.id') ORDER BY timestamp DESC, "partition" DESC,
  "offset" DESC) = 1
"""
CHECK_POSTINGS_SQL = rf"""
WITH texts AS (UNPIVOT ({SYNC_INDEX_SQL}) ON title, content INTO NAME field VALUE body),
found AS (SELECT field, id, regexp_extract_all(regexp_replace(lower(body), '(\p{{Han}})', ' \1 ', 'g'), '\p{{Han}}|[\p{{L}}\p{{N}}]+') AS terms
          FROM texts),
postings AS (SELECT field, term, id, count(*) AS tf, any_value(n) AS n
             FROM (SELECT field, id, len(terms) AS n, unnest(terms) AS term FROM found) GROUP BY ALL)
SELECT field, term, id, tf AS kept_tf, n AS kept_len, tf AS rebuilt_tf, n AS rebuilt_len, true AS same FROM postings
"""
