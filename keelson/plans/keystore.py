"""Key-value store state computed from its command log ``kv_ops`` for all keys at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import keyed as K
from keelson.operators import lifetimes
from keelson.plans.tables import load
from keelson.session import fresh_dir

AS_OF = "2026-03-31T00:00:00Z"
NAMED_SET = "set:tags:all"
REMOVAL_SET = "zset:board:global"


def _log(spark, table_dir) -> DataFrame:
    return load(spark, table_dir, "kv_ops")


def latest_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.latest_values(_log(spark, table_dir))


def counter_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.counter_totals(_log(spark, table_dir))


def appended_values(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.appended_values(_log(spark, table_dir))


def live_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.live_keys(_log(spark, table_dir), AS_OF)


def field_maps(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.field_maps(_log(spark, table_dir))


def list_state(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.list_state(_log(spark, table_dir))


def busy_list_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final lists of the second store, whose busiest list takes a third of all commands."""
    return K.list_state(load(spark, table_dir, "list_ops"))


def build_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.build_sequences(_log(spark, table_dir))


def slice_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    # The replayed lists are read twice (lengths and elements): materialise them once.
    return K.slice_sequences(list_state(spark, table_dir).checkpoint(eager=True), 1, -2)


def latest_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.latest_scores(_log(spark, table_dir))


def score_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.score_rank(latest_scores(spark, table_dir))


def rank_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Leaderboard: ranks 0 to 2 of every scored set, highest score first."""
    return K.rank_range(latest_scores(spark, table_dir), 0, 2, reverse=True)


def set_members(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.with_set_sizes(K.set_members(_log(spark, table_dir)))


def intersect_members(spark: SparkSession, table_dir: str) -> DataFrame:
    return K.intersect_with(K.set_members(_log(spark, table_dir)), NAMED_SET)


def remove_members(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every set minus the live members of the global leaderboard."""
    log = _log(spark, table_dir)
    removed = K.latest_scores(log).filter(F.col("key") == REMOVAL_SET).select("member")
    return K.remove_members(K.set_members(log), removed)


def key_exists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether each lower-cased key of the log exists exactly as written."""
    log = _log(spark, table_dir)
    probes = log.select(F.lower("key").alias("probe")).distinct()
    return K.mark_exists(probes, "probe", K.existing_keys(log))


def store_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Contents of the whole store, written as a table; :func:`lifetimes.reload_commands` fills a store from it."""
    path = fresh_dir(spark, "store_snapshot")
    lifetimes.store_snapshot(_log(spark, table_dir), AS_OF).write.parquet(path)
    return spark.read.parquet(path)


_T = "lower(split_part(key, ':', 1))"

LATEST_VALUES_SQL = f"""
SELECT key, arg_max_null(value, seq) FILTER (WHERE op IN ('set', 'setex')) AS value,
       max(seq) FILTER (WHERE op IN ('set', 'setex')) AS seq
FROM kv_ops WHERE {_T} = 'str' GROUP BY key
HAVING max(seq) FILTER (WHERE op IN ('set', 'setex')) > coalesce(max(seq) FILTER (WHERE op = 'del'), -1)
"""

_INTOK = "regexp_matches(coalesce(value, ''), '^-?[0-9]+$')"
COUNTER_TOTALS_SQL = f"""
WITH c AS (SELECT * FROM kv_ops WHERE {_T} = 'cnt' AND op IN ('set', 'incr', 'decr', 'incrby', 'decrby', 'del')
           AND (op NOT IN ('set', 'incrby', 'decrby') OR ({_INTOK} AND TRY_CAST(value AS BIGINT) IS NOT NULL))),
k AS (SELECT key, max(seq) FILTER (WHERE op IN ('set', 'del')) AS cut FROM c GROUP BY key),
t AS (SELECT c.* , k.cut FROM c JOIN k USING (key) WHERE k.cut IS NULL OR c.seq >= k.cut)
SELECT key, CAST(coalesce(max(CAST(value AS BIGINT)) FILTER (WHERE op = 'set' AND seq = cut), 0)
  + coalesce(sum(CASE op WHEN 'incr' THEN 1 WHEN 'decr' THEN -1 WHEN 'incrby' THEN CAST(value AS BIGINT)
                 WHEN 'decrby' THEN -CAST(value AS BIGINT) ELSE 0 END), 0) AS BIGINT) AS total
FROM t GROUP BY key HAVING bool_or(op <> 'del')
"""

APPENDED_VALUES_SQL = f"""
WITH s AS (SELECT * FROM kv_ops WHERE {_T} = 'str' AND op IN ('set', 'setex', 'append', 'del')),
k AS (SELECT key, max(seq) FILTER (WHERE op IN ('set', 'setex', 'del')) AS cut FROM s GROUP BY key),
t AS (SELECT s.*, k.cut FROM s JOIN k USING (key) WHERE k.cut IS NULL OR s.seq >= k.cut)
SELECT key, coalesce(max(value) FILTER (WHERE op IN ('set', 'setex') AND seq = cut), '')
  || coalesce(string_agg(coalesce(value, ''), '' ORDER BY seq) FILTER (WHERE op = 'append'), '') AS value
FROM t GROUP BY key HAVING bool_or(op <> 'del')
"""


def _members_sql(typ: str, add: str, rem: str, member: str, payload: str | None) -> str:
    val = f", arg_max_null({payload}, seq) FILTER (WHERE op = '{add}') AS val" if payload else ""
    return f"""(WITH t AS (SELECT * FROM kv_ops WHERE {_T} = '{typ}'),
d AS (SELECT key, max(seq) AS del FROM t WHERE op = 'del' GROUP BY key),
m AS (SELECT key, {member} AS member, max(seq) FILTER (WHERE op = '{add}') AS a,
             max(seq) FILTER (WHERE op = '{rem}') AS r{val}
      FROM t WHERE op IN ('{add}', '{rem}') GROUP BY key, {member})
SELECT m.* FROM m LEFT JOIN d USING (key) WHERE a IS NOT NULL AND a > coalesce(r, -1) AND a > coalesce(del, -1))"""


FIELD_MAPS_SQL = f"SELECT key, member AS field, val AS value FROM {_members_sql('hash', 'hset', 'hdel', 'field', 'value')}"
_SETS = f"(SELECT key, member FROM {_members_sql('set', 'sadd', 'srem', 'value', None)})"
SET_MEMBERS_SQL = f"SELECT key, member, count(*) OVER (PARTITION BY key) AS size FROM {_SETS}"
_SCORES = f"(SELECT key, member, TRY_CAST(val AS DOUBLE) AS score FROM {_members_sql('zset', 'zadd', 'zrem', 'field', 'value')})"
LATEST_SCORES_SQL = f"SELECT * FROM {_SCORES}"
SCORE_RANK_SQL = f"SELECT key, member, score, row_number() OVER (PARTITION BY key ORDER BY score NULLS FIRST, member) - 1 AS rank FROM {_SCORES}"
RANK_RANGE_SQL = f"""SELECT key, rank, member, score FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY score DESC NULLS LAST,
  member DESC) - 1 AS rank FROM {_SCORES}) WHERE rank BETWEEN 0 AND 2"""
INTERSECT_MEMBERS_SQL = f"""SELECT key, member FROM {_SETS} WHERE key <> '{NAMED_SET}'
  AND member IN (SELECT member FROM {_SETS} WHERE key = '{NAMED_SET}')"""
REMOVE_MEMBERS_SQL = f"""SELECT s.key, s.member FROM {_SETS} s
  ANTI JOIN (SELECT member FROM {_SCORES} WHERE key = '{REMOVAL_SET}') r ON s.member = r.member"""
KEY_EXISTS_SQL = """
WITH e AS (SELECT key FROM kv_ops GROUP BY key HAVING arg_max(op, seq) <> 'del')
SELECT probe, probe IN (SELECT key FROM e) AS present FROM (SELECT DISTINCT lower(key) AS probe FROM kv_ops)
"""
BUILD_SEQUENCES_SQL = f"""
WITH l AS (SELECT * FROM kv_ops WHERE {_T} = 'list'),
d AS (SELECT key, max(seq) AS del FROM l WHERE op = 'del' GROUP BY key),
p AS (SELECT l.* FROM l LEFT JOIN d USING (key) WHERE op IN ('lpush', 'rpush') AND seq > coalesce(del, -1))
SELECT key, row_number() OVER (PARTITION BY key ORDER BY CASE WHEN op = 'lpush' THEN 0 ELSE 1 END,
       CASE WHEN op = 'lpush' THEN -seq ELSE seq END) - 1 AS pos, value FROM p
"""
