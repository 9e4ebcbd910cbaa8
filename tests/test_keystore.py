import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from keelson.operators import keyed as K
from keelson.plans import keystore as X
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (X.latest_values, X.LATEST_VALUES_SQL), (X.counter_totals, X.COUNTER_TOTALS_SQL),
    (X.appended_values, X.APPENDED_VALUES_SQL), (X.field_maps, X.FIELD_MAPS_SQL),
    (X.set_members, X.SET_MEMBERS_SQL), (X.latest_scores, X.LATEST_SCORES_SQL), (X.score_rank, X.SCORE_RANK_SQL),
    (X.rank_range, X.RANK_RANGE_SQL), (X.intersect_members, X.INTERSECT_MEMBERS_SQL),
    (X.remove_members, X.REMOVE_MEMBERS_SQL), (X.key_exists, X.KEY_EXISTS_SQL),
    (X.build_sequences, X.BUILD_SEQUENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def _commands(folder):
    t = pq.read_table(f"{folder}/kv_ops.parquet").to_pylist()
    return sorted(t, key=lambda r: r["seq"])


def _typ(key):
    return key.split(":", 1)[0].lower()


def brute_lists(cmds):
    lists = {}
    for c in cmds:
        if _typ(c["key"]) != "list":
            continue
        items = lists.setdefault(c["key"], [])
        op = c["op"]
        if op == "lpush":
            items.insert(0, c["value"])
        elif op == "rpush":
            items.append(c["value"])
        elif op == "lpop" and items:
            items.pop(0)
        elif op == "rpop" and items:
            items.pop()
        elif op == "linsert" and c["field"] in items:
            items.insert(items.index(c["field"]), c["value"])
        elif op == "del":
            items.clear()
    return lists


def brute_live(cmds, as_of):
    state = {}
    for c in cmds:
        k, op = c["key"], c["op"]
        if _typ(k) not in ("str", "cnt"):
            continue
        t = c["ts"].timestamp()
        ex, exp = state.get(k, (False, None))
        if ex and exp is not None and exp <= t:
            ex, exp = False, None
        bad = _typ(k) == "cnt" and op in ("set", "incrby", "decrby") and not re.fullmatch(r"-?[0-9]+", c["value"] or "")
        bad = bad or (op in ("setex", "expire") and c["ttl_s"] is None)
        if not bad:
            if op == "set":
                ex, exp = True, None
            elif op == "setex":
                ex, exp = True, t + c["ttl_s"]
            elif op in ("append", "incr", "decr", "incrby", "decrby"):
                if not ex:
                    ex, exp = True, None
            elif op == "expire" and ex:
                exp = t + c["ttl_s"]
            elif op == "del":
                ex, exp = False, None
        state[k] = (ex, exp)
    out = []
    for k, (ex, exp) in state.items():
        if ex and (exp is None or exp > as_of):
            out.append((k, None if exp is None else int((exp - as_of) // 1)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_list_state_equals_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = sorted(((k, i, v) for k, items in brute_lists(_commands(d)).items() for i, v in enumerate(items)), key=repr)
    assert rows_of(X.list_state(spark, d)) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slice_equals_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    want = []
    for k, items in brute_lists(_commands(d)).items():
        n = len(items)
        s, e = max(1, 0), min(n - 2, n - 1)
        want += [(k, i, items[i]) for i in range(s, e + 1)]
    assert rows_of(X.slice_sequences(spark, d)) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_live_keys_equals_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    as_of = datetime(2026, 3, 31, tzinfo=timezone.utc).timestamp()
    assert rows_of(X.live_keys(spark, d)) == brute_live(_commands(d), as_of)


def _log(spark, rows):
    return spark.createDataFrame(
        [(k, i + 1, datetime(2026, 3, 1, 0, 0, s, tzinfo=timezone.utc), op, f, v, ttl)
         for i, (k, s, op, f, v, ttl) in enumerate(rows)],
        "key string, seq long, ts timestamp, op string, field string, value string, ttl_s long")


def test_small_keyed_cases(spark):
    log = _log(spark, [("cnt:a", 0, "incrby", None, "9", None), ("cnt:a", 1, "set", None, "5", None),
                       ("cnt:a", 2, "incr", None, None, None), ("cnt:a", 3, "decrby", None, "20", None),
                       ("cnt:a", 4, "incrby", None, "x1", None),
                       ("str:s", 5, "append", None, "x", None), ("str:s", 6, "set", None, "a", None),
                       ("str:s", 7, "append", None, "b", None),
                       ("list:l", 8, "lpush", None, "a", None), ("list:l", 9, "lpush", None, "b", None),
                       ("list:l", 10, "rpush", None, "c", None)])
    assert rows_of(K.counter_totals(log)) == [("cnt:a", -14)]
    assert rows_of(K.appended_values(log)) == [("str:s", "ab")]
    seqs = K.build_sequences(log)
    assert [r.value for r in seqs.orderBy("pos").collect()] == ["b", "a", "c"]
    assert [r.value for r in K.slice_sequences(seqs, -9, 1).orderBy("pos").collect()] == ["b", "a"]
    edits = spark.createDataFrame([("list:l", "a", "z")], "key string, pivot string, value string")
    assert [r.value for r in K.insert_before(seqs, edits).orderBy("pos").collect()] == ["b", "z", "a", "c"]
    other = spark.createDataFrame([("list:m", 0, "y")], "key string, pos long, value string")
    moves = spark.createDataFrame([("list:l", "list:m")], "source string, target string")
    moved = K.pop_and_move(seqs.unionByName(other), moves)
    assert rows_of(moved) == [("list:l", 0, "b"), ("list:l", 1, "a"), ("list:m", 0, "c"), ("list:m", 1, "y")]


def test_expiry_boundary(spark):
    log = _log(spark, [("str:k", 0, "set", None, "v", None), ("str:k", 0, "expire", None, None, 10)])
    assert rows_of(K.live_keys(log, "2026-03-01T00:00:09Z")) == [("str:k", 1)]
    assert rows_of(K.live_keys(log, "2026-03-01T00:00:10Z")) == []


def test_a_bad_command_drops_an_expired_key(spark):
    log = _log(spark, [("cnt:k", 0, "set", None, "1", None), ("cnt:k", 0, "expire", None, None, 10),
                       ("cnt:k", 12, "incrby", None, "x1", None)])
    assert rows_of(K.live_keys(log, "2026-03-01T00:00:05Z")) == []


def test_sets_and_ranks(spark):
    log = _log(spark, [("set:x", 0, "sadd", None, "a", None), ("set:x", 1, "sadd", None, "b", None),
                       ("set:x", 2, "sadd", None, "a", None), ("set:y", 3, "sadd", None, "b", None),
                       ("set:y", 4, "sadd", None, "c", None),
                       ("zset:z", 5, "zadd", "m", "2.0", None), ("zset:z", 6, "zadd", "k", "2.0", None),
                       ("zset:z", 7, "zadd", "z", "1.0", None)])
    assert rows_of(K.with_set_sizes(K.set_members(log))) == [("set:x", "a", 2), ("set:x", "b", 2),
                                                            ("set:y", "b", 2), ("set:y", "c", 2)]
    assert rows_of(K.intersect_members(K.set_members(log), ["set:x", "set:y"])) == [("b",)]
    assert rows_of(K.score_rank(K.latest_scores(log)).select("member", "rank")) == [("k", 1), ("m", 2), ("z", 0)]
