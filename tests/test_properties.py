"""Property tests: random made-up command logs against plain-Python replays, and results that do
not depend on how the input is partitioned."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.operators import keyed as K
from keelson.operators.ranking import ordinal
from tests.conftest import rows_of
from tests.test_keystore import brute_lists, brute_live

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
SCHEMA = "key string, seq long, ts timestamp, op string, field string, value string, ttl_s long"

str_cmd = st.tuples(st.sampled_from(["str:a", "str:b", "cnt:c"]),
                    st.sampled_from(["set", "setex", "append", "expire", "del", "incr", "incrby"]),
                    st.integers(0, 40), st.sampled_from(["1", "x1", "5"]), st.integers(1, 15))
list_cmd = st.tuples(st.sampled_from(["list:a", "list:b"]),
                     st.sampled_from(["lpush", "rpush", "lpop", "rpop", "linsert", "del"]),
                     st.sampled_from(["p", "q", "r"]), st.sampled_from(["p", "q", "r"]))


def _log(spark, cmds):
    rows, t = [], T0
    for i, (k, op, dt, v, ttl) in enumerate(cmds):
        t = t + timedelta(seconds=dt)
        rows.append((k, i + 1, t, op, None, v, ttl if op in ("setex", "expire") else None))
    return spark.createDataFrame(rows, SCHEMA), [dict(zip(["key", "seq", "ts", "op", "field", "value", "ttl_s"], r)) for r in rows]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(str_cmd, min_size=1, max_size=30), st.integers(0, 400))
def test_live_keys_equal_replay(spark, cmds, as_of_offset):
    df, plain = _log(spark, cmds)
    as_of = T0 + timedelta(seconds=as_of_offset)
    want = brute_live(plain, as_of.timestamp())
    assert rows_of(K.live_keys(df, as_of.isoformat())) == want


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(list_cmd, min_size=1, max_size=30))
def test_list_state_equal_replay(spark, cmds):
    rows = [(k, i + 1, T0, op, f if op == "linsert" else None, v if op in ("lpush", "rpush", "linsert") else None, None)
            for i, (k, op, f, v) in enumerate(cmds)]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = [dict(zip(["key", "seq", "ts", "op", "field", "value", "ttl_s"], r)) for r in rows]
    want = sorted(((k, i, v) for k, items in brute_lists(plain).items() for i, v in enumerate(items)), key=repr)
    assert rows_of(K.list_state(df)) == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=60), st.integers(1, 9))
def test_ordinal_does_not_depend_on_partitioning(spark, pairs, parts):
    df = spark.createDataFrame(pairs, "g int, v int")
    a = ordinal(df, ["v"], ["g"], partitions=parts).select("g", "pos", "v")
    b = ordinal(df.repartition(parts), ["v"], ["g"], partitions=1).select("g", "pos", "v")
    assert rows_of(a) == rows_of(b)
    assert sorted(r.pos for r in a.filter("g = 0").collect()) == list(range(1, len([p for p in pairs if p[0] == 0]) + 1))


push_pop_cmd = st.tuples(st.sampled_from(["list:a", "list:b", "LIST:a"]),
                         st.sampled_from(["lpush", "rpush", "lpop", "rpop", "lpop", "del"]),
                         st.sampled_from(["p", "q", "r"]), st.sampled_from(["p", "q", None]))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(push_pop_cmd, min_size=1, max_size=40))
def test_push_pop_lists_equal_replay(spark, cmds):
    rows = [(k, i + 1, T0, op, None, v if op in ("lpush", "rpush") else None, None) for i, (k, op, f, v) in enumerate(cmds)]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = [dict(zip(["key", "seq", "ts", "op", "field", "value", "ttl_s"], r)) for r in rows]
    want = sorted(((k, i, v) for k, items in brute_lists(plain).items() for i, v in enumerate(items)), key=repr)
    assert rows_of(K.list_state(df)) == want
