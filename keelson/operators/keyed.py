"""Keyed structures (strings, counters, lists, sets, scored sets, hashes) from a command log.

A command log has one row per command: ``key, seq`` (global order), ``ts``, ``op``, ``field``,
``value``, ``ttl_s``.  A key's type is its text before the first ``:``, compared ignoring case;
keys themselves are exact text.  Every result is computed for all keys at once with set-based
queries ordered by ``seq``, never by replaying commands one at a time:

* "last X unless a later Y" is a pair of ``max``/``max_by`` aggregates per key (partial
  aggregation, so a key holding a third of the log costs one partial row per task);
* "everything after the last reset" is a per-key aggregate joined back on the key (adaptive
  execution splits a hot key's side of that join);
* list positions use :func:`keelson.operators.ranking.ordinal`, which range-partitions a hot list.

Lists that only push and pop are computed from running sums (:func:`push_pop_lists`).  Lists
with inserts are an order-dependent fold (an insert looks for the first element equal to a pivot
in the list as it is then); they run per key after the log has been cut to the commands since the
list was last deleted or surely empty, so only that tail of such a key's history has to fit one task.
Expiry tracking (:func:`live_keys`) looks sequential too but reduces to aggregates (see there).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.text import is_ascii_integer
from keelson.operators.blocked_list import replay_lists
from keelson.operators.ranking import ordinal, running_sum, running_sum_and_low, top_k_per_group

COMMAND_COLUMNS = ["key", "seq", "ts", "op", "field", "value", "ttl_s"]


def key_type(key: str = "key") -> Column:
    """Lower-cased text before the first ``:``."""
    return F.lower(F.substring_index(F.col(key), ":", 1))


def of_type(log: DataFrame, *types: str) -> DataFrame:
    return log.filter(key_type().isin(*types))


def _op(*ops: str) -> Column:
    return F.col("op").isin(*ops)


def _last_seq(cond: Column) -> Column:
    return F.max(F.when(cond, F.col("seq")))


def _after(a: Column, b: Column) -> Column:
    """``a`` exists and is later than ``b`` (a missing ``b`` is earlier than everything)."""
    return a.isNotNull() & (b.isNull() | (a > b))


def with_key_facts(log: DataFrame, facts: DataFrame, parts: int = 16, spread: str = "seq") -> DataFrame:
    """Add the columns of ``facts`` (at most one row per key) to the commands.

    The facts are repeated ``parts`` times and each command meets one of the copies, chosen by ``spread``, so
    the commands of a busy key are joined in that many tasks and not in one.
    """
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = log.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    return dealt.join(copies, ["key", "_part"], "left").drop("_part")


def _cut(log: DataFrame, reset: Column, name: str = "_cut") -> DataFrame:
    """Add ``name``: the seq of each key's last command matching ``reset`` (NULL if none)."""
    return with_key_facts(log, log.filter(reset).groupBy("key").agg(F.max("seq").alias(name)))


# --- strings and counters -------------------------------------------------------------------

def latest_values(log: DataFrame) -> DataFrame:
    """String keys: the last ``set``/``setex`` value and its seq, unless a ``del`` follows it."""
    s = of_type(log, "str")
    agg = s.groupBy("key").agg(
        F.max_by(F.struct("value", "seq"), F.when(_op("set", "setex"), F.col("seq"))).alias("_s"),
        _last_seq(_op("del")).alias("_d"))
    return agg.filter(_after(F.col("_s.seq"), F.col("_d"))).select("key", "_s.value", "_s.seq")


def _counter_log(log: DataFrame) -> DataFrame:
    """Counter commands that count: integer arguments where one is needed."""
    c = of_type(log, "cnt").filter(_op("set", "incr", "decr", "incrby", "decrby", "del"))
    needs_int = _op("set", "incrby", "decrby")
    return c.filter(~needs_int | is_ascii_integer("value")).withColumn(
        "_n", F.when(needs_int, F.col("value").try_cast("long")))


def counter_totals(log: DataFrame) -> DataFrame:
    """Counters: 0 at start and after each ``del``; ``set`` replaces, incr/decr/incrby/decrby add."""
    c = _counter_log(log).filter(~_op("set", "incrby", "decrby") | F.col("_n").isNotNull())
    cut = _cut(c, _op("set", "del"))
    delta = (F.when(_op("incr"), 1).when(_op("decr"), -1).when(_op("incrby"), F.col("_n"))
              .when(_op("decrby"), -F.col("_n")).otherwise(0))
    after = F.col("_cut").isNull() | (F.col("seq") >= F.col("_cut"))
    agg = (cut.filter(after).groupBy("key")
              .agg(F.max(F.when(_op("set") & (F.col("seq") == F.col("_cut")), F.col("_n"))).alias("_base"),
                   F.sum(delta).alias("_delta"),
                   F.max(F.when(~_op("del"), F.lit(True))).alias("_live")))
    return (agg.filter(F.col("_live"))
               .select("key", (F.coalesce("_base", F.lit(0)) + F.coalesce("_delta", F.lit(0))).cast("long").alias("total")))


def ordered_concat(rows: DataFrame, keys: list[str], order: str, text: str, name: str,
                   partitions: int | None = None) -> DataFrame:
    """Per key, ``text`` of its rows joined in ``order`` (NULL text as empty).

    Rows are range-partitioned on ``keys + order``; each partition joins its share of a key into
    one chunk, and each key then joins its chunks in partition order.  No task gathers more than
    one partition's rows, and a key's chunk list has at most one entry per partition.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *keys, order).withColumn("_pid", F.spark_partition_id())
    chunks = (ranged.groupBy("_pid", *keys)
                    .agg(F.sort_array(F.collect_list(F.struct(order, F.coalesce(F.col(text), F.lit("")).alias("t"))))
                         .alias("_parts"))
                    .select("_pid", *keys, F.array_join(F.transform("_parts", lambda x: x["t"]), "").alias("_chunk")))
    joined = chunks.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pid", "_chunk"))).alias("_c"))
    return joined.select(*keys, F.array_join(F.transform("_c", lambda x: x["_chunk"]), "").alias(name))


def appended_values(log: DataFrame) -> DataFrame:
    """String keys: last set/setex value since the last del (or empty) followed by later appends."""
    s = of_type(log, "str").filter(_op("set", "setex", "append", "del"))
    cut = _cut(s, _op("set", "setex", "del"))
    tail = cut.filter(F.col("_cut").isNull() | (F.col("seq") >= F.col("_cut")))
    agg = (tail.groupBy("key")
               .agg(F.max(F.when(_op("set", "setex") & (F.col("seq") == F.col("_cut")), F.col("value"))).alias("_base"),
                    F.max(F.when(~_op("del"), F.lit(True))).alias("_live")))
    appends = ordered_concat(tail.filter(_op("append")), ["key"], "seq", "value", "_app")
    text = F.concat(F.coalesce("_base", F.lit("")), F.coalesce("_app", F.lit("")))
    return agg.filter(F.col("_live")).join(appends, "key", "left").select("key", text.alias("value"))


def _micros(iso: str) -> int:
    stamp = datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=timezone.utc)
    delta = stamp - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def live_keys(log: DataFrame, as_of: str) -> DataFrame:
    """String and counter keys alive at ``as_of`` with whole seconds left (NULL: no expiry).

    A command first drops its key if the expiry has passed; set clears the expiry, setex sets
    one, append/incr/... create a missing key and keep the expiry, expire moves it, del removes,
    and a command with a bad argument does nothing more.

    Computed without replaying.  The last set/setex/del of a key and the expires after it cut its
    log into gaps.  Within a gap the expiry is fixed, so aggregates tell whether a key that
    enters the gap alive leaves it alive, dead or created anew, and the same for one that enters
    it dead.  Whether the k-th expire takes effect is then a boolean function of whether the
    previous one did; a chain of such functions reduces to its last constant one plus the parity
    of the negations after it.
    """
    s = of_type(log, "str", "cnt").select("key", "seq", "ts", "op", "value", "ttl_s")
    needs_int = (key_type() == "cnt") & _op("set", "incrby", "decrby")
    ttl_ok = ~_op("setex", "expire") | F.col("ttl_s").isNotNull()
    t_us = F.unix_micros(F.col("ts").cast("timestamp"))
    known = _op("set", "setex", "expire", "del", "append", "incr", "decr", "incrby", "decrby")
    good = (~needs_int | is_ascii_integer("value")) & ttl_ok
    ev = (s.filter(known).select("key", "seq", F.when(F.coalesce(good, F.lit(False)), F.col("op")).otherwise("bad").alias("op"),
                                 t_us.alias("t"), (t_us + F.col("ttl_s") * 1_000_000).alias("exp_at")))
    return _alive_at(ev, _micros(as_of))


def _alive_at(ev: DataFrame, as_of_us: int) -> DataFrame:
    hard = _op("set", "setex", "del")
    last = (ev.filter(hard).groupBy("key")
              .agg(F.max_by(F.struct("op", "exp_at", "seq"), "seq").alias("_l"))
              .select("key", F.col("_l.op").alias("l_op"), F.col("_l.exp_at").alias("l_exp"), F.col("_l.seq").alias("l_seq")))
    start = ev.select("key").distinct().join(last, "key", "left").select(
        "key", F.when(F.col("l_op") == "setex", F.col("l_exp")).alias("e0"),
        F.coalesce(F.col("l_op").isin("set", "setex"), F.lit(False)).alias("alive0"))
    soft = (with_key_facts(ev.filter(~hard), last.select("key", "l_seq"))
              .filter(F.col("l_seq").isNull() | (F.col("seq") > F.col("l_seq"))).drop("l_seq"))
    # The number of expires so far is an expire's own number, and the gap of any other command.
    numbered = (running_sum(soft, {"n": F.when(_op("expire"), 1).otherwise(0)}, ["seq"], ["key"])
                .withColumn("n", F.col("n").cast("long")).checkpoint(eager=True))
    expires = numbered.filter(_op("expire")).select("key", F.col("n").alias("i"), "t", "exp_at")
    others = numbered.filter(~_op("expire")).withColumnRenamed("n", "gap")

    # Gap g follows the g-th expire (0: the start) and has its expiry, if the key enters it alive.
    bounds = (expires.select("key", F.col("i").alias("gap"), F.col("exp_at").alias("e"))
                     .unionByName(start.select("key", F.lit(0).cast("long").alias("gap"), F.col("e0").alias("e"))))
    gone = F.min(F.when(F.col("t") >= F.col("e"), F.col("seq")))
    made = F.max(F.when(F.col("op") != "bad", F.col("seq")))
    gaps = (bounds.join(others.select("key", "gap", "seq", "op", "t"), ["key", "gap"], "left")
                  .groupBy("key", "gap", "e").agg(gone.alias("gone"), made.alias("made"))
                  .select("key", "gap", "e", F.col("gone").isNull().alias("stays"),
                          F.coalesce(F.col("made") >= F.col("gone"), F.lit(False)).alias("anew"),
                          F.col("made").isNotNull().alias("created"))
                  .checkpoint(eager=True))

    # p: the expire works if the one before did; q: it works if that did not.
    steps = gaps.withColumn("i", F.col("gap") + 1).join(expires, ["key", "i"]).select(
        "key", "i", (F.col("anew") | (F.col("stays") & (F.col("e").isNull() | (F.col("t") < F.col("e"))))).alias("p"),
        F.col("created").alias("q"))
    const = F.col("p") == F.col("q")
    chain = steps.groupBy("key").agg(F.max("i").alias("n_x"), F.max(F.when(const, F.col("i"))).alias("j"),
                                     F.max_by("p", F.when(const, F.col("i"))).alias("j_val"))
    flips = (steps.join(chain.select("key", "j"), "key")
                  .filter(~F.col("p") & F.col("q") & (F.col("i") > F.coalesce(F.col("j"), F.lit(0))))
                  .groupBy("key").agg(F.count(F.lit(1)).alias("n_flips")))
    final = start.join(chain, "key", "left").join(flips, "key", "left").withColumn("gap", F.coalesce("n_x", F.lit(0).cast("long")))
    entered = F.coalesce("j_val", "alive0") != (F.coalesce("n_flips", F.lit(0)) % 2 == 1)
    out = final.join(gaps, ["key", "gap"]).select(
        "key", F.when(entered, F.col("stays") | F.col("anew")).otherwise(F.col("created")).alias("alive"),
        F.when(entered & F.col("stays"), F.col("e")).alias("exp"))
    return (out.filter(F.col("alive") & (F.col("exp").isNull() | (F.col("exp") > F.lit(as_of_us))))
               .select("key", F.call_function("div", F.col("exp") - F.lit(as_of_us), F.lit(1_000_000)).alias("seconds_left")))


# --- hashes, sets, scored sets ---------------------------------------------------------------

def _member_state(log: DataFrame, typ: str, add_op: str, rem_op: str, member: str, payload: str | None):
    """Live ``(key, member)`` pairs: last add later than the last remove and the key's last del."""
    t = of_type(log, typ)
    dels = t.filter(_op("del")).groupBy("key").agg(F.max("seq").alias("_del"))
    per = (t.filter(_op(add_op, rem_op)).groupBy("key", F.col(member).alias("member"))
            .agg(_last_seq(_op(add_op)).alias("_add"), _last_seq(_op(rem_op)).alias("_rem"),
                 *([F.max_by(F.col(payload), F.when(_op(add_op), F.col("seq"))).alias("_val")] if payload else [])))
    live = per.join(dels, "key", "left").filter(_after(F.col("_add"), F.col("_rem")) & _after(F.col("_add"), F.col("_del")))
    return live


def field_maps(log: DataFrame) -> DataFrame:
    """Hash keys: ``(key, field, value)`` of every live field."""
    live = _member_state(log, "hash", "hset", "hdel", "field", "value")
    return live.select("key", F.col("member").alias("field"), F.col("_val").alias("value"))


def set_members(log: DataFrame) -> DataFrame:
    """Set keys: live ``(key, member)`` after sadd, srem and del."""
    return _member_state(log, "set", "sadd", "srem", "value", None).select("key", "member")


def union_members(members: DataFrame, added: DataFrame) -> DataFrame:
    """Add members without duplicates; returns ``key, member, size``."""
    both = members.select("key", "member").unionByName(added.select("key", "member")).distinct()
    return with_set_sizes(both)


def with_set_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "key").select("key", "member", "size")


def latest_scores(log: DataFrame) -> DataFrame:
    """Scored-set keys: live ``(key, member, score)`` from the last zadd of each member."""
    live = _member_state(log, "zset", "zadd", "zrem", "field", "value")
    return live.select("key", "member", F.col("_val").try_cast("double").alias("score"))


def score_rank(scores: DataFrame) -> DataFrame:
    """0-based ascending rank by (score, member) within each key."""
    return ordinal(scores, [F.asc("score"), F.asc("member")], ["key"], "rank", start=0).select(
        "key", "member", "score", "rank")


def rank_range(scores: DataFrame, start: int, stop: int, reverse: bool = False) -> DataFrame:
    """Members between two inclusive 0-based ranks; negative ranks count from the end.

    ``reverse`` ranks by score, then member, descending.  Non-negative bounds are a top-k per key
    (no full sort of a large key); negative bounds need each key's size.
    """
    order = [F.desc("score"), F.desc("member")] if reverse else [F.asc("score"), F.asc("member")]
    if start >= 0 and stop >= 0:
        ranked = top_k_per_group(scores, ["key"], order, stop + 1, "_r").withColumn("rank", F.col("_r") - 1)
        return ranked.filter(F.col("rank") >= start).select("key", F.col("rank").cast("long"), "member", "score")
    ranked = ordinal(scores, order, ["key"], "rank", start=0)
    sizes = scores.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    s = F.lit(start) + F.when(F.lit(start) < 0, F.col("_n")).otherwise(0)
    e = F.lit(stop) + F.when(F.lit(stop) < 0, F.col("_n")).otherwise(0)
    return (ranked.join(sizes, "key").filter((F.col("rank") >= s) & (F.col("rank") <= e))
                  .select("key", "rank", "member", "score"))


def intersect_with(members: DataFrame, named: str) -> DataFrame:
    """For every other key, its members that are also members of the key ``named``."""
    ref = members.filter(F.col("key") == named).select("member").distinct()
    return members.filter(F.col("key") != named).join(ref, "member", "left_semi").select("key", "member")


def intersect_members(members: DataFrame, keys: list[str]) -> DataFrame:
    """Members common to all of ``keys``."""
    picked = members.filter(F.col("key").isin(*keys)).select("key", "member").distinct()
    return (picked.groupBy("member").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") == len(set(keys))).select("member"))


def remove_members(members: DataFrame, removed: DataFrame) -> DataFrame:
    """Drop members listed in ``removed`` (column ``member``, optionally with ``key``)."""
    on = ["key", "member"] if "key" in removed.columns else ["member"]
    return members.join(removed.select(*on).distinct(), on, "left_anti").select(*members.columns)


def existing_keys(log: DataFrame) -> DataFrame:
    """Keys whose last command is not ``del``."""
    last = log.groupBy("key").agg(F.max_by("op", "seq").alias("_op"))
    return last.filter(F.col("_op") != "del").select("key")


def mark_exists(probes: DataFrame, probe_col: str, keys: DataFrame) -> DataFrame:
    """``probe, present``: whether each probe equals an existing key."""
    k = keys.select(F.col("key").alias("_k"), F.lit(True).alias("_hit")).distinct()
    return (probes.join(k, probes[probe_col] == k["_k"], "left")
                  .select(F.col(probe_col).alias("probe"), F.coalesce("_hit", F.lit(False)).alias("present")))


# --- lists ------------------------------------------------------------------------------------

def build_sequences(log: DataFrame) -> DataFrame:
    """Lists from pushes only since each key's last del: left pushes newest first, then right
    pushes oldest first.  Positions come from a range-partitioned numbering, not one task per key."""
    l = of_type(log, "list").filter(_op("lpush", "rpush", "del"))
    cut = _cut(l, _op("del"))
    pushes = cut.filter(_op("lpush", "rpush") & (F.col("_cut").isNull() | (F.col("seq") > F.col("_cut"))))
    side = F.when(_op("lpush"), 0).otherwise(1)
    order_key = F.when(_op("lpush"), -F.col("seq")).otherwise(F.col("seq"))
    staged = pushes.select("key", "value", side.alias("_side"), order_key.alias("_o"))
    return ordinal(staged, ["_side", "_o"], ["key"], "pos", start=0).select("key", "pos", "value")


def push_pop_lists(sized: DataFrame) -> DataFrame:
    """Final lists from lpush, rpush, lpop and rpop alone, computed without replaying.

    ``size_before`` is the list's size before each command; a pop takes effect when it is positive.  The
    head and tail pointers are then prefix sums of the effective steps; every push writes one slot
    (the new head, or the old tail), the final list is the slots between the end pointers, and
    each holds its last write.  All of it is running sums over range partitions and aggregates,
    so one busy list is spread over many tasks.
    """
    works = _op("lpush", "rpush") | (F.col("size_before") > 0)
    steps = sized.select(
        "key", "seq", "op", "value",
        F.when(_op("lpush"), -1).when(_op("lpop") & works, 1).otherwise(0).alias("_dl"),
        F.when(_op("rpush"), 1).when(_op("rpop") & works, -1).otherwise(0).alias("_dr"))
    pointers = running_sum(steps, {"_head": F.col("_dl"), "_end": F.col("_dr")}, ["seq"], ["key"])
    slot = F.when(_op("lpush"), F.col("_head")).otherwise(F.col("_end") - 1)
    writes = (pointers.filter(_op("lpush", "rpush"))
                      .groupBy("key", slot.alias("_slot")).agg(F.max_by("value", "seq").alias("value")))
    ends = steps.groupBy("key").agg(F.sum("_dl").alias("_lo"), F.sum("_dr").alias("_hi"))
    return (writes.join(ends, "key").filter((F.col("_slot") >= F.col("_lo")) & (F.col("_slot") < F.col("_hi")))
                  .select("key", (F.col("_slot") - F.col("_lo")).cast("long").alias("pos"), "value"))


def _since_empty(tail: DataFrame) -> DataFrame:
    """The commands after the last moment at which each list was surely empty, with ``size_before``.

    The size is a prefix sum of +1 (push, insert) and -1 (pop) clamped at zero: ``prefix - min(0, lowest prefix so
    far)``.  An insert whose pivot is absent adds nothing, so this is the size of a list without inserts, and the
    most that any other can have.  What happened before that is zero leaves no trace.
    """
    sized = running_sum_and_low(tail.withColumn("_d", F.when(_op("lpop", "rpop"), -1).otherwise(1)), F.col("_d"), ["seq"], ["key"], prefix="_sz")
    low_before = F.least(F.lit(0), F.coalesce(F.col("_sz_low_before"), F.lit(0)))
    sized = sized.select(*tail.columns, (F.col("_sz_sum") - F.col("_d") - low_before).alias("size_before"),
                         (F.col("_sz_sum") - F.least(F.lit(0), F.col("_sz_low"))).alias("_size"))
    emptied = sized.filter("_size = 0").groupBy("key").agg(F.max("seq").alias("_empty"))
    return (with_key_facts(sized, emptied).filter(F.col("_empty").isNull() | (F.col("seq") > F.col("_empty")))
            .select(*tail.columns, "size_before").checkpoint(eager=True))


def list_state(log: DataFrame) -> DataFrame:
    """Final lists after lpush, rpush, lpop, rpop, linsert and del.

    Only commands since a list was last deleted or surely empty count.  Lists that only push and pop since then go
    through :func:`push_pop_lists`, which spreads one list over many tasks.  An insert looks for the first element equal
    to its pivot in the list as it is at that moment, so a list with inserts is replayed in order by one task, in
    time that grows in proportion to its commands (see :mod:`keelson.operators.blocked_list`).
    """
    l = of_type(log, "list").filter(_op("lpush", "rpush", "lpop", "rpop", "linsert", "del"))
    cut = _cut(l, _op("del"))
    tail = cut.filter(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut"))).select("key", "seq", "op", "field", "value")
    recent = _since_empty(tail)
    pivots = recent.filter(_op("linsert")).select("key", F.col("field").alias("pivot"), F.lit(True).alias("watch")).distinct()
    with_insert = pivots.select("key").distinct()
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pivots = pivots.withColumnRenamed("key", "of")
    watched = recent.join(with_insert, "key", "left_semi").join(
        pivots, (F.col("key") == F.col("of")) & F.col("value").eqNullSafe(F.col("pivot")), "left")
    replayed = (watched.select("key", "seq", "op", "field", "value", F.coalesce("watch", F.lit(False)).alias("watch"))
                .repartition(n, "key").sortWithinPartitions("key", "seq").mapInPandas(replay_lists, "key string, pos long, value string"))
    return push_pop_lists(recent.join(with_insert, "key", "left_anti")).unionByName(replayed)


def slice_sequences(seqs: DataFrame, start: int, stop: int) -> DataFrame:
    """Inclusive 0-based slice of every list; negative indexes count from the end; bounds clamp."""
    n = seqs.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    s = F.lit(start) + (F.col("_n") if start < 0 else F.lit(0))
    e = F.lit(stop) + (F.col("_n") if stop < 0 else F.lit(0))
    return (seqs.join(n, "key").filter((F.col("pos") >= F.greatest(s, F.lit(0)))
                                       & (F.col("pos") <= F.least(e, F.col("_n") - 1)))
                .select("key", "pos", "value"))


def insert_before(seqs: DataFrame, edits: DataFrame) -> DataFrame:
    """Insert ``value`` before the first element equal to ``pivot`` (edits: key, pivot, value).

    Keys whose pivot is absent are unchanged; one edit per key.  Elements compare null-safely,
    as in the list replay, so a NULL pivot matches the first NULL element.
    """
    e = edits.select("key", F.col("pivot"), F.col("value").alias("_new"))
    at = (seqs.join(e, "key").filter(F.col("value").eqNullSafe(F.col("pivot")))
              .groupBy("key").agg(F.min("pos").alias("_at"), F.first("_new").alias("_new")))
    shifted = (seqs.join(at, "key", "left")
                   .select("key", (F.col("pos") + F.when(F.col("_at").isNotNull() & (F.col("pos") >= F.col("_at")), 1)
                                   .otherwise(0)).alias("pos"), "value"))
    return shifted.unionByName(at.select("key", F.col("_at").alias("pos"), F.col("_new").alias("value")))


def pop_and_move(seqs: DataFrame, moves: DataFrame) -> DataFrame:
    """Move each source list's tail to the head of its target (moves: source, target).

    Emptied lists disappear; one move per source and per target.
    """
    tails = (seqs.join(moves.select(F.col("source").alias("key"), "target"), "key")
                 .groupBy("key", "target").agg(F.max_by("value", "pos").alias("_v"), F.max("pos").alias("_p")))
    remaining = seqs.join(tails.select("key", "_p"), "key", "left").filter(
        F.col("_p").isNull() | (F.col("pos") != F.col("_p"))).select("key", "pos", "value")
    arrivals = tails.select(F.col("target").alias("key"), F.lit(True).alias("_in"))
    shifted = (remaining.join(arrivals, "key", "left")
                        .select("key", (F.col("pos") + F.when(F.col("_in"), 1).otherwise(0)).alias("pos"), "value"))
    return shifted.unionByName(tails.select(F.col("target").alias("key"), F.lit(0).cast("long").alias("pos"),
                                            F.col("_v").alias("value")))
