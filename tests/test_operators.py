"""Small made-up inputs for the general operators, with hand-worked expected results."""

import pandas as pd
from pyspark.sql import functions as F

from keelson.functions.report import format_report
from keelson.operators import cells as C
from keelson.operators import custom as CU
from keelson.operators import documents as D
from keelson.operators import keyed as K
from keelson.operators import ranking as RK
from keelson.operators import reports as RP
from keelson.operators import search as S
from keelson.operators import words as W
from keelson.session import fresh_dir
from keelson.sources import text as T
from tests.conftest import rows_of


def test_word_counts_and_order(spark):
    lines = spark.createDataFrame([("ox elk",), ("ox",), ("wren ox",)], "line string")
    assert rows_of(W.word_length_count(lines)) == [("elk", 3, 1), ("ox", 2, 3), ("wren", 4, 1)]
    ordered = RK.sort_by_key(W.word_count(lines), "word", ascending=False)
    assert [r.word for r in ordered.orderBy("pos").collect()] == ["wren", "ox", "elk"]
    tokens = W.explode_tokens(spark.createDataFrame([("a  b ",), ("",), ("  ",)], "line string"))
    assert sorted(r.word for r in tokens.collect()) == ["", "", "a", "b"]


def test_secondary_sorts(spark):
    pairs = spark.createDataFrame([("p", 10), ("q", 1), ("p", 9), ("p", 9)], "k string, v int")
    asc = RK.ordinal(pairs, [F.asc("k"), F.asc("v")])
    desc = RK.ordinal(pairs, [F.desc("k"), F.asc("v")])
    assert [(r.k, r.v) for r in asc.orderBy("pos").collect()] == [("p", 9), ("p", 9), ("p", 10), ("q", 1)]
    assert [(r.k, r.v) for r in desc.orderBy("pos").collect()] == [("q", 1), ("p", 9), ("p", 9), ("p", 10)]


def test_ordinal_is_consecutive_within_groups_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("v"))
    pos = RK.ordinal(df, ["v"], ["g"], partitions=16)
    got = {(r.g, r.pos) for r in pos.collect()}
    sizes = {r.g: r["count"] for r in df.groupBy("g").count().collect()}
    assert got == {(g, p) for g, n in sizes.items() for p in range(1, n + 1)}


def test_price_summary_and_ties(spark):
    rows = spark.createDataFrame([("north", 100), ("north", 103), ("south", 101)], "district string, price int")
    s = RP.value_summary(rows, ["district"], "price")
    assert rows_of(s.select("district", "cnt", "total", "avg", "max", "min")) == \
        [("north", 2, 203, 101, 103, 100), ("south", 1, 101, 101, 101, 101)]
    collapsed = RK.collapse_ties(s.select("district", "avg"), [], "avg", "district")
    assert rows_of(collapsed) == [(101, "south")]
    line = s.select(format_report(["district", "avg"], ["d:", "avg:"], ["", "万"]).alias("l"))
    assert sorted(r.l for r in line.collect()) == ["d:north\tavg:101万", "d:south\tavg:101万"]


def test_decode_and_field_count(spark):
    trips = spark.createDataFrame([("1",), ("1",), ("6",), ("7",), (None,)], "c string")
    labels = {"1": "Credit Card", "6": "Voided Trip"}
    assert rows_of(RP.group_count(RP.decode_codes(trips, "c", labels), ["c"])) == [("Credit Card", 2), ("Voided Trip", 1)]
    lines = spark.createDataFrame([("a\tb\tc",), ("a\tb",), ("a\tb\tc\t\t",)], "line string")
    assert W.filter_field_count(lines, "line", "\t", 3).count() == 2


def test_hourly_distinct_users_keeps_leading_zero_ids(spark):
    log = spark.createDataFrame([("01:00:00", "07"), ("01:30:00", "7"), ("01:59:00", "7")], "log_time string, user_id string")
    from keelson.plans.searchlog import searches
    assert rows_of(RP.distinct_count(searches(log.withColumn("query", F.lit("q"))), ["hour"], "user_id")) == [(1, 2)]


def test_versions_per_family_and_expiry(spark):
    cells = spark.createDataFrame([("r", "a", "q", t, str(t)) for t in range(1, 6)] +
                                  [("r", "b", "q", t, str(t)) for t in range(1, 6)],
                                  "rowkey string, family string, qualifier string, ts long, value string")
    kept = C.latest_versions(cells, {"a": 3, "b": 1})
    assert sorted((r.family, r.ts) for r in kept.collect()) == [("a", 3), ("a", 4), ("a", 5), ("b", 5)]
    assert sorted(r.ts for r in C.expire_versions(cells.filter("family = 'a'"), 10, 6, 1, 3).collect()) == [4, 5]
    assert sorted(r.ts for r in C.expire_versions(cells.filter("family = 'a'"), 100, 6, 1, 3).collect()) == [5]


def test_upsert_is_idempotent(spark):
    cells = spark.createDataFrame([("r", "f", "q", 1, "a"), ("r", "f", "q", 2, "b")],
                                  "rowkey string, family string, qualifier string, ts long, value string")
    puts = spark.createDataFrame([("r", "f", "q", 2, "B"), ("r", "f", "q", 3, "c")],
                                 "rowkey string, family string, qualifier string, ts long, value string")
    once = C.upsert_cells(cells, puts, 3)
    twice = C.upsert_cells(once, puts, 3)
    assert rows_of(once) == rows_of(twice) == [("r", "f", "q", 1, "a"), ("r", "f", "q", 2, "B"), ("r", "f", "q", 3, "c")]


def test_documents_json_round_trip(spark):
    writes = spark.createDataFrame([("a", 1, "index", '{"name": "x", "age": 3}')], "doc_id string, seq long, op string, body string")
    docs = D.apply_writes(D.parse_documents(writes))
    back = D.apply_writes(D.parse_documents(D.documents_to_json(docs).select(
        "doc_id", F.lit(1).cast("long").alias("seq"), F.lit("index").alias("op"), "body")))
    assert rows_of(back) == rows_of(docs)


def test_document_lookups(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "y"), ("c", "z")], "doc_id string, name string")
    ids = spark.createDataFrame([("a",), ("a",), ("q",)], "doc_id string")
    assert rows_of(S.get_documents(docs, ids)) == [("a", "y")]
    assert [r.doc_id for r in S.match_all(docs, 2).orderBy("pos").collect()] == ["a", "b"]
    should = S.bool_query(should=[F.col("name") == "x", F.col("name") == "z"])
    assert sorted(r.doc_id for r in docs.filter(should).collect()) == ["b", "c"]


def test_set_union(spark):
    members = spark.createDataFrame([("s", "a"), ("s", "b")], "key string, member string")
    added = spark.createDataFrame([("s", "a"), ("s", "c")], "key string, member string")
    assert rows_of(K.union_members(members, added)) == [("s", "a", 3), ("s", "b", 3), ("s", "c", 3)]


def test_delimited_round_trip(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", None)], "k string, v int")
    out = fresh_dir(spark, "delimited")
    T.write_delimited(df, out, ",", order_by=["k"], files=2)
    back = T.read_delimited(spark, out, ",", {0: ("k", "string"), 1: ("v", "int")}, on_bad="drop")
    assert rows_of(back) == [("a", 1), ("b", 2)]
    lines = [r.line for r in T.read_text(spark, out).collect()]
    assert sorted(lines) == ["a,1", "b,2", "c,"]


def test_hash_and_routed_outputs(spark):
    import glob
    import os
    df = spark.createDataFrame([(w, 1) for w in ["a", "b", "c", "d", "a"]], "word string, cnt int")
    out = fresh_dir(spark, "buckets")
    with_b = T.write_hash_partitioned(df, out, ["word"], 3)
    assert with_b.groupBy("word").agg(F.count_distinct("bucket").alias("n")).filter("n > 1").count() == 0
    assert {os.path.basename(p) for p in glob.glob(f"{out}/bucket=*")} <= {"bucket=0", "bucket=1", "bucket=2"}
    routed = fresh_dir(spark, "routed")
    T.write_routed(df, routed, F.when(F.col("word") == "a", 0).otherwise(1))
    assert sorted(os.path.basename(p) for p in glob.glob(f"{routed}/route=*")) == ["route=0", "route=1"]


def test_running_sum_matches_a_window(spark):
    from pyspark.sql import Window
    df = spark.range(3000).select((F.col("id") % 4).alias("g"), ((F.col("id") * 37) % 3000).alias("o"),
                                  (F.col("id") % 7).alias("v"))
    got = RK.running_sum(df, {"rs": F.col("v")}, ["o"], ["g"], partitions=12).select("g", "o", "rs")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    assert rows_of(got) == rows_of(df.select("g", "o", F.sum("v").over(w).alias("rs")))
    total = RK.running_sum(df, {"rs": F.lit(1)}, ["o", "g"], partitions=5)
    assert sorted(r.rs for r in total.collect()) == list(range(1, 3001))


def test_running_sum_and_low_matches_windows(spark):
    from pyspark.sql import Window
    df = spark.range(2000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 13) % 2000).alias("o"),
                                  (F.when(F.col("id") % 5 < 2, 1).otherwise(-1)).alias("d"))
    got = RK.running_sum_and_low(df, F.col("d"), ["o"], ["g"], partitions=7).select(
        "g", "o", "run_sum", "run_low", "run_low_before")
    w = Window.partitionBy("g").orderBy("o")
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    ref = (df.withColumn("run_sum", F.sum("d").over(inc)).withColumn("run_low", F.min("run_sum").over(inc))
             .withColumn("run_low_before", F.min("run_sum").over(exc)).select("g", "o", "run_sum", "run_low", "run_low_before"))
    assert rows_of(got) == rows_of(ref)


def test_ordered_concat_across_partitions(spark):
    rows = spark.range(500).select((F.col("id") % 2).alias("k"), ((F.col("id") * 7) % 500).alias("s"),
                                   F.col("id").cast("string").alias("t"))
    got = {r.k: r.v for r in K.ordered_concat(rows, ["k"], "s", "t", "v", partitions=9).collect()}
    for k in (0, 1):
        want = "".join(r.t for r in rows.filter(F.col("k") == k).orderBy("s").collect())
        assert got[k] == want


def test_resume_policies(spark):
    # Made-up log: partition 0 offsets 0-2, partition 1 offset 0; saved next offset 2 for partition 0.
    from keelson.streaming import records as R
    recs = spark.createDataFrame([("t", 0, 0), ("t", 0, 1), ("t", 0, 2), ("t", 1, 0)], "topic string, partition int, offset long")
    saved = spark.createDataFrame([("t", 0, 2)], "topic string, partition int, next long")
    got = lambda df: sorted((r.partition, r.offset) for r in df.collect())
    assert got(R.resume_from_offsets(recs, saved, "earliest")) == [(0, 2), (1, 0)]
    assert got(R.resume_from_offsets(recs, saved, "latest")) == [(0, 2)]
    ends = spark.createDataFrame([("t", 0, 3), ("t", 1, 0)], "topic string, partition int, next long")
    assert got(R.resume_from_offsets(recs, saved, "latest", ends)) == [(0, 2), (1, 0)]
    assert rows_of(R.partition_progress(recs)) == [("t", 0, 3), ("t", 1, 1)]


def test_row_view_is_queryable(spark):
    cells = spark.createDataFrame([("r1", "info", "age", 1, "30"), ("r2", "info", "age", 1, "x")],
                                  "rowkey string, family string, qualifier string, ts long, value string")
    C.register_row_view(C.scan_cells(cells), [("age", "info", "age", "int")], "people_rows")
    assert rows_of(spark.sql("SELECT rowkey FROM people_rows WHERE age > 20")) == [("r1",)]


def test_digit_range_pattern_matches_exact_limits():
    import random
    import re
    from keelson.functions.text import digits_at_most
    rnd = random.Random(7)
    for limit in [1, 9, 10, 100, 2**31 - 1, 2**63 - 1]:
        rx = re.compile(digits_at_most(limit) + r"\Z")
        cases = [str(x) for x in range(0, 300)] + [str(limit), str(limit + 1), "000" + str(limit), str(limit * 10)]
        cases += [str(rnd.randint(0, limit * 3)) for _ in range(2000)]
        for c in cases:
            assert bool(rx.match(c)) == (int(c) <= limit), (limit, c)


def test_equal_values_are_sorted_without_meeting_in_one_task(spark):
    values = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 11).alias("v"))
    placed = RK.sort_values(values, [F.desc("v")], block=100)
    assert [(r.pos, r.v) for r in placed.orderBy("pos").collect()] == list(enumerate(sorted((r.v for r in values.collect()), reverse=True), 1))
    shares = [r["count"] for r in placed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(shares) < 1500


def test_groups_come_in_order_and_in_batches(spark):
    def gaps(batches):
        last, n, batch_count = None, 0, 0
        for batch in batches:
            values = ([] if last is None else [last]) + batch["v"].tolist()
            assert values == sorted(values)
            last, n, batch_count = values[-1], n + len(batch), batch_count + 1
            key = batch["g"].iloc[0]
        yield pd.DataFrame({"g": [key], "n": [n], "batches": [batch_count]})

    df = spark.range(30_000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 30_011).alias("v"))
    found = CU.reduce_groups(df, ["g"], gaps, "g long, n long, batches long", order_by=["v"]).collect()
    assert sorted((r.g, r.n) for r in found) == [(0, 15_000), (1, 15_000)] and all(r.batches > 1 for r in found)
