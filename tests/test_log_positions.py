"""Reading on from saved offsets, and remembering sends as ranges of numbers."""

import json
import random

import numpy as np
import pytest

from keelson.session import fresh_dir
from keelson.streaming import records as R
from tests.conftest import rows_of


def log(spark):
    return spark.range(400).selectExpr("if(id % 4 < 2, 'a', 'b') topic", "cast(id % 2 as int) partition", "id div 4 offset")


def offsets(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, next long")


def test_saved_offsets_reach_the_scan(spark, tmp_path):
    log(spark).write.parquet(str(tmp_path / "log"))
    table = spark.read.parquet(str(tmp_path / "log"))
    plan = R.resume_from_offsets(table, offsets(spark, [("a", 0, 60)]))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,60)" in plan[plan.index("PushedFilters"):] and "Join" not in plan
    resumed = R.resume_from_offsets(table, offsets(spark, [("a", 0, 60), ("b", 1, 99)]))
    assert rows_of(resumed.groupBy("topic", "partition").count()) == [("a", 0, 40), ("a", 1, 100), ("b", 0, 100), ("b", 1, 1)]


def test_partitions_without_an_offset(spark):
    saved = offsets(spark, [("a", 0, 60)])
    assert R.resume_from_offsets(log(spark), saved, "latest").count() == 40
    ends = offsets(spark, [("a", 0, 90), ("a", 1, 98), ("b", 0, 100), ("b", 1, 100)])
    assert R.resume_from_offsets(log(spark), saved, "latest", ends).count() == 42
    with pytest.raises(Exception, match="no saved offset"):
        R.resume_from_offsets(log(spark), saved, "none").collect()


def test_offsets_for_a_broker(spark):
    text = R.starting_offsets(offsets(spark, [("a", 0, 60), ("gone", 0, 5)]), log(spark))
    assert json.loads(text) == {"a": {"0": 60, "1": -2}, "b": {"0": -2, "1": -2}}
    assert json.loads(R.starting_offsets(offsets(spark, []), log(spark), "latest"))["b"] == {"0": -1, "1": -1}


def test_sink_options_are_passed_on(spark, tmp_path):
    sink = tmp_path / "published"
    R.publish_records(log(spark).selectExpr("topic", "'k' key", "'v' value"), str(sink), options={"compression": "gzip"})
    assert list(sink.glob("*.gz.parquet"))


def test_ranges_hold_what_was_seen():
    rng = random.Random(3)
    for _ in range(200):
        ranges, seen = np.empty((0, 2), np.int64), set()
        for _ in range(6):
            numbers = [rng.randrange(40) for _ in range(rng.randrange(12))]
            new, ranges = R._unseen(ranges, np.array(numbers, np.int64))
            assert sorted(numbers[i] for i in new) == sorted(set(numbers) - seen)
            seen |= set(numbers)
            assert [i for a, b in ranges for i in range(a, b + 1)] == sorted(seen)
            assert all(b + 1 < c for (_, b), (c, _) in zip(ranges, ranges[1:]))


def test_state_grows_with_gaps_and_late_copies_do_not_count(spark):
    base = fresh_dir(spark, "resends")
    # Made-up sends of two producers over four files; the last file repeats sends of the first.
    for i, start in enumerate((0, 300, 600, 0)):
        (spark.range(start, start + 300).selectExpr("id % 2 as producer_id", "id div 2 as producer_seq")
         .coalesce(1).write.parquet(f"{base}/log/part={i}"))
    new = R.drop_resends(R.table_stream(spark, f"{base}/log", 1).select("producer_id", "producer_seq"))
    query = R.write_append(new, f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    found = [(r.producer_id, r.producer_seq) for r in spark.read.parquet(f"{base}/sink").collect()]
    assert sorted(found) == sorted((i % 2, i // 2) for i in range(900))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
