"""Restart behaviour: a stream stopped or failed part-way resumes from its checkpoint with
nothing lost and nothing repeated."""

import os
from datetime import datetime, timezone

import pytest

from keelson.plans.messages import check_postings
from keelson.session import fresh_dir
from keelson.streaming import records as R
from keelson.streaming.index_sync import ArticleIndex, compare_postings, sync_index
from tests.conftest import rows_of

SCHEMA = ("topic string, partition int, offset long, key string, value string, timestamp timestamp, "
          "producer_id long, producer_seq long")


def _batch(spark, start, n, topic="page_views"):
    # Made-up page views: two terms, every third record resent later under the same send id.
    rows = []
    for i in range(start, start + n):
        ts = datetime(2026, 3, 1, i % 3, 0, 0, tzinfo=timezone.utc)
        rows.append((topic, 0, i, f"u{i % 5}", f"1\tu{i % 5}\t[t{i % 2}]\th", ts, 1, i // 2))
    return spark.createDataFrame(rows, SCHEMA)


def _write_files(spark, folder, chunks, first=0):
    for j, (start, n) in enumerate(chunks, start=first):
        _batch(spark, start, n).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={j}"))


def test_copy_resumes_without_repeats(spark):
    base = fresh_dir(spark, "restart-copy")
    src, sink, ck = f"{base}/src", f"{base}/sink", f"{base}/ck"
    _write_files(spark, src, [(0, 10), (10, 10)])
    R.write_append(R.consume_records(R.table_stream(spark, src, 1)), sink, ck).awaitTermination()
    _write_files(spark, src, [(20, 10), (30, 10)], first=2)
    R.write_append(R.consume_records(R.table_stream(spark, src, 1)), sink, ck).awaitTermination()
    got = [r.offset for r in spark.read.parquet(sink).collect()]
    assert sorted(got) == list(range(40))


def test_upsert_log_survives_failed_batch(spark):
    base = fresh_dir(spark, "restart-updates")
    src, ck = f"{base}/src", f"{base}/ck"
    _write_files(spark, src, [(0, 10), (10, 10), (20, 10)])
    sink = R.UpsertLog(f"{base}/sink", ["window_start", "term"])

    def failing(batch, batch_id):
        sink.write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("injected failure after writing batch 1")

    counts = R.term_counts(R.table_stream(spark, src, 1))
    q = (counts.writeStream.outputMode("update").foreachBatch(failing).option("checkpointLocation", ck)
         .trigger(availableNow=True).start())
    with pytest.raises(Exception):
        q.awaitTermination()
    R.run_updates(R.term_counts(R.table_stream(spark, src, 1)), sink, ck).awaitTermination()
    whole = R.term_counts(spark.read.parquet(src))
    assert rows_of(sink.current(spark)) == rows_of(whole)


def test_index_sync_replay_is_idempotent(spark):
    base = fresh_dir(spark, "restart-index")
    rows = [("article_updates", 0, i, None, '{"id": "%d", "title": "T%d x", "content": "c%d"}' % (i % 3, i, i),
             datetime(2026, 3, 1, 0, 0, i, tzinfo=timezone.utc), 1, i) for i in range(9)]
    rows.append(("article_updates", 0, 9, None, '{"id": "", "title": "skip"}', datetime(2026, 3, 2, tzinfo=timezone.utc), 1, 9))
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.parquet(f"{base}/src")
    index = ArticleIndex(f"{base}/table")
    sync_index(R.table_stream(spark, f"{base}/src"), index, f"{base}/ck").awaitTermination()
    batch = spark.read.parquet(f"{base}/src")
    index.write_batch(batch, 0)
    assert rows_of(index.documents(spark)) == [("0", "T6 x", "c6"), ("1", "T7 x", "c7"), ("2", "T8 x", "c8")]
    assert {(r.rowkey, r.qualifier) for r in index.cells(spark).collect()} == \
        {(k, q) for k in "012" for q in ("title", "content")}
    assert sorted(r.term for r in index.postings(spark).filter("field = 'title' AND id = '0'").collect()) == ["t6", "x"]


def test_snapshots_give_the_same_state(spark):
    base = fresh_dir(spark, "snapshots")
    src = f"{base}/src"
    _write_files(spark, src, [(i * 10, 10) for i in range(7)])
    plain = R.UpsertLog(f"{base}/plain", ["window_start", "term"])
    snapped = R.UpsertLog(f"{base}/snapped", ["window_start", "term"], snapshot_every=2)
    R.run_updates(R.term_counts(R.table_stream(spark, src, 1)), plain, f"{base}/ck1").awaitTermination()
    R.run_updates(R.term_counts(R.table_stream(spark, src, 1)), snapped, f"{base}/ck2").awaitTermination()
    assert snapped.snapshot_ids(spark) == [2, 4, 6]
    assert rows_of(snapped.current(spark)) == rows_of(plain.current(spark)) == \
        rows_of(R.term_counts(spark.read.parquet(src)))


def test_bounded_resend_window_counts_each_send_once(spark):
    base = fresh_dir(spark, "bounded")
    src = f"{base}/src"
    _write_files(spark, src, [(0, 20), (20, 20)])
    sink = R.UpsertLog(f"{base}/sink", ["window_start", "term"])
    R.run_updates(R.term_counts(R.table_stream(spark, src, 1), resend_delay="1 day"), sink, f"{base}/ck").awaitTermination()
    assert rows_of(sink.current(spark)) == rows_of(R.term_counts(spark.read.parquet(src)))


def test_index_snapshots_give_the_same_documents(spark):
    base = fresh_dir(spark, "index-snap")
    for j in range(5):
        rows = [("article_updates", 0, j * 10 + i, None, '{"id": "%d", "title": "T%d", "content": "c"}' % (i % 4, j * 10 + i),
                 datetime(2026, 3, 1, 0, j, i, tzinfo=timezone.utc), 1, j * 10 + i) for i in range(10)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{base}/src/part={j}")
    plain, snapped = ArticleIndex(f"{base}/a"), ArticleIndex(f"{base}/b", snapshot_every=2)
    sync_index(R.table_stream(spark, f"{base}/src", 1), plain, f"{base}/ck1").awaitTermination()
    sync_index(R.table_stream(spark, f"{base}/src", 1), snapped, f"{base}/ck2").awaitTermination()
    assert rows_of(snapped.documents(spark)) == rows_of(plain.documents(spark))
    assert rows_of(snapped.postings(spark)) == rows_of(plain.postings(spark))
    assert R.complete_snapshots(spark, f"{base}/b/version_snapshots") == [2, 4]


def test_kept_postings_equal_rebuilt_ones_after_an_update(spark, tmp_path):
    # Made-up updates: the second file replaces an article of the first.
    log = str(tmp_path / "log")
    for i, body in enumerate(['{"id":"a","title":"old fox","content":"fox fox"}', '{"id":"a","title":"new fox"}']):
        ts = datetime(2026, 3, 1, i, tzinfo=timezone.utc)
        rows = [("article_updates", 0, i, "a", body, ts, 1, i)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(log)
    found = rows_of(check_postings(spark, log, 1))
    assert found == [("title", "fox", "a", 1, 2, 1, 2, True), ("title", "new", "a", 1, 2, 1, 2, True)]


def test_postings_that_differ_are_told(spark):
    kept = spark.createDataFrame([("title", "fox", "a", 2, 2), ("title", "old", "a", 1, 2)], "field string, term string, id string, tf long, doc_len long")
    articles = spark.createDataFrame([("a", "new fox", None)], "id string, title string, content string")
    assert {(r.term, r.same, r.kept_tf, r.rebuilt_tf) for r in compare_postings(kept, articles).collect()} == {
        ("fox", False, 2, 1), ("old", False, 1, None), ("new", False, None, 1)}
