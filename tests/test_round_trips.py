"""Round trips through files: text logs in, reports out; reruns that must not duplicate."""

import glob

from keelson.plans import celltable, messages, searchlog
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources import cellstore
from keelson.sources.text import read_text, write_delimited
from keelson.streaming import records as R
from tests.conftest import rows_of


def test_text_log_report_equals_table_report(spark, sf001):
    log = load(spark, sf001, "search_log")
    raw = fresh_dir(spark, "raw-log")
    write_delimited(log, raw, "\t", columns=["log_time", "user_id", "query", "rank_click", "url"], files=3)
    out = fresh_dir(spark, "report")
    got = searchlog.hourly_top_terms_report(spark, raw, out)
    assert rows_of(got) == rows_of(searchlog.top_terms_per_hour(log))
    lines = [r.line for r in read_text(spark, f"{out}/report").collect()]
    assert len(lines) == got.count()
    hours = [int(x.split("\t")[0]) for x in lines]
    assert hours == sorted(hours)
    assert spark.read.parquet(f"{out}/bad_time").count() == log.filter(searchlog.hour_of_day("log_time").isNull()).count()


def test_bulk_load_rerun_gives_the_same_table(spark, odd):
    cells = load(spark, odd, "cells")
    path = fresh_dir(spark, "bulk")
    first = rows_of(cellstore.bulk_load(cells, path, celltable.SPLIT_KEYS))
    second = rows_of(cellstore.bulk_load(cells, path, celltable.SPLIT_KEYS))
    assert first == second
    assert len(first) == cells.select("rowkey", "family", "qualifier", "ts").distinct().count()
    assert sorted(p.rsplit("=", 1)[1] for p in glob.glob(f"{path}/region=*")) == ["0", "1", "2", "3"]


def test_streams_equal_their_batch_form(spark, odd):
    msgs = load(spark, odd, "messages")
    assert rows_of(messages.partition_progress(spark, odd)) == rows_of(R.partition_progress(msgs))
    assert rows_of(messages.dedupe_retries(spark, odd)) == rows_of(R.first_sends(msgs).select("topic", "partition", "offset"))
    assert rows_of(messages.stream_term_counts(spark, odd)) == rows_of(R.term_counts(msgs))


def test_export_lines_are_ordered(spark, sf001):
    from keelson.operators.cells import scan_cells
    out = fresh_dir(spark, "export")
    cellstore.export_cells(scan_cells(load(spark, sf001, "cells")), out)
    lines = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    keys = [tuple(x.split("\t")[:3]) for x in lines]
    assert len(lines) == load(spark, sf001, "cells").select("rowkey", "family", "qualifier").distinct().count()
    assert keys == sorted(keys, key=lambda k: tuple(s.encode("utf-8") for s in k))


def test_text_log_report_fails_on_short_lines(spark):
    import os

    import pytest
    raw = fresh_dir(spark, "short-log")
    os.makedirs(raw, exist_ok=True)
    # Made-up log lines: one complete, one cut short after the user field.
    with open(os.path.join(raw, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("10:00:01\tu1\t[a]\t1 1\tx.example/1\n10:00:02\tu2\n")
    with pytest.raises(Exception):
        searchlog.hourly_top_terms_report(spark, raw, fresh_dir(spark, "short-out"))
