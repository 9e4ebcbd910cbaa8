"""Odd file names, strict reading, stopped streams, and what jobs leave in their output folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.functions.json import parse_object
from keelson.operators.cells import rows_to_cells
from keelson.operators.search import write_index
from keelson.plans import articles, messages, searchlog
from keelson.sources.text import file_inventory, read_delimited, read_lines
from tests.conftest import rows_of


@pytest.mark.parametrize("body, valid", [
    ('{"name":"a"}', True), (' {"a":{"b":[1]}} ', True), ('{"name":"a"} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1},"w":2', False), ('[1]', False), ('{"a":', False), ('', False), (None, False)])
def test_a_body_is_one_whole_object(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(parse_object("body").isNotNull()).first()[0] is valid


def test_file_names_come_back_as_they_are(spark, tmp_path):
    names = ["a+b.txt", "100%.txt", "a b.txt", "c%20d.txt", "é.txt"]
    for name in names:
        (tmp_path / name).write_text("line\n")
    assert sorted(r.file_name for r in read_lines(spark, str(tmp_path)).collect()) == sorted(names)
    assert sorted(r.file_name for r in file_inventory(spark, str(tmp_path)).collect()) == sorted(names)


def test_a_short_line_fails_whichever_fields_are_used(spark, tmp_path):
    (tmp_path / "log").write_text("1\ta\t2\n1\ta\n")
    lines = read_delimited(spark, str(tmp_path), "\t", {0: ("n", "int"), 2: ("m", "int")})
    for use in (lines.select("n"), lines.groupBy().count()):
        with pytest.raises(Exception, match="fewer than 3 fields"):
            use.collect()


def test_a_stopped_copy_goes_on_behind_its_first_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = spark.range(30).selectExpr("'t' topic", "0 partition", "id offset", "'k' key", "'v' value")
    rows.repartition(3).write.parquet(log)
    copied = messages.copy_with_restart(spark, log, str(tmp_path / "out"))
    assert sorted(r.offset for r in copied.collect()) == list(range(30))
    commits = sorted((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))
    starts = {p.name for p in (tmp_path / "out/sink/_spark_metadata").glob("[0-9]*")}
    assert [p.name for p in commits] == ["0", "1", "2"] and starts == {"0", "1", "2"}


def test_the_hourly_report_counts_rows_without_an_hour(spark, odd, tmp_path):
    out = str(tmp_path / "report")
    report = searchlog.hourly_top_terms(spark, odd, out)
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert lines == [f"{r.hour}\t{r.cnt}\t{r.query}" for r in report.orderBy("hour", "rnk").collect()]
    bad = searchlog.unreadable_search_times(spark, odd).agg(F.sum("rows")).first()[0]
    assert [r.value for r in spark.read.text(f"{out}/bad_time_count").collect()] == [str(bad)]
    assert spark.read.parquet(f"{out}/bad_time").count() == bad


def test_search_over_an_imported_store(spark, tmp_path):
    rows = spark.createDataFrame([("1", "red boat", "one"), ("2", "green house", "two"), ("3", "boat boat", None)],
                                 "id string, title string, content string")
    write_index(rows, "id", ["title"], str(tmp_path / "title_index"))
    rows_to_cells(rows, "id", {"title": "title", "content": "content"}, articles.FAMILY, 1).write.parquet(str(tmp_path / "cells"))
    assert [(r.id, r.content) for r in articles.search_imported(spark, str(tmp_path), "boat").collect()] == [("1", "one")]


def test_only_hits_are_fetched(spark, odd):
    table = spark.read.parquet(f"{odd}/articles.parquet")
    hits = spark.createDataFrame([(1, "1", 0.5)], "rnk int, id string, score double")
    plan = articles.fetch_articles(table, hits)._jdf.queryExecution().optimizedPlan().toString()
    # The tree is printed from the top: the aggregation stands above the semi-join with the hits.
    assert 0 < plan.index("Aggregate") < plan.index("Join LeftSemi")
    assert rows_of(articles.fetch_articles(table.limit(0), hits)) == []
