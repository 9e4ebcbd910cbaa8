"""The stored index gives the hits of a search over the documents, and reads only the terms asked for."""

from pyspark.sql import functions as F

from keelson.operators import search as S
from tests.conftest import rows_of


def test_stored_index(spark, sf001, tmp_path):
    titles = spark.read.parquet(f"{sf001}/articles.parquet").groupBy("id").agg(F.max("title").alias("title"))
    path = str(tmp_path / "index")
    S.write_index(titles, "id", ["title"], path, buckets=16)
    longest = titles.orderBy(F.desc(F.length("title")), "id").first()["title"]
    for text in (longest, longest.split()[0], "no such words", ""):
        asked = spark.createDataFrame([(text,)], "q string")
        found = S.search_index(spark, path, "id", "title", text)
        assert rows_of(found) == rows_of(S.match_query(titles, "id", "title", asked, "q"))

    plan = S.stored_postings(spark, path, "title", "one")._jdf.queryExecution().executedPlan().toString()
    partitions, pushed = (next(line for line in plan.split("FileScan")[1].split(", ") if line.startswith(name))
                          for name in ("PartitionFilters", "PushedFilters"))
    assert "bucket" in plan[plan.index(partitions):plan.index(pushed)]
    assert "EqualTo(term,one)" in plan[plan.index(pushed):]
    folders = {r.bucket for r in S.stored_postings(spark, path, "title", longest.split()[0]).select("bucket").collect()}
    assert len(folders) == 1


def test_index_of_no_documents(spark, tmp_path):
    S.write_index(spark.createDataFrame([], "id long, title string"), "id", ["title"], str(tmp_path))
    assert S.search_index(spark, str(tmp_path), "id", "title", "word").collect() == []
