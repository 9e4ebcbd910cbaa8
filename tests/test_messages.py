import pytest
from pyspark.sql import functions as F

from keelson.plans import messages as M
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (M.consume_records, M.CONSUME_RECORDS_SQL), (M.process_with_checkpoint, M.PROCESS_WITH_CHECKPOINT_SQL),
    (M.partition_progress, M.PARTITION_PROGRESS_SQL), (M.dedupe_retries, M.DEDUPE_RETRIES_SQL),
    (M.retain_records, M.RETAIN_RECORDS_SQL), (M.compact_records, M.COMPACT_RECORDS_SQL),
    (M.stream_term_counts, M.STREAM_TERM_COUNTS_SQL), (M.sync_index, M.SYNC_INDEX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_route_records_keeps_keys_together(spark, sf001):
    a = M.route_records(spark, sf001)
    assert a.groupBy("key").agg(F.count_distinct("partition").alias("n")).filter("n > 1").count() == 0
    assert rows_of(a.distinct()) == rows_of(M.route_records(spark, sf001).distinct())
    assert {r.partition for r in a.select("partition").distinct().collect()} <= {0, 1, 2, 3}
