import pytest

from keelson.plans import docindex, searchlog, traffic
from tests.conftest import assert_matches_sql

CASES = [
    (searchlog.unreadable_search_times, searchlog.UNREADABLE_SEARCH_TIMES_SQL),
    (searchlog.hourly_top_terms_collapsed, searchlog.HOURLY_TOP_TERMS_COLLAPSED_SQL),
    (traffic.flow_quarantine, traffic.FLOW_QUARANTINE_SQL),
    (docindex.document_quarantine, docindex.DOCUMENT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_collapsed_ties_keep_the_greatest_name(spark):
    # Made-up rows: one hour with a x3, b x3, c x2, d x1.
    rows = [("10:00:00", "u", t, "1 1", "x") for t, n in [("a", 3), ("b", 3), ("c", 2), ("d", 1)] for _ in range(n)]
    log = spark.createDataFrame(rows, "log_time string, user_id string, query string, rank_click string, url string")
    from keelson.operators.ranking import collapse_ties, top_k_per_group
    from pyspark.sql import functions as F
    c = collapse_ties(searchlog.hourly_counts(log), ["hour"], "cnt", "query")
    got = [r.query for r in top_k_per_group(c, ["hour"], [F.desc("cnt")], 3).orderBy("rnk").collect()]
    assert got == ["b", "c", "d"]
