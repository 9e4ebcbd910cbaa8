import pytest

from keelson.plans import searchlog as q
from tests.conftest import assert_matches_sql

CASES = [
    (q.hourly_term_counts, q.HOURLY_TERM_COUNTS_SQL),
    (q.hourly_top_terms, q.HOURLY_TOP_TERMS_SQL),
    (q.hourly_distinct_users, q.HOURLY_DISTINCT_USERS_SQL),
    (q.hourly_volume, q.HOURLY_VOLUME_SQL),
    (q.search_term_counts, q.SEARCH_TERM_COUNTS_SQL),
    (q.daily_top_terms, q.DAILY_TOP_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_approx_distinct_within_error(spark, sf001):
    exact = {r.hour: r.users for r in q.hourly_distinct_users(spark, sf001).collect()}
    approx = {r.hour: r.users_approx for r in q.hourly_distinct_users_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for h, n in exact.items():
        assert abs(approx[h] - n) <= max(0.05 * n, 2)


def test_top_terms_ties_cut_by_query(spark):
    # Made-up rows: one hour with a x3, b x3, c x2, d x1.
    rows = [("10:00:00", "u", t, "1 1", "x") for t, n in [("a", 3), ("b", 3), ("c", 2), ("d", 1)] for _ in range(n)]
    log = spark.createDataFrame(rows, "log_time string, user_id string, query string, rank_click string, url string")
    got = [(r.rnk, r.query, r.cnt) for r in q.top_terms_per_hour(log).orderBy("rnk").collect()]
    assert got == [(1, "a", 3), (2, "b", 3), (3, "c", 2)]
