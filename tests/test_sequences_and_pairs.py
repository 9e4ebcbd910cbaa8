"""Reports on what follows, overlaps or goes together, and group code whose results are merged."""

import pytest
from pyspark.sql import functions as F

from keelson.operators.custom import merge_groups
from keelson.operators.ranking import with_next
from keelson.plans import messages, searchlog, trips
from keelson.streaming.visits import visits
from tests.conftest import assert_matches_sql, rows_of

CASES = [(trips.peak_trips, trips.PEAK_TRIPS_SQL), (trips.bought_together, trips.BOUGHT_TOGETHER_SQL),
         (searchlog.next_searches, searchlog.NEXT_SEARCHES_SQL),
         (messages.page_visits, messages.PAGE_VISITS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_trips_at_midnight_and_end_to_end(spark):
    rows = [(1, "2026-01-01 23:00:00", "2026-01-02 00:30:00"), (1, "2026-01-01 23:30:00", "2026-01-02 00:10:00"),
            (1, "2026-01-02 00:30:00", "2026-01-02 01:00:00"), (1, "2026-01-03 05:00:00", "2026-01-03 05:00:00")]
    df = spark.createDataFrame(rows, "v int, b string, e string")
    found = trips.most_at_once(df, "v", "b", "e").select("v", F.col("day").cast("string"), "peak", F.col("first_at").cast("string"))
    assert rows_of(found) == [(1, "2026-01-01", 2, "2026-01-01 23:30:00"), (1, "2026-01-02", 2, "2026-01-02 00:00:00")]


def test_next_row_of_a_busy_group(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 5003).alias("v"))
    groups = {}
    for r in df.collect():
        groups.setdefault(r.g, []).append(r.v)
    want = {(g, a, b) for g, vs in groups.items() for a, b in zip(sorted(vs), [*sorted(vs)[1:], None])}
    found = with_next(df, ["v"], ["v"], ["g"])
    assert {(r.g, r.v, r.next and r.next.v) for r in found.collect()} == want and found.count() == 5000


def test_one_group_is_summed_up_by_many_tasks(spark):
    """Nearly all rows have one key; the most rows that any call of the user's code sees stays small."""
    df = spark.range(200_000, numPartitions=16).select(F.when(F.col("id") % 1000 == 0, None).otherwise("busy").alias("g"), "id")
    found = merge_groups(df, ["g"], lambda rows: {"total": rows["id"].sum(), "n": len(rows), "most": len(rows)},
                         lambda parts: {"total": parts["total"].sum(), "n": parts["n"].sum(), "most": max(parts["most"].max(), len(parts))},
                         "total long, n long, most long", lambda r: r, "total long, n long, most long")
    got = {r.g: r for r in found.collect()}
    assert got[None].n == 200 and got["busy"].n == 199_800 and got["busy"].most <= 10_000
    assert got["busy"].total + got[None].total == sum(range(200_000))


def test_a_late_view_joins_two_visits(spark):
    """Views made up for the test, in minutes: 0, 29 and 59 are two visits until one at 40 arrives."""
    def found(minutes):
        rows = [("u", "h", m * 60_000_000, 1, m) for m in minutes]
        views = spark.createDataFrame(rows, "user string, host string, at long, producer_id long, producer_seq long")
        return sorted((r.views, r.hosts) for r in visits(views).collect())

    assert found([59, 0, 29, 29]) == [(1, 1), (2, 1)]
    assert found([59, 0, 29, 29, 40]) == [(4, 1)]
