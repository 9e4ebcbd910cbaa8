"""Physical-plan checks: filters reach the Parquet scan, top lists avoid full sorts, and Python
runs only where user code or a file format needs it."""

import pytest

from keelson.plans import celltable, corpus, docindex, keystore, listings, searchlog, traffic
from keelson.plans.searchlog import top_terms_per_hour
from keelson.plans.tables import load


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_filter_reaches_scan(spark, sf001):
    p = plan(celltable.scan_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(rowkey), GreaterThanOrEqual(rowkey,u20260310), LessThan(rowkey,u20260320)]" in p


def test_family_filter_below_version_resolution(spark, sf001):
    p = plan(celltable.get_cells(spark, sf001))
    assert "EqualTo(family,info)" in p


def test_column_pruning(spark, sf001):
    p = plan(listings.price_summary(spark, sf001))
    assert "ReadSchema: struct<district:string,price:int>" in p


def test_hourly_top_list_is_a_group_limit(spark, sf001):
    p = plan(top_terms_per_hour(load(spark, sf001, "search_log")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_daily_top_list_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(searchlog.daily_top_terms(spark, sf001))


def test_counts_combine_before_shuffle(spark, sf001):
    assert "partial_count" in plan(searchlog.search_term_counts(spark, sf001))


@pytest.mark.parametrize("job", [searchlog.query_click_report, listings.price_summary, traffic.site_activity,
                                 corpus.explode_tokens, celltable.cells_to_rows, docindex.match_query,
                                 keystore.counter_totals, keystore.live_keys, keystore.score_rank])
def test_no_python_in_builtin_jobs(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not any(x in p for x in ("Python", "Pandas", "Arrow"))


def test_user_code_runs_as_arrow_batches(spark, sf001):
    assert "MapInPandas" in plan(corpus.flat_map_rows(spark, sf001))
    assert "FlatMapGroupsInPandas" in plan(listings.reduce_groups(spark, sf001))
