"""Published search reports, click and site reports, the SQL view over cells, and the busy list."""

from __future__ import annotations

import pytest

from keelson.plans import celltable, keystore, searchlog, traffic
from keelson.plans.tables import load
from tests.conftest import assert_matches_sql, rows_of
from tests.test_keystore import brute_lists


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (searchlog.hourly_report_lines, searchlog.HOURLY_REPORT_LINES_SQL),
    (searchlog.publish_search_reports, searchlog.PUBLISH_SEARCH_REPORTS_SQL),
    (searchlog.query_click_report, searchlog.QUERY_CLICK_REPORT_SQL),
    (traffic.site_activity, traffic.SITE_ACTIVITY_SQL),
    (celltable.rows_by_age, celltable.ROWS_BY_AGE_SQL)])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_publishing_again_replaces_the_reports(spark, odd, tmp_path):
    out = str(tmp_path / "reports")
    first = rows_of(searchlog.publish_search_reports(spark, odd, out))
    assert rows_of(searchlog.publish_search_reports(spark, odd, out)) == first


def test_busy_list_equals_replay(spark, odd):
    commands = [r.asDict() for r in load(spark, odd, "list_ops").dropDuplicates(["seq"]).orderBy("seq").collect()]
    want = sorted(((k, i, v) for k, items in brute_lists(commands).items() for i, v in enumerate(items)), key=repr)
    assert rows_of(keystore.busy_list_state(spark, odd)) == want
