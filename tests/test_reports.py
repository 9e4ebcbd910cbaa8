import datetime

import pytest

from keelson.plans import listings as L
from keelson.plans import traffic as R
from keelson.plans import trips as T
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (L.listing_counts, L.LISTING_COUNTS_SQL), (L.price_summary, L.PRICE_SUMMARY_SQL),
    (L.price_range, L.PRICE_RANGE_SQL), (L.price_totals, L.PRICE_TOTALS_SQL),
    (L.avg_unit_price, L.AVG_UNIT_PRICE_SQL), (L.districts_by_avg_price, L.DISTRICTS_BY_AVG_PRICE_SQL),
    (L.routed_district_counts, L.ROUTED_DISTRICT_COUNTS_SQL), (L.secondary_sort, L.SECONDARY_SORT_SQL),
    (L.secondary_sort_desc, L.SECONDARY_SORT_DESC_SQL), (L.format_price_report, L.FORMAT_PRICE_REPORT_SQL),
    (T.payment_type_counts, T.PAYMENT_TYPE_COUNTS_SQL), (T.decode_payment_types, T.DECODE_PAYMENT_TYPES_SQL),
    (T.order_max_price, T.ORDER_MAX_PRICE_SQL),
    (R.filter_field_count, R.FILTER_FIELD_COUNT_SQL), (R.flow_totals, R.FLOW_TOTALS_SQL),
    (R.parse_flow_lines, R.PARSE_FLOW_LINES_SQL), (R.make_rowkey, R.MAKE_ROWKEY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), d, sql)


def test_reduce_groups_equals_price_summary(spark, odd):
    assert rows_of(L.reduce_groups(spark, odd)) == rows_of(L.price_summary(spark, odd))


def test_integer_average_truncates(spark):
    from pyspark.sql import functions as F
    from keelson.operators.reports import int_avg
    assert spark.range(1).select(int_avg(F.lit(766424), F.lit(2050))).first()[0] == 373


def test_split_fields_drops_trailing_empties(spark):
    from keelson.functions.text import split_fields
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), ("x\t\r",)], "s string")
    got = [r[0] for r in df.select(split_fields("s", " ")).collect()]
    assert got == [["a", "", "b"], [""], [], ["x\t\r"]]


def test_listing_text_is_loaded_or_set_aside(spark, tmp_path):
    good = ["1,flat, Elm ,north,2-1,80.5,300,37267,,1999,2026-03-01", ",,,,,,,,,,", ",,,,,,,,,,"]
    bad = ["2,flat, with a comma,Elm,north,2-1,80.5,300,37267,,1999,2026-03-01", "3,flat,Elm,north,2-1,large,300,37267,,1999,2026-03-01",
           "4,flat", "", "5,a,b,c,d,1,1,1,e,1999,2026-13-01"]
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.csv").write_text("\n".join(good + bad) + "\n")
    table, aside = str(tmp_path / "table"), str(tmp_path / "aside")
    rows = L.load_listing_text(spark, str(tmp_path / "text"), table, aside).collect()
    first = (1, "flat", " Elm ", "north", "2-1", 80.5, 300, 37267, None, 1999, datetime.date(2026, 3, 1))
    assert sorted(map(tuple, rows), key=repr) == sorted([first, (None,) * 11, (None,) * 11], key=repr)
    assert sorted(r.value for r in spark.read.text(aside).collect()) == sorted(bad)
    with pytest.raises(Exception, match="not a listing"):
        L.load_listing_text(spark, str(tmp_path / "text"), str(tmp_path / "strict"), None)
