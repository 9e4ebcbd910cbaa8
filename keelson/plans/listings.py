"""Housing-listing reports per district: counts, price statistics, rankings and sorted pairs.

``listings`` has ``district`` (exact text: a space-padded name is its own district), ``price``
(total price in units of 10,000) and ``unit_price`` (per square metre).  Rows without a district
are left out; price statistics use rows with a price.  Repeated rows count each time.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.report import format_report
from keelson.operators.custom import merge_groups
from keelson.operators.ranking import ordinal, sort_values
from keelson.operators.reports import group_count, value_summary
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources.text import read_text, write_delimited, write_routed

# Labels of the per-district price report line: district, listings, total, average, highest,
# lowest price.
REPORT_LABELS = ("地区:", "总房数:", "总价:", "平均价:", "最高价:", "最低价:")

# Fields of a line of raw listing text, in order.
LISTING_TYPES = {"listing_id": "long", "title": "string", "community": "string", "district": "string", "layout": "string",
                 "area_sqm": "double", "price": "int", "unit_price": "int", "floor_level": "string", "built_year": "int",
                 "listed_on": "date"}


def _listings(spark, table_dir, *cols) -> DataFrame:
    return load(spark, table_dir, "listings").select(*cols).filter(F.col("district").isNotNull())


def price_stats(listings: DataFrame) -> DataFrame:
    """``district, cnt, sum_price, avg_price, max_price, min_price`` over priced rows."""
    s = value_summary(listings, ["district"], "price")
    return s.select("district", F.col("cnt"), F.col("total").alias("sum_price"), F.col("avg").alias("avg_price"),
                    F.col("max").alias("max_price"), F.col("min").alias("min_price"))


def listing_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = group_count(_listings(spark, table_dir, "district"), ["district"], "listings").checkpoint(eager=True)
    write_delimited(counts, fresh_dir(spark, "listing_counts"), order_by=["district"], files=1)
    return counts


def price_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return price_stats(_listings(spark, table_dir, "district", "price"))


def price_range(spark: SparkSession, table_dir: str) -> DataFrame:
    return price_summary(spark, table_dir).select("district", "max_price", "min_price", "avg_price")


def price_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return price_summary(spark, table_dir).select(
        "district", F.col("sum_price").alias("total_price"), "avg_price", "max_price", "min_price")


def avg_unit_price(spark: SparkSession, table_dir: str) -> DataFrame:
    s = value_summary(_listings(spark, table_dir, "district", "unit_price"), ["district"], "unit_price")
    return s.select("district", F.col("avg").alias("avg_unit_price"))


def districts_by_avg_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Districts by integer average price, highest first; equal averages ordered by district."""
    stats = price_summary(spark, table_dir).select("district", "avg_price")
    ranked = ordinal(stats, [F.desc("avg_price"), F.asc("district")], name="rnk")
    return ranked.select(F.col("rnk").cast("int"), "district", "avg_price")


def routed_district_counts(spark: SparkSession, table_dir: str, district: str = "东岸区") -> DataFrame:
    """Listing counts per district, routed to output 0 (the named district) or 1 (all others)."""
    counts = group_count(_listings(spark, table_dir, "district"), ["district"], "listings")
    route = F.when(F.col("district") == F.lit(district), 0).otherwise(1).cast("int")
    routed = counts.withColumn("route", route).checkpoint(eager=True)
    write_routed(routed.drop("route"), fresh_dir(spark, "routed_district_counts"), route, order_by=["district"])
    return routed.select("route", "district", "listings")


def _pairs(spark, table_dir) -> DataFrame:
    return _listings(spark, table_dir, "district", "price").filter(F.col("price").isNotNull())


def secondary_sort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every (district, price) pair by district, then price; positions over the whole sort."""
    return sort_values(_pairs(spark, table_dir), [F.asc("district"), F.asc("price")])


def secondary_sort_desc(spark: SparkSession, table_dir: str) -> DataFrame:
    """District descending, then price ascending."""
    return sort_values(_pairs(spark, table_dir), [F.desc("district"), F.asc("price")])


def format_price_report(spark: SparkSession, table_dir: str) -> DataFrame:
    stats = price_summary(spark, table_dir)
    cols = ["district", "cnt", "sum_price", "avg_price", "max_price", "min_price"]
    report = stats.select("district", format_report(cols, REPORT_LABELS).alias("line")).checkpoint(eager=True)
    write_delimited(report, fresh_dir(spark, "price_report"), order_by=["district"], columns=["line"], files=1)
    return report


def _sum_up_prices(rows: pd.DataFrame) -> dict:
    prices = rows["price"].dropna().astype("int64")
    return {"n": len(prices), "total": prices.sum(), "highest": prices.max(), "lowest": prices.min()}


def _merge_prices(parts: pd.DataFrame) -> dict:
    return {"n": parts["n"].sum(), "total": parts["total"].sum(), "highest": parts["highest"].max(), "lowest": parts["lowest"].min()}


def _price_row(found: dict) -> dict | None:
    if not found["n"]:
        return None
    return {"cnt": found["n"], "sum_price": found["total"], "avg_price": found["total"] // found["n"],
            "max_price": found["highest"], "min_price": found["lowest"]}


def reduce_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """User code per district computing the price summary in pandas, in parts that are merged."""
    df = _listings(spark, table_dir, "district", "price")
    return merge_groups(df, ["district"], _sum_up_prices, _merge_prices, "n long, total long, highest double, lowest double",
                        _price_row, "cnt long, sum_price long, avg_price long, max_price int, min_price int")


def load_listing_text(spark: SparkSession, text_dir: str, table: str, quarantine: str | None) -> DataFrame:
    """Load comma-separated listings, eleven fields a line and no quoting, into the new Parquet folder ``table``.

    An empty field is null.  Lines with another number of fields, or a number or date that does not read as
    one, go unchanged to the new text folder ``quarantine``; without one, the first such line fails the load.
    """
    lines = read_text(spark, text_dir).withColumn("fields", F.split("line", ",", -1))
    values = {}
    fits = F.size("fields") == len(LISTING_TYPES)
    for i, (name, kind) in enumerate(LISTING_TYPES.items()):
        raw = F.nullif(F.get("fields", F.lit(i)), F.lit(""))
        values[name] = raw if kind == "string" else raw.try_cast(kind)
        if kind != "string":
            fits &= raw.isNull() | values[name].isNotNull()
    if quarantine is None:
        bad = F.concat(F.lit("not a listing: "), F.col("line"))
        good = lines.filter(F.when(fits, F.lit(True)).otherwise(F.raise_error(bad).cast("boolean")))
    else:
        good = lines.filter(fits)
        lines.filter(~fits).select("line").write.text(quarantine)
    loaded = good.select(*[v.alias(name) for name, v in values.items()])
    loaded.write.parquet(table)
    return spark.read.schema(loaded.schema).parquet(table)


_PRICED = "SELECT district, price FROM listings WHERE district IS NOT NULL AND price IS NOT NULL"

LISTING_COUNTS_SQL = "SELECT district, count(*) AS listings FROM listings WHERE district IS NOT NULL GROUP BY district"

PRICE_SUMMARY_SQL = f"""
SELECT district, count(*) AS cnt, CAST(sum(price) AS BIGINT) AS sum_price,
       CAST(sum(price) // count(*) AS BIGINT) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM ({_PRICED}) GROUP BY district
"""

PRICE_RANGE_SQL = f"SELECT district, max_price, min_price, avg_price FROM ({PRICE_SUMMARY_SQL})"

PRICE_TOTALS_SQL = f"SELECT district, sum_price AS total_price, avg_price, max_price, min_price FROM ({PRICE_SUMMARY_SQL})"

AVG_UNIT_PRICE_SQL = """
SELECT district, CAST(sum(unit_price) // count(*) AS BIGINT) AS avg_unit_price
FROM listings WHERE district IS NOT NULL AND unit_price IS NOT NULL GROUP BY district
"""

DISTRICTS_BY_AVG_PRICE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, district) AS INTEGER) AS rnk, district, avg_price
FROM ({PRICE_SUMMARY_SQL})
"""

ROUTED_DISTRICT_COUNTS_SQL = f"""
SELECT CASE WHEN district = '东岸区' THEN 0 ELSE 1 END AS route, district, listings FROM ({LISTING_COUNTS_SQL})
"""

SECONDARY_SORT_SQL = f"SELECT row_number() OVER (ORDER BY district, price) AS pos, district, price FROM ({_PRICED})"

SECONDARY_SORT_DESC_SQL = f"SELECT row_number() OVER (ORDER BY district DESC, price) AS pos, district, price FROM ({_PRICED})"

FORMAT_PRICE_REPORT_SQL = f"""
SELECT district, '地区:' || district || chr(9) || '总房数:' || cnt || chr(9) || '总价:' || sum_price || chr(9)
       || '平均价:' || avg_price || chr(9) || '最高价:' || max_price || chr(9) || '最低价:' || min_price AS line
FROM ({PRICE_SUMMARY_SQL})
"""
