"""Taxi-trip payment reports and order-line maxima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.ranking import running_sum
from keelson.operators.reports import decode_codes, group_count
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources.text import write_delimited

# Payment codes of the trip records and their labels; any other code is unlisted.
PAYMENT_LABELS = {"1": "Credit Card", "2": "Cash", "3": "No Charge", "4": "Dispute", "5": "Unknown",
                  "6": "Voided Trip"}


def payment_type_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trips per payment label; codes are counted first (a handful of groups), then labelled."""
    trips = load(spark, table_dir, "trips").select("payment_type")
    per_code = group_count(trips, ["payment_type"], "trips")
    labelled = decode_codes(per_code, "payment_type", PAYMENT_LABELS).checkpoint(eager=True)
    write_delimited(labelled, fresh_dir(spark, "payment_type_counts"), order_by=["payment_type"], files=1)
    return labelled


def decode_payment_types(spark: SparkSession, table_dir: str) -> DataFrame:
    trips = load(spark, table_dir, "trips").select("trip_id", "payment_type")
    return decode_codes(trips, "payment_type", PAYMENT_LABELS, "payment_label").select("trip_id", "payment_label")


def order_max_price(spark: SparkSession, table_dir: str) -> DataFrame:
    items = load(spark, table_dir, "order_items").select("order_id", "price")
    return items.groupBy("order_id").agg(F.max("price").alias("max_price"))


def most_at_once(spans: DataFrame, who: str, begin: str, end: str) -> DataFrame:
    """``who, day, peak, first_at``: the most spans under way at one moment of each UTC day on which one begins.

    A span holds from ``begin`` up to, not including, ``end``; one that does not end after it begins is left out.  The
    number under way is a running sum of beginnings less ends.  Each such day also has a step of zero at midnight, which
    counts the spans carried over.
    """
    day_us = 86_400_000_000
    b, e = F.unix_micros(F.col(begin).cast("timestamp")), F.unix_micros(F.col(end).cast("timestamp"))
    midnight = F.col("b") - F.pmod("b", F.lit(day_us))
    marks = [F.struct(t.alias("t"), F.lit(step).alias("step"), F.lit(begun).alias("begun"))
             for t, step, begun in ((F.col("b"), 1, 1), (F.col("e"), -1, 0), (midnight, 0, 0))]
    steps = (spans.select(who, b.alias("b"), e.alias("e")).filter("e > b").select(who, F.inline(F.array(*marks)))
             .groupBy(who, "t").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun")))
    load_now = running_sum(steps, {"load": F.col("step")}, ["t"], [who])
    day = F.date_from_unix_date(((F.col("t") - F.pmod("t", F.lit(day_us))) / day_us).cast("int"))
    return (load_now.groupBy(who, day.alias("day"))
            .agg(F.max(F.struct("load", (-F.col("t")).alias("before"))).alias("top"), F.sum("begun").alias("begun"))
            .filter("begun > 0")
            .select(who, "day", F.col("top.load").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("first_at")))


def peak_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many taxis each vendor needs, day by day."""
    return most_at_once(load(spark, table_dir, "trips"), "vendor_id", "pickup_at", "dropoff_at")


def bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of products found in one order, how often, and how much more often than chance would have it.

    A product counts once per order.  A lift of 1 is what independent products would have.
    """
    held = load(spark, table_dir, "order_items").select("order_id", "product_id").distinct().checkpoint(eager=True)
    per_product = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    total = held.agg(F.count_distinct("order_id").alias("n"))  # a single row
    return (pairs.join(per_product.toDF("product_a", "orders_a"), "product_a").join(per_product.toDF("product_b", "orders_b"), "product_b")
            .crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


_LABEL_SQL = """CASE payment_type WHEN '1' THEN 'Credit Card' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No Charge'
  WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided Trip' END"""

PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT payment_type, count(*) AS trips FROM (SELECT {_LABEL_SQL} AS payment_type FROM trips)
WHERE payment_type IS NOT NULL GROUP BY payment_type
"""

DECODE_PAYMENT_TYPES_SQL = f"""
SELECT trip_id, payment_label FROM (SELECT trip_id, {_LABEL_SQL} AS payment_label FROM trips)
WHERE payment_label IS NOT NULL
"""

ORDER_MAX_PRICE_SQL = "SELECT order_id, max(price) AS max_price FROM order_items GROUP BY order_id"

PEAK_TRIPS_SQL = """
WITH t AS (SELECT vendor_id, pickup_at AS b, dropoff_at AS e FROM trips WHERE dropoff_at > pickup_at),
days AS (SELECT DISTINCT vendor_id, date_trunc('day', b) AS day FROM t),
moments AS (SELECT DISTINCT vendor_id, date_trunc('day', b) AS day, b AS moment FROM t UNION SELECT vendor_id, day, day FROM days),
loads AS (SELECT m.vendor_id, m.day, m.moment, count(t.b) AS n FROM moments m
          LEFT JOIN t ON t.vendor_id = m.vendor_id AND t.b <= m.moment AND t.e > m.moment GROUP BY ALL)
SELECT vendor_id, CAST(day AS DATE) AS day, n AS peak, moment AS first_at FROM loads
QUALIFY row_number() OVER (PARTITION BY vendor_id, day ORDER BY n DESC, moment) = 1
"""

BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_items),
p AS (SELECT product_id, count(*) AS n FROM i GROUP BY product_id),
c AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM i a JOIN i b USING (order_id)
      WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT c.a, c.b, c.n, x.n, y.n, c.n * (SELECT count(DISTINCT order_id) FROM i)::DOUBLE / (x.n * y.n)
FROM c JOIN p x ON x.product_id = c.a JOIN p y ON y.product_id = c.b
"""
