"""The commands of a busy key meet its last reset in many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.operators import keyed as K


def test_a_busy_key_is_spread_over_partitions(spark):
    n = 20_000
    log = spark.range(n).select(F.lit("cnt:busy").alias("key"), F.col("id").alias("seq"),
                                F.when(F.col("id") == 99, "del").otherwise("incr").alias("op"), F.lit(None).cast("string").alias("value"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = K.with_key_facts(log, log.filter("op = 'del'").select("key", F.col("seq").alias("cut")))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == n and len(sizes) > 3 and max(sizes) < n / 2
        assert joined.filter("cut = 99").count() == n
        assert [r.total for r in K.counter_totals(log).collect()] == [n - 100]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
