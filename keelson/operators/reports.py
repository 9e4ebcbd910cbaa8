"""Grouped reports: counts, sums, integer averages, extremes and distinct counts.

All aggregates are built-in, so Spark aggregates partially before the shuffle: a key holding a
large share of the rows costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, group: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def value_summary(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Per group over non-NULL ``value``: ``cnt``, 64-bit ``total``, truncated integer ``avg``,
    true ``max`` and ``min``.  Groups without a non-NULL value are left out."""
    v = F.col(value)
    return (df.filter(v.isNotNull())
              .groupBy(*group)
              .agg(F.count(v).alias("cnt"),
                   F.sum(v.cast("long")).alias("total"),
                   F.max(v).alias("max"),
                   F.min(v).alias("min"))
              .withColumn("avg", int_avg(F.col("total"), F.col("cnt"))))


def int_avg(total: Column, count: Column) -> Column:
    """Sum over count truncated toward zero (766424 over 2050 gives 373), exact on 64-bit integers."""
    return F.call_function("div", total.cast("long"), count.cast("long"))


def distinct_count(df: DataFrame, group: Sequence[str], value: str, name: str = "n",
                   exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL ``value`` per group; ``exact=False`` uses a HyperLogLog++ sketch."""
    agg = F.count_distinct(value) if exact else F.approx_count_distinct(value, rsd)
    return df.groupBy(*group).agg(agg.cast("long").alias(name))


def decode_codes(df: DataFrame, col: str, labels: dict[str, str], name: str | None = None) -> DataFrame:
    """Replace a code by its label (codes compare as exact text); rows with unlisted codes are dropped."""
    pairs = [x for k, v in labels.items() for x in (F.lit(k), F.lit(v))]
    label = F.try_element_at(F.create_map(*pairs), F.col(col).cast("string"))
    out = name or col
    return df.withColumn(out, label).filter(F.col(out).isNotNull())
