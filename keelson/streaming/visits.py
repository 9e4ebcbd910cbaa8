"""Visits of a site's users: page views without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.ranking import running_last, with_next


def user_views(records: DataFrame) -> DataFrame:
    """``user, host, at, producer_id, producer_seq`` of the page views with a user, from a table or stream of records.

    The user is the second tab-separated field of the value and the host the fourth; ``at`` is in microseconds.
    """
    fields = F.split("value", "\t", -1)
    return (records.filter(F.col("topic") == "page_views")
            .select(F.get(fields, 1).alias("user"), F.nullif(F.get(fields, 3), F.lit("")).alias("host"),
                    F.unix_micros(F.col("timestamp").cast("timestamp")).alias("at"), "producer_id", "producer_seq")
            .filter("user <> ''"))


def visits(views: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """``user, visit_start, visit_end, views, hosts``: a view ``pause_minutes`` or more after the last one starts a new visit.

    Views are ordered by their time, so a late one may join two visits.  A view sent again counts once.  The moments
    of a busy user are spread over many tasks.
    """
    moments = views.select("user", "at", (-F.col("at")).alias("back")).distinct()
    # Backwards in time, the next moment is the one before.
    before = with_next(moments, ["at"], ["back"], ["user"], "before")
    pause = F.col("at") - F.col("before.at") >= pause_minutes * 60_000_000
    starts = F.when(F.coalesce(pause, F.lit(True)), F.col("at"))
    placed = running_last(before, {"visit": starts}, ["at"], ["user"]).select("user", "at", "visit")
    return (views.join(placed, ["user", "at"]).groupBy("user", "visit")
            .agg(F.max("at").alias("end"), F.count_distinct(F.struct("producer_id", "producer_seq")).alias("views"),
                 F.count_distinct("host").alias("hosts"))
            .select("user", F.timestamp_micros("visit").alias("visit_start"), F.timestamp_micros("end").alias("visit_end"), "views", "hosts"))
