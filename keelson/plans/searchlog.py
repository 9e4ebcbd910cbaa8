"""Search-log reports: per-hour and whole-log query counts, top lists and distinct users.

The log has one row per search: ``log_time`` (``HH:mm:ss`` text), ``user_id``, ``query`` (the
whole query text in brackets), ``rank_click`` and ``url``.  A row's hour is the integer value of
the first two characters of ``log_time`` when both are ASCII digits; rows without one are left
out of hourly reports (and kept aside by :func:`hourly_top_terms`).  Queries and users compare as
exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import hour_of_day
from keelson.operators.ranking import top_k, top_k_per_group, with_next
from keelson.operators.reports import distinct_count, group_count
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources.text import read_lines, write_delimited

SEARCH_LOG_FIELDS = {0: ("log_time", "string"), 1: ("user_id", "string"), 2: ("query", "string"),
                     3: ("rank_click", "string"), 4: ("url", "string")}


def searches(df: DataFrame) -> DataFrame:
    """Log rows with their ``hour`` (NULL when ``log_time`` has no readable hour)."""
    return df.select(hour_of_day("log_time").alias("hour"), "user_id", "query")


def hourly_counts(log: DataFrame) -> DataFrame:
    """``hour, query, cnt`` over rows with a readable hour."""
    s = searches(log).filter(F.col("hour").isNotNull())
    return group_count(s, ["hour", "query"], "cnt")


def top_terms_per_hour(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent queries of every hour: count descending, then query ascending."""
    ranked = top_k_per_group(hourly_counts(log), ["hour"], [F.desc("cnt"), F.asc("query")], k)
    return ranked.select("hour", F.col("rnk").cast("int"), "query", "cnt")


def query_moves(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` queries that users most often turn to after each query: ``query, rnk, next_query, moves``.

    A user's searches follow each other by time, then query.  Neighbouring rows with the same query are one search with
    several clicks.  Rows whose time is not ``HH:mm:ss`` are left out.
    """
    timed = log.filter(F.col("log_time").rlike("^[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")).select("user_id", "log_time", "query").distinct()
    pairs = with_next(timed, ["query"], ["log_time", "query"], ["user_id"]).select("query", F.col("next.query").alias("next_query"))
    moves = group_count(pairs.filter("query != next_query"), ["query", "next_query"], "moves")
    best = top_k_per_group(moves, ["query"], [F.desc("moves"), F.asc("next_query")], k)
    return best.select("query", F.col("rnk").cast("int"), "next_query", "moves")


def next_searches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Suggestions for a search page: where users go from each query."""
    return query_moves(load(spark, table_dir, "search_log"))


def hourly_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return hourly_counts(load(spark, table_dir, "search_log"))


def write_hourly_report(log: DataFrame, out: str, k: int = 3) -> DataFrame:
    """Rank the terms of every hour and write three things below ``out``: ``report`` (``hour TAB count TAB query``
    lines ordered by hour and rank), ``bad_time`` (rows whose time has no readable hour) and ``bad_time_count``
    (their number, a line of text).  Returns the ranked rows."""
    report = top_terms_per_hour(log, k).checkpoint(eager=True)
    write_delimited(report, f"{out}/report", "\t", order_by=["hour", "rnk"], columns=["hour", "cnt", "query"], files=1)
    bad = log.filter(hour_of_day("log_time").isNull())
    bad.write.mode("overwrite").parquet(f"{out}/bad_time")
    written = log.sparkSession.read.schema(bad.schema).parquet(f"{out}/bad_time")
    written.agg(F.count("*").cast("string")).write.mode("overwrite").text(f"{out}/bad_time_count")
    return report


def hourly_top_terms(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Flagship report: top three queries per hour of day, written below ``out`` (a new shared folder if not given);
    see :func:`write_hourly_report`."""
    return write_hourly_report(load(spark, table_dir, "search_log"), out or fresh_dir(spark, "hourly_top_terms"))


def hourly_top_terms_report(spark: SparkSession, log_path: str, out_path: str, k: int = 3) -> DataFrame:
    """The report job over raw text logs of tab-separated ``time, user, query, rank click, url`` lines.

    Short lines fail the job, as with any malformed input.  See :func:`write_hourly_report` for the outputs."""
    from keelson.sources.text import read_delimited
    return write_hourly_report(read_delimited(spark, log_path, "\t", SEARCH_LOG_FIELDS, on_bad="fail"), out_path, k)


def hourly_distinct_users(spark: SparkSession, table_dir: str) -> DataFrame:
    s = searches(load(spark, table_dir, "search_log")).filter(F.col("hour").isNotNull())
    return distinct_count(s, ["hour"], "user_id", "users")


def hourly_distinct_users_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation): fixed memory per hour."""
    s = searches(load(spark, table_dir, "search_log")).filter(F.col("hour").isNotNull())
    return distinct_count(s, ["hour"], "user_id", "users_approx", exact=False, rsd=0.01)


def hourly_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """Searches per hour and the smallest query text of the hour."""
    s = searches(load(spark, table_dir, "search_log")).filter(F.col("hour").isNotNull())
    return s.groupBy("hour").agg(F.count(F.lit(1)).alias("searches"), F.min("query").alias("first_query"))


def search_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return group_count(load(spark, table_dir, "search_log").select("query"), ["query"], "cnt")


def daily_top_terms(spark: SparkSession, table_dir: str) -> DataFrame:
    counts = group_count(load(spark, table_dir, "search_log").select("query"), ["query"], "cnt")
    return top_k(counts, [F.desc("cnt"), F.asc("query")], 3).select(
        F.col("rnk").cast("int"), "query", "cnt")


_HOUR_SQL = "CASE WHEN regexp_matches(log_time, '^[0-9]{2}') THEN CAST(substr(log_time, 1, 2) AS INTEGER) END"

HOURLY_TERM_COUNTS_SQL = f"""
SELECT hour, query, count(*) AS cnt
FROM (SELECT {_HOUR_SQL} AS hour, query FROM search_log) WHERE hour IS NOT NULL
GROUP BY hour, query
"""

HOURLY_TOP_TERMS_SQL = f"""
WITH c AS ({HOURLY_TERM_COUNTS_SQL})
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY cnt DESC, query) AS INTEGER) AS rnk, query, cnt
FROM c QUALIFY rnk <= 3
"""

HOURLY_DISTINCT_USERS_SQL = f"""
SELECT hour, count(DISTINCT user_id) AS users
FROM (SELECT {_HOUR_SQL} AS hour, user_id FROM search_log) WHERE hour IS NOT NULL GROUP BY hour
"""

HOURLY_VOLUME_SQL = f"""
SELECT hour, count(*) AS searches, min(query) AS first_query
FROM (SELECT {_HOUR_SQL} AS hour, query FROM search_log) WHERE hour IS NOT NULL GROUP BY hour
"""

SEARCH_TERM_COUNTS_SQL = "SELECT query, count(*) AS cnt FROM search_log GROUP BY query"

DAILY_TOP_TERMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, query) AS INTEGER) AS rnk, query, cnt
FROM (SELECT query, count(*) AS cnt FROM search_log GROUP BY query)
QUALIFY rnk <= 3
"""


def unreadable_search_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Data-quality report for the hourly reports: each ``log_time`` text with no readable hour and
    how many rows carry it."""
    log = load(spark, table_dir, "search_log").select("log_time")
    return group_count(log.filter(hour_of_day("log_time").isNull()), ["log_time"], "rows")


def hourly_top_terms_collapsed(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """The hourly top list as a ranking keyed by count alone produces it: one row per distinct count
    (the greatest query of that count survives), the ``k`` highest counts per hour."""
    from keelson.operators.ranking import collapse_ties
    counts = hourly_counts(load(spark, table_dir, "search_log"))
    collapsed = collapse_ties(counts, ["hour"], "cnt", "query")
    ranked = top_k_per_group(collapsed, ["hour"], [F.desc("cnt")], k)
    return ranked.select("hour", F.col("rnk").cast("int"), "query", "cnt")


UNREADABLE_SEARCH_TIMES_SQL = f"""
SELECT log_time, count(*) AS rows FROM search_log WHERE ({_HOUR_SQL}) IS NULL GROUP BY log_time
"""

HOURLY_TOP_TERMS_COLLAPSED_SQL = f"""
WITH c AS ({HOURLY_TERM_COUNTS_SQL}), d AS (SELECT hour, cnt, max(query) AS query FROM c GROUP BY hour, cnt)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY cnt DESC) AS INTEGER) AS rnk, query, cnt
FROM d QUALIFY rnk <= 3
"""


# --- published reports ------------------------------------------------------------------------

# Report folder: its rows, and the column that counts searches or users.
PUBLISHED = {"hourly_top": (hourly_top_terms, "cnt"), "hourly_users": (hourly_distinct_users, "users"),
             "hourly_volume": (hourly_volume, "searches"), "term_counts": (search_term_counts, "cnt")}


def on_one_line(df: DataFrame) -> DataFrame:
    """Text columns with tabs and line breaks as spaces, so that a row is one tab-separated line."""
    return df.select([F.regexp_replace(c, "[\t\r\n]", " ").alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def hourly_report_lines(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Write the hourly top list to ``out`` as ``hour TAB count TAB query`` lines, and read it back: ``line_no`` from 1
    over the whole report, and ``line``."""
    out = out or fresh_dir(spark, "hourly_report")
    report = top_terms_per_hour(load(spark, table_dir, "search_log"))
    write_delimited(on_one_line(report), out, "\t", order_by=["hour", "rnk"], columns=["hour", "cnt", "query"], files=1)
    return read_lines(spark, out).select((F.col("line_no") + 1).alias("line_no"), "line")


def publish_search_reports(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Replace the search-log reports below ``out``, one sub-folder each, and list what the files hold: ``report``,
    ``lines`` and ``total`` (sum of the report's count)."""
    out = out or fresh_dir(spark, "search_reports")
    catalogue = None
    for name, (job, counted) in PUBLISHED.items():
        report = job(spark, table_dir)
        write_delimited(on_one_line(report), f"{out}/{name}")
        count = F.split("value", "\t")[report.columns.index(counted)].cast("long")
        found = spark.read.option("lineSep", "\n").text(f"{out}/{name}").agg(
            F.lit(name).alias("report"), F.count("*").alias("lines"), F.coalesce(F.sum(count), F.lit(0)).alias("total"))
        catalogue = found if catalogue is None else catalogue.unionByName(found)
    return catalogue


def query_click_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per query: searches, distinct users, the site clicked most (ties: the smallest) with its clicks, and the mean
    rank of the clicked results.  Rows are counted per query and site first, so a busy query is no single task's load."""
    log = load(spark, table_dir, "search_log").select(
        "query", "user_id", F.substring_index("url", "/", 1).alias("site"),
        F.when(F.col("rank_click").rlike("^[0-9]+ [0-9]+\\z"), F.substring_index("rank_click", " ", 1).cast("double")).alias("rank"))
    sites = log.groupBy("query", "site").agg(F.count("*").alias("n"), F.sum("rank").alias("ranks"), F.count("rank").alias("n_ranks"))
    top = F.min(F.struct((-F.col("n")).alias("less"), "site"))
    per_query = sites.groupBy("query").agg(F.sum("n").alias("searches"), top.alias("top"),
                                           (F.sum("ranks") / F.nullif(F.sum("n_ranks"), F.lit(0))).alias("avg_rank"))
    users = log.select("query", "user_id").distinct().groupBy("query").agg(F.count("user_id").alias("users"))
    return per_query.join(users, "query").select("query", "searches", "users", F.col("top.site").alias("top_site"),
                                                 (-F.col("top.less")).alias("top_clicks"), "avg_rank")


HOURLY_REPORT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY hour, rnk) AS line_no,
       hour || chr(9) || cnt || chr(9) || regexp_replace(query, '[\t\r\n]', ' ', 'g') AS line
FROM ({HOURLY_TOP_TERMS_SQL})
"""

PUBLISH_SEARCH_REPORTS_SQL = f"""
SELECT 'hourly_top' AS report, count(*) AS lines, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS total FROM ({HOURLY_TOP_TERMS_SQL})
UNION ALL SELECT 'hourly_users', count(*), CAST(coalesce(sum(users), 0) AS BIGINT) FROM ({HOURLY_DISTINCT_USERS_SQL})
UNION ALL SELECT 'hourly_volume', count(*), CAST(coalesce(sum(searches), 0) AS BIGINT) FROM ({HOURLY_VOLUME_SQL})
UNION ALL SELECT 'term_counts', count(*), CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM ({SEARCH_TERM_COUNTS_SQL})
"""

QUERY_CLICK_REPORT_SQL = """
WITH s AS (SELECT query, user_id, split_part(url, '/', 1) AS site,
                  CASE WHEN regexp_full_match(rank_click, '[0-9]+ [0-9]+') THEN CAST(split_part(rank_click, ' ', 1) AS DOUBLE) END AS r
           FROM search_log),
b AS (SELECT query, site, count(*) AS n FROM s GROUP BY query, site
      QUALIFY row_number() OVER (PARTITION BY query ORDER BY count(*) DESC, site) = 1)
SELECT query, count(*) AS searches, count(DISTINCT user_id) AS users, any_value(b.site) AS top_site,
       any_value(b.n) AS top_clicks, avg(r) AS avg_rank
FROM s JOIN b USING (query) GROUP BY query
"""

NEXT_SEARCHES_SQL = """
WITH s AS (SELECT DISTINCT user_id, log_time, query FROM search_log WHERE regexp_full_match(log_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')),
m AS (SELECT query, lead(query) OVER (PARTITION BY user_id ORDER BY log_time, query) AS next_query FROM s),
c AS (SELECT query, next_query, count(*) AS moves FROM m WHERE query <> next_query GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY moves DESC, next_query) AS INTEGER) AS rnk, next_query, moves
FROM c QUALIFY rnk <= 3
"""
