"""Phone-traffic log lines: field checks, typed parsing with quarantine, per-phone totals, row keys.

A traffic line is normalised (one leading byte-order mark and one trailing carriage return
removed) and split at tabs with trailing empty fields dropped.  A complete line has eleven
fields: ts_ms, phone, access point, IP, host, site category, up packets, down packets, up bytes,
down bytes, HTTP status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.keys import salted_time_key
from keelson.functions.text import digits_at_most, split_fields, strip_bom_cr
from keelson.plans.tables import load
from keelson.session import fresh_dir
from keelson.sources.text import write_delimited

N_FIELDS = 11

# Whole-line shapes of a normalised line (tabs separate fields; trailing empty fields do not
# count, so the last counted field is non-empty).  One anchored regex per row keeps the check to
# a single pass; the fields are split only for rows that pass.
ELEVEN_FIELDS = r"^([^\t]*\t){10}[^\t]+\t*\z"
MEASURES_DIGITS = r"^([^\t]*\t){6}([0-9]+\t){4}[^\t]+\t*\z"
_LONG = digits_at_most(2**63 - 1)
_INT = digits_at_most(2**31 - 1)
PARSEABLE = rf"^ *{_LONG} *\t([^\t]*\t){{5}}({_LONG}\t){{4}}{_INT}\t*\z"
KEYABLE = r"^ *[0-9]+ *\t[0-9]+\t([^\t]*\t){8}[^\t]+\t*\z"


def _norm(col: str = "line") -> Column:
    return strip_bom_cr(col)


def with_fields(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``_f``: the tab-separated fields of the normalised line."""
    return df.withColumn("_f", split_fields(_norm(col), "\t"))


def _f(i: int) -> Column:
    return F.get(F.col("_f"), i)


def _shape(pattern: str) -> Column:
    return F.coalesce(_norm().rlike(pattern), F.lit(False))


def parse_lines(df: DataFrame) -> DataFrame:
    """Add ``_ok`` and the typed fields; a line parses when it has eleven fields, field 0 (spaces
    trimmed) and fields 6 to 10 are ASCII digits, field 10 fits 32 bits and the others 64 bits.

    The whole check, ranges included, is one anchored regex on the line, so it stays a single
    cheap pass when Spark pushes it into the scan's filter.
    """
    f = with_fields(df)
    ts = F.trim(_f(0))
    typed = [ts.try_cast("long").alias("ts_ms"), _f(1).alias("phone"), _f(2).alias("access"), _f(3).alias("ip"),
             _f(4).alias("host"), _f(5).alias("category"),
             _f(6).try_cast("long").alias("up_packets"), _f(7).try_cast("long").alias("down_packets"),
             _f(8).try_cast("long").alias("up_bytes"), _f(9).try_cast("long").alias("down_bytes"),
             _f(10).try_cast("int").alias("status")]
    return f.select("*", _shape(PARSEABLE).alias("_ok"), *typed)


PARSED_COLUMNS = ["file_name", "line_no", "ts_ms", "phone", "access", "ip", "host", "category", "up_packets",
                  "down_packets", "up_bytes", "down_bytes", "status"]


def parse_flow_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed traffic records; lines that do not parse go to a quarantine table with their text."""
    parsed = parse_lines(load(spark, table_dir, "flow_lines"))
    parsed.filter(~F.col("_ok")).select("file_name", "line_no", "line") \
        .write.mode("overwrite").parquet(fresh_dir(spark, "flow_quarantine"))
    return parsed.filter("_ok").select(*PARSED_COLUMNS)


def filter_field_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines with exactly eleven fields, returned as stored."""
    lines = load(spark, table_dir, "flow_lines")
    return lines.filter(_shape(ELEVEN_FIELDS)).select("file_name", "line_no", "line")


def good_traffic(df: DataFrame) -> DataFrame:
    """Add ``_ok`` (eleven fields, fields 6 to 9 ASCII digits) and the four measures."""
    f = with_fields(df.withColumn("_ok", _shape(MEASURES_DIGITS)))
    return f.select("*", _f(1).alias("phone"),
                    *[_f(i).try_cast("long").alias(n) for i, n in
                      zip(range(6, 10), ["up_packets", "down_packets", "up_bytes", "down_bytes"])])


def flow_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per phone: 64-bit sums of up/down packets and bytes over good lines.

    Bad lines are quarantined with file name and line number; totals are also written as
    tab-separated text ordered by phone.
    """
    lines = good_traffic(load(spark, table_dir, "flow_lines"))
    out = fresh_dir(spark, "flow_totals")
    lines.filter(~F.col("_ok")).select("file_name", "line_no").write.mode("overwrite").parquet(f"{out}/quarantine")
    totals = (lines.filter("_ok").groupBy("phone")
              .agg(*[F.sum(c).alias(c) for c in ["up_packets", "down_packets", "up_bytes", "down_bytes"]])
              ).checkpoint(eager=True)
    write_delimited(totals, f"{out}/totals", order_by=["phone"])
    return totals


def make_rowkey(spark: SparkSession, table_dir: str) -> DataFrame:
    """Salted, time-reversed row keys: ``bucket_phone_reversedTime`` with bucket = phone mod 16."""
    lines = load(spark, table_dir, "flow_lines").filter(_shape(KEYABLE))
    f = with_fields(lines)
    return f.select("file_name", "line_no", salted_time_key(_f(1), F.trim(_f(0)), 16).alias("rowkey"))


_FIELDS_SQL = r"""
WITH n0 AS (SELECT *, CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS a FROM flow_lines),
n1 AS (SELECT *, CASE WHEN ends_with(a, chr(13)) THEN substr(a, 1, length(a) - 1) ELSE a END AS norm FROM n0),
n2 AS (SELECT *, regexp_replace(norm, '\t+$', '') AS trimmed FROM n1)
SELECT *, CASE WHEN trimmed = '' AND norm <> '' THEN []::VARCHAR[] ELSE string_split(trimmed, chr(9)) END AS f FROM n2
"""

FILTER_FIELD_COUNT_SQL = f"SELECT file_name, line_no, line FROM ({_FIELDS_SQL}) WHERE len(f) = 11"

_DIG = "regexp_matches(coalesce({c}, ''), '^[0-9]+$')"

FLOW_TOTALS_SQL = f"""
SELECT f[2] AS phone, CAST(sum(CAST(f[7] AS BIGINT)) AS BIGINT) AS up_packets,
       CAST(sum(CAST(f[8] AS BIGINT)) AS BIGINT) AS down_packets, CAST(sum(CAST(f[9] AS BIGINT)) AS BIGINT) AS up_bytes,
       CAST(sum(CAST(f[10] AS BIGINT)) AS BIGINT) AS down_bytes
FROM ({_FIELDS_SQL})
WHERE len(f) = 11 AND {_DIG.format(c='f[7]')} AND {_DIG.format(c='f[8]')} AND {_DIG.format(c='f[9]')}
  AND {_DIG.format(c='f[10]')}
GROUP BY f[2]
"""

PARSE_FLOW_LINES_SQL = f"""
SELECT file_name, line_no, CAST(trim(f[1]) AS BIGINT) AS ts_ms, f[2] AS phone, f[3] AS access, f[4] AS ip,
       f[5] AS host, f[6] AS category, CAST(f[7] AS BIGINT) AS up_packets, CAST(f[8] AS BIGINT) AS down_packets,
       CAST(f[9] AS BIGINT) AS up_bytes, CAST(f[10] AS BIGINT) AS down_bytes, CAST(f[11] AS INTEGER) AS status
FROM ({_FIELDS_SQL})
WHERE len(f) = 11 AND {_DIG.format(c='trim(f[1])')} AND {_DIG.format(c='f[7]')} AND {_DIG.format(c='f[8]')}
  AND {_DIG.format(c='f[9]')} AND {_DIG.format(c='f[10]')} AND {_DIG.format(c='f[11]')}
  AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[10] AS BIGINT) IS NOT NULL AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
"""

MAKE_ROWKEY_SQL = f"""
SELECT file_name, line_no,
       lpad(CAST(CAST(f[2] AS DECIMAL(38,0)) % 16 AS VARCHAR), 2, '0') || '_' || f[2] || '_'
       || lpad(CAST(9999999999999 - CAST(trim(f[1]) AS DECIMAL(38,0)) AS VARCHAR), 13, '0') AS rowkey
FROM ({_FIELDS_SQL})
WHERE len(f) = 11 AND {_DIG.format(c='f[2]')} AND {_DIG.format(c='trim(f[1])')}
"""


def flow_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Traffic lines that do not parse, with the reason: ``fields`` (not eleven fields) or
    ``values`` (a numeric field is not digits or out of range)."""
    parsed = parse_lines(load(spark, table_dir, "flow_lines"))
    reason = F.when(~_shape(ELEVEN_FIELDS), "fields").otherwise("values")
    return parsed.filter(~F.col("_ok")).select("file_name", "line_no", "line", reason.alias("reason"))


FLOW_QUARANTINE_SQL = f"""
WITH p AS ({PARSE_FLOW_LINES_SQL})
SELECT a.file_name, a.line_no, a.line, CASE WHEN len(a.f) = 11 THEN 'values' ELSE 'fields' END AS reason
FROM ({_FIELDS_SQL}) a ANTI JOIN p ON a.file_name = p.file_name AND a.line_no = p.line_no
"""


def site_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per web host: clicks from the search log, page views from the message log (a resent record counts once) and
    bytes from the phone traffic.  Each log is summed on its own, so none multiplies another."""
    clicks = load(spark, table_dir, "search_log").select(F.substring_index("url", "/", 1).alias("host"))
    views = (load(spark, table_dir, "messages").filter(F.col("topic") == "page_views")
             .select(F.get(F.split("value", "\t", -1), 3).alias("host"), "producer_id", "producer_seq").distinct())
    traffic = good_traffic(load(spark, table_dir, "flow_lines")).filter("_ok").select(_f(4).alias("host"), "up_bytes", "down_bytes")
    none = F.lit(0).cast("long")
    parts = [clicks.groupBy("host").agg(F.count("*").alias("clicks"), none.alias("page_views"), none.alias("up_bytes"), none.alias("down_bytes")),
             views.groupBy("host").agg(none.alias("clicks"), F.count("*").alias("page_views"), none.alias("up_bytes"), none.alias("down_bytes")),
             traffic.groupBy("host").agg(none.alias("clicks"), none.alias("page_views"), F.sum("up_bytes").alias("up_bytes"),
                                         F.sum("down_bytes").alias("down_bytes"))]
    together = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("host") != "")
    return together.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("clicks", "page_views", "up_bytes", "down_bytes")])


SITE_ACTIVITY_SQL = f"""
WITH c AS (SELECT split_part(url, '/', 1) AS host, count(*) AS n FROM search_log GROUP BY 1),
v AS (SELECT host, count(*) AS n FROM (SELECT DISTINCT string_split(value, chr(9))[4] AS host, producer_id, producer_seq
                                       FROM messages WHERE topic = 'page_views') GROUP BY host),
t AS (SELECT f[5] AS host, sum(CAST(f[9] AS BIGINT)) AS up, sum(CAST(f[10] AS BIGINT)) AS down FROM ({_FIELDS_SQL})
      WHERE len(f) = 11 AND {_DIG.format(c='f[7]')} AND {_DIG.format(c='f[8]')} AND {_DIG.format(c='f[9]')}
        AND {_DIG.format(c='f[10]')} GROUP BY f[5])
SELECT host, coalesce(c.n, 0) AS clicks, coalesce(v.n, 0) AS page_views, CAST(coalesce(t.up, 0) AS BIGINT) AS up_bytes,
       CAST(coalesce(t.down, 0) AS BIGINT) AS down_bytes
FROM c FULL JOIN v USING (host) FULL JOIN t USING (host) WHERE host <> ''
"""
