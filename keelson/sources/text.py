"""Line-oriented text: reading files and folders, writing sorted and partitioned text outputs.

Writers lay out outputs the way sorted job outputs are consumed: part files are range-partitioned
on the sort key and sorted inside, so reading part files in name order gives key order, and no
single task has to hold the whole output.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.text import split_fields, strip_bom_cr

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path)


def _relative_path(file_path: Column, root: str, encoded: bool = True) -> Column:
    """Path of a file relative to ``root``; ``_metadata.file_path`` is an ``encoded`` URI."""
    root_plain = _strip_scheme(root if "://" in root or root.startswith("file:") else os.path.abspath(root))
    root_plain = root_plain.rstrip("/")
    plain = F.regexp_replace(file_path, _SCHEME, "")
    if encoded:  # a plus sign stands for itself in a path
        plain = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, len(root_plain) + 2, 1 << 30)


def read_lines(spark: SparkSession, path: str, whole_files: bool = True) -> DataFrame:
    """One row per line of every file below ``path``: ``file_name, line_no, line``.

    ``file_name`` is relative to ``path``, ``line_no`` counts from 0 within each file, and
    ``line`` loses one leading byte-order mark and one trailing carriage return.  Lines end only
    at ``\\n``.

    ``whole_files=True`` reads each file whole in one task: cheapest for many small files.
    ``whole_files=False`` lets large files split across tasks; line numbers then come from the
    order (file, split start, row within the split), numbered by a range-partitioned ordinal.
    """
    if not whole_files:
        return _read_lines_split(spark, path)
    raw = (spark.read.option("recursiveFileLookup", "true")
           .text(path, wholetext=True)
           .select(_relative_path(F.col("_metadata.file_path"), path).alias("file_name"),
                   F.col("value")))
    # A final "\n" ends the last line rather than starting an empty one; an empty file has no lines.
    body = F.regexp_replace("value", "\n\\z", "")
    parts = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return (raw.select("file_name", F.posexplode(parts).alias("line_no", "line"))
               .select("file_name", F.col("line_no").cast("long"), strip_bom_cr("line").alias("line")))


def _read_lines_split(spark: SparkSession, path: str) -> DataFrame:
    from keelson.operators.ranking import ordinal

    rows = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(_relative_path(F.col("_metadata.file_path"), path).alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_blk"),
                    F.monotonically_increasing_id().alias("_row"),
                    strip_bom_cr("value").alias("line")))
    numbered = ordinal(rows, ["_blk", "_row"], ["file_name"], "line_no", start=0)
    return numbered.select("file_name", "line_no", "line")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files below ``path`` as ``line`` (split only at ``\\n``), files split freely."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
            .select(strip_bom_cr("value").alias("line")))


def read_delimited(spark: SparkSession, path: str, sep: str, fields: dict[int, tuple[str, str]],
                   on_bad: str = "fail") -> DataFrame:
    """Split each line on ``sep`` and cast chosen 0-based positions.

    ``fields`` maps position to ``(name, spark type)``.  There is no quoting and no header.  With
    ``on_bad="drop"`` lines that are too short or fail a cast are dropped; with ``"fail"`` a line
    too short for any field raises, whichever fields are used, and so does a bad field that is used
    (ANSI casts).
    """
    lines = read_text(spark, path)
    return parse_delimited(lines, "line", sep, fields, on_bad)


def parse_delimited(df: DataFrame, col: str, sep: str, fields: dict[int, tuple[str, str]],
                    on_bad: str = "fail") -> DataFrame:
    parts = split_fields(col, sep)
    staged = df.withColumn("_parts", parts)
    if on_bad == "fail" and fields:  # a filter stays when columns are pruned
        short = F.concat(F.lit(f"fewer than {max(fields) + 1} fields: "), F.col(col))
        staged = staged.filter(F.when(F.size("_parts") > max(fields), F.lit(True)).otherwise(F.raise_error(short).cast("boolean")))
    cols = []
    checks = []
    for pos, (name, typ) in sorted(fields.items()):
        raw = F.get(F.col("_parts"), pos)
        if on_bad == "drop":
            val = raw if typ == "string" else raw.try_cast(typ)
            checks.append(val.isNotNull())
        else:
            val = raw if typ == "string" else raw.cast(typ)
        cols.append(val.alias(name))
    out = staged.select(*cols)
    if on_bad == "drop" and checks:
        cond = checks[0]
        for c in checks[1:]:
            cond = cond & c
        staged = staged.select(*cols, cond.alias("_ok"))
        out = staged.filter("_ok").drop("_ok")
    return out


def to_line(cols: Sequence, sep: str = "\t") -> Column:
    """Join columns as text with ``sep``; NULL becomes the empty string, never a dropped field."""
    return F.concat_ws(sep, *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
                              for c in cols])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", order_by: Sequence = (),
                    files: int | None = None, columns: Sequence | None = None) -> None:
    """Replace ``path`` with ``sep``-separated lines, part files in ``order_by`` order."""
    cols = list(columns or df.columns)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    staged = df
    if order and files == 1:
        # One output file: one task sorts it; no range boundaries to sample.
        staged = staged.repartition(1).sortWithinPartitions(*order)
    elif order:
        n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged = staged.repartitionByRange(n, *order).sortWithinPartitions(*order)
    elif files:
        staged = staged.repartition(files)
    staged.select(to_line(cols, sep).alias("value")).write.mode("overwrite").text(path)


def bucket_of(keys: Sequence[str], n: int) -> Column:
    """Stable bucket ``0..n-1`` of a key: equal keys always get the same bucket, run after run."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")


def write_partitioned(df: DataFrame, path: str, part_col: str, order_by: Sequence = (),
                      sep: str = "\t", columns: Sequence | None = None) -> None:
    """Write one output folder per value of ``part_col`` (``part_col=v``), each sorted by ``order_by``.

    Rows are range-partitioned on ``(part_col, order_by)``, so a large output is spread over
    several tasks whose part files, read in name order, are in key order.
    """
    cols = [c for c in (columns or df.columns) if c != part_col]
    order = [F.col(part_col)] + [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
       .select(F.col(part_col), to_line(cols, sep).alias("value"))
       .write.mode("overwrite").partitionBy(part_col).text(path))


def write_hash_partitioned(df: DataFrame, path: str, keys: Sequence[str], n: int,
                           bucket_col: str = "bucket", order_by: Sequence = ()) -> DataFrame:
    """Write ``n`` outputs so that equal keys land in the same one; returns rows with the bucket."""
    with_bucket = df.withColumn(bucket_col, bucket_of(keys, n))
    write_partitioned(with_bucket, path, bucket_col, order_by or keys)
    return with_bucket


def write_routed(df: DataFrame, path: str, route: Column, route_col: str = "route",
                 order_by: Sequence = ()) -> DataFrame:
    """Write each row to the output its ``route`` expression picks; returns rows with the route."""
    routed = df.withColumn(route_col, route)
    write_partitioned(routed, path, route_col, order_by)
    return routed


def merge_small_files(spark: SparkSession, src: str, dst: str, files: int) -> DataFrame:
    """Concatenate all text files below ``src`` into exactly ``files`` outputs under ``dst``.

    Every line is kept (byte-order marks and carriage returns removed); line order across the
    merged outputs is not kept.  Returns the lines read back from ``dst``.
    """
    lines = read_text(spark, src)
    lines.repartition(files).write.mode("overwrite").text(dst)
    return spark.read.option("lineSep", "\n").text(dst).select(F.col("value").alias("line"))


def file_inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``file_name`` (relative to ``path``) and ``bytes`` of every file; contents are never read."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path)
    return files.select(_relative_path(F.col("path"), path, encoded=False).alias("file_name"),
                        F.col("length").cast("long").alias("bytes"))


LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                            T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])
