"""Row-key builders that spread hot key ranges (salting, reversal, fixed-width encoding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def salt_bucket(id_digits, buckets: int) -> Column:
    """Bucket of a numeric id: its value modulo ``buckets`` (deterministic, so retries agree)."""
    return F.pmod(_col(id_digits).try_cast("decimal(38,0)"), F.lit(buckets)).cast("int")


def salted_time_key(id_digits, ts_digits, buckets: int = 16, ts_width: int = 13,
                    ts_max: int = 9999999999999) -> Column:
    """``bucket_id_reversedTime``: the bucket spreads one busy id over ``buckets`` key ranges and the
    reversed time puts the newest records of an id first."""
    width = len(str(buckets - 1))
    bucket = F.lpad(salt_bucket(id_digits, buckets).cast("string"), width, "0")
    rev = (F.lit(ts_max).cast("decimal(38,0)") - _col(ts_digits).try_cast("decimal(38,0)")).cast("string")
    return F.concat(bucket, F.lit("_"), _col(id_digits), F.lit("_"), F.lpad(rev, ts_width, "0"))


def composite_key(*cols, sep: str = "_") -> Column:
    """Fields joined by ``sep`` (NULL fields become empty)."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def hashed_prefix_key(c, prefix_len: int = 4, sep: str = "_") -> Column:
    """Key prefixed by the first hex digits of its MD5, spreading sequential keys uniformly."""
    c = _col(c).cast("string")
    return F.concat(F.substring(F.md5(c), 1, prefix_len), F.lit(sep), c)
