"""Column builders for splitting, normalising and tokenising text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search analyser: after lower-casing, every Han character is a token on its own and every
# maximal run of other letters and digits (Unicode L and N) is a token (Java regex syntax).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

_BOM = "﻿"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom_cr(c) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return (one regex pass)."""
    return F.regexp_replace(_col(c), "^" + _BOM + "|\r\\z", "")


def split_fields(c, sep: str) -> Column:
    """Split on a literal separator the way line-oriented jobs do.

    Inner and leading empty parts are kept, trailing empty parts are dropped; an empty text
    gives one empty part and a text made only of separators gives no parts.  NULL stays NULL.
    """
    c = _col(c)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    parts = F.split(trimmed, esc, -1)
    return F.when((trimmed == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>")).otherwise(parts)


def field(parts, i: int) -> Column:
    """0-based element of a parts array, NULL when absent."""
    return F.get(_col(parts), i)


def tokens(c) -> Column:
    """Search tokens of a text: lower-cased Han characters and letter/digit runs."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)


def is_ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits (NULL text gives false)."""
    return F.coalesce(_col(c).rlike("^[0-9]+\\z"), F.lit(False))


def is_ascii_integer(c) -> Column:
    """ASCII digits with an optional leading minus sign."""
    return F.coalesce(_col(c).rlike("^-?[0-9]+\\z"), F.lit(False))


def hour_of_day(c) -> Column:
    """Integer value of the first two characters when both are ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{2}"), F.substring(c, 1, 2).cast("int"))


def wildcard_to_like(pattern: str) -> str:
    """Translate a ``*``/``?`` wildcard into a LIKE pattern with ``\\`` as escape."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def lines_of(c) -> Column:
    """Lines of a text split at ``\\n``; NULL text gives no lines."""
    return F.split(_col(c), "\n", -1)


def digits_at_most(limit: int) -> str:
    """Regex for ASCII digit strings whose value is at most ``limit`` (leading zeros allowed).

    Built from the digits of ``limit``: any shorter significant part, or the same length and,
    at the first differing digit, a smaller one.
    """
    top = str(limit)
    n = len(top)
    alts = [f"[0-9]{{1,{n - 1}}}"] if n > 1 else []
    for i, d in enumerate(top):
        if d != "0":
            lower = "0" if d == "1" else f"[0-{int(d) - 1}]"
            rest = f"[0-9]{{{n - i - 1}}}" if n - i - 1 else ""
            if i == 0 and n > 1:
                lower = "[1-9]" if d == "1" else f"[1-{int(d) - 1}]"
                if d == "1":
                    continue
            alts.append(top[:i] + lower + rest)
    alts.append(top)
    return "0*(?:" + "|".join(alts) + ")"
