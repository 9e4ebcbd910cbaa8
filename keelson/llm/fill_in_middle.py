"""Fill-in-the-middle transformation: a text's middle is moved to its end, so that a model learns to fill gaps.

A text is a row of units: runs of ASCII letters, and every other code point.  Cuts fall between units.  To find
them, the UTF-8 bytes are viewed as 64-bit words and eight bytes are classified at a time with plain arithmetic
(SWAR), which leaves the top bit of each byte that ends a unit.  Bit counts per word add up to the number of
units; a search in their running sum gives the word that holds a cut, and a multiplication its byte there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ALL = 2**64 - 1
EACH = ALL // 255  # a one in every byte
TOP = np.uint64(EACH * 0x80)


def unit_ends(raw: bytes) -> np.ndarray:
    """The bytes of ``raw`` as little-endian words in which the top bit of every unit's last byte is set, and no other."""
    words = np.frombuffer(raw + bytes(8 + -len(raw) % 8), "<u8")  # one word more, to look ahead
    continues = words & ~(words << np.uint64(1)) & TOP
    lower = (words | np.uint64(EACH * 0x20)) & ~TOP
    letter = (lower + np.uint64(EACH * (0x80 - ord("a")))) & ~(lower + np.uint64(EACH * (0x7F - ord("z")))) & ~words & TOP

    def next_byte(marks: np.ndarray) -> np.ndarray:
        return (marks[:-1] >> np.uint64(8)) | (marks[1:] << np.uint64(56))

    ends = TOP & ~next_byte(continues) & ~(letter[:-1] & next_byte(letter))
    if len(raw) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(raw) % 8)) - 1)
    return ends


def offset_after(ends: np.ndarray, total: np.ndarray, units: int) -> int:
    """Number of bytes in the first ``units`` units; ``total`` is the running sum of the units that end per word."""
    if not units:
        return 0
    at = int(np.searchsorted(total, units))
    rest = units - (int(total[at - 1]) if at else 0)
    # Byte i of the product counts the ends in bytes 0 to i; those that reach ``rest`` keep their top bit.
    counts = (int(ends[at]) >> 7) * EACH & ALL
    reached = ((counts | int(TOP)) - rest * EACH) & int(TOP)
    return 8 * at + 9 - reached.bit_count()


def cut(text: str, first: int, second: int) -> tuple[int, str, str, str]:
    """The number n of units of ``text`` and its three parts, cut after ``first % (n + 1)`` and ``second % (n + 1)``."""
    raw = text.encode()
    ends = unit_ends(raw)
    total = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(total[-1]) if len(total) else 0
    a, b = (offset_after(ends, total, units) for units in sorted((first % (n + 1), second % (n + 1))))
    return n, raw[:a].decode(), raw[a:b].decode(), raw[b:].decode()


def cut_all(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(list(map(cut, text, first.tolist(), second.tolist())), columns=["n", "prefix", "middle", "suffix"])


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: str = "1",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move the middle of ``percent`` percent of the texts to their end.

    Returns the id, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (code points) and ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` percent of the texts moved;
    * ``plain``: the text as it is, without lengths.

    Form and cuts follow from the SHA-256 of ``seed``, a colon and the id, so reruns agree and rows that repeat an
    id and text give the same output.  A text that is empty or contains a marker stays plain; a null text counts as
    empty; a null id counts as empty text; an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[h.alias(f"h{i}") for i, h in enumerate(numbers)])
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (F.col("h2") % 100 >= percent), "plain")
            .when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm"))
    parts_of = F.pandas_udf(cut_all, "n long, prefix string, middle string, suffix string")
    rows = rows.select("id", "text", form.alias("form"), parts_of("text", "h0", "h1").alias("part"))
    prefix, middle, suffix = (F.col("part")[name] for name in ("prefix", "middle", "suffix"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return rows.select(F.col("id").alias(id_col), F.col("part.n").alias("n"), "form",
                       F.when(moved, F.length(prefix)).cast("long").alias("prefix_chars"),
                       F.when(moved, F.length(middle)).cast("long").alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
