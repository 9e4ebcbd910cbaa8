"""Report-line formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_report(cols: Sequence[str], labels: Sequence[str] = (), units: Sequence[str] = (), sep: str = "\t") -> Column:
    """One line per row: ``label + value + unit`` for each column, joined by ``sep``.

    NULL values become empty text first, because ``concat_ws`` would otherwise drop the field.
    """
    labels = list(labels) or [""] * len(cols)
    units = list(units) or [""] * len(cols)
    parts = [F.concat(F.lit(lab), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(u))
             for lab, c, u in zip(labels, cols, units)]
    return F.concat_ws(sep, *parts)
