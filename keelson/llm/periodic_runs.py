"""Periodic runs: stretches of a text in which a phrase is repeated over and over.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, equal stretches alike; the name of a
stretch follows from the names of its halves.  Where a stretch occurs again within twice its length, and once more
at the same distance, its occurrences form an arithmetic progression, whose step is proposed as a period.  Proposals
are extended both ways as far as the period holds; those that reach the same run are one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def proposals(names: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of progressions among the words ``names``; every run of ``times`` (at least 4) periods has one.

    A stretch at least as long as a run's smallest period q occurs again after exactly q words.  With the shortest such
    stretch, under 2q words, the run's first word begins a progression of three.
    """
    n, length = len(names), 1
    while times * (length // 2 + 1) <= n:
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        if not same.any():
            return
        step = np.zeros(len(names), np.int64)
        step[order[:-1][same]] = (order[1:] - order[:-1])[same]
        at = np.flatnonzero((step > length // 2) & (step <= 2 * length))
        at = at[step[at + step[at]] == step[at]]
        if len(at):
            # Neighbours with the same step lie in the same run.
            fresh = np.ones(len(at), bool)
            fresh[1:] = (np.diff(at) > 1) | (np.diff(step[at]) != 0)
            yield at[fresh], step[at[fresh]]
        named = np.empty(len(names), np.int64)
        named[order] = np.concatenate([[0], np.cumsum(~same)])
        names = named[:-length] * len(names) + named[length:]
        length *= 2


def runs_of(words: list[bytes], least: int = 6, times: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least`` words and ``times`` periods, by start and period."""
    if len(words) < max(least, times):
        return []
    numbers: dict[bytes, int] = {}
    names = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    proposed = list(proposals(names, times))
    if not proposed:
        return []
    places, periods = map(np.concatenate, zip(*proposed))
    found = set()
    for period in np.unique(periods).tolist():
        # Words that differ from the one a period later, with one beyond either end.
        breaks = np.flatnonzero(np.concatenate([[True], names[:-period] != names[period:], [True]])) - 1
        after = np.searchsorted(breaks, places[periods == period])
        for start, stop in zip((breaks[after - 1] + 1).tolist(), (breaks[after] + period).tolist()):
            if stop - start >= max(least, times * period):
                found.add((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every stretch in which a text repeats itself, and the text with each of them cut to its first period.

    A run is a stretch of consecutive words with smallest period q (words q apart are identical), at least ``least``
    words and ``times`` (4 or more) periods long, that no neighbouring word extends.  Returns the id, ``runs`` (an
    array of ``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``: the words that no
    run contains after its first period, joined by single spaces.

    A text that is null, empty or without words has no runs and collapses to empty text.  Runs may overlap; where two
    begin at the same word, the shorter period comes first.  Repeated rows are treated alike; an empty table gives an
    empty result.
    """
    if times < 4:
        raise ValueError("runs of fewer than 4 periods are not found")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run_table(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = text.encode().split() if text else []
                runs = runs_of(words, least, times)
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                found.append(([dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(words).decode()))
            out = pd.DataFrame(found, columns=["runs", "collapsed"])
            out.insert(0, id_col, batch["id"].array)
            yield out

    return rows.mapInPandas(run_table, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, "
                                       "runs array<struct<start: long, length: long, period: long>>, collapsed string")
