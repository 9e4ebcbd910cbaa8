"""User code over records and groups, run as Arrow-batched pandas on the executors.

* :func:`flat_map_rows` - user code turns each record into zero or more records (``mapInPandas``).
* :func:`reduce_groups` - user code sees all values of one group, optionally ordered, batch by
  batch (``groupBy().applyInPandas``), so a group may be larger than a task's memory.
* :func:`merge_groups` - user code sums up parts of a group in any order and merges what it found, so the rows of one
  group are worked through by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each yielded dict becomes an output row."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for rec in batch.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


def flat_map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Vectorised form: ``fn`` maps one pandas batch to zero or more output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]],
                  schema: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to the batches of each group's rows, in the order of ``order_by`` when given.

    Spark sorts the rows, spilling to disk where needed.  One task works through a group; sum up with
    built-in functions first where most rows share a key.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(batches)

    if order_by:  # the grouping keeps an order that begins with its keys
        df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return df.groupBy(*keys).applyInPandas(run, schema)


def merge_groups(df: DataFrame, keys: Sequence[str], start: Callable[[pd.DataFrame], dict], merge: Callable[[pd.DataFrame], dict],
                 part_schema: str, finish: Callable[[dict], dict | None], schema: str, parts: int = 32) -> DataFrame:
    """Reduce each group by user code whose results can be merged.

    ``start`` sums up some rows of one group (values of ``part_schema``), ``merge`` makes one such result out of several,
    and ``finish`` turns a group's last one into its output row (values of ``schema``, or None for no row).
    Every batch of rows is summed up where it is read, and the results are merged in two steps, ``parts`` tasks a group
    first.  So no task reads all rows of a busy group.  Null keys form a group; an empty table has none.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    part_names = [f.strip().split(" ")[0] for f in part_schema.split(",")]
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [dict(start(rows), **{k: rows[k].iloc[0] for k in keys}) for _, rows in batch.groupby(keys, dropna=False, sort=False)]
            yield pd.DataFrame(found, columns=[*keys, *part_names])

    def merge_some(results: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([dict(merge(results), **{k: results[k].iloc[0] for k in keys})], columns=[*keys, *part_names])

    def merge_all(results: pd.DataFrame) -> pd.DataFrame:
        row = finish(merge(results))
        return pd.DataFrame([] if row is None else [dict(row, **{k: results[k].iloc[0] for k in keys})], columns=[*keys, *names])

    one = f"{key_schema}, {part_schema}"
    summed = df.mapInPandas(sum_up, one).withColumn("_part", F.monotonically_increasing_id() % parts)
    return (summed.groupBy(*keys, "_part").applyInPandas(merge_some, one)
            .groupBy(*keys).applyInPandas(merge_all, f"{key_schema}, {schema}"))
