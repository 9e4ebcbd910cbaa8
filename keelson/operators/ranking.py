"""Rankings, top-k lists and positions in a total order.

* :func:`top_k_per_group` keeps the first ``k`` rows of every group.  Spark plans the filtered
  ``row_number`` as a partial ``WindowGroupLimit`` before the shuffle, so each task sends at most
  ``k`` rows per group and a group with millions of candidates never meets in one task whole.
* :func:`top_k` is a global ``ORDER BY ... LIMIT k`` (``TakeOrderedAndProject``) with a rank column.
* :func:`ordinal` numbers every row in a total order, globally or within groups, without a
  single-task window: rows are range-partitioned on the ordering (which splits a hot group over
  many tasks), numbered inside each partition, and shifted by the row counts of earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IDX_MASK = (1 << 33) - 1


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rnk") -> DataFrame:
    """First ``k`` rows of each group in ``order``; ties are cut by the order, never kept extra.

    ``order`` must be a total order within a group for the result to be deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rnk") -> DataFrame:
    """Global first ``k`` rows in ``order`` with a 1-based rank column."""
    limited = df.orderBy(*_cols(order)).limit(k)
    # At most k rows reach this window, so its single partition is bounded by k.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def ordinal(df: DataFrame, order: Sequence, partition_by: Sequence[str] = (), name: str = "pos",
            start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: consecutive positions in ``order`` (from ``start``), within ``partition_by``.

    Rows with equal ordering values get distinct, consecutive positions in an unspecified order.
    The ranged, numbered rows are checkpointed once (to ``spark.checkpoint.dir``) so that the
    per-partition counts and the rows come from the same materialised partitioning.
    """
    from keelson.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by)
    sort_cols = _cols(keys) + _cols(order)
    staged = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_ord_pid", F.spark_partition_id())
                .withColumn("_ord_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_IDX_MASK)))
                .checkpoint(eager=True))
    stats = staged.groupBy("_ord_pid", *keys).agg(F.count(F.lit(1)).alias("_ord_n"),
                                                   F.min("_ord_idx").alias("_ord_first"))
    w = Window.partitionBy(*keys).orderBy("_ord_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_ord_before", F.coalesce(F.sum("_ord_n").over(w), F.lit(0)))
    stats = stats.select("_ord_pid", *[F.col(c).alias(f"_ord_k_{i}") for i, c in enumerate(keys)],
                         "_ord_first", "_ord_before")
    cond = staged["_ord_pid"] == stats["_ord_pid"]
    for i, c in enumerate(keys):
        cond = cond & staged[c].eqNullSafe(stats[f"_ord_k_{i}"])
    if not keys:
        # One stats row per range partition: bounded by the partition count.
        stats = F.broadcast(stats)
    joined = staged.join(stats, cond, "inner")
    pos = F.col("_ord_idx") - F.col("_ord_first") + F.col("_ord_before") + F.lit(start)
    return (joined.withColumn(name, pos.cast("long"))
                  .drop("_ord_pid", "_ord_idx", "_ord_first", "_ord_before", "_ord_n",
                        *[f"_ord_k_{i}" for i in range(len(keys))]))


def sort_values(df: DataFrame, order: Sequence, name: str = "pos", block: int = 100_000) -> DataFrame:
    """Every row with its 1-based position in ``order``, for tables of nothing but ordering columns.

    Equal rows are counted before the shuffle, only the distinct ones are sorted, and each gives its
    copies back in blocks that are dealt out evenly.  So a value that makes up a large part of the
    table burdens no task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = running_sum(df.groupBy(*df.columns).agg(F.count("*").alias("_n")), {"_last": F.col("_n")}, order)
    starts = F.sequence(F.col("_last") - F.col("_n") + 1, F.col("_last"), F.lit(block).cast("long"))
    blocks = placed.withColumn("_from", F.explode(starts)).repartition(n, "_from")
    places = F.sequence("_from", F.least(F.col("_from") + (block - 1), F.col("_last")))
    return blocks.withColumn(name, F.explode(places)).select(name, *df.columns)


def paginate(df: DataFrame, order: Sequence, offset: int, size: int, name: str = "pos") -> DataFrame:
    """One page (``offset``, ``size``) of a total order, with 1-based positions in that order."""
    page = df.orderBy(*_cols(order)).offset(offset).limit(size) if offset else \
        df.orderBy(*_cols(order)).limit(size)
    return page.withColumn(name, (F.row_number().over(Window.orderBy(*_cols(order))) + offset).cast("long"))


def sort_by_key(df: DataFrame, key: str, ascending: bool = True, name: str = "pos") -> DataFrame:
    """Total order by ``key`` with 1-based positions (range-partitioned, no single-task sort)."""
    return ordinal(df, [F.asc(key) if ascending else F.desc(key)], name=name)


def collapse_ties(df: DataFrame, group: Sequence[str], measure: str, name: str) -> DataFrame:
    """One row per distinct ``measure`` in each group, keeping the greatest ``name``: how a ranking
    keyed by the measure alone behaves, where a later name overwrites an equal measure."""
    return df.groupBy(*group, measure).agg(F.max(name).alias(name))


def running_sum(df: DataFrame, values: dict[str, Column], order: Sequence, partition_by: Sequence[str] = (),
                partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` (name -> expression) in ``order`` within groups.

    Rows are range-partitioned on the ordering (a hot group spans many tasks), summed inside each
    range partition, and shifted by the totals of the group's earlier partitions (a table of one
    row per partition and group).  The ranged rows are checkpointed once so both parts see the
    same partitioning.
    """
    from keelson.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by)
    sort_cols = _cols(keys) + _cols(order)
    names = list(values)
    staged = (df.withColumns({f"_rs_v{i}": values[nm] for i, nm in enumerate(names)})
                .repartitionByRange(n, *sort_cols)
                .withColumn("_rs_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    w = Window.partitionBy("_rs_pid", *keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumns({f"_rs_l{i}": F.sum(f"_rs_v{i}").over(w) for i in range(len(names))})
    totals = staged.groupBy("_rs_pid", *keys).agg(*[F.sum(f"_rs_v{i}").alias(f"_rs_t{i}") for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy("_rs_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rs_pid", *[F.col(c).alias(f"_rs_k{j}") for j, c in enumerate(keys)],
                            *[F.coalesce(F.sum(f"_rs_t{i}").over(before), F.lit(0)).alias(f"_rs_o{i}")
                              for i in range(len(names))])
    cond = local["_rs_pid"] == offsets["_rs_pid"]
    for j, c in enumerate(keys):
        cond = cond & local[c].eqNullSafe(offsets[f"_rs_k{j}"])
    if not keys:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, cond, "inner")
    out = joined.withColumns({nm: F.col(f"_rs_l{i}") + F.col(f"_rs_o{i}") for i, nm in enumerate(names)})
    drop = ["_rs_pid"] + [f"_rs_{p}{i}" for p in "vlo" for i in range(len(names))] + [f"_rs_k{j}" for j in range(len(keys))]
    return out.drop(*drop)


def running_sum_and_low(df: DataFrame, value: Column, order: Sequence, partition_by: Sequence[str] = (),
                        partitions: int | None = None, prefix: str = "run") -> DataFrame:
    """Add ``<prefix>_sum`` (inclusive prefix sum of ``value``), ``<prefix>_low`` (lowest prefix sum
    so far, inclusive) and ``<prefix>_low_before`` (lowest prefix sum before this row, NULL on a
    group's first row), in ``order`` within groups.

    Same layout as :func:`running_sum`: each range partition contributes its total and its lowest
    local prefix, and a group's earlier partitions combine as ``(sum, low)`` pairs.
    """
    from keelson.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by)
    sort_cols = _cols(keys) + _cols(order)
    staged = (df.withColumn("_rl_v", value).repartitionByRange(n, *sort_cols)
                .withColumn("_rl_pid", F.spark_partition_id()).checkpoint(eager=True))
    w = Window.partitionBy("_rl_pid", *keys).orderBy(*_cols(order))
    inclusive = w.rowsBetween(Window.unboundedPreceding, 0)
    exclusive = w.rowsBetween(Window.unboundedPreceding, -1)
    local = (staged.withColumn("_rl_s", F.sum("_rl_v").over(inclusive))
                   .withColumn("_rl_m", F.min("_rl_s").over(inclusive))
                   .withColumn("_rl_mb", F.min("_rl_s").over(exclusive)))
    seg = local.groupBy("_rl_pid", *keys).agg(F.sum("_rl_v").alias("_rl_t"), F.min("_rl_s").alias("_rl_lo"))
    earlier = Window.partitionBy(*keys).orderBy("_rl_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_rl_before", F.coalesce(F.sum("_rl_t").over(earlier), F.lit(0)))
    seg = seg.withColumn("_rl_lowbefore", F.min(F.col("_rl_before") + F.col("_rl_lo")).over(earlier))
    offsets = seg.select("_rl_pid", *[F.col(c).alias(f"_rl_k{j}") for j, c in enumerate(keys)],
                         "_rl_before", "_rl_lowbefore")
    cond = local["_rl_pid"] == offsets["_rl_pid"]
    for j, c in enumerate(keys):
        cond = cond & local[c].eqNullSafe(offsets[f"_rl_k{j}"])
    if not keys:
        offsets = F.broadcast(offsets)
    j = local.join(offsets, cond, "inner")
    b, lb = F.col("_rl_before"), F.col("_rl_lowbefore")
    low = F.least(F.col("_rl_m") + b, F.coalesce(lb, F.col("_rl_m") + b))
    low_before = F.when(F.col("_rl_mb").isNull(), lb).otherwise(
        F.least(F.col("_rl_mb") + b, F.coalesce(lb, F.col("_rl_mb") + b)))
    out = j.withColumns({f"{prefix}_sum": F.col("_rl_s") + b, f"{prefix}_low": low, f"{prefix}_low_before": low_before})
    return out.drop("_rl_v", "_rl_pid", "_rl_s", "_rl_m", "_rl_mb", "_rl_before", "_rl_lowbefore",
                    *[f"_rl_k{i}" for i in range(len(keys))])


def with_next(df: DataFrame, columns: Sequence[str], order: Sequence[str], partition_by: Sequence[str], name: str = "next") -> DataFrame:
    """Add the struct ``name``: ``columns`` of the following row in ``order`` within its group (NULL on the last).

    Rows are range-partitioned on the ordering, so a busy group spans many tasks.  The last row of a group in one
    partition is followed by the group's first row in a later one.  ``order`` must tell the rows of a group apart.
    """
    from keelson.session import shared_dir

    shared_dir(df.sparkSession)
    keys = list(partition_by)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *keys, *order).withColumn("_nx_pid", F.spark_partition_id()).checkpoint(eager=True)
    row = F.struct(*columns)
    inside = staged.withColumn("_nx_in", F.lead(row).over(Window.partitionBy("_nx_pid", *keys).orderBy(*order)))
    firsts = staged.groupBy("_nx_pid", *keys).agg(F.min_by(row, F.struct(*order)).alias("_nx_first"))
    later = firsts.select(F.col("_nx_pid").alias("_nx_p"), *[F.col(c).alias(f"_nx_k{i}") for i, c in enumerate(keys)],
                          F.lead("_nx_first").over(Window.partitionBy(*keys).orderBy("_nx_pid")).alias("_nx_out"))
    same = inside["_nx_pid"] == later["_nx_p"]
    for i, c in enumerate(keys):
        same &= inside[c].eqNullSafe(later[f"_nx_k{i}"])
    return (inside.join(later.filter(F.col("_nx_out").isNotNull()), same & F.col("_nx_in").isNull(), "left")
            .select(*df.columns, F.coalesce("_nx_in", "_nx_out").alias(name)))


def running_last(df: DataFrame, values: dict[str, Column], order: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """Add for each of ``values`` (name -> expression) its newest non-null value so far, in ``order`` within groups.

    Laid out like :func:`running_sum`: every range partition carries its last values over to the group's later ones, so a
    busy group spans many tasks.
    """
    from keelson.session import shared_dir

    shared_dir(df.sparkSession)
    keys, names = list(partition_by), list(values)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.withColumns({f"_rn_v{i}": values[name] for i, name in enumerate(names)})
              .repartitionByRange(n, *keys, *order).withColumn("_rn_pid", F.spark_partition_id()).checkpoint(eager=True))
    so_far = Window.partitionBy("_rn_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = staged.withColumns({f"_rn_l{i}": F.last(f"_rn_v{i}", ignorenulls=True).over(so_far) for i in range(len(names))})
    at = F.struct(*order)
    ends = staged.groupBy("_rn_pid", *keys).agg(*[F.max_by(f"_rn_v{i}", F.when(F.col(f"_rn_v{i}").isNotNull(), at)).alias(f"_rn_e{i}")
                                                  for i in range(len(names))])
    before = Window.partitionBy(*keys).orderBy("_rn_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(F.col("_rn_pid").alias("_rn_p"), *[F.col(c).alias(f"_rn_k{i}") for i, c in enumerate(keys)],
                          *[F.last(f"_rn_e{i}", ignorenulls=True).over(before).alias(f"_rn_c{i}") for i in range(len(names))])
    same = inside["_rn_pid"] == carried["_rn_p"]
    for i, c in enumerate(keys):
        same &= inside[c].eqNullSafe(carried[f"_rn_k{i}"])
    return inside.join(carried, same).select(*df.columns, *[F.coalesce(f"_rn_l{i}", f"_rn_c{i}").alias(name) for i, name in enumerate(names)])
