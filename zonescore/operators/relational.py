"""Deduplication, global numbering and attaching one-row statistics.

Deduplication keeps one whole row per key with ``row_number() == 1``.
Spark plans that as a partial ``WindowGroupLimit`` before the shuffle, so a
key that holds a large share of all rows is cut to one row per input
partition before it moves: a hot key never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (which must spell out NULL order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .filter(F.col("_pick") == 1)
              .drop("_pick"))


def latest_per_key(df: DataFrame, key: str, ts: str = "inserted_at", tie: str = "id") -> DataFrame:
    """Newest row per key: NULL time counts as newest, ties go to the highest ``tie``."""
    return keep_first_per_key(df, [key], [F.col(ts).desc_nulls_first(), F.col(tie).desc_nulls_last()])


def earliest_per_key(df: DataFrame, key: str, ts: str = "inserted_at", tie: str = "id") -> DataFrame:
    """Oldest row per key: NULL time counts as newest, ties go to the lowest ``tie``."""
    return keep_first_per_key(df, [key], [F.col(ts).asc_nulls_last(), F.col(tie).asc_nulls_last()])


def global_row_number(df: DataFrame, order: Sequence[Column], buckets: Sequence[tuple[Column, bool]],
                      out: str = "index", broadcast_offsets: bool = False,
                      within: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..N in ``order`` without moving them all to one task.

    ``buckets`` is a coarsening of the order: (expression, descending) pairs
    whose values never decrease (or, for descending ones, never increase)
    along ``order``.  Each bucket is numbered within its own task; bucket
    sizes are counted, turned into running offsets over that small table and
    added back.  ``order`` must be total (end it with a unique column) for
    the numbering to be deterministic.  With ``within`` the numbering
    restarts at 1 in every group of those columns.
    """
    within = list(within)
    names = [f"_bucket{i}" for i in range(len(buckets))]
    b = df
    for name, (expr, _) in zip(names, buckets):
        b = b.withColumn(name, expr)
    bucket_order = [F.col(n).desc_nulls_last() if desc else F.col(n).asc_nulls_first()
                    for n, (_, desc) in zip(names, buckets)]
    running = Window.partitionBy(*within).orderBy(*bucket_order) if within else Window.orderBy(*bucket_order)
    offsets = (b.groupBy(*within, *names).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_offset", F.coalesce(
                    F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .drop("_n"))
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    local = F.row_number().over(Window.partitionBy(*within, *names).orderBy(*order))
    return (b.withColumn("_local", local)
             .join(offsets, within + names)
             .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
             .drop(*names, "_local", "_offset"))


def dense_index(df: DataFrame, key: str, out: str = "index", prefix_len: int = 7,
                within: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..N in ascending ``key`` order (``key`` unique, non-NULL).

    Buckets are the first ``prefix_len`` characters of the key, an
    order-preserving function.  For grid cell ids the default prefix groups
    16 grid columns, so the number of buckets is bounded by the grid's
    extent (a few thousand for the whole Earth) and the offsets table is
    broadcast safely.
    """
    return global_row_number(df, [F.col(key).asc()], [(F.substring(F.col(key), 1, prefix_len), False)],
                             out, broadcast_offsets=not within, within=within)


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach per-group statistics (one row per ``by`` group) to every row.

    With no ``by`` the statistics are a single global row, broadcast.  With
    groups the join is an ordinary equi-join that adaptive execution
    broadcasts when the statistics table turns out small.
    """
    if not by:
        return attach_row(df, stats)
    return df.join(stats, list(by))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row statistics table to every row.

    ``one_row`` is a global aggregate, so it has exactly one row and is
    broadcast; the join has no condition and keeps the left side's
    partitioning.
    """
    return df.crossJoin(F.broadcast(one_row))
