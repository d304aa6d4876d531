"""Ordinal positions ('position' columns) computed without funnelling a table into one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single partition. Here
the rows are range-partitioned and sorted instead (a distributed sort); each row then knows
its partition and its place inside it from ``monotonically_increasing_id``, and a table with
one row per partition (its row count) turns those into global offsets. That table is bounded
by the number of partitions, so broadcasting it is safe at any data size.

The sorted, numbered rows are checkpointed to the shared checkpoint folder before they are
counted. Range partitioning samples its input to pick partition bounds; without the
checkpoint the counting branch could re-sample and pick other bounds than the numbering
branch, and positions would no longer line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order``, which must be a total order over the rows.

    Callers end ``order`` with a unique key (usually the station name) so ties are broken
    the same way on every run.
    """
    shared_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = numbered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("int"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def with_position_in_groups(df: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """1-based position within each group, for a small number of large groups (such as bands).

    Positions are taken over the whole table ordered by group first, then shifted so each
    group starts at 1. The shift table has one row per group.
    """
    ranked = with_position(df, [F.asc(g) for g in groups] + order, "_global")
    starts = ranked.groupBy(*groups).agg(F.min("_global").alias("_start"))
    return (
        ranked.join(F.broadcast(starts), groups)
        .withColumn(name, (F.col("_global") - F.col("_start") + F.lit(1)).cast("int"))
        .drop("_global", "_start")
    )


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group, for many groups of bounded size (such as stations)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
