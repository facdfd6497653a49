"""Ranks over any number of rows without a window that gathers them in one task.

``Window.orderBy`` without ``partitionBy``, or with a key that many rows share,
moves all these rows into one task.  Instead the rows are range-partitioned on
the order (Spark samples it to pick balanced boundaries) and sorted within each
range.  A row's place in its range then comes from the row itself, and only the
row counts of the ranges, one row per range and group, are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

# monotonically_increasing_id() keeps the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def _placed(df: DataFrame, keys: list[str | Column], partitions: int | None) -> DataFrame:
    """``df`` sorted over all partitions, with _part and _place; stored once, so every use sees the same ranges."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    return checkpointed(ranged.withColumn("_id", F.monotonically_increasing_id())).withColumn(
        "_part", F.shiftright("_id", _PLACE_BITS)).withColumn("_place", F.col("_id") % (1 << _PLACE_BITS)).drop("_id")


def global_rank(df: DataFrame, key: str, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based rank of ``key`` in ascending (binary) order; ``key`` must be unique."""
    return rank_by(df, [key], out, partitions)


def rank_by(df: DataFrame, order: list[str | Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based rank in the given order; equal rows get consecutive ranks."""
    placed = _placed(df, order, partitions)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per range.
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        out, (F.col("_offset") + F.col("_place") + 1).cast("bigint")).drop("_part", "_place", "_offset")


def rank_in_groups(df: DataFrame, group: str, order: list[str], rank: str = "rank", size: str = "size",
                   partitions: int | None = None) -> DataFrame:
    """Add ``rank``, from 0 in ascending order within equal values of ``group``, and ``size``, the group's rows.

    Null is a group of its own, and nulls come first in the order.  A group may
    hold any share of the rows; equal rows are ranked in any order.
    """
    placed = _placed(df, [group, *order], partitions)
    same = Window.partitionBy(group)
    runs = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")).select(
        F.col(group).alias("_group"), F.col("_part").alias("_run"),
        (F.sum("_n").over(same.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_offset"),
        F.sum("_n").over(same).alias("_size"))
    found = placed.join(runs, (F.col("_part") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.withColumn(rank, F.col("_offset") + F.col("_place")).withColumn(size, F.col("_size")).drop(
        "_part", "_place", "_group", "_run", "_offset", "_size")
