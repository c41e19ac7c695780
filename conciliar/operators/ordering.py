"""Positions in a total order without sending every row to one task.

``row_number()`` over a window with no partition moves the whole input into
a single task. Here the rows are range-partitioned and sorted instead, so
every task holds one contiguous slice of the order. The sorted slices are
checkpointed to the shared checkpoint folder, which fixes them even if an
executor is lost and the stage reruns; each row's place inside its slice
then comes from ``monotonically_increasing_id`` and the rows before it
from a table with one row per slice and group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_position(df: DataFrame, order: list[Column], name: str = "posicao", group: list[str] | None = None) -> DataFrame:
    """``df`` with a 1-based position by ``order``, optionally restarted per ``group``.

    ``order`` must be a total order (end it with a unique key). With
    ``group``, the position counts within each group; ``group`` must be a
    prefix of ``order`` so a group is one contiguous run of the order.
    """
    sorted_ = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = sorted_.withColumn("_mid", mid).withColumn("_slice", F.shiftright(F.col("_mid"), _SLICE_BITS))
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_slice"), _SLICE_BITS))
    # Rows before each slice, or before each group's part of a slice. A group that
    # spans many slices has a part in each, so no task meets more of it than a slice.
    part = ["_slice", *(group or [])]
    sizes = tagged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_off"))
    same = [tagged[c].eqNullSafe(offsets[c]) for c in part]
    placed = tagged.join(offsets, reduce(Column.__and__, same)).select(tagged["*"], offsets["_off"])
    position = (F.col("_off") + F.col("_local") + 1).cast("long")
    return placed.withColumn(name, position).drop("_mid", "_slice", "_local", "_off")


def top_position(df: DataFrame, order: list[Column], n: int, name: str = "posicao") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based position.

    Each task keeps its own top ``n`` before anything moves, so only
    ``n`` rows per task cross the network and the final window sees at most
    ``n`` rows per task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
