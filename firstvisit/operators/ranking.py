"""Positions in a global order, without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstvisit.sources.storage import shared_root


def with_positions(frame: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``frame`` with every row's 1-based position when sorted by ``order``, which must leave no ties.

    The rows are sorted by ranges, one range a partition, and kept in a
    checkpoint. A row's position is its place in its partition plus the rows
    of all partitions before it.
    """
    shared_root(frame.sparkSession)
    # The id holds the partition's number above 33 bits and the place in the partition below.
    placed = frame.orderBy(*order).withColumn(name, F.monotonically_increasing_id()).checkpoint()
    partition, place = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    # One number per partition.
    sizes = sorted((r[0], r[1]) for r in placed.groupBy(partition).count().collect())
    before, total = [], 0
    for number, size in sizes:
        before.append((number, total))
        total += size
    offsets = frame.sparkSession.createDataFrame(before, "_partition long, _before long")
    placed = placed.join(F.broadcast(offsets), partition == F.col("_partition"))
    return placed.withColumn(name, (place + F.col("_before") + 1).cast("int")).drop("_partition", "_before")
