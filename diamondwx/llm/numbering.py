"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondwx.llm.stored import stored


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Rows with their ``place`` in their group (from 0) and the group's ``members``; stored.

    Rows are sorted over all tasks by ranges, so a group of any size is spread over them, and
    only the counts of each task's groups are added up. Nulls come first, and null is a group
    of its own. ``order`` should tell different rows apart; equal rows follow in any order.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The number of a task is in the upper bits of a row's number, and its rows are in order.
    spread = stored(ranges.withColumn("_row", F.monotonically_increasing_id()), name)
    task = F.shiftright("_row", 33).alias("_task")
    counts = spread.groupBy(F.col(group).alias("_group"), task).agg(F.min("_row").alias("_first"), F.count("*").alias("_own"))
    so_far = Window.partitionBy("_group").orderBy("_task")
    every_task = Window.partitionBy("_group")
    starts = counts.select(
        "_group",
        "_task",
        (F.sum("_own").over(so_far) - F.col("_own") - F.col("_first")).alias("_shift"),
        F.sum("_own").over(every_task).alias("members"),
    )
    of_group = F.col(group).eqNullSafe(F.col("_group"))
    return (
        spread.withColumn("_task", task)
        .join(starts.withColumnRenamed("_task", "_of_task"), of_group & (F.col("_task") == F.col("_of_task")))
        .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "members")
    )
