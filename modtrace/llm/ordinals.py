"""Numbering rows in order, without sorting a whole table or group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import work_table

#: Bits that ``monotonically_increasing_id`` leaves for a partition's own rows.
_ROW_BITS = 33


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``: each row's place in its group, from 0, without gaps.

    Rows are dealt out in ranges of (group, order), so a group may span any number of tasks.
    What is counted per range is one row for each group in it.  ``group`` must not be NULL;
    among ``order``, NULL comes first.  Rows equal in all of them are numbered in any order.
    """
    keys = [group, *order]
    ranges = work_table(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("row_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row_id", _ROW_BITS).alias("part")
    counts = ranges.groupBy(group, part).agg(F.min("row_id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return (ranges.withColumn("part", part).join(starts, [group, "part"])
            .select(*df.columns, (F.col("row_id") - F.col("first") + F.col("start")).alias("position")))
