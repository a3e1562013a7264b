"""Exact ranks over large tables without sorting all rows in one task."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.session import written


def share_borders(df: DataFrame, column: str, parts: int) -> list[Any]:
    """For s = 1 .. ``parts`` - 1, the smallest value with at least s / ``parts`` of all rows strictly below it.

    None where no value has that many rows below. Distinct values are counted,
    dealt out by ranges and written; the rows before a value are then those of
    the earlier ranges and of the smaller values in its own range. Only one
    row per range is ever gathered in one place.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = written(counts.repartitionByRange("value").select("value", "n", F.spark_partition_id().alias("range")), "value-ranges")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.sum("n").alias("rows")).collect()
    total, before, starts = 0, 0, []
    for size in sorted(sizes, key=lambda r: r["range"]):
        starts.append((size["range"], before))
        before += size["rows"]
    total = before
    if not total:
        return [None] * (parts - 1)
    starts = df.sparkSession.createDataFrame(starts, "range int, before long")
    inside = F.coalesce(F.sum("n").over(earlier.partitionBy("range").orderBy("value")), F.lit(0))
    below = ranges.join(F.broadcast(starts), "range").select("value", (F.col("before") + inside).alias("below"))
    return list(below.agg(*[F.min(F.when(F.col("below") * parts >= s * total, F.col("value"))) for s in range(1, parts)]).first())
