"""Approximate summaries for whole-history reports: distinct counts, quantiles, heavy hitters.

All three are Spark's built-in aggregates, which merge partial sketches
map-side: HyperLogLog++, Greenwald-Khanna and a frequent-items summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-NULL values, as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(values: DataFrame, col: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability p with an approximate p-quantile of ``col``.

    The rank error is at most 1 / ``accuracy`` of the row count.
    """
    sketch = values.agg(F.percentile_approx(col, probabilities, accuracy).alias("_q"))
    return sketch.select(
        F.posexplode("_q").alias("_i", "value"),
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"),
    )


def frequent_items(values: DataFrame, col: str, k: int, tracked: int, estimate_name: str = "n_est") -> DataFrame:
    """Up to ``k`` frequent values of ``col`` with estimated counts, from summaries of ``tracked`` values per task."""
    top = values.agg(F.expr(f"approx_top_k({col}, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("top")).select(F.col("top.item").alias(col), F.col("top.count").alias(estimate_name))
