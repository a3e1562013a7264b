"""Small relational operators the jobs are built from.

Each is a thin, named composition of DataFrame calls so that pipelines read
as the business steps they perform.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, exprs: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Select and alias columns; a source column may appear under several names."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in exprs])


def derive_columns(df: DataFrame, levels: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Add or replace columns; each mapping sees the columns made by the earlier ones."""
    for level in levels:
        df = df.withColumns(dict(level))
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def constant_column(df: DataFrame, name: str, value: object) -> DataFrame:
    """Append a literal column."""
    return df.withColumn(name, F.lit(value))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not NULL."""
    return df.filter(F.col(col).isNotNull())


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    return df.toDF(*names)


def group_sum(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Sum of ``col`` per key; NULL values are skipped and a NULL key is its own group."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or f"sum({col})"))


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of a projection."""
    return df.select(*cols).distinct()


def distinct_list(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row holding the sorted distinct non-NULL values of ``col``.

    The values are reduced to distinct ones by a shuffle aggregation first, so
    the single list only ever holds each value once. Meant for low-cardinality
    keys such as department codes.
    """
    distinct = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return distinct.agg(F.sort_array(F.collect_list(col)).alias(name))


def reduce_by_key(pairs: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Sum of integer values per key, combined map-side before the shuffle."""
    return pairs.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def is_empty(df: DataFrame, name: str = "is_empty") -> DataFrame:
    """One row: true when ``df`` has no row. Reads at most one row."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias(name))


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a distributed top-n)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their 1-based rank.

    The ordering must be total (break ties on a unique column). Spark plans
    ``orderBy().limit(k)`` as a per-partition top-k merged into one, so only k
    rows per partition move.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def counts_side_by_side(named: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the row count of each DataFrame as a column, from a single job.

    The inputs are tagged and unioned, then counted with conditional sums, so
    no join is needed to place the counts side by side.
    """
    tagged = None
    for name, df in named.items():
        part = df.select(F.lit(name).alias("_src"))
        tagged = part if tagged is None else tagged.unionAll(part)
    return tagged.agg(
        *[F.sum(F.when(F.col("_src") == F.lit(name), 1).otherwise(0)).cast("bigint").alias(name) for name in named]
    )
