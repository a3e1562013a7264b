"""Joins: size-checked broadcast of dimension tables, lenient text keys, star joins.

A side is broadcast only after a cheap, bounded check proves its row count is
under a limit (``limit(n + 1).count()`` stops reading after n + 1 rows). Above
the limit the join stays a shuffle join, where adaptive execution can still
split skewed partitions or switch strategy from runtime sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.casts import lenient_bigint

# Largest dimension, in rows, that is shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when proven small."""
    return fact.join(checked_broadcast(dim, max_broadcast_rows), on, how)


def with_lenient_key(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add ``name``: the lenient 64-bit integer reading of the text key ``text_col``."""
    return df.withColumn(name, lenient_bigint(text_col))


def inner_join(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join by column name; the key appears once in the output."""
    return left.join(right, key, "inner")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Chain inner equi-joins of a fact table to several dimensions, in the given order."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out
