"""Versioned rows: keep the current version of every key, or one copy of repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    ``order_by`` columns are compared in order (the first decides, the next
    breaks ties). Rows tied on every ``order_by`` column must be identical in
    ``columns``; any of them is returned. Only ``keys``, ``order_by`` and
    ``columns`` are read, so the scan is pruned to them.

    This is a grouped ``max_by`` with map-side partial aggregation: repeated
    exports of one key are reduced before the shuffle, and a key is never
    collected into a single list.
    """
    keys = list(keys)
    order_by = list(order_by)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c not in order_by]
    values = [c for c in columns if c not in order_by]
    payload = F.struct(*[F.col(c) for c in order_by + values])
    ordering = F.struct(*[F.col(c) for c in order_by]) if len(order_by) > 1 else F.col(order_by[0])
    latest = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order_by + values])


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default); NULL equals NULL here.

    When rows sharing an id are known to be identical, the distinct rows of a
    projection that includes the id are exactly one row per id.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing the key are identical copies."""
    return df.dropDuplicates(list(keys))


def copies_per_key(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Number of rows per key, for keys that occur more than once."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) > 1)
