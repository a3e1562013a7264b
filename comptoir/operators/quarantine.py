"""Split a dataset into rows that pass a check and rows set aside with a reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Checked(NamedTuple):
    """Rows that passed and rows quarantined, both lazily defined over ``rows``."""

    good: DataFrame
    quarantined: DataFrame
    rows: DataFrame | None = None


def quarantine(df: DataFrame, ok: Column, reason: Column | None = None) -> Checked:
    """Split ``df`` on the boolean ``ok``; a NULL check counts as a failure.

    Quarantined rows keep all their columns plus ``reason`` when given.
    """
    passed = F.coalesce(ok, F.lit(False))
    bad = df.filter(~passed)
    if reason is not None:
        bad = bad.withColumn("reason", reason)
    return Checked(df.filter(passed), bad, df)


def write_checked(checked: Checked, output: str, quarantine_output: str, mode: str = "errorifexists") -> None:
    """Write the passing rows and the quarantined rows as Parquet, reading the input once.

    The checked rows are kept (memory, then local disk) across the two
    writes, so the source is scanned and prepared once; a lost executor's
    share is recomputed from the lineage.
    """
    if checked.rows is not None:
        checked.rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.good.write.mode(mode).parquet(output)
        checked.quarantined.write.mode(mode).parquet(quarantine_output)
    finally:
        if checked.rows is not None:
            checked.rows.unpersist()
