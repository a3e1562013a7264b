"""Keyed tables split into hash buckets, of which a merge rewrites only those that its batch touches.

A row's bucket follows from its key. A merge reads the buckets of the batch's
keys, joins them with the batch and writes them under ``<path>/merge=<n>``; all
other buckets stay where an earlier merge put them. ``<path>/_commits/merge=<n>``
lists the buckets that merge n wrote, and a merge counts only once it is there.
Merge n always starts from the merges before it, so that a stopped merge can be
run again, and one that is run twice changes nothing.

The cost of a merge follows the buckets it touches. Choose the number of
buckets so that one holds a few hundred megabytes; it stays with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import remove

DEFAULT_BUCKETS = 16


class BucketedTable:
    """A table at ``path`` whose rows are found by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self._commits: dict[int, list[int]] | None = None
        # Copies of buckets that this object wrote and later replaced, by the merge that replaced them.
        self._replaced: dict[int, list[str]] = {}
        self._written: set[tuple[int, int]] = set()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def commits(self, spark: SparkSession) -> dict[int, list[int]]:
        """The buckets that each merge wrote, by its number."""
        if self._commits is None:
            try:
                rows = spark.read.parquet(f"{self.path}/_commits").collect()
            except AnalysisException:
                rows = []
            self._commits = {r["merge"]: list(r["buckets"]) for r in rows}
        return self._commits

    def _latest(self, spark: SparkSession, before: int | None) -> dict[int, int]:
        """The last merge, of those before ``before``, that wrote each bucket."""
        merges = sorted(self.commits(spark).items())
        return {bucket: n for n, buckets in merges if before is None or n < before for bucket in buckets}

    def read(self, spark: SparkSession, before: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """Current rows, or those before merge ``before``, of all or some buckets; None when there are none."""
        latest = self._latest(spark, before)
        paths = [f"{self.path}/merge={n}/bucket={b}" for b, n in sorted(latest.items()) if buckets is None or b in buckets]
        return spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, number: int, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
        """Replace the buckets of the batch's keys by ``combine(their rows, batch)``; returns these buckets.

        The rows are None when no merge has written those buckets. ``combine``
        must keep every row in its bucket. If it returns a column ``bucket``,
        it has dealt the rows by bucket already.
        """
        spark = batch.sparkSession
        touched = sorted(r[0] for r in batch.select(self.bucket().alias("bucket")).distinct().collect())
        if not touched:
            return []
        merged = combine(self.read(spark, number, touched), batch)
        if "bucket" not in merged.columns:
            merged = merged.withColumn("bucket", self.bucket()).repartition("bucket")
        merged.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/merge={number}")
        replaced = {b: n for b, n in self._latest(spark, number).items() if b in touched}
        spark.createDataFrame([(touched,)], "buckets array<int>").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commits/merge={number}")
        self.commits(spark)[number] = touched
        self._clean(spark, number, replaced, touched)
        return touched

    def _clean(self, spark: SparkSession, number: int, replaced: dict[int, int], touched: list[int]) -> None:
        """Remove copies that this object wrote and that not even a repeat of the last merge reads."""
        for earlier in [n for n in self._replaced if n < number]:
            for path in self._replaced.pop(earlier):
                remove(spark, path)
        self._replaced[number] = [f"{self.path}/merge={n}/bucket={b}" for b, n in replaced.items() if (n, b) in self._written]
        self._written |= {(number, b) for b in touched}
