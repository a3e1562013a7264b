"""Exactly-once sinks for streaming jobs, built on ``foreachBatch``.

Structured Streaming may replay the last micro-batch after a restart. The
sinks here write each micro-batch to a location derived from its batch id and
replace it on replay, so a replay rewrites the same data instead of adding it
twice.

- ``UpdateLog`` keeps the rows an aggregation emits in update mode: each
  micro-batch lands in ``<path>/log/batch_id=<n>``; the current value of a key
  is its row from the highest batch id. Writing a batch costs only its own
  rows; periodic compaction keeps reads bounded.
- ``PartialSums`` keeps per-batch partial sums keyed by batch id; totals are
  their sums, so a batch costs only its own rows and a replay rewrites them.
- ``BucketMerge`` folds each micro-batch into a keyed table split into hash
  buckets (``comptoir.operators.buckets``) and rewrites only those it touches.
- ``DeliverOnce`` writes each key once and looks up earlier ones in its own output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.buckets import BucketedTable
from comptoir.operators.merge import commit_snapshot, last_snapshot
from comptoir.operators.versions import latest_per_key


def _compaction_due(spark: SparkSession, table_path: str, batch_id: int, every: int) -> bool:
    """Whether batch ``batch_id`` ends a compaction period whose snapshot is not committed yet."""
    if not every or (batch_id + 1) % every:
        return False
    committed = last_snapshot(spark, table_path)
    return committed is None or committed < batch_id


class UpdateLog:
    """Append-only log of updated rows per micro-batch; the latest row per key is the current value.

    Batches land in ``<path>/log/batch_id=<n>``. Every ``compact_every``
    batches the current values are written as a compacted snapshot covering
    batches up to n (``<path>/compacted``), so that reading the current value
    scans one snapshot plus the batches after it (pruned by batch id) instead
    of the whole history. A committed compaction is never written again: when
    its batch is replayed, the snapshot already holds the batch's rows.
    """

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every

    @property
    def _log(self) -> str:
        return f"{self.path}/log"

    @property
    def _compacted(self) -> str:
        return f"{self.path}/compacted"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self._log}/batch_id={batch_id}")
        if _compaction_due(batch.sparkSession, self._compacted, batch_id, self.compact_every):
            self.compact(batch.sparkSession, batch_id)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        return latest_per_key(rows, self.keys, ["batch_id"], values).select(*self.keys, *values)

    def _versions(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """Rows of the last compacted snapshot (as batch ``n``) and of the logged batches after it."""
        base_id = last_snapshot(spark, self._compacted)
        if upto is not None and base_id is not None and base_id > upto:
            base_id = None
        try:
            log = spark.read.parquet(self._log)
        except AnalysisException:
            return None
        if upto is not None:
            log = log.filter(F.col("batch_id") <= upto)
        if base_id is None:
            return log
        base = spark.read.parquet(f"{self._compacted}/snapshot={base_id}").withColumn("batch_id", F.lit(base_id))
        return base.unionByName(log.filter(F.col("batch_id") > base_id))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the current value of every key as of batch ``upto`` as a compacted snapshot."""
        versions = self._versions(spark, upto)
        if versions is not None:
            commit_snapshot(spark, self._latest(versions), self._compacted, upto)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The latest row of every key over all written batches, or None before the first batch."""
        versions = self._versions(spark)
        return None if versions is None else self._latest(versions)


class PartialSums:
    """Per-micro-batch partial sums, combined by addition into running totals.

    ``prepare`` turns a micro-batch into partial sums per key (ordinary batch
    DataFrame code, so adaptive execution and pre-aggregation apply); the
    partials land in ``<path>/log/batch_id=<n>`` and are replaced on replay.
    The running total of a key is the sum of its partials; every
    ``compact_every`` batches the totals so far are written as a compacted
    snapshot so that reads stay bounded.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame],
        compact_every: int = 50,
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.prepare = prepare
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.prepare(batch).write.mode("overwrite").parquet(f"{self.path}/log/batch_id={batch_id}")
        if _compaction_due(batch.sparkSession, f"{self.path}/compacted", batch_id, self.compact_every):
            totals = self._totals(batch.sparkSession, batch_id)
            if totals is not None:
                commit_snapshot(batch.sparkSession, totals, f"{self.path}/compacted", batch_id)

    def _totals(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        try:
            log = spark.read.parquet(f"{self.path}/log")
        except AnalysisException:
            return None
        if upto is not None:
            log = log.filter(F.col("batch_id") <= upto)
        base_id = last_snapshot(spark, f"{self.path}/compacted")
        if base_id is not None and (upto is None or base_id <= upto):
            base = spark.read.parquet(f"{self.path}/compacted/snapshot={base_id}")
            log = base.unionByName(log.filter(F.col("batch_id") > base_id).drop("batch_id"))
        else:
            log = log.drop("batch_id")
        values = [c for c in log.columns if c not in self.keys]
        return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame | None:
        """Running totals per key over all written batches, or None before the first batch."""
        return self._totals(spark)


class BucketMerge:
    """Fold each micro-batch into a keyed table, ``combine(current, batch) -> rows``, rewriting only the buckets it touches.

    ``current`` holds the rows of those buckets. Merge 0 is the table before
    the stream (``initial``); micro-batch n is merge n + 1, so a replayed batch
    starts from the same rows and writes the same buckets again.
    """

    def __init__(self, table: BucketedTable, combine: Callable[[DataFrame | None, DataFrame], DataFrame], initial: DataFrame | None = None):
        self.table = table
        self.combine = combine
        self.initial = initial

    def prepare(self, spark: SparkSession) -> None:
        """Write the initial table unless there is one already."""
        if self.initial is not None and 0 not in self.table.commits(spark):
            self.table.merge(self.initial, 0, lambda current, rows: rows)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, batch_id + 1, self.combine)

    def current(self, spark: SparkSession) -> DataFrame | None:
        return self.table.read(spark)


class DeliverOnce:
    """Write each key of a stream once, to a table that is itself the record of what has been delivered.

    A micro-batch lands in ``<path>/batch_id=<n>`` without the keys of earlier
    batches. These are looked up in the key column of the table, between the
    batch's smallest and greatest key; files are sorted by key, so that most
    are skipped where keys grow with time. No streaming state is kept, however
    many keys have passed.
    """

    def __init__(self, path: str, key: str):
        self.path = path.rstrip("/")
        self.key = key

    def _delivered(self, spark: SparkSession, kind: str, before: int) -> DataFrame | None:
        try:
            table = spark.read.schema(f"`{self.key}` {kind}, batch_id long").parquet(self.path)
        except AnalysisException:
            return None
        return table.filter(F.col("batch_id") < before).select(self.key)

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the new rows of ``batch``; returns them."""
        spark, key = batch.sparkSession, F.col(self.key)
        fresh = batch.dropDuplicates([self.key])
        delivered = self._delivered(spark, batch.schema[self.key].dataType.simpleString(), batch_id)
        if delivered is not None:
            low, high = batch.agg(F.min(self.key), F.max(self.key)).first()
            known = delivered.filter(key.between(low, high) | key.isNull()).select(key.alias("_delivered"))
            fresh = fresh.join(known, key.eqNullSafe(F.col("_delivered")), "left_anti")
        folder = f"{self.path}/batch_id={batch_id}"
        fresh.sortWithinPartitions(self.key).write.mode("overwrite").parquet(folder)
        return spark.read.schema(batch.schema).parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

