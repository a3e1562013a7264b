"""Incremental landing: a folder of delimited files copied file by file, and only when new or changed.

``<dest>/files`` remembers what has been landed: per file its size, time of
change and a digest of its lines. A run reads only files whose size or time
differs from what is remembered, and copies only those whose lines differ too.
Copies are Parquet under ``<dest>/copies``, one folder per run and file. A copy
counts once its run has been written to ``<dest>/files``, so readers never see
half a run, and a run that was stopped is simply run again.

The order of a file's lines is no part of its digest. A file that has gone from
the source keeps its last copy. Replaced copies stay on disk, unread.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.operators.joins import checked_broadcast
from comptoir.operators.versions import latest_per_key
from comptoir.session import written
from comptoir.sources.files import decoded_uri, file_inventory, lossless_csv_read

# What is remembered of a file; ``run`` is the run that looked at it, ``landed_in`` the one that copied it.
_FILES = "file string, length long, modified timestamp, digest string, landed_in int, run int"
_PATH_CHARACTERS = r"([\\{}\[\]*?])"


def landed_files(spark: SparkSession, dest: str) -> DataFrame:
    """The files landed at ``dest``, one row each; none for a new ``dest``."""
    try:
        seen = spark.read.schema(_FILES).parquet(f"{dest}/files")
    except AnalysisException:
        return spark.createDataFrame([], _FILES)
    return latest_per_key(seen, ["file"], ["run"])


def _digests(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, digest): number of lines and two sums of their hashes, from splits of any size."""
    lines = spark.read.option("lineSep", "\n").text(paths).select(decoded_uri(F.col("_metadata.file_path")).alias("uri"), "value")
    total = lambda *of: F.sum(F.xxhash64(*of).cast("decimal(20,0)")).cast("string")
    per_file = lines.groupBy("uri").agg(F.concat_ws(":", F.count(F.lit(1)), total("value"), total(F.lit("line"), "value")).alias("digest"))
    return per_file.select(_plain_path("uri").alias("path"), "digest")


def _plain_path(name: str) -> Column:
    """A path without the slashes that stand for an absent host, which listings and scans write differently."""
    return F.regexp_replace(name, "^file:/+", "file:/")


def land_new_files(spark: SparkSession, source: str, dest: str, schema: T.StructType, **options: str) -> int:
    """Copy the files of ``source`` that are new or changed since the last run; returns how many were copied.

    Files are read with ``schema`` as ``lossless_csv_read`` does, with the same
    ``options``. Only their names pass through the driver.
    """
    found = file_inventory(spark, source).select(
        _plain_path("path").alias("path"),
        F.element_at(F.split("path", "/"), -1).alias("file"),
        "length",
        F.col("modification_time").alias("modified"),
    )
    known = landed_files(spark, dest)
    before = known.select("file", *(F.col(c).alias(f"last_{c}") for c in ("length", "modified", "digest", "landed_in")))
    same = F.col("length").eqNullSafe(F.col("last_length")) & F.col("modified").eqNullSafe(F.col("last_modified"))
    # Written, so that a file that changes meanwhile is remembered as it was listed, and looked at again next time.
    touched = written(found.join(before, "file", "left").filter(~same), "touched-files")
    escaped = [r[0] for r in touched.select(F.regexp_replace("path", _PATH_CHARACTERS, r"\\$1")).collect()]
    if not escaped:
        return 0
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    digest = F.coalesce("digest", F.lit("0"))
    changed = ~digest.eqNullSafe(F.col("last_digest"))
    looked_at = touched.join(_digests(spark, escaped), "path", "left").select(
        "path", "file", "length", "modified", digest.alias("digest"), F.when(changed, run).otherwise(F.col("last_landed_in")).alias("landed_in")
    )
    looked_at = written(looked_at, "looked-at-files")
    copied = [r[0] for r in looked_at.filter(F.col("landed_in") == run).select(F.regexp_replace("path", _PATH_CHARACTERS, r"\\$1")).collect()]
    if copied:
        rows = lossless_csv_read(spark, copied, schema, **options)
        name = F.element_at(F.split(decoded_uri(F.col("_metadata.file_path")), "/"), -1)
        rows = rows.select("*", name.alias("_file")).hint("rebalance", "_file")
        rows.write.mode("overwrite").partitionBy("_file").parquet(f"{dest}/copies/_run={run}")
    looked_at.drop("path").withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{dest}/files")
    return len(copied)


def read_landed_files(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """The rows of all landed files: the columns of ``schema`` and ``_file``, the name of the file."""
    parts = T.StructType([*schema.fields, T.StructField("_run", T.IntegerType()), T.StructField("_file", T.StringType())])
    current = landed_files(spark, dest).select(F.col("file").alias("_file"), F.col("landed_in").alias("_run"))
    try:
        copies = spark.read.schema(parts).parquet(f"{dest}/copies")
    except AnalysisException:
        copies = spark.createDataFrame([], parts)
    return copies.join(checked_broadcast(current), ["_file", "_run"], "left_semi").drop("_run")


def landed_file_counts(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """(file, rows, landed_in) for every landed file; files with a header only have 0 rows."""
    counts = read_landed_files(spark, dest, schema).groupBy(F.col("_file").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    files = landed_files(spark, dest).select("file", "landed_in")
    return files.join(counts, "file", "left").select("file", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"), "landed_in")
