"""Writers: delimited text, Parquet, plain text, and dataset landing.

Every writer takes the save ``mode`` from its caller; the default refuses to
touch an existing target. Jobs whose purpose is to replace an earlier output
pass ``mode="overwrite"`` explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comptoir.sources.files import TIMESTAMP_FORMAT, TIMESTAMP_NTZ_FORMAT, lossless_csv_read


def lossless_write_options(sep: str = ",", header: bool = True) -> dict[str, str]:
    """Writer options that keep spaces, quotes, newlines, and empty text distinct from NULL."""
    return {
        "sep": sep,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    }


def csv_sink(
    df: DataFrame,
    path: str,
    header: bool = False,
    sep: str = ",",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write delimited text that ``comptoir.sources.files.lossless_csv_read`` reads back unchanged."""
    writer = df.write.mode(mode).options(**lossless_write_options(sep, header))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def bucketed_sink(df: DataFrame, table: str, keys: Sequence[str], buckets: int, mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as the catalogue table ``table``, dealt into ``buckets`` by ``keys``; returns the table.

    Tables with equally many buckets are joined and grouped on these keys
    without a shuffle. That pays for tables that are written once and joined
    often. Each bucket is one file, so choose their number for a few hundred
    megabytes each.
    """
    dealt = df.repartition(buckets, *keys)
    dealt.write.mode(mode).format("parquet").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
    return df.sparkSession.table(table)


def text_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column text DataFrame as lines; by default fails if ``path`` exists."""
    if len(df.columns) != 1:
        raise ValueError("text_sink writes exactly one text column")
    df.write.mode(mode).option("lineSep", "\n").text(path)


def land_dataset(
    df: DataFrame,
    dest: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> None:
    """Copy a dataset to ``dest`` in ``fmt`` ('parquet', 'orc', 'json' or 'csv'), row for row.

    Executors write their own partitions; nothing passes through the driver.
    CSV landing uses the lossless delimited options.
    """
    if fmt == "csv":
        csv_sink(df, dest, header=True, mode=mode)
    else:
        df.write.mode(mode).format(fmt).save(dest)


def read_landed(spark: SparkSession, dest: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a dataset written by ``land_dataset`` with its declared schema."""
    if fmt == "csv":
        return lossless_csv_read(spark, dest, schema, header=True)
    return spark.read.schema(schema).format(fmt).load(dest)
