"""Delimited-text, plain-text and file-listing readers.

Conventions for lossless delimited text, shared with ``comptoir.sources.sinks``:
fields are quoted RFC-4180 style (a quote inside a value is doubled), a NULL is
an empty unquoted field and empty text is a quoted empty field ``""``, values
may span lines, and no whitespace is trimmed. Timestamps are written and read
with microseconds.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import urlparse

from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp formats used on both sides of a delimited round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marker no real field holds; an unquoted empty field reads as this, then as NULL.
_NULL_MARKER = "\u0000<null>\u0000"


def lossless_read_options(sep: str = ",", header: bool = True) -> dict[str, str]:
    """Reader options that undo ``comptoir.sources.sinks.lossless_write_options``."""
    return {
        "sep": sep,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        # Else the reader takes the first line end that it meets, even one inside a value.
        "lineSep": "\n",
        "nullValue": _NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "mode": "PERMISSIVE",
    }


def read_delimited(
    spark: SparkSession,
    path: str | RDD[str],
    schema: T.StructType | None = None,
    sep: str = ",",
    header: bool = True,
    infer: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text, from files or an RDD of records. With ``schema`` the columns bind by position and bad fields become NULL.

    Without a schema every column is text, unless ``infer`` asks Spark to
    infer the types from all rows.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true").option("preferDate", "false")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def csv_scan(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Comma-separated file with a header; every column is text."""
    return read_delimited(spark, path, sep=sep)


def csv_scan_inferred(spark: SparkSession, path: str | RDD[str], sep: str = ",", **options: str) -> DataFrame:
    """Delimited file, or its records, with a header and types inferred from all rows; a blank first header cell is ``_c0``."""
    return read_delimited(spark, path, sep=sep, infer=True, **options)


def csv_scan_folder(spark: SparkSession, folder: str, sep: str = ",", infer: bool = True, **options: str) -> DataFrame:
    """Every delimited file of a folder as one table; columns bind by position and repeats are kept."""
    return read_delimited(spark, folder, sep=sep, infer=infer, **options)


def tsv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated file with a header, all columns as text."""
    return read_delimited(spark, path, sep="\t")


def tsv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Tab-separated file with a header read with a declared schema."""
    return read_delimited(spark, path, schema=schema, sep="\t", **options)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Comma-separated file with a header read with a declared schema."""
    return read_delimited(spark, path, schema=schema, sep=",", **options)


def lossless_csv_read(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True, **options: str
) -> DataFrame:
    """Read delimited text written by ``comptoir.sources.sinks.csv_sink`` back without loss."""
    return spark.read.schema(schema).options(**lossless_read_options(sep, header) | options).csv(path)


def csv_layouts(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of a folder by their first line.

    Only the first part of each file is read, as plain lines.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).filter("_metadata.file_block_start = 0")
    at = lines.select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"), "value")
    first = at.groupBy("path").agg(F.min_by("value", "at").alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list(decoded_uri(F.col("path")))).alias("paths"))
    return {r.header: r.paths for r in found.collect()}


def csv_scan_by_header(spark: SparkSession, folder: str, schema: T.StructType, sep: str = ",", **options: str) -> DataFrame:
    """Every delimited file of a folder as one table with the columns of ``schema``, whatever columns each file has.

    Columns are found by the names in each file's header. Those that a file
    lacks are NULL, those that ``schema`` lacks are left out. There is one scan
    per layout, however many files have it. Text is read as ``lossless_csv_read`` does.
    """
    tables = []
    for header, paths in sorted(csv_layouts(spark, folder).items()):
        names = next(csv.reader([header.rstrip("\r")], delimiter=sep))
        known = schema.fieldNames()
        layout = T.StructType([schema[n] if n in known else T.StructField(f"_unknown_{i}", T.StringType()) for i, n in enumerate(names)])
        rows = spark.read.schema(layout).options(**lossless_read_options(sep) | options).csv(paths)
        tables.append(rows.select(*(F.col(n) if n in names else F.lit(None).cast(schema[n].dataType).alias(n) for n in known)))
    if not tables:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, tables)


def decoded_uri(c: Column) -> Column:
    """A file URI as plain text: percent-escapes decoded, a literal '+' kept."""
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))


def text_scan(spark: SparkSession, path: str, root: str | None = None, recursive: bool = True) -> DataFrame:
    """One row per line of every text file under ``path``: (file_name, value).

    Lines end at a line feed only, so tabs, carriage returns inside a line and
    characters beyond U+FFFF are kept. ``file_name`` is the file's path
    relative to ``root`` (default ``path``), with spaces and other escaped
    characters decoded.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", str(recursive).lower())
        .text(path)
    )
    base = urlparse(root or path).path.rstrip("/") + "/"
    file_path = decoded_uri(F.col("_metadata.file_path"))
    start = F.locate(base, file_path) + F.lit(len(base))
    relative = F.expr("substring(_p, _s)").alias("file_name")
    return lines.select(file_path.alias("_p"), start.alias("_s"), "value").select(relative, "value")


def file_inventory(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """One row per data file under ``folder``: path, length in bytes and modification time.

    Folders and files whose names start with '_' or '.' are not listed. The
    file contents are never read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return files.select(
        F.col("path"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: position (1-based), column name and type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def inline_table(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small dataset from literal rows."""
    return spark.createDataFrame(rows, schema)
