"""Read the business tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comptoir.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Table ``name`` read with its declared schema (or ``schema``); Catalyst prunes the columns."""
    declared = schema if schema is not None else TABLE_SCHEMAS.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(table_path(tables_dir, name))
