"""Invoice jobs over a tables folder, and the file-based invoice jobs over a folder of daily exports.

Each job ``name(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one ``<table>.parquet`` dataset per table, read with its
declared schema) and returns the report built by the function of the same
name in ``comptoir.plans.invoices``, whose docstring says what it computes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.relational import counts_side_by_side
from comptoir.plans import invoices
from comptoir.session import work_path
from comptoir.sources.files import csv_scan_inferred, lossless_csv_read, read_delimited, schema_report
from comptoir.sources.records import csv_records
from comptoir.sources.files import decoded_uri, lossless_read_options
from comptoir.sources.sinks import csv_sink
from comptoir.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_totals(_lines(spark, tables_dir))


def invoice_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_cancellations(_lines(spark, tables_dir))


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.revenue_by_country(_lines(spark, tables_dir))


def stock_code_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.stock_code_sales(_lines(spark, tables_dir))


def customer_invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.customer_invoice_summary(_lines(spark, tables_dir))


def daily_invoice_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.daily_invoice_revenue(_lines(spark, tables_dir))


def stock_code_lenient_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.stock_code_lenient_int(_lines(spark, tables_dir))


def invoice_enrichment(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Invoice lines enriched by ``comptoir.plans.invoices.enrich_invoices``, stamped with ``as_of``."""
    return invoices.enrich_invoices(_lines(spark, tables_dir), as_of)


def invoice_extract_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_extract_quantities(_lines(spark, tables_dir))


def invoice_extract_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_extract_descriptions(_lines(spark, tables_dir))


def export_enriched_invoices(df: DataFrame, output: str) -> DataFrame:
    """Write enriched lines as comma-separated files without a header, replacing ``output``; read them back."""
    csv_sink(df, output, header=False, mode="overwrite")
    return lossless_csv_read(df.sparkSession, output, df.schema, header=False)


def invoice_csv_export(
    spark: SparkSession, tables_dir: str, output: str | None = None, as_of: dt.datetime | None = None
) -> DataFrame:
    """The enriched lines exported as headerless CSV and read back with the same names and types."""
    output = output or work_path(spark, "invoice_csv_export")
    return export_enriched_invoices(invoices.enrich_invoices(_lines(spark, tables_dir), as_of), output)


# ---------------------------------------------------------------- folders of daily files


def inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read one daily export with a header, inferring types from all rows; the inferred schema as rows."""
    # A description may span lines and hold quotes, which the export doubles.
    df = csv_scan_inferred(spark, csv_records(spark, path), timestampFormat="yyyy-MM-dd HH:mm:ss", escape='"')
    return schema_report(spark, df)


def daily_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per file of a folder of daily exports read as one table (header lines excluded, repeats kept)."""
    options = lossless_read_options()
    scan = read_delimited(spark, folder, header=True, **{k: v for k, v in options.items() if k not in ("sep", "header")})
    name = decoded_uri(F.col("_metadata.file_name"))
    return scan.groupBy(name.alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))


def file_and_folder_counts(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Row count of one daily file and of the whole folder, side by side, from one job."""
    options = {k: v for k, v in lossless_read_options().items() if k not in ("sep", "header")}
    one_file = read_delimited(spark, f"{folder.rstrip('/')}/{file_name}", header=True, **options)
    whole_folder = read_delimited(spark, folder, header=True, **options)
    return counts_side_by_side({"file_rows": one_file, "folder_rows": whole_folder})


def invoice_file_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_file_lateness(_lines(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.customer_cohorts(_lines(spark, tables_dir))


def stock_code_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.stock_code_prices(_lines(spark, tables_dir))
