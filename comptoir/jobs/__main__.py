"""Command line for the standalone jobs.

    spark-submit --py-files comptoir.zip -m comptoir.jobs <job> --input IN --output OUT [options]

Jobs:

- ``sales-revenue-by-city``: IN holds ``order_lines``, ``shop_orders`` and
  ``products`` (Parquet folders named ``<table>.parquet``, or tab-separated
  exports ``<table>.txt`` with ``--format tsv``); writes the revenue per city
  as Parquet to OUT, replacing earlier output.
- ``invoice-enrichment``: IN is a daily invoice CSV export (a file or a folder,
  with a header); writes the enriched lines as Parquet to OUT.
- ``address-enrichment``: IN is the address dump as CSV with a header; reads it
  with the declared all-text schema and writes the enriched dump to OUT.
- ``word-count``: IN is a folder of text files; writes (word, n) to OUT.
- ``land-addresses``: IN is the address dump as CSV; copies it unchanged to OUT
  in ``--dest-format`` (default parquet), replacing an earlier copy.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are set by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.jobs import sales as sales_jobs
from comptoir.jobs import text as text_jobs
from comptoir.plans.addresses import enrich_addresses
from comptoir.plans.invoices import enrich_invoices
from comptoir.plans.sales import sales_revenue_by_city
from comptoir.sources.files import decoded_uri, lossless_csv_read, tsv_scan, tsv_scan_typed
from comptoir.sources.schemas import ADDRESSES, INVOICE_LINES, ORDERS
from comptoir.sources.sinks import land_dataset, parquet_sink


def _revenue(spark: SparkSession, args) -> DataFrame:
    if args.format == "tsv":
        base = args.input.rstrip("/")
        lines = tsv_scan(spark, f"{base}/order_lines.txt")
        orders = tsv_scan_typed(spark, f"{base}/shop_orders.txt", ORDERS)
        products = tsv_scan(spark, f"{base}/products.txt")
        return sales_revenue_by_city(lines, orders, products)
    return sales_jobs.sales_revenue_by_city(spark, args.input)


def _invoices(spark: SparkSession, args) -> DataFrame:
    # A daily export has the table's columns in order, but names its day only in the file name.
    exported = T.StructType([f for f in INVOICE_LINES.fields if f.name != "source_file"])
    raw = lossless_csv_read(spark, args.input, exported, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    renamed = raw.withColumn("source_file", decoded_uri(F.col("_metadata.file_name")))
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else None
    return enrich_invoices(renamed, as_of)


def _addresses(spark: SparkSession, args) -> DataFrame:
    return enrich_addresses(lossless_csv_read(spark, args.input, ADDRESSES))


def _words(spark: SparkSession, args) -> DataFrame:
    return text_jobs.word_count_of_files(spark, args.input)


JOBS = {
    "sales-revenue-by-city": _revenue,
    "invoice-enrichment": _invoices,
    "address-enrichment": _addresses,
    "word-count": _words,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="comptoir.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=[*JOBS, "land-addresses"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet", help="input layout of the sales tables")
    parser.add_argument("--dest-format", default="parquet", help="format of a landed copy")
    parser.add_argument("--as-of", default=None, help="load time stamped on enriched invoices (ISO format)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"comptoir {args.job}").getOrCreate()
    if args.job == "land-addresses":
        land_dataset(lossless_csv_read(spark, args.input, ADDRESSES), args.output, args.dest_format, mode="overwrite")
        return
    parquet_sink(JOBS[args.job](spark, args), args.output, mode="overwrite")


if __name__ == "__main__":
    main()
