"""Sources and sinks: Parquet tables, delimited and plain text files, file listings, JDBC."""

from comptoir.sources.files import (
    csv_scan,
    csv_scan_by_header,
    csv_scan_folder,
    csv_scan_inferred,
    csv_scan_typed,
    file_inventory,
    inline_table,
    lossless_csv_read,
    read_delimited,
    schema_report,
    text_scan,
    tsv_scan,
    tsv_scan_typed,
)
from comptoir.sources.sinks import csv_sink, land_dataset, parquet_sink, read_landed, text_sink
from comptoir.sources.tables import read_table, table_path

__all__ = [
    "csv_scan",
    "csv_scan_by_header",
    "csv_scan_folder",
    "csv_scan_inferred",
    "csv_scan_typed",
    "csv_sink",
    "file_inventory",
    "inline_table",
    "land_dataset",
    "lossless_csv_read",
    "parquet_sink",
    "read_delimited",
    "read_landed",
    "read_table",
    "schema_report",
    "table_path",
    "text_scan",
    "text_sink",
    "tsv_scan",
    "tsv_scan_typed",
]
