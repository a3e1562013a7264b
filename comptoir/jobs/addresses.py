"""Address jobs over a tables folder. Jobs that write take their destination as an argument;
without one they use a fresh folder under the session's checkpoint root.

Each job ``name(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one ``<table>.parquet`` dataset per table, read with its
declared schema) and returns the report built by the function of the same
name in ``comptoir.plans.addresses`` or ``comptoir.plans.places``, whose docstring says what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.functions.codes import department_code
from comptoir.operators.merge import commit_snapshot, last_snapshot, read_current
from comptoir.operators.quarantine import write_checked
from comptoir.plans import addresses, places
from comptoir.plans.sales import current_orders
from comptoir.session import work_path
from comptoir.sources.files import lossless_csv_read
from comptoir.sources.schemas import ADDRESSES
from comptoir.sources.sinks import csv_sink, land_dataset, parquet_sink, read_landed
from comptoir.sources.tables import read_table


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump read with the declared all-text schema."""
    return read_table(spark, tables_dir, "addresses", ADDRESSES)


def address_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump with department and provenance label (``comptoir.plans.addresses.enrich_addresses``)."""
    return addresses.enrich_addresses(_dump(spark, tables_dir))


def address_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.address_departments(_dump(spark, tables_dir))


def department_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.department_list(_dump(spark, tables_dir))


def empty_selection_check(spark: SparkSession, tables_dir: str, department: str = "01") -> DataFrame:
    return addresses.empty_selection_check(_dump(spark, tables_dir), department)


def address_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.address_dedup(_dump(spark, tables_dir))


def addresses_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.addresses_by_source(_dump(spark, tables_dir))


def addresses_per_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.addresses_per_commune(_dump(spark, tables_dir))


def address_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.address_quality_report(_dump(spark, tables_dir))


def address_coordinates_parse(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine_output: str | None = None
) -> DataFrame:
    """Write usable coordinates to ``output`` and unusable addresses, with their text, to ``quarantine_output``.

    Returns the usable coordinates read back.
    """
    output = output or work_path(spark, "address_coordinates")
    quarantine_output = quarantine_output or f"{output}_quarantine"
    write_checked(addresses.parse_coordinates(_dump(spark, tables_dir)), output, quarantine_output, mode="overwrite")
    return spark.read.parquet(output)


def address_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.address_duplicate_groups(_dump(spark, tables_dir))


def address_master_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Apply the change feed and write the current address table as a new snapshot of ``output``."""
    output = output or work_path(spark, "addresses_current")
    current = addresses.merge_address_changes(_dump(spark, tables_dir), read_table(spark, tables_dir, "address_changes"))
    previous = last_snapshot(spark, output)
    commit_snapshot(spark, current, output, 0 if previous is None else previous + 1)
    return read_current(spark, output)


def address_landing(spark: SparkSession, tables_dir: str, dest: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land the raw dump unchanged at ``dest`` in ``fmt``, replacing an earlier copy; return the copy."""
    dest = dest or work_path(spark, "addresses_landed")
    land_dataset(_dump(spark, tables_dir), dest, fmt, mode="overwrite")
    return read_landed(spark, dest, fmt, ADDRESSES)


def address_csv_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the dump as CSV with a header and read it back with the declared all-text schema."""
    output = output or work_path(spark, "addresses_csv")
    csv_sink(_dump(spark, tables_dir), output, header=True, mode="overwrite")
    return lossless_csv_read(spark, output, ADDRESSES, header=True)


def addresses_partitioned_export(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the dump with one Parquet folder per department, replacing earlier output, and read it back.

    The department is read back as text (a declared schema), so '01' stays '01'.
    """
    output = output or work_path(spark, "addresses_by_department")
    with_department = _dump(spark, tables_dir).withColumn("department", department_code("code_postal"))
    parquet_sink(with_department, output, mode="overwrite", partition_by=["department"])
    schema = T.StructType([*ADDRESSES.fields, T.StructField("department", T.StringType())])
    stored = spark.read.schema(schema).parquet(output)
    # A folder name cannot tell an empty department from an unknown one; the postcode can.
    return stored.withColumn("department", F.coalesce("department", department_code("code_postal"))).select(*schema.fieldNames())


def address_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.address_change_activity(read_table(spark, tables_dir, "address_changes"))


def address_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All versions of all addresses, written as a Parquet table and read back."""
    output = output or work_path(spark, "address_history")
    parquet_sink(addresses.address_history(_dump(spark, tables_dir), read_table(spark, tables_dir, "address_changes")), output)
    return spark.read.parquet(output)


def order_geocoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders placed on the map by ``comptoir.plans.addresses.order_geocoding``."""
    orders = current_orders(read_table(spark, tables_dir, "shop_orders"), ["zipcode", "city"])
    return addresses.order_geocoding(orders, _dump(spark, tables_dir))


def inserted_address_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return places.inserted_address_neighbours(_dump(spark, tables_dir), read_table(spark, tables_dir, "address_changes"))


def delivery_depots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Depot sites for the current orders, as ``order_geocoding`` places them."""
    return places.delivery_depots(order_geocoding(spark, tables_dir), k)
