"""Sales jobs over a tables folder: each reads its tables and returns the report DataFrame.

Loads that write a table take the destination as an argument; when it is
omitted they write to a fresh folder under the session's checkpoint root and
return what they wrote, read back.

Each job ``name(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one ``<table>.parquet`` dataset per table, read with its
declared schema) and returns the report built by the function of the same
name in ``comptoir.plans.sales``, whose docstring says what it computes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.quarantine import quarantine, write_checked
from comptoir.plans import sales
from comptoir.sources.files import lossless_read_options, read_delimited
from comptoir.sources.schemas import ORDERS
from comptoir.session import work_path
from comptoir.sources.sinks import parquet_sink
from comptoir.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def sales_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_revenue_by_city(_lines(spark, tables_dir), _orders(spark, tables_dir), _products(spark, tables_dir))


def write_sales_revenue_by_city(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """The revenue report written as a Parquet table at ``output``, replacing an earlier one."""
    parquet_sink(sales_revenue_by_city(spark, tables_dir), output, mode="overwrite")
    return spark.read.parquet(output)


def order_lines_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_lines_with_orders(_lines(spark, tables_dir), _orders(spark, tables_dir))


def order_line_star_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_line_star_detail(_lines(spark, tables_dir), _orders(spark, tables_dir), _products(spark, tables_dir))


def order_line_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_line_amounts(_lines(spark, tables_dir))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_product(_lines(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return sales.top_products_by_revenue(_lines(spark, tables_dir), _products(spark, tables_dir), k)


def product_group_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_group_revenue(_lines(spark, tables_dir), _products(spark, tables_dir))


def lines_without_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.lines_without_product(_lines(spark, tables_dir), _products(spark, tables_dir))


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.duplicate_order_lines(_lines(spark, tables_dir))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.orphan_order_lines(_lines(spark, tables_dir), _orders(spark, tables_dir))


def order_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_line_reconciliation(_lines(spark, tables_dir), _orders(spark, tables_dir))


def order_lines_typed_load(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine_output: str | None = None
) -> DataFrame:
    """Write the typed lines and the quarantined ones; return the typed table read back."""
    output = output or work_path(spark, "order_lines_typed")
    quarantine_output = quarantine_output or f"{output}_quarantine"
    write_checked(sales.typed_order_lines(_lines(spark, tables_dir)), output, quarantine_output, mode="overwrite")
    return spark.read.parquet(output)


def order_lines_dedup_load(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one row per line id, replacing any earlier or partial output; return it read back."""
    output = output or work_path(spark, "order_lines_clean")
    parquet_sink(sales.distinct_order_lines(_lines(spark, tables_dir)), output, mode="overwrite")
    return spark.read.parquet(output)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_order_summary(_orders(spark, tables_dir))


def revenue_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_payment_type(_orders(spark, tables_dir))


def revenue_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_campaign(_orders(spark, tables_dir), read_table(spark, tables_dir, "campaigns"))


def revenue_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_department(_orders(spark, tables_dir))


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_state(_lines(spark, tables_dir), _orders(spark, tables_dir))


def revenue_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.revenue_by_city_month(_lines(spark, tables_dir), _orders(spark, tables_dir))


def order_audit_sample(spark: SparkSession, tables_dir: str, k: int = 20, seed: str = "audit") -> DataFrame:
    return sales.order_audit_sample(_orders(spark, tables_dir), k, seed)


def late_order_arrivals(spark: SparkSession, tables_dir: str, days: float = 30.0) -> DataFrame:
    return sales.late_order_arrivals(_orders(spark, tables_dir), days)


def distinct_order_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.distinct_order_places(_orders(spark, tables_dir))


def order_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return sales.order_preview(_orders(spark, tables_dir), n)


def order_time_buckets(spark: SparkSession, tables_dir: str, duration: str = "5 seconds") -> DataFrame:
    return sales.order_time_buckets(_orders(spark, tables_dir), duration)


def order_read_stamp(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return sales.order_read_stamp(_orders(spark, tables_dir), as_of)


def approx_distinct_customers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_distinct_customers_by_city(_orders(spark, tables_dir))


def order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_value_quantiles(_orders(spark, tables_dir))


def load_orders(
    spark: SparkSession,
    path: str,
    output: str,
    quarantine_output: str,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Load a tab-separated orders export with the declared typed schema into a Parquet table.

    Fields that do not parse become NULL; rows without an order id or a
    customer id are written to ``quarantine_output`` instead. Both outputs are
    replaced. Returns the loaded table read back.
    """
    options = {k: v for k, v in lossless_read_options(sep="\t").items() if k not in ("sep", "header")}
    if timestamp_format is not None:
        options["timestampNTZFormat"] = timestamp_format
    raw = read_delimited(spark, path, schema=ORDERS, sep="\t", header=True, **options)
    checked = quarantine(raw, F.col("orderid").isNotNull() & F.col("customerid").isNotNull())
    write_checked(checked, output, quarantine_output, mode="overwrite")
    return spark.read.parquet(output)


def campaign_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.campaign_redemption(_orders(spark, tables_dir), read_table(spark, tables_dir, "campaigns"))


def order_fulfilment_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_fulfilment_delay(_lines(spark, tables_dir), _orders(spark, tables_dir))


def active_buyers_by_day(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Different buyers of the week and the month up to each day, from daily summaries added to the table at ``summaries``.

    Orders may be summarised again, or arrive later in another run: a buyer still counts once.
    """
    summaries = summaries or work_path(spark, "daily_buyers")
    parquet_sink(sales.daily_buyers(_orders(spark, tables_dir)), summaries, mode="append")
    return sales.active_buyers(spark.read.parquet(summaries))


def orders_anonymous_extract(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return sales.orders_anonymous_extract(_orders(spark, tables_dir), k)
