"""Reports stay exact when one key holds a third of the rows and adaptive execution splits it."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from comptoir.jobs import invoices as invoice_jobs
from comptoir.jobs import sales as sales_jobs
from comptoir.plans import invoices as invoice_plans
from comptoir.plans import sales as sales_plans
from comptoir.session import work_path
from comptoir.sources.schemas import INVOICE_LINES, ORDER_LINES, ORDERS, PRODUCTS
from compare import assert_same_rows

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Synthetic tables, made up for this test: order 1, product '7' and city 'Hot' each hold a third of the rows."""
    folder = work_path(spark, "hot_keys")
    n = 30_000
    ids = spark.range(n)
    hot = F.col("id") % 3 == 0
    lines = ids.select(
        F.col("id").alias("orderlineid"),
        F.when(hot, F.lit(" 1 ")).otherwise((F.col("id") % 2000 + 2).cast("string")).alias("orderid"),
        F.when(hot, F.lit("7")).otherwise((F.col("id") % 50).cast("string")).alias("productid"),
        F.lit(None).cast("string").alias("shipdate"),
        F.lit("1.00").alias("unitprice"),
        F.when(F.col("id") % 97 == 0, F.lit("one")).otherwise((F.col("id") % 4 + 1).cast("string")).alias("numunits"),
        F.format_string("%d.%02d", F.col("id") % 90, F.col("id") % 100).alias("totalprice"),
    )
    lines = lines.unionByName(lines.filter(F.col("orderlineid") % 50 == 0))
    orders = spark.range(1, 2002).select(
        F.col("id").alias("orderid"),
        F.when(F.col("id") == 1, F.lit(1)).otherwise(F.col("id") % 300).cast("bigint").alias("customerid"),
        F.lit(None).cast("int").alias("campaignid"),
        F.lit("2022-01-01 10:00:00").cast("timestamp_ntz").alias("orderdate"),
        F.when(F.col("id") % 3 == 1, F.lit("Hot")).otherwise(F.concat(F.lit("C"), (F.col("id") % 40).cast("string"))).alias("city"),
        F.concat(F.lit("S"), (F.col("id") % 5).cast("string")).alias("state"),
        F.lit("01000").alias("zipcode"),
        F.lit("VI").alias("paymenttype"),
        (F.col("id") % 500 / 4).alias("totalprice"),
        F.lit(3).alias("numorderlines"),
        F.lit(6).alias("numunits"),
        F.lit("2022-01-02 10:00:00").cast("timestamp_ntz").alias("extracted_at"),
    )
    orders = orders.unionByName(orders.filter("orderid = 1"))
    products = spark.range(60).select(
        F.col("id").cast("string").alias("productid"),
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("productname"),
        F.lit("G").alias("productgroupcode"),
        (F.col("id") % 3).cast("string").alias("productgroupname"),
        F.lit("Y").alias("instockflag"),
        F.lit("1.00").alias("fullprice"),
    )
    invoices = spark.range(n).select(
        F.col("id").alias("row_index"),
        F.when(hot, F.lit("500001")).otherwise((F.col("id") % 3000 + 500002).cast("string")).alias("invoice_no"),
        F.when(hot, F.lit("POST")).otherwise((F.col("id") % 400).cast("string")).alias("stock_code"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.lit("ITEM ")).alias("description"),
        (F.col("id") % 7 - 1).cast("int").alias("quantity"),
        F.lit("2022-01-01 10:00:00").cast("timestamp_ntz").alias("invoice_date"),
        (F.col("id") % 300 / 100).alias("unit_price"),
        (F.col("id") % 90).alias("customer_id"),
        F.lit("Norland").alias("country"),
        F.lit("invoices_2022-01-01.csv").alias("source_file"),
    )
    for name, df, schema in (
        ("order_lines", lines, ORDER_LINES),
        ("shop_orders", orders, ORDERS),
        ("products", products, PRODUCTS),
        ("invoice_lines", invoices, INVOICE_LINES),
    ):
        df.select(*schema.fieldNames()).write.parquet(f"{folder}/{name}.parquet")
    con = duckdb.connect()
    for name in ("order_lines", "shop_orders", "products", "invoice_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder.replace('file:', '')}/{name}.parquet')")
    return folder, con


CASES = [
    (sales_jobs.sales_revenue_by_city, sales_plans.SALES_REVENUE_BY_CITY_SQL),
    (sales_jobs.revenue_by_state, sales_plans.REVENUE_BY_STATE_SQL),
    (sales_jobs.revenue_by_city_month, sales_plans.REVENUE_BY_CITY_MONTH_SQL),
    (sales_jobs.order_line_reconciliation, sales_plans.ORDER_LINE_RECONCILIATION_SQL),
    (sales_jobs.product_group_revenue, sales_plans.PRODUCT_GROUP_REVENUE_SQL),
    (sales_jobs.orphan_order_lines, sales_plans.ORPHAN_ORDER_LINES_SQL),
    (sales_jobs.customer_order_summary, sales_plans.CUSTOMER_ORDER_SUMMARY_SQL),
    (invoice_jobs.invoice_totals, invoice_plans.INVOICE_TOTALS_SQL),
    (invoice_jobs.stock_code_sales, invoice_plans.STOCK_CODE_SALES_SQL),
    (invoice_jobs.revenue_by_country, invoice_plans.REVENUE_BY_COUNTRY_SQL),
    (invoice_jobs.customer_cohorts, invoice_plans.CUSTOMER_COHORTS_SQL),
    (invoice_jobs.invoice_file_lateness, invoice_plans.INVOICE_FILE_LATENESS_SQL),
    (invoice_jobs.stock_code_prices, invoice_plans.STOCK_CODE_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_exact_under_forced_skew_handling(spark, skewed, job, sql):
    folder, con = skewed
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        assert_same_rows(job(spark, folder), con, sql)
    finally:
        for key in SKEW_SETTINGS:
            spark.conf.unset(key)
