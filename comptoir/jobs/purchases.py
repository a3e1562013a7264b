"""Jobs on retail buyers and what they buy, over a tables folder.

Each job ``name(spark, tables_dir)`` reads the invoice lines of ``tables_dir``
and returns the report built by the function of the same name in
``comptoir.plans.purchases``, whose docstring says what it computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.plans import purchases
from comptoir.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def returns_by_stock_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.returns_by_stock_code(_lines(spark, tables_dir))


def buyer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.buyer_segments(_lines(spark, tables_dir))


def return_purchase_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.return_purchase_match(_lines(spark, tables_dir))


def stock_code_demand_forecast(spark: SparkSession, tables_dir: str, alpha: float = 0.2) -> DataFrame:
    return purchases.stock_code_demand_forecast(_lines(spark, tables_dir), alpha)


def stock_codes_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.stock_codes_bought_together(_lines(spark, tables_dir))


def stock_code_recommendations(spark: SparkSession, tables_dir: str, neighbours: int = 20, k: int = 10) -> DataFrame:
    return purchases.stock_code_recommendations(_lines(spark, tables_dir), neighbours, k)
