"""Jobs over every business table of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.relational import counts_side_by_side
from comptoir.sources.tables import read_table

# The raw business tables, in the order they are reported.
BUSINESS_TABLES = [
    "shop_orders",
    "order_lines",
    "products",
    "campaigns",
    "invoice_lines",
    "addresses",
    "address_changes",
    "text_lines",
    "student_marks",
]


def table_row_counts(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Stored rows of every table, repeats included: (table_name, rows), from a single job.

    The tables are scanned without reading any column, tagged, unioned and
    counted with conditional sums, so an empty table still reports 0.
    """
    names = names or BUSINESS_TABLES
    counts = counts_side_by_side({name: read_table(spark, tables_dir, name) for name in names})
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))])
    return counts.select(stacked.alias("table_name", "rows"))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in BUSINESS_TABLES
)
