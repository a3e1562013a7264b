"""Physical plan shapes: pruned scans, no Python in the hot path, bounded broadcasts, shuffles reused."""

from __future__ import annotations

import re
import uuid

import pytest

from comptoir.jobs import addresses as address_jobs
from comptoir.jobs import invoices as invoice_jobs
from comptoir.jobs import sales as sales_jobs
from comptoir.jobs import text as text_jobs
from comptoir.sources.sinks import bucketed_sink
from compare import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)\n", plan)


def test_flagship_reads_only_needed_columns_and_broadcasts_the_checked_products(spark, tables_dir):
    plan = plan_text(sales_jobs.sales_revenue_by_city(spark, tables_dir))
    schemas = read_schemas(plan)
    assert "struct<orderid:string,productid:string,numunits:string,totalprice:string>" in schemas
    assert "struct<orderid:bigint,city:string>" in schemas
    assert "struct<productid:string>" in schemas
    assert "BroadcastExchange" in plan
    assert "SortAggregate" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [
        sales_jobs.revenue_by_state,
        sales_jobs.revenue_by_city_month,
        sales_jobs.order_line_reconciliation,
        sales_jobs.product_group_revenue,
        invoice_jobs.invoice_totals,
        invoice_jobs.stock_code_sales,
        address_jobs.addresses_per_commune,
        address_jobs.address_quality_report,
        text_jobs.word_count,
        text_jobs.line_length_stats,
    ],
)
def test_reports_stay_in_the_jvm(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_invoice_reports_shuffle_full_lines_once(spark, tables_dir):
    plan = plan_text(invoice_jobs.invoice_totals(spark, tables_dir))
    # One shuffle of whole lines to remove copies, one of map-side partial totals per invoice.
    assert len(re.findall(r"Exchange \(\d+\)", plan)) == 2
    assert "SortAggregate" not in plan


def test_order_reports_join_one_row_per_order(spark, tables_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(sales_jobs.revenue_by_state(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Whole lines once (copy removal), per-order partial sums, current orders, the small final grouping.
    assert len(re.findall(r"Exchange \(\d+\)", plan)) == 4
    join = plan[plan.index("SortMergeJoin") :]
    assert join.count("HashAggregate") >= 2 or "SortAggregate" in join
    assert "SortMergeJoin" in plan


def test_frequent_words_stay_in_the_jvm(spark, tables_dir):
    plan = plan_text(text_jobs.approx_top_words(spark, tables_dir))
    assert "approx_top_k" in plan.lower() and "Python" not in plan and "Pandas" not in plan


@pytest.mark.parametrize(
    "report",
    ["invoice_totals", "invoice_cancellations", "customer_invoice_summary", "daily_invoice_revenue", "stock_code_sales", "invoice_file_lateness", "stock_code_prices"],
)
def test_invoice_reports_leave_unused_columns_on_disk(spark, tables_dir, report):
    from comptoir.jobs import invoices

    assert all("country" not in s for s in read_schemas(plan_text(getattr(invoices, report)(spark, tables_dir))))


def test_department_filter_reads_one_column(spark, tables_dir):
    plan = plan_text(address_jobs.empty_selection_check(spark, tables_dir))
    assert read_schemas(plan) == ["struct<code_postal:string>"]


def _table_jobs():
    from comptoir.jobs import addresses, invoices, sales, tables, text

    skip = {"write_sales_revenue_by_city", "load_orders", "word_count_of_files", "read_text_lines",
            "export_enriched_invoices", "inferred_schema", "daily_file_counts", "file_and_folder_counts"}
    jobs = []
    for module in (sales, invoices, addresses, text, tables):
        for name in sorted(vars(module)):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                if name not in skip:
                    jobs.append(pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}"))
    return jobs


@pytest.mark.parametrize("job", _table_jobs())
def test_no_report_plans_a_cross_join(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_bucketed_tables_join_without_a_shuffle(spark):
    orders = spark.range(1000).selectExpr("id AS orderid", "id % 7 AS city")
    lines = spark.range(5000).selectExpr("id % 1200 AS orderid", "id AS line")
    stored = [bucketed_sink(df, f"{name}_by_order_{uuid.uuid4().hex[:8]}", ["orderid"], 4) for name, df in (("orders", orders), ("lines", lines))]
    joined = stored[1].hint("merge").join(stored[0], "orderid").groupBy("orderid").count()
    assert "Exchange" not in plan_text(joined, "simple")
    assert joined.agg({"count": "sum"}).first()[0] == lines.join(orders, "orderid").count()
