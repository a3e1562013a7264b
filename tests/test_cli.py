"""The standalone jobs' command line, run in-process on the test session."""

from __future__ import annotations

import os
from collections import Counter

from comptoir.jobs.__main__ import main
from comptoir.jobs.sales import sales_revenue_by_city
from comptoir.session import work_path
from comptoir.sources.schemas import ADDRESSES, ORDERS
from comptoir.sources.sinks import csv_sink


def test_revenue_job_from_parquet_and_from_tab_separated_exports(spark, odd_dir):
    out = work_path(spark, "cli_revenue")
    main(["sales-revenue-by-city", "--input", odd_dir, "--output", out])
    expected = Counter(sales_revenue_by_city(spark, odd_dir).collect())
    assert Counter(spark.read.parquet(out).collect()) == expected

    exports = work_path(spark, "cli_exports")
    for name in ("order_lines", "shop_orders", "products"):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        if name == "shop_orders":
            df = df.select(*ORDERS.fieldNames())
        csv_sink(df.coalesce(1), f"{exports}/{name}.txt", header=True, sep="\t")
    out_tsv = work_path(spark, "cli_revenue_tsv")
    main(["sales-revenue-by-city", "--input", exports, "--output", out_tsv, "--format", "tsv"])
    assert Counter(spark.read.parquet(out_tsv).collect()) == expected


def test_address_jobs(spark, odd_dir):
    dump = spark.read.schema(ADDRESSES).parquet(f"{odd_dir}/addresses.parquet")
    raw = work_path(spark, "cli_bano")
    csv_sink(dump, raw, header=True)
    landed = work_path(spark, "cli_landed")
    main(["land-addresses", "--input", raw, "--output", landed])
    assert spark.read.parquet(landed).count() == dump.count()
    enriched = work_path(spark, "cli_enriched")
    main(["address-enrichment", "--input", raw, "--output", enriched])
    df = spark.read.parquet(enriched)
    assert df.columns[-2:] == ["code_departement", "libelle_source"] and df.count() == dump.count()


def test_invoice_enrichment_job_over_a_daily_export(spark):
    root = work_path(spark, "cli_invoices").replace("file:", "")
    os.makedirs(root)
    # A made-up daily export in the classic layout: blank first header cell, no source column.
    with open(f"{root}/invoices_2022-12-01.csv", "w", encoding="utf-8") as out:
        out.write(",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        out.write('0,536365,85123A,"WHITE, HANGING",6,2022-12-01 08:26:00,2.55,17850,United Kingdom\n')
        out.write("1,C536379,22633,HAND WARMER,3,2022-12-01 09:41:00,0.335,,France\n")
    out = work_path(spark, "cli_invoices_out")
    main(["invoice-enrichment", "--input", root, "--output", out, "--as-of", "2024-01-01T00:00:00+00:00"])
    rows = {r.ID_client: r for r in spark.read.parquet(out).collect()}
    assert rows[0].stock_code is None and rows[1].stock_code == 22633
    assert rows[0].ID_commande == "536365|0" and rows[1].total_amount == 1.01
    assert rows[1].source_file == "invoices_2022-12-01.csv" and rows[0].val_const == 56


def test_address_jobs_keep_every_value(spark):
    # Made-up addresses with empty text, NULL, quotes, line ends and leading zeros.
    rows = [
        ("01", "", 'Rue "du Lac"', "01000", "A\nB", None, "46.0", "2.0"),
        ("02", None, "a\rb", "", ' "x", y', "OSM", None, ""),
        ("03", "7 bis", " spaced ", None, "Z", "OD", "0", "0"),
    ]
    dump = spark.createDataFrame(rows, ADDRESSES)
    raw, landed, enriched = (work_path(spark, n) for n in ("cli_dirty", "cli_dirty_landed", "cli_dirty_enriched"))
    csv_sink(dump.coalesce(1), raw, header=True)
    main(["land-addresses", "--input", raw, "--output", landed])
    main(["address-enrichment", "--input", raw, "--output", enriched])
    assert sorted(map(tuple, spark.read.parquet(landed).collect())) == rows
    assert sorted(tuple(r)[:8] for r in spark.read.parquet(enriched).collect()) == rows


def test_invoice_job_keeps_leading_zeros_quotes_and_line_ends(spark):
    root = work_path(spark, "cli_dirty_invoices").replace("file:", "")
    os.makedirs(root)
    # A made-up daily export.
    with open(f"{root}/invoices_2022-12-02.csv", "w", encoding="utf-8", newline="") as out:
        out.write(",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n")
        out.write('0,0536365,022,"6"" PLATE, RED\nSECOND LINE",6,2022-12-02 08:26:00,2.5,17850,France\n')
    out = work_path(spark, "cli_dirty_invoices_out")
    main(["invoice-enrichment", "--input", root, "--output", out])
    (row,) = spark.read.parquet(out).collect()
    assert (row.invoice_no, row.description, row.total_amount, row.stock_code) == ("0536365", '6" PLATE, RED\nSECOND LINE', 15.0, 22)
