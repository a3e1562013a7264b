"""Sources and sinks: lossless delimited round trips, text files, listings, landing and exports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pyspark.sql import types as T

from comptoir.jobs.invoices import inferred_schema
from comptoir.jobs import addresses as address_jobs
from comptoir.jobs import invoices as invoice_jobs
from comptoir.jobs import sales as sales_jobs
from comptoir.jobs import text as text_jobs
from comptoir.session import work_path
from comptoir.sources.files import (
    csv_scan_by_header,
    csv_scan_folder,
    csv_scan_inferred,
    csv_scan_typed,
    file_inventory,
    lossless_csv_read,
    schema_report,
    text_scan,
)
from comptoir.sources.records import csv_records
from comptoir.sources.schemas import ADDRESSES, ORDERS
from comptoir.sources.sinks import csv_sink, land_dataset, read_landed, text_sink

# Made-up address rows with the characters that break naive CSV handling.
ODD_ADDRESSES = [
    ("A1", "12", "Rue, de la Paix", "01000", "Ville", "OSM", "46.5", "4.1"),
    ("A2", " 3 bis ", 'Allée "du" Parc', "", "Commune", "", None, ""),
    ("A3", "", "Chemin\nsur deux lignes", None, "Saint-Étienne ", "C+O", "46,5", "0"),
    ("A3", "", "Chemin\nsur deux lignes", None, "Saint-Étienne ", "C+O", "46,5", "0"),
    ("A4", "\\", "back\\slash", "97400", "  ", None, "-", "😀"),
]


LOAD_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def fresh(spark, name):
    return work_path(spark, name)


def test_csv_round_trip_keeps_everything(spark):
    df = spark.createDataFrame(ODD_ADDRESSES, ADDRESSES)
    path = fresh(spark, "csv_roundtrip")
    csv_sink(df, path, header=True)
    back = lossless_csv_read(spark, path, ADDRESSES, header=True)
    assert Counter(back.collect()) == Counter(df.collect())


def test_csv_round_trip_of_typed_rows(spark):
    rows = [
        (1, 2, None, dt.datetime(2022, 1, 2, 3, 4, 5, 123456), "Paris ", "", "01234", "VI", 12.5, 1, None,
         dt.datetime(2022, 1, 2, 4, 0, 0)),
        (2, 3, 7, None, None, "BV", None, "??", -0.1, 2, 3, dt.datetime(2023, 5, 6, 7, 8, 9)),
    ]
    df = spark.createDataFrame(rows, ORDERS)
    path = fresh(spark, "typed_roundtrip")
    csv_sink(df, path, header=False, sep="\t")
    back = lossless_csv_read(spark, path, ORDERS, sep="\t", header=False)
    assert Counter(back.collect()) == Counter(df.collect())


def test_sinks_refuse_to_replace_by_default(spark):
    df = spark.createDataFrame([("x",)], "value string")
    path = fresh(spark, "text_once")
    text_sink(df, path)
    with pytest.raises(AnalysisException):
        text_sink(df, path)


def test_declared_schema_binds_by_position_and_nulls_bad_fields(spark):
    path = fresh(spark, "short_long_rows")
    os.makedirs(path.replace("file:", ""))
    with open(f"{path.replace('file:', '')}/rows.csv", "w", encoding="utf-8") as out:
        out.write("a,b,c\nx,c,$3\n4,d\n5,e,6,7\n")
    rows = csv_scan_typed(spark, path, "a int, b string, c double").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, "c", None), (4, "d", None), (5, "e", 6.0)], key=str)


def test_folder_scan_binds_by_position(spark):
    path = fresh(spark, "folder_scan").replace("file:", "")
    os.makedirs(path)
    with open(f"{path}/one.csv", "w") as out:
        out.write("x,y\n1,2\n")
    with open(f"{path}/two.csv", "w") as out:
        out.write("y,x\n3,4\n")
    df = csv_scan_folder(spark, path)
    # The header of the second file differs from the first, so inference sees it as a text row.
    assert df.columns == ["x", "y"]
    assert sorted(tuple(r) for r in df.collect()) == [("1", "2"), ("3", "4")]


def test_text_scan_keeps_file_names_and_odd_lines(spark):
    root = fresh(spark, "text_scan").replace("file:", "")
    os.makedirs(f"{root}/notes")
    # Made-up lines: an empty line, tabs, a carriage return and a character beyond U+FFFF.
    lines = ["un\tdeux", "", "  trois  ", "fin\r", "😀 lune"]
    with open(f"{root}/notes/a.txt", "w", encoding="utf-8", newline="") as out:
        out.write("".join(v + "\n" for v in lines))
    with open(f"{root}/b.txt", "w", encoding="utf-8", newline="") as out:
        out.write("seul\n")
    os.makedirs(f"{root}/sous dossier")
    with open(f"{root}/sous dossier/café +50%.txt", "w", encoding="utf-8", newline="") as out:
        out.write("nom\n")
    got = Counter(tuple(r) for r in text_scan(spark, root).collect())
    assert got == Counter(
        [("notes/a.txt", v) for v in lines] + [("b.txt", "seul"), ("sous dossier/café +50%.txt", "nom")]
    )
    counts = {r.word: r.n for r in text_jobs.word_count_of_files(spark, root).collect()}
    assert counts["lune"] == 1 and counts[""] == 3 and counts["nom"] == 1


def test_file_inventory_lists_data_files_only(spark):
    root = fresh(spark, "inventory").replace("file:", "")
    os.makedirs(f"{root}/sub")
    for name in ("a.csv", "sub/b.csv", "_SUCCESS", ".hidden", "sub/_meta"):
        with open(f"{root}/{name}", "w") as out:
            out.write("12345")
    flat = {os.path.basename(r.path) for r in file_inventory(spark, root, recursive=False).collect()}
    deep = file_inventory(spark, root, recursive=True).collect()
    assert flat == {"a.csv"}
    assert {os.path.basename(r.path) for r in deep} == {"a.csv", "b.csv"}
    assert all(r.length == 5 and r.modification_time is not None for r in deep)


def test_schema_report(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "_c0 int, x string, y double")
    assert [tuple(r) for r in schema_report(spark, df).collect()] == [(1, "_c0", "int"), (2, "x", "string"), (3, "y", "double")]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "csv"])
def test_landing_replaces_and_keeps_rows(spark, fmt):
    df = spark.createDataFrame(ODD_ADDRESSES, ADDRESSES)
    dest = fresh(spark, f"landing_{fmt}")
    land_dataset(df, dest, fmt)
    land_dataset(df, dest, fmt)
    assert Counter(read_landed(spark, dest, fmt, ADDRESSES).collect()) == Counter(df.collect())


def test_address_jobs_write_and_read_back(spark, odd_dir):
    dump = spark.read.schema(ADDRESSES).parquet(f"{odd_dir}/addresses.parquet")
    expected = Counter(dump.collect())
    assert Counter(address_jobs.address_csv_roundtrip(spark, odd_dir).collect()) == expected
    exported = address_jobs.addresses_partitioned_export(spark, odd_dir)
    assert Counter(exported.drop("department").collect()) == expected
    assert exported.filter(F.col("department") != F.substring("code_postal", 1, 2)).count() == 0
    assert exported.filter(F.col("department").isNull() != F.col("code_postal").isNull()).count() == 0


def test_invoice_export_round_trip(spark, odd_dir):
    out = fresh(spark, "invoice_export")
    exported = invoice_jobs.invoice_csv_export(spark, odd_dir, out, LOAD_TIME)
    direct = invoice_jobs.invoice_enrichment(spark, odd_dir, LOAD_TIME)
    assert [(f.name, f.dataType) for f in exported.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert Counter(exported.collect()) == Counter(direct.collect())
    # Running again replaces the folder instead of adding to it.
    assert invoice_jobs.invoice_csv_export(spark, odd_dir, out, LOAD_TIME).count() == direct.count()


def test_dedup_load_is_stable_on_rerun(spark, odd_dir):
    out = fresh(spark, "lines_clean")
    first = Counter(sales_jobs.order_lines_dedup_load(spark, odd_dir, out).collect())
    second = Counter(sales_jobs.order_lines_dedup_load(spark, odd_dir, out).collect())
    assert first == second
    ids = [r.orderlineid for r in first]
    assert len(ids) == len(set(ids))


def test_orders_tsv_load_with_quarantine(spark):
    rows = [
        (1, 2, None, None, "Paris", None, "01000", "VI", 1.5, 1, 1, dt.datetime(2022, 1, 1)),
        (None, 3, None, None, "Lyon", None, None, None, None, 1, None, dt.datetime(2022, 1, 1)),
    ]
    run = fresh(spark, "orders_tsv")
    csv_sink(spark.createDataFrame(rows, ORDERS), f"{run}/export", header=True, sep="\t")
    loaded = sales_jobs.load_orders(spark, f"{run}/export", f"{run}/orders", f"{run}/quarantine")
    assert [r.orderid for r in loaded.collect()] == [1]
    assert spark.read.parquet(f"{run}/quarantine").count() == 1


def test_inferred_schema_names_blank_header(spark):
    root = fresh(spark, "inferred").replace("file:", "")
    os.makedirs(root)
    with open(f"{root}/day.csv", "w") as out:
        out.write(",invoice_no,quantity,invoice_date,unit_price,customer_id\n")
        out.write("1,536365,6,2022-12-01 08:26:00,2.55,17850\n")
        out.write("2,C536379,-1,2022-12-01 09:41:00,27.5,\n")
    rows = [tuple(r) for r in invoice_jobs.inferred_schema(spark, root).collect()]
    assert rows == [
        (1, "_c0", "int"), (2, "invoice_no", "string"), (3, "quantity", "int"),
        (4, "invoice_date", "timestamp"), (5, "unit_price", "double"), (6, "customer_id", "int"),
    ]


def test_daily_counts_of_a_folder(spark):
    root = fresh(spark, "daily").replace("file:", "")
    os.makedirs(root)
    for name, n in (("invoices_2022-01-01.csv", 3), ("invoices 2022-01-02.csv", 1)):
        with open(f"{root}/{name}", "w") as out:
            out.write("a,b\n" + "".join(f'1,"x\n{i}"\n' for i in range(n)))
    got = {r.file_name: r.rows for r in invoice_jobs.daily_file_counts(spark, root).collect()}
    assert got == {"invoices_2022-01-01.csv": 3, "invoices 2022-01-02.csv": 1}
    pair = invoice_jobs.file_and_folder_counts(spark, root, "invoices 2022-01-02.csv").first()
    assert (pair.file_rows, pair.folder_rows) == (1, 4)


def test_unique_work_paths(spark):
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first != second and first.rsplit("/", 1)[0] == second.rsplit("/", 1)[0]


def test_header_mismatch_is_an_error_when_headers_are_enforced(spark):
    path = fresh(spark, "header_check").replace("file:", "")
    os.makedirs(path)
    with open(f"{path}/one.csv", "w") as out:
        out.write("x,y\n1,2\n")
    with open(f"{path}/two.csv", "w") as out:
        out.write("y,x\n3,4\n")
    lenient = csv_scan_typed(spark, path, "x int, y int")
    assert sorted(tuple(r) for r in lenient.collect()) == [(1, 2), (3, 4)]
    strict = csv_scan_typed(spark, path, "x int, y int", enforceSchema="false")
    with pytest.raises(Exception, match="(?i)header|schema"):
        strict.collect()


def test_files_of_any_layout_are_read_by_their_headers(spark, tmp_path):
    files = {"a.csv": 'id,name,price\n1,"one\nline, ""more""",2.5\n2,,\n', "b b.csv": 'price,id\n7,3\n', "c.csv": 'note,name,id\n?,"",4\n', "d.csv": "id,name,price\n5,five,5\n"}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    schema = T.StructType.fromDDL("id long, name string, price double")
    got = csv_scan_by_header(spark, f"file://{tmp_path}", schema)
    assert got.schema.simpleString() == schema.simpleString()
    assert sorted(map(tuple, got.collect())) == [(1, 'one\nline, "more"', 2.5), (2, None, None), (3, None, 7.0), (4, "", None), (5, "five", 5.0)]


def test_types_are_inferred_past_line_breaks_and_quotes(spark, tmp_path):
    (tmp_path / "x.csv").write_text(',description,quantity,at\n1,"two\n""lines""",3,2023-01-05 10:00:00\n', encoding="utf-8")
    got = {r.name: r.type for r in inferred_schema(spark, f"file://{tmp_path}").collect()}
    assert got == {"_c0": "int", "description": "string", "quantity": "int", "at": "timestamp"}


@pytest.mark.parametrize("part_bytes", [1, 7, 40, 1000])
def test_records_that_span_lines_are_read_in_parts(spark, tmp_path, part_bytes):
    values = ["plain", 'a "quoted" word', "two\nlines", '\n"\n\n",\n', ",", '"', "\n" * 30, "é\r\n😀", ""]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["", "note", "n"], *([i, v, i] for i, v in enumerate(values * 2)), ["", "note", "n"]])
    text.write('90,12" pipe,90\n91,"x"\r\n')
    (tmp_path / "x.csv").write_bytes(text.getvalue().encode())
    records = csv_records(spark, f"file://{tmp_path}", part_bytes=part_bytes)
    assert records.getNumPartitions() >= len(text.getvalue()) // part_bytes
    header, *rows = records.collect()
    assert header == ",note,n\n"
    expected = list(csv.reader(io.StringIO(text.getvalue(), newline="")))[1:]
    assert [next(csv.reader(io.StringIO(r, newline=""))) for r in rows] == expected


def test_types_are_inferred_from_all_parts_of_a_file(spark, tmp_path):
    lines = [f'{i},"line\n{i}",{i}\n' for i in range(2000)] + ['3000000000,"",1.5\n']
    (tmp_path / "x.csv").write_text(",note,n\n" + "".join(lines), encoding="utf-8")
    table = csv_scan_inferred(spark, csv_records(spark, f"file://{tmp_path}", part_bytes=5000), escape='"')
    assert table.dtypes == [("_c0", "bigint"), ("note", "string"), ("n", "double")]
    assert table.rdd.getNumPartitions() > 4 and table.count() == 2001
