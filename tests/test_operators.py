"""Relational, token and version operators on small rows built here."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from comptoir.functions.codes import decode_codes
from comptoir.operators.joins import checked_broadcast, join_dimension, row_count_at_most, star_join, with_lenient_key
from comptoir.operators.quarantine import quarantine
from comptoir.operators.relational import (
    constant_column,
    counts_side_by_side,
    derive_columns,
    distinct_list,
    distinct_values,
    filter_not_null,
    group_sum,
    is_empty,
    name_columns,
    preview,
    project,
    reduce_by_key,
    rename_columns,
    row_count,
    top_k,
)
from comptoir.operators.tokens import explode_tokens, text_features, token_pairs, word_count
from comptoir.operators.versions import copies_per_key, latest_per_key, one_per_key

# Three short French sample sentences, made up for these tests.
SENTENCES = ["le chat dort", "une pomme et une poire", "la pomme verte"]


def test_text_features_of_sample_sentences(spark):
    lines = spark.createDataFrame([(s,) for s in SENTENCES], "value string")
    rows = text_features(lines).collect()
    assert [(r.length, r.has_une) for r in rows] == [(12, False), (22, True), (14, False)]
    assert rows[1].text_lower == SENTENCES[1]


def test_token_pairs_and_counts_of_sample_sentences(spark):
    lines = spark.createDataFrame([(s,) for s in SENTENCES], "value string")
    pairs = token_pairs(lines).collect()
    assert len(pairs) == 11 and {r.valeur for r in pairs} == {1}
    counts = {r.word: r.n for r in word_count(lines).collect()}
    assert len(counts) == 9 and counts["pomme"] == 2 and counts["une"] == 2 and counts["la"] == 1
    reduced = {r.teste: r.n for r in reduce_by_key(token_pairs(lines), "teste", "valeur").collect()}
    assert reduced == counts


def test_explode_tokens_with_positions(spark):
    lines = spark.createDataFrame([(1, " a  b "), (2, "")], "id long, value string")
    rows = [tuple(r) for r in explode_tokens(lines, keep=["id"], pos_name="pos").orderBy("id", "pos").collect()]
    assert rows == [(1, 1, ""), (1, 2, "a"), (1, 3, ""), (1, 4, "b"), (2, 1, "")]


def test_lenient_key_join_matches_padded_and_decimal_keys(spark):
    lines = spark.createDataFrame([("007",), ("7.9",), ("x",), (None,)], "orderid string")
    orders = spark.createDataFrame([(7, "Paris")], "orderid_num bigint, city string")
    keyed = with_lenient_key(lines, "orderid", "orderid_num")
    joined = keyed.join(orders, "orderid_num").select("orderid").collect()
    assert sorted(r.orderid for r in joined) == ["007", "7.9"]


def test_star_join_and_checked_broadcast(spark):
    fact = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "z", 30)], "k1 int, k2 string, v int")
    d1 = spark.createDataFrame([(1,), (2,), (3,)], "k1 int")
    d2 = spark.createDataFrame([("a",), ("b",), ("b",)], "k2 string")
    assert sorted(r.v for r in star_join(fact, [(d1, "k1"), (d2, "k2")]).collect()) == [10, 20, 20]
    assert row_count_at_most(d2, 3) and not row_count_at_most(d2, 2)
    big = checked_broadcast(d2, max_rows=2)
    assert big is d2
    assert join_dimension(fact, d2, "k2").count() == 3


def test_group_sum_keeps_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0), ("Lyon", None), ("Lyon", None), ("Nice", 2.0)], "city string, x double")
    got = {r.city: r.total for r in group_sum(df, ["city"], "x", "total").collect()}
    assert got == {None: 1.0, "Lyon": None, "Nice": 2.0}


def test_small_relational_steps(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "k string, v int")
    assert row_count(df).first().rows == 3
    assert Counter(tuple(r) for r in distinct_values(df, ["k"]).collect()) == Counter([(None,), ("a",)])
    assert distinct_list(df, "k", "ks").first().ks == ["a"]
    assert filter_not_null(df, "k").count() == 2
    assert name_columns(df, ["x", "y"]).columns == ["x", "y"]
    assert constant_column(df, "c", 56).select("c").distinct().first().c == 56
    assert rename_columns(df, {"v": "value", "absent": "z"}).columns == ["k", "value"]
    assert project(df, [("one", "v"), ("two", "v")]).columns == ["one", "two"]
    derived = derive_columns(df, [{"w": F.col("v") * 2}, {"z": F.col("w") + 1}])
    assert [r.z for r in derived.collect()] == [3, 3, 5]
    assert is_empty(df.filter("v > 5")).first().is_empty and not is_empty(df).first().is_empty
    assert [r.v for r in preview(df, 2, [F.desc("v")]).collect()] == [2, 1]
    ranked = top_k(df, 2, [F.asc("v"), F.asc_nulls_first("k")])
    assert [(r.rank, r.v) for r in ranked.collect()] == [(1, 1), (2, 1)]
    pair = counts_side_by_side({"left": df, "right": df.limit(1)}).first()
    assert (pair.left, pair.right) == (3, 1)


def test_decode_codes_without_default(spark):
    df = spark.createDataFrame([("A",), ("b",), (None,)], "c string")
    got = [r[0] for r in df.select(decode_codes("c", {"A": "alpha", "b": "beta"})).collect()]
    assert got == ["alpha", "beta", None]


def test_versions(spark):
    t = dt.datetime(2022, 1, 1)
    df = spark.createDataFrame(
        [(1, t, "old"), (1, t + dt.timedelta(hours=1), "new"), (1, t + dt.timedelta(hours=1), "new"), (2, t, "only")],
        "id int, ts timestamp_ntz, v string",
    )
    latest = {r.id: r.v for r in latest_per_key(df, ["id"], ["ts"]).collect()}
    assert latest == {1: "new", 2: "only"}
    assert Counter(r.id for r in one_per_key(df, ["id"]).collect()) == Counter({1: 1, 2: 1})
    assert [(r.id, r.copies) for r in copies_per_key(df, ["id"]).collect()] == [(1, 3)]


def test_quarantine_counts_null_checks_as_failures(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "x int")
    checked = quarantine(df, F.col("x") > 0, F.lit("not positive"))
    assert [r.x for r in checked.good.collect()] == [1]
    assert sorted((r.x is None, r.reason) for r in checked.quarantined.collect()) == [
        (False, "not positive"),
        (True, "not positive"),
    ]


def test_read_stamp_of_orders(spark, odd_dir):
    from comptoir.jobs.sales import order_read_stamp

    as_of = dt.datetime(2024, 2, 29, 23, 59, 58, 500000, tzinfo=dt.timezone.utc)
    df = order_read_stamp(spark, odd_dir, as_of)
    types = dict(df.dtypes)
    assert types["totalprice_order"] == "double" and types["numunits_orders"] == "int"
    assert "totalprice" not in types and "numunits" not in types
    assert types["date_lecture_complete"] == "timestamp"
    assert types["periode_seconde"] == "struct<start:timestamp,end:timestamp>"
    stamps = df.select("date_lecture", "date_lecture_complete", "periode_seconde").distinct().collect()
    assert len(stamps) == 1
    stamp = stamps[0]
    naive = as_of.replace(tzinfo=None)
    assert stamp.date_lecture == "29/02/2024" and stamp.date_lecture_complete == naive
    assert stamp.periode_seconde.start == dt.datetime(2024, 2, 29, 23, 59, 55)
    assert stamp.periode_seconde.end == dt.datetime(2024, 3, 1, 0, 0, 0)
    assert df.count() == spark.read.parquet(f"{odd_dir}/shop_orders.parquet").count()


def test_row_counts_report_empty_tables(spark):
    from comptoir.jobs.tables import table_row_counts
    from comptoir.session import work_path
    from comptoir.sources.schemas import CAMPAIGNS, STUDENT_MARKS

    folder = work_path(spark, "row_counts")
    spark.createDataFrame([], STUDENT_MARKS).write.parquet(f"{folder}/student_marks.parquet")
    campaigns = spark.createDataFrame([(1, "A", None, None, "Y"), (1, "A", None, None, "Y")], CAMPAIGNS)
    campaigns.write.parquet(f"{folder}/campaigns.parquet")
    got = {r.table_name: r.rows for r in table_row_counts(spark, folder, ["campaigns", "student_marks"]).collect()}
    assert got == {"campaigns": 2, "student_marks": 0}
