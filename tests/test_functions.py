"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.functions import money
from comptoir.functions.casts import lenient_bigint, lenient_int, plain_decimal
from comptoir.functions.codes import composite_key, department_code, provenance_label
from comptoir.functions.money import line_amount, line_amount_from_text, round_half_up
from comptoir.functions.text import normalize_name, split_tokens, tuple_text, utf16_length
from comptoir.functions.time import time_bucket


def values(spark, texts, expr, type_="string"):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_matches_the_classic_cast(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["22633", " 42 ", "+7", "007", "12.7", "-12.7", "12.", ".5", ".", "-.5"]
        assert values(spark, texts, lenient_int) == [22633, 42, 7, 7, 12, -12, 12, 0, 0, 0]
        bad = ["85123A", "POST", "", "1e3", "1.2.3", "2147483648", "+", "-", None, "GIFT-10", " "]
        assert values(spark, bad, lenient_int) == [None] * len(bad)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_lenient_int_agrees_with_non_ansi_cast_on_many_strings(spark):
    import random

    rng = random.Random(7)
    alphabet = "0123456789+-. ax"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = df.select("v", lenient_int("v").alias("ours"), F.trim("v").cast("int").alias("classic")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for r in rows:
        text = (r.v or "").strip(" ")
        # The classic cast also trims tabs and line breaks; the inputs here only hold spaces.
        assert r.ours == r.classic, (r.v, text)


def test_lenient_bigint_reads_padded_and_decimal_order_ids(spark):
    texts = ["000000123456", "123456.0", " 123456 ", "N/A", "#REF!", "", None, "9223372036854775808"]
    assert values(spark, texts, lenient_bigint) == [123456, 123456, 123456, None, None, None, None, None]


def test_plain_decimal_and_text_product(spark):
    texts = ["3.5", " 2 ", "$3", "12,50", "one", "", None, "1e3", ".5", "-0.25"]
    assert values(spark, texts, plain_decimal) == [3.5, 2.0, None, None, None, None, None, None, 0.5, -0.25]
    df = spark.createDataFrame([("2", "3.5"), ("2", "$3"), ("3", "0.335"), ("-3", "0.335")], "u string, p string")
    amounts = [r[0] and float(r[0]) for r in df.select(line_amount_from_text("u", "p", 3)).collect()]
    assert amounts == [7.0, None, 1.005, -1.005]


def test_rounding_is_half_away_from_zero_on_the_decimal_value(spark):
    df = spark.createDataFrame([(1, 1.005), (1, 0.285), (1, -0.125), (3, 0.335)], "q int, p double")
    amounts = [float(r[0]) for r in df.select(line_amount("q", "p", 2)).collect()]
    assert amounts == [1.01, 0.29, -0.13, 1.01]
    assert [r[0] for r in df.select(round_half_up("p", 2)).collect()] == [1.01, 0.29, -0.13, 0.34]


def test_composite_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, 1), (None, None, None)], "a string, b string, c int")
    assert [r[0] for r in df.select(composite_key("|", "a", "b", "c")).collect()] == ["a|1", ""]


def test_department_code_keeps_leading_zeros(spark):
    texts = ["01000", "20000", "97400", "7", None, ""]
    assert values(spark, texts, department_code) == ["01", "20", "97", "7", None, ""]


def test_provenance_label_is_exact(spark):
    texts = ["OSM", "osm", "XXX", None, "", "O+O", "C+O", "CAD", "OD"]
    assert values(spark, texts, provenance_label) == [
        "OpenStreetMap", None, None, None, None, "OpenData OSM", "Cadastre OSM", "Cadastre", "OpenData"
    ]


def test_split_follows_jvm_rules(spark):
    texts = ["a  b", " a", "a b  ", "", "   ", "la\tlune"]
    assert values(spark, texts, split_tokens) == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["la\tlune"]]


def test_utf16_length_counts_surrogate_pairs(spark):
    assert values(spark, ["a😀", "", "é", None], utf16_length) == [3, 0, 1, None]


def test_normalize_name(spark):
    assert values(spark, ["  rue   de la  Paix ", "Évry", ""], normalize_name) == ["RUE DE LA PAIX", "ÉVRY", ""]


def test_tuple_text(spark):
    df = spark.createDataFrame([("ana ", "math", 12), ("bo", "français", None)], "n string, s string, m int")
    assert [r[0] for r in df.select(tuple_text("n", "s", "m")).collect()] == ["(ana ,math,12)", "(bo,français,null)"]


def test_time_bucket_drops_null_times(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 5),), (None,)], "t timestamp_ntz")
    rows = df.select(time_bucket("t", "5 seconds").alias("b")).collect()
    assert [(r.b.start, r.b.end) for r in rows] == [(dt.datetime(2024, 1, 1, 0, 0, 5), dt.datetime(2024, 1, 1, 0, 0, 10))]


def test_zone_less_time_arithmetic_ignores_the_session_zone(spark):
    from comptoir.functions.time import micros_between, micros_to_ntz, ntz_micros

    rows = [(dt.datetime(2021, 3, 27, 12, 0, 0), dt.datetime(2021, 3, 28, 12, 0, 0, 250000)), (dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = df.select(
            micros_between("a", "b").alias("d"), ntz_micros("a").alias("m"), micros_to_ntz(ntz_micros("b")).alias("back")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.d for r in got] == [86_400_250_000, 1_000_000]
    assert got[1].m == -1_000_000
    assert [r.back for r in got] == [rows[0][1], rows[1][1]]


def test_amounts_of_any_size_are_kept_and_rounded_once(spark):
    from comptoir.functions.money import line_amount_from_text, sum_amounts

    # Made-up factors: a price of 19 digits, a product past 64-bit cents, and one that two roundings would raise.
    rows = [("2", "1234567890123456789.5", 2469135780246913579.0), ("1000", "99999999999999999", 1e20), ("0.999999", "0.0005", 0.0), ("3", "0.3335", 1.001)]
    df = spark.createDataFrame(rows, "units string, price string, want double")
    for r in df.groupBy("units", "want").agg(sum_amounts(line_amount_from_text("units", "price")).alias("got")).collect():
        assert r.got == pytest.approx(r.want, rel=1e-12), r


def test_numbers_do_not_end_before_a_line_feed(spark):
    from comptoir.functions.casts import lenient_double, lenient_int

    df = spark.createDataFrame([("123\n",), ("123",)], "t string")
    assert [tuple(r) for r in df.select(lenient_int("t"), lenient_double("t")).collect()] == [(None, None), (123, 123.0)]


def test_amounts_of_factors_with_many_decimals_are_rounded_once(spark):
    from decimal import ROUND_HALF_UP, Decimal

    cases = [("1", "0.0004999999999"), ("3", "0.335"), ("2", "0.00025"), ("80995", "1.0400000000001"), ("0.1234567891", "0.0040500001"), ("-1", "0.0005"), ("12", "1234.123456789"), ("5000000000", "2.5")]
    df = spark.createDataFrame(cases, "a string, b string").selectExpr("*", "CAST(a AS DOUBLE) AS x", "CAST(b AS DOUBLE) AS y")
    want = [(Decimal(a) * Decimal(b)).quantize(Decimal("0.001"), ROUND_HALF_UP) for a, b in cases]
    assert [r[0] for r in df.select(money.rounded_product(F.col("a"), F.col("b"), 3)).collect()] == want
    assert [r[0] for r in df.select(money.rounded_product(F.col("x"), F.col("y"), 3)).collect()] == want
    assert [r[0] for r in df.select(money.round_half_up("y", 3)).collect()] == [float(Decimal(b).quantize(Decimal("0.001"), ROUND_HALF_UP)) for _, b in cases]
