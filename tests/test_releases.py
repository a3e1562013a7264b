"""Anonymous extracts, active buyers and dump differences on small made-up tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from comptoir.jobs.sales import active_buyers_by_day
from comptoir.plans.addresses import address_dump_diff
from comptoir.plans.sales import EXACT_ACTIVE_BUYERS_SQL, active_buyers, daily_buyers, orders_anonymous_extract

ORDERS = "orderid long, customerid long, orderdate timestamp_ntz, zipcode string, state string, paymenttype string, totalprice double, extracted_at timestamp_ntz"


def orders(spark, *rows):
    """Orders (customerid, date, zipcode, state), numbered from 0; the number is also the price."""
    day = lambda text: None if text is None else dt.datetime.fromisoformat(text)
    return spark.createDataFrame([(n, c, day(at), z, s, "VI", float(n), dt.datetime(2024, 1, 1)) for n, (c, at, z, s) in enumerate(rows)], ORDERS)


def test_places_are_as_coarse_as_it_takes(spark):
    table = orders(
        spark,
        (1, "2023-01-01", "75001", "IF"),  # two buyers share the postcode
        (2, "2023-01-31", "75001", "IF"),
        (1, "2023-01-05", "75002", "IF"),  # one buyer twice is one buyer; with the next, two in the department
        (1, "2023-01-06", "75002", "IF"),
        (3, "2023-01-07", "75003", "IF"),
        (4, "2023-01-08", None, "IF"),  # no postcode: waits for the state
        (5, "2023-01-08", "92000", "IF"),
        (6, "2023-01-08", "33000", None),  # no state: waits for the end
        (7, "2023-01-08", "13000", "PA"),
        (8, None, "75001", "IF"),  # alone in the month without a date: withheld
    )
    found = {int(r["totalprice"]): (r["level"], r["place"]) for r in orders_anonymous_extract(table, k=2).collect()}
    assert found == {
        0: ("zipcode", "75001"),
        1: ("zipcode", "75001"),
        2: ("department", "75"),
        3: ("department", "75"),
        4: ("department", "75"),
        5: ("state", "IF"),
        6: ("state", "IF"),
        7: ("all", None),
        8: ("all", None),
    }
    assert orders_anonymous_extract(table.limit(0)).count() == 0


def test_buyers_of_several_days_count_once(spark):
    table = orders(spark, (1, "2023-01-01", None, None), (2, "2023-01-01", None, None), (1, "2023-01-03", None, None), (3, "2023-02-15", None, None), (4, None, None, None))
    once = daily_buyers(table)
    found = {r["day"]: (r["buyers_7"], r["buyers_30"]) for r in active_buyers(once.unionByName(once)).collect()}
    assert len(found) == 46
    rounded = lambda month, day: tuple(round(n) for n in found[dt.date(2023, month, day)])
    assert [rounded(1, 1), rounded(1, 3), rounded(1, 8), rounded(2, 1), rounded(2, 2), rounded(2, 15)] == [(2, 2), (2, 2), (1, 2), (0, 1), (0, 0), (1, 1)]
    assert active_buyers(daily_buyers(table.limit(0))).count() == 0


def test_active_buyers_are_close_to_the_exact_number(spark, tables_dir, duck):
    exact = {day: counts for day, *counts in duck.execute(EXACT_ACTIVE_BUYERS_SQL).fetchall()}
    found = {day: counts for day, *counts in active_buyers_by_day(spark, tables_dir).collect()}
    assert found.keys() == exact.keys()
    for day, counts in exact.items():
        assert found[day] == pytest.approx(counts, rel=0.05), day


def test_dump_differences_bring_the_old_dump_to_the_new(spark):
    schema = "id_bano string, nom_voie string, code_postal string"
    old = spark.createDataFrame([("same", "a", None), ("same", "a", None), ("moved", "b ", "01000"), ("gone", "c", "1"), ("filled", None, "")], schema)
    new = spark.createDataFrame([("same", "a", None), ("moved", "b", "1000"), ("new", None, None), ("new", None, None), ("filled", "", "")], schema)
    found = {tuple(r) for r in address_dump_diff(old, new).collect()}
    assert found == {
        ("moved", "U", "b", "1000", "nom_voie,code_postal"),
        ("gone", "D", None, None, None),
        ("new", "I", None, None, None),
        ("filled", "U", "", "", "nom_voie"),
    }
    assert address_dump_diff(old, old).count() == 0
