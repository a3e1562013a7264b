"""Purchase reports on a few made-up invoice lines with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from comptoir.plans import purchases

SCHEMA = "row_index long, invoice_no string, stock_code string, quantity int, invoice_date timestamp_ntz, unit_price double, customer_id long, source_file string"


def lines(spark, *rows):
    """Invoice lines (invoice_no, stock_code, quantity, date, customer_id) at a price of 1.5, the first one repeated."""
    full = [(n, no, code, units, dt.datetime.fromisoformat(at), 1.5, buyer, "day.csv") for n, (no, code, units, at, buyer) in enumerate(rows)]
    return spark.createDataFrame(full + full[:1], SCHEMA)


def test_returns_count_only_cancelled_invoices(spark):
    table = lines(
        spark,
        ("1", "A", 10, "2023-01-02", 7),
        ("C2", "A", -4, "2023-01-03", 7),
        ("3", "A", -5, "2023-01-03", None),
        ("C4", "B", -1, "2023-01-03", None),
    )
    found = {tuple(r) for r in purchases.returns_by_stock_code(table).collect()}
    assert found == {("A", 10, 4, 0.4), ("B", 0, 1, None)}


def test_forecast_smooths_weeks_without_sales_too(spark):
    table = lines(
        spark,
        ("1", "A", 10, "2023-01-04", 7),
        ("2", "A", 20, "2023-01-16", 7),
        ("3", "B", 3, "2023-01-22", 7),
    )
    found = {r["stock_code"]: r for r in purchases.stock_code_demand_forecast(table).collect()}
    # Weeks of A: 10, 0 and 20 units; levels 10, 8 and 10.4; errors 10 and 12.
    assert (found["A"]["first_week"], found["A"]["weeks"]) == (dt.date(2023, 1, 2), 3)
    assert abs(found["A"]["forecast"] - 10.4) < 1e-9 and abs(found["A"]["mean_error"] - 11) < 1e-9
    assert tuple(found["B"]) == ("B", dt.date(2023, 1, 16), 1, 3.0, None)


def test_return_is_matched_to_the_latest_earlier_purchase(spark):
    table = lines(
        spark,
        ("2", "A", 1, "2023-01-30 10:00", 7),
        ("1", "A", 1, "2023-01-30 10:00", 7),
        ("C3", "A", -1, "2023-02-01 09:00", 7),
        ("4", "A", 1, "2023-02-01 09:00", 7),
        ("C5", "A", -1, "2023-02-01 09:01", 7),
        ("C6", "A", -1, "2023-02-02", None),
    )
    found = {r["invoice_no"]: (r["purchase_invoice_no"], r["days"]) for r in purchases.return_purchase_match(table).collect()}
    assert found == {"C3": ("1", 2), "C5": ("4", 0), "C6": (None, None)}


def test_segments_of_equal_and_different_buyers(spark):
    rows = [(str(buyer), "A", buyer, f"2023-01-{buyer:02d}", buyer) for buyer in range(1, 6)]
    found = {tuple(r) for r in purchases.buyer_segments(lines(spark, *rows)).collect()}
    assert found == {(n, n, 1, n) for n in range(1, 6)}
    assert purchases.buyer_segments(lines(spark)).count() == 0


def test_recommended_codes_are_those_of_similar_buyers(spark):
    baskets = {1: "AB", 2: "AB", 3: "AC", 4: "A", 5: "D", None: "AD"}
    rows = [(str(n), code, 1, "2023-01-02", buyer) for n, (buyer, codes) in enumerate(baskets.items()) for code in codes]
    table = lines(spark, *rows, ("C9", "D", 1, "2023-01-02", 1), ("10", "D", -1, "2023-01-02", 1))
    found = {tuple(r) for r in purchases.stock_code_recommendations(table).collect()}
    # A has four buyers, B two and C one: A and B are similar by 2 / sqrt(8), A and C by 1 / sqrt(4). Nobody shares D.
    assert found == {(1, 1, "C", 0.5), (2, 1, "C", 0.5), (3, 1, "B", 0.707107), (4, 1, "B", 0.707107), (4, 2, "C", 0.5)}
    only_best = purchases.stock_code_recommendations(table, neighbours=1, k=1).collect()
    assert {tuple(r) for r in only_best} == {(3, 1, "B", 0.707107), (4, 1, "B", 0.707107)}
    assert purchases.stock_code_recommendations(lines(spark)).count() == 0


def test_recommended_codes_come_from_pairs_that_are_counted_once(spark):
    table = lines(spark, ("1", "A", 1, "2023-01-02", 1), ("2", "B", 1, "2023-01-02", 1), ("3", "A", 1, "2023-01-02", 2))
    found = purchases.stock_code_recommendations(table)
    # Similarities take a square root; it is in the plan only if the pairs are counted again for the result.
    assert "SQRT" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(2, 1, "B", 0.707107)]


def test_recommendations_with_missing_codes_and_repeated_lines(spark):
    table = lines(spark, *[(str(n), code, 1, "2023-01-02", buyer) for n, (code, buyer) in enumerate([("A", 1), ("A", 1), ("B", 1), (None, 1), ("A", 2), (None, 2), (None, 3), ("B", None)])])
    assert [tuple(r) for r in purchases.stock_code_recommendations(table).collect()] == [(2, 1, "B", 0.707107)]


def test_offers_to_a_buyer_are_summed_and_ranked_where_they_are_made(spark):
    table = lines(spark, ("1", "A", 1, "2023-01-02", 1), ("2", "B", 1, "2023-01-02", 1), ("3", "A", 1, "2023-01-02", 2))
    plan = purchases.stock_code_recommendations(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
