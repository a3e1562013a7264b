"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from collections import Counter

import pytest
from comptoir.jobs import sales as sales_jobs
from comptoir.operators.sketches import frequent_items
from comptoir.plans.sales import EXACT_DISTINCT_CUSTOMERS_BY_CITY_SQL
from compare import plan_text


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_distinct_customers_by_city_within_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    duck = request.getfixturevalue("duck" if folder == "tables_dir" else "duck_odd")
    exact = dict(duck.execute(EXACT_DISTINCT_CUSTOMERS_BY_CITY_SQL).fetchall())
    got = {r.city: r.customers for r in sales_jobs.approx_distinct_customers_by_city(spark, tables).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        allowed = 2 if n <= 100 else 0.1 * n
        assert abs(got[city] - n) <= allowed, (city, got[city], n)


def test_frequent_items_with_a_small_summary(spark):
    # Made-up values: one dominant item, a few frequent ones and a long tail.
    values = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(200)] + [f"tail{i}" for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(8)
    est = {r.v: r.n_est for r in frequent_items(df, "v", 10, 1024).collect()}
    truth = Counter(values)
    assert len(est) == 10 and est["hot"] >= 3000
    assert all(abs(n - truth[item]) <= 0.01 * len(values) for item, n in est.items())


def test_quantiles_rank_error(spark, tables_dir, duck):
    current = duck.execute(
        "SELECT totalprice FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) rn "
        "FROM shop_orders) WHERE rn = 1 AND totalprice IS NOT NULL ORDER BY totalprice"
    ).fetchall()
    values = [r[0] for r in current]
    n = len(values)
    rows = sales_jobs.order_value_quantiles(spark, tables_dir).collect()
    assert sorted(r.p for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        low_rank = max(1, int((r.p - 0.001) * n))
        high_rank = min(n, int((r.p + 0.001) * n) + 1)
        assert values[low_rank - 1] <= r.value <= values[high_rank - 1], r


def test_approximate_reports_read_whole_tables(spark, tables_dir):
    plan = plan_text(sales_jobs.approx_distinct_customers_by_city(spark, tables_dir))
    assert "Limit" not in plan and "Sample" not in plan
