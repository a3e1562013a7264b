"""Web-shop sales: orders, order lines, products and campaigns.

Inputs are the raw exports: ``orders`` holds every export of an order (a
later ``extracted_at`` is a corrected version), ``lines`` is an untyped scan
where ids and amounts are text, ``products`` and ``campaigns`` are small
dimension lists.

Recurring rules:

- A line belongs to an order when its order id text, read as a lenient
  integer, equals the order number.
- A line amount is round(numunits x totalprice, 3), half away from zero, both
  line texts read as plain decimals.
- "Current" orders keep the latest export of every order.
- "Distinct" lines keep one row per line id (repeated rows are identical).

Plan shapes used for scale: order-level reports sum lines per order (with
map-side partial aggregation) before joining the orders, so the join sees one
row per order on each side and an order holding a large share of all lines is
reduced before any shuffle by order key; no business key is used for a
hand-made repartition; dimensions are broadcast only after a bounded size
check; every sum is of whole minor units in a 64-bit integer so that
aggregation stays hash-based with map-side partial sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.casts import lenient_bigint, lenient_int, plain_decimal
from comptoir.functions.codes import department_code
from comptoir.functions.money import as_decimal, line_amount_from_text, rounded_product, sum_amounts
from comptoir.functions.time import format_date, micros_between, month_start, read_date, read_timestamp, time_bucket
from comptoir.operators.joins import checked_broadcast
from comptoir.operators.quarantine import Checked, quarantine
from comptoir.operators.relational import preview, rename_columns, top_k
from comptoir.operators.sketches import approx_distinct, approx_quantiles
from comptoir.operators.versions import copies_per_key, latest_per_key
from comptoir.session import written

# Places to which line amounts are rounded.
LINE_SCALE = 3
# Percentiles reported by the order value quantiles.
ORDER_VALUE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


# ---------------------------------------------------------------- shared steps


def current_orders(orders: DataFrame, columns: list[str]) -> DataFrame:
    """The latest export of every order: (orderid, *columns)."""
    return latest_per_key(orders, ["orderid"], ["extracted_at"], columns).select("orderid", *columns)


def order_bookings(versions: DataFrame) -> DataFrame:
    """(city, month, booked, taken_back) for order versions (orderid, extracted_at, city, totalprice), none of them twice.

    Each version books its total to its city in the month it was exported, and
    takes back, in that month, what the version before it had booked.
    """
    by_time = Window.partitionBy("orderid").orderBy("extracted_at")
    amount = F.coalesce(as_decimal("totalprice"), F.lit(0).cast("decimal(38,8)"))
    known = versions.select("orderid", "extracted_at", "city", amount.alias("amount"))
    before = F.lag(F.struct("city", "amount")).over(by_time)
    none = F.lit(0).cast("decimal(38,8)")
    chained = known.select("city", "amount", F.trunc("extracted_at", "month").alias("month"), before.alias("before"))
    entries = F.array(
        F.struct(F.col("city"), F.col("amount").alias("booked"), none.alias("taken_back")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before.city"), none.alias("booked"), F.col("before.amount").alias("taken_back"))),
    )
    return chained.select("month", F.explode(F.array_compact(entries)).alias("e")).select("e.city", "month", "e.booked", "e.taken_back")


def line_amount(units_text: str = "numunits", price_text: str = "totalprice") -> Column:
    """Line amount as an exact decimal: round(units x price, 3) of two plain-decimal texts."""
    return line_amount_from_text(units_text, price_text, LINE_SCALE)


def revenue(amount_units: str | Column = "amount_m") -> Column:
    """Sum of line amounts, as a double; NULL when no amount is known."""
    col = F.col(amount_units) if isinstance(amount_units, str) else amount_units
    return sum_amounts(col)


def order_total_units(col: str = "totalprice") -> Column:
    """An order total (double) as an exact decimal."""
    return as_decimal(col)


def order_value(col: str = "total_m") -> Column:
    """Sum of order totals, as a double; NULL when none is known."""
    return sum_amounts(F.col(col))


def distinct_line_totals_per_order(lines: DataFrame) -> DataFrame:
    """Per order id: the amount and number of its distinct lines.

    Copies are removed by a distinct over (line id, order id, amount), which
    spreads rows by their whole content and collapses copies map-side; the
    per-order sums then use map-side partial aggregation, so an order holding
    a large share of all lines is reduced before any shuffle by order key.
    Lines whose order id text is unreadable are left out.
    """
    per_line = lines.select(
        "orderlineid", lenient_bigint("orderid").alias("orderid"), line_amount().alias("amount_m")
    ).filter(F.col("orderid").isNotNull())
    return per_line.distinct().groupBy("orderid").agg(
        F.sum("amount_m").alias("amount_m"), F.count(F.lit(1)).alias("lines")
    )


# ---------------------------------------------------------------- the revenue report


def sales_revenue_by_city(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per order city over the three-way join of lines, orders and products.

    Every matching (line, order row, product row) triple counts, so repeated
    rows on any side count again. The sum is regrouped so that no line row
    crosses the network:

    - products are reduced to one row per id with its multiplicity, a side
      bounded by the number of distinct product ids and broadcast after a
      size check; each line is weighted by it (lines of unknown products drop);
    - weighted amounts are summed per order id with map-side partial
      aggregation, so at most one row per order and task is shuffled and a
      huge order is reduced before the shuffle;
    - the per-order sums, already partitioned by order id, join the order rows
      (each order row takes its order's sum) and are summed per city.
    """
    copies = checked_broadcast(products.groupBy("productid").agg(F.count(F.lit(1)).alias("copies")))
    weighted = lines.select(
        lenient_bigint("orderid").alias("orderid"), "productid", line_amount().alias("amount_m")
    ).join(copies, "productid")
    per_order = weighted.groupBy("orderid").agg(F.sum(F.col("amount_m") * F.col("copies")).alias("amount_m"))
    joined = per_order.join(orders.select("orderid", "city"), "orderid")
    return joined.groupBy("city").agg(revenue().alias("commande"))


SALES_REVENUE_BY_CITY_SQL = """
WITH l AS (
  SELECT CASE WHEN regexp_matches(trim(orderid), '^[+-]?[0-9]*(\\.[0-9]*)?$') AND trim(orderid) NOT IN ('', '+', '-')
              THEN TRY_CAST(regexp_extract(trim(orderid), '^([+-]?)', 1) || '0' || regexp_extract(trim(orderid), '^[+-]?([0-9]*)', 1) AS BIGINT) END AS oid,
         productid,
         round(CASE WHEN regexp_matches(trim(numunits), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim(numunits) AS DECIMAL(24,6)) END
             * CASE WHEN regexp_matches(trim(totalprice), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim(totalprice) AS DECIMAL(24,6)) END, 3) AS amount
  FROM order_lines)
SELECT o.city, CAST(sum(l.amount) AS DOUBLE) AS commande
FROM l JOIN shop_orders o ON l.oid = o.orderid JOIN products p ON l.productid = p.productid
GROUP BY o.city
"""

# DuckDB fragments reused by the reference SQL of the other order-line reports.
_LENIENT_OID = (
    "CASE WHEN regexp_matches(trim(orderid), '^[+-]?[0-9]*(\\.[0-9]*)?$') AND trim(orderid) NOT IN ('', '+', '-') "
    "THEN TRY_CAST(regexp_extract(trim(orderid), '^([+-]?)', 1) || '0' || "
    "regexp_extract(trim(orderid), '^[+-]?([0-9]*)', 1) AS BIGINT) END"
)
_PLAIN = "CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN CAST(trim({c}) AS DECIMAL(24,6)) END"
_AMOUNT = f"round({_PLAIN.format(c='numunits')} * {_PLAIN.format(c='totalprice')}, 3)"
_CURRENT_ORDERS = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) AS rn "
    "FROM shop_orders) WHERE rn = 1)"
)


# ---------------------------------------------------------------- joins and detail rows


def order_lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (line row, orders row) pair whose lenient order id matches the order number."""
    line_side = lines.select(
        "orderlineid", lenient_bigint("orderid").alias("orderid"), "productid", "numunits", "totalprice"
    )
    joined = line_side.join(orders.select("orderid", "city", "orderdate"), "orderid")
    return joined.select("orderlineid", "orderid", "productid", "numunits", "totalprice", "city", "orderdate")


ORDER_LINES_WITH_ORDERS_SQL = f"""
SELECT l.orderlineid, o.orderid, l.productid, l.numunits, l.totalprice, o.city, o.orderdate
FROM (SELECT *, {_LENIENT_OID} AS oid FROM order_lines) l JOIN shop_orders o ON l.oid = o.orderid
"""


def order_line_star_detail(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Detail rows of the three-way join behind the revenue report; repeats on any side multiply."""
    joined = order_lines_with_orders(lines, orders).join(
        checked_broadcast(products.select("productid", "productname")), "productid"
    )
    return joined.select("orderlineid", "orderid", "productid", "productname", "city", "numunits", "totalprice")


ORDER_LINE_STAR_DETAIL_SQL = f"""
SELECT l.orderlineid, o.orderid, l.productid, p.productname, o.city, l.numunits, l.totalprice
FROM (SELECT *, {_LENIENT_OID} AS oid FROM order_lines) l
JOIN shop_orders o ON l.oid = o.orderid JOIN products p ON l.productid = p.productid
"""


def order_line_amounts(lines: DataFrame) -> DataFrame:
    """Per line row: units and price read as plain decimals and their amount rounded to 3 places."""
    return lines.select(
        "orderlineid",
        plain_decimal("numunits").alias("units"),
        plain_decimal("totalprice").alias("price"),
        line_amount().cast("double").alias("amount"),
    )


ORDER_LINE_AMOUNTS_SQL = f"""
SELECT orderlineid, CAST({_PLAIN.format(c='numunits')} AS DOUBLE) AS units,
       CAST({_PLAIN.format(c='totalprice')} AS DOUBLE) AS price, CAST({_AMOUNT} AS DOUBLE) AS amount
FROM order_lines
"""


# ---------------------------------------------------------------- product reports


def _distinct_line_amounts(lines: DataFrame) -> DataFrame:
    """One row per line id: (orderlineid, productid, units, amount_m)."""
    return lines.select(
        "orderlineid",
        "productid",
        plain_decimal("numunits").alias("units"),
        line_amount().alias("amount_m"),
    ).distinct()


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per product id over distinct lines."""
    return _distinct_line_amounts(lines).groupBy("productid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        revenue().alias("revenue"),
    )


REVENUE_BY_PRODUCT_SQL = f"""
SELECT productid, count(*) AS lines, CAST(sum(units) AS DOUBLE) AS units, CAST(sum(amount) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT orderlineid, productid, {_PLAIN.format(c='numunits')} AS units, {_AMOUNT} AS amount FROM order_lines)
GROUP BY productid
"""


def top_products_by_revenue(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest revenue, ties by product id, with their smallest name."""
    per_product = _distinct_line_amounts(lines).groupBy("productid").agg(revenue().alias("revenue"))
    ranked = top_k(per_product.filter(F.col("revenue").isNotNull()), k, [F.desc("revenue"), F.asc("productid")])
    names = products.groupBy("productid").agg(F.min("productname").alias("productname"))
    return ranked.join(names, "productid", "left").select("rank", "productid", "productname", "revenue")


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH r AS (
  SELECT productid, CAST(sum(amount) AS DOUBLE) AS revenue
  FROM (SELECT DISTINCT orderlineid, productid, {_AMOUNT} AS amount FROM order_lines)
  GROUP BY productid HAVING sum(amount) IS NOT NULL),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, productid) AS INTEGER) AS rank, productid, revenue FROM r)
SELECT rank, ranked.productid, (SELECT min(productname) FROM products p WHERE p.productid = ranked.productid) AS productname, revenue
FROM ranked WHERE rank <= 10
"""


def product_group_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per product group; a line counts once in each distinct group of its product id.

    Lines whose product is missing count under a NULL group. Distinct lines
    are summed per product id first (map-side partial aggregation, so a best
    seller is one row per task), then joined to the product groups.
    """
    per_product = (
        lines.select("orderlineid", "productid", line_amount().alias("amount_m"))
        .distinct()
        .groupBy("productid")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_m").alias("amount_m"))
    )
    groups = checked_broadcast(products.select("productid", "productgroupname").distinct())
    joined = per_product.join(groups, "productid", "left")
    return joined.groupBy("productgroupname").agg(
        F.sum("lines").cast("bigint").alias("lines"), revenue().alias("revenue")
    )


PRODUCT_GROUP_REVENUE_SQL = f"""
SELECT g.productgroupname, count(*) AS lines, CAST(sum(l.amount) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT orderlineid, productid, {_AMOUNT} AS amount FROM order_lines) l
LEFT JOIN (SELECT DISTINCT productid, productgroupname FROM products) g ON l.productid = g.productid
GROUP BY g.productgroupname
"""


def lines_without_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines whose product id text matches no product, compared exactly.

    Missing product ids are found on distinct ids first, so a best-selling
    product is one row on each side of the anti join; lines are then matched
    to the set of missing ids, which adaptive execution broadcasts when its
    measured size is small.
    """
    per_line = lines.select("orderlineid", "productid").distinct()
    missing_ids = per_line.select("productid").distinct().join(
        products.select("productid").distinct(), "productid", "left_anti"
    )
    return per_line.join(missing_ids, "productid", "left_semi").select("orderlineid", "productid")


LINES_WITHOUT_PRODUCT_SQL = """
SELECT DISTINCT orderlineid, productid FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.productid = l.productid)
"""


# ---------------------------------------------------------------- line quality


def duplicate_order_lines(lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once, with the number of copies."""
    return copies_per_key(lines.select("orderlineid"), ["orderlineid"])


DUPLICATE_ORDER_LINES_SQL = """
SELECT orderlineid, count(*) AS copies FROM order_lines GROUP BY orderlineid HAVING count(*) > 1
"""


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines tied to no order: 'unreadable' order id text, or 'unknown_order'.

    Unknown order ids are found on distinct ids first (one row per id on both
    sides of the anti join), so a frequent order id is one row there. The
    lines are then matched to that set of ids; adaptive execution broadcasts
    it when its measured size is small, which is the usual case, instead of
    computing it twice for an up-front count.
    """
    keyed = lines.select(
        "orderlineid", F.col("orderid").alias("orderid_text"), lenient_bigint("orderid").alias("orderid")
    ).distinct()
    unreadable = keyed.filter(F.col("orderid").isNull()).select(
        "orderlineid", "orderid_text", F.lit("unreadable").alias("reason")
    )
    line_ids = keyed.select("orderid").filter(F.col("orderid").isNotNull()).distinct()
    unknown_ids = line_ids.join(orders.select("orderid").distinct(), "orderid", "left_anti")
    unknown = keyed.join(unknown_ids, "orderid", "left_semi").select(
        "orderlineid", "orderid_text", F.lit("unknown_order").alias("reason")
    )
    return unreadable.unionByName(unknown)


ORPHAN_ORDER_LINES_SQL = f"""
SELECT DISTINCT orderlineid, orderid AS orderid_text,
       CASE WHEN oid IS NULL THEN 'unreadable' ELSE 'unknown_order' END AS reason
FROM (SELECT *, {_LENIENT_OID} AS oid FROM order_lines) l
WHERE oid IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.orderid = l.oid)
"""


def order_line_reconciliation(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Current orders whose line count or unit count disagrees with their distinct lines."""
    per_order = (
        lines.select("orderlineid", lenient_bigint("orderid").alias("orderid"), lenient_int("numunits").alias("units"))
        .filter(F.col("orderid").isNotNull())
        .distinct()
        .groupBy("orderid")
        .agg(F.count(F.lit(1)).alias("actual_lines"), F.sum("units").cast("bigint").alias("actual_units"))
    )
    current = current_orders(orders, ["numorderlines", "numunits"])
    checked = current.join(per_order, "orderid", "left").select(
        "orderid",
        "numorderlines",
        F.coalesce("actual_lines", F.lit(0)).cast("bigint").alias("actual_lines"),
        "numunits",
        "actual_units",
    )
    differs = (F.col("actual_lines") != F.col("numorderlines")) | ~F.col("actual_units").eqNullSafe(F.col("numunits"))
    return checked.filter(differs)


_LENIENT_UNITS = (
    "CASE WHEN regexp_matches(trim(numunits), '^[+-]?[0-9]*(\\.[0-9]*)?$') AND trim(numunits) NOT IN ('', '+', '-') "
    "THEN TRY_CAST(regexp_extract(trim(numunits), '^([+-]?)', 1) || '0' || "
    "regexp_extract(trim(numunits), '^[+-]?([0-9]*)', 1) AS INTEGER) END"
)

ORDER_LINE_RECONCILIATION_SQL = f"""
WITH l AS (SELECT DISTINCT orderlineid, {_LENIENT_OID} AS oid, {_LENIENT_UNITS} AS units FROM order_lines),
agg AS (SELECT oid, count(*) AS actual_lines, CAST(sum(units) AS BIGINT) AS actual_units FROM l WHERE oid IS NOT NULL GROUP BY oid),
c AS {_CURRENT_ORDERS}
SELECT c.orderid, c.numorderlines, CAST(coalesce(agg.actual_lines, 0) AS BIGINT) AS actual_lines, c.numunits, agg.actual_units
FROM c LEFT JOIN agg ON agg.oid = c.orderid
WHERE coalesce(agg.actual_lines, 0) <> c.numorderlines OR agg.actual_units IS DISTINCT FROM c.numunits
"""


# ---------------------------------------------------------------- loads


def typed_order_lines(lines: DataFrame) -> Checked:
    """Distinct lines typed; lines with an unreadable order id or amount are quarantined with their text."""
    distinct = lines.distinct()
    ship = F.trim("shipdate")
    typed = distinct.select(
        "*",
        lenient_bigint("orderid").alias("orderid_num"),
        F.when(ship.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(ship, F.lit("yyyy-MM-dd")))
        .cast("date")
        .alias("ship_date"),
        plain_decimal("unitprice").alias("unit_price"),
        lenient_int("numunits").alias("units"),
        plain_decimal("totalprice").alias("amount"),
    )
    checked = quarantine(
        typed,
        F.col("orderid_num").isNotNull() & F.col("amount").isNotNull(),
        F.when(F.col("orderid_num").isNull(), F.lit("unreadable orderid")).otherwise(F.lit("unreadable amount")),
    )
    good = checked.good.select("orderlineid", "orderid_num", "productid", "ship_date", "unit_price", "units", "amount")
    bad = checked.quarantined.select(*lines.columns, "reason")
    return Checked(good, bad, checked.rows)


ORDER_LINES_TYPED_LOAD_SQL = f"""
SELECT * FROM (
  SELECT orderlineid, {_LENIENT_OID} AS orderid_num, productid,
         CASE WHEN regexp_matches(trim(shipdate), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(trim(shipdate) AS DATE) END AS ship_date,
         CAST({_PLAIN.format(c='unitprice')} AS DOUBLE) AS unit_price, {_LENIENT_UNITS} AS units,
         CAST({_PLAIN.format(c='totalprice')} AS DOUBLE) AS amount
  FROM (SELECT DISTINCT * FROM order_lines))
WHERE orderid_num IS NOT NULL AND amount IS NOT NULL
"""


def distinct_order_lines(lines: DataFrame) -> DataFrame:
    """One row per line id with all columns unchanged (rows sharing an id are identical)."""
    return lines.distinct()


ORDER_LINES_DEDUP_LOAD_SQL = "SELECT DISTINCT * FROM order_lines"


# ---------------------------------------------------------------- order reports (current version)


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer over current orders: orders, spend, first and last order time, distinct cities."""
    current = current_orders(orders, ["customerid", "totalprice", "orderdate", "city"])
    return current.groupBy("customerid").agg(
        F.count(F.lit(1)).alias("orders"),
        order_value_of("totalprice").alias("spend"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
        F.countDistinct("city").alias("cities"),
    )


def order_value_of(col: str) -> Column:
    """Exact sum of a double money column, as a double; NULL when every value is NULL."""
    return sum_amounts(order_total_units(col))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customerid, count(*) AS orders, CAST(sum(CAST(totalprice AS DECIMAL(24,6))) AS DOUBLE) AS spend,
       min(orderdate) AS first_order, max(orderdate) AS last_order, count(DISTINCT city) AS cities
FROM {_CURRENT_ORDERS} GROUP BY customerid
"""


def revenue_by_payment_type(orders: DataFrame) -> DataFrame:
    """Orders, order value and refunds (negative totals) per payment type over current orders."""
    current = current_orders(orders, ["paymenttype", "totalprice"])
    return current.groupBy("paymenttype").agg(
        F.count(F.lit(1)).alias("orders"),
        order_value_of("totalprice").alias("revenue"),
        F.count(F.when(F.col("totalprice") < 0, 1)).alias("refunds"),
    )


REVENUE_BY_PAYMENT_TYPE_SQL = f"""
SELECT paymenttype, count(*) AS orders, CAST(sum(CAST(totalprice AS DECIMAL(24,6))) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE totalprice < 0) AS refunds
FROM {_CURRENT_ORDERS} GROUP BY paymenttype
"""


def revenue_by_campaign(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Orders and order value per campaign id of current orders, with the campaign's name and channel."""
    current = current_orders(orders, ["campaignid", "totalprice"])
    per_campaign = current.groupBy("campaignid").agg(
        F.count(F.lit(1)).alias("orders"), order_value_of("totalprice").alias("revenue")
    )
    names = checked_broadcast(campaigns.select("campaignid", "campaignname", "channel"))
    return per_campaign.join(names, "campaignid", "left").select(
        "campaignid", "campaignname", "channel", "orders", "revenue"
    )


REVENUE_BY_CAMPAIGN_SQL = f"""
SELECT o.campaignid, c.campaignname, c.channel, o.orders, o.revenue
FROM (SELECT campaignid, count(*) AS orders, CAST(sum(CAST(totalprice AS DECIMAL(24,6))) AS DOUBLE) AS revenue
      FROM {_CURRENT_ORDERS} GROUP BY campaignid) o
LEFT JOIN campaigns c ON o.campaignid = c.campaignid
"""


def revenue_by_department(orders: DataFrame) -> DataFrame:
    """Orders, distinct customers and order value per department of the order postcode."""
    current = current_orders(orders, ["zipcode", "customerid", "totalprice"])
    return current.groupBy(department_code("zipcode").alias("department")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customerid").alias("customers"),
        order_value_of("totalprice").alias("revenue"),
    )


REVENUE_BY_DEPARTMENT_SQL = f"""
SELECT substr(zipcode, 1, 2) AS department, count(*) AS orders, count(DISTINCT customerid) AS customers,
       CAST(sum(CAST(totalprice AS DECIMAL(24,6))) AS DOUBLE) AS revenue
FROM {_CURRENT_ORDERS} GROUP BY 1
"""


def revenue_by_state(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and line count per state over distinct lines and current orders.

    Lines are summed per order before the join, so the join sees one row per
    order on both sides, both already partitioned by order id.
    """
    per_order = distinct_line_totals_per_order(lines)
    joined = per_order.join(current_orders(orders, ["state"]), "orderid")
    return joined.groupBy("state").agg(revenue().alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))


REVENUE_BY_STATE_SQL = f"""
SELECT o.state, CAST(sum(l.amount) AS DOUBLE) AS revenue, count(*) AS lines
FROM (SELECT DISTINCT orderlineid, {_LENIENT_OID} AS oid, {_AMOUNT} AS amount FROM order_lines) l
JOIN {_CURRENT_ORDERS} o ON l.oid = o.orderid
GROUP BY o.state
"""


def revenue_by_city_month(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (city, month of order date) over distinct lines and current orders."""
    per_order = distinct_line_totals_per_order(lines)
    current = current_orders(orders, ["city", "orderdate"]).select(
        "orderid", "city", month_start("orderdate").alias("month")
    )
    joined = per_order.join(current, "orderid")
    return joined.groupBy("city", "month").agg(revenue().alias("revenue"), F.count(F.lit(1)).alias("orders"))


REVENUE_BY_CITY_MONTH_SQL = f"""
SELECT o.city, CAST(date_trunc('month', o.orderdate) AS DATE) AS month, CAST(sum(l.amount) AS DOUBLE) AS revenue,
       count(DISTINCT o.orderid) AS orders
FROM (SELECT DISTINCT orderlineid, {_LENIENT_OID} AS oid, {_AMOUNT} AS amount FROM order_lines) l
JOIN {_CURRENT_ORDERS} o ON l.oid = o.orderid
GROUP BY 1, 2
"""


def order_audit_sample(orders: DataFrame, k: int = 20, seed: str = "audit") -> DataFrame:
    """``k`` random current orders per state, the same ones however the rows are dealt out; another seed draws others.

    An order's lot is a digest of the seed and its number; the smallest lots
    are drawn, so each task passes on ``k`` orders of a state at most.
    """
    lots = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("orderid").cast("string")), 256)
    latest = current_orders(orders, [c for c in orders.columns if c != "orderid"]).withColumn("lot", lots)
    drawn = F.row_number().over(Window.partitionBy("state").orderBy("lot"))
    return latest.withColumn("drawn", drawn).filter(F.col("drawn") <= k).select(*orders.columns)


ORDER_AUDIT_SAMPLE_SQL = f"""
SELECT * EXCLUDE (rn, drawn) FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY sha256('audit:' || orderid)) AS drawn FROM {_CURRENT_ORDERS}
) WHERE drawn <= 20
"""


def late_order_arrivals(orders: DataFrame, days: float = 30.0) -> DataFrame:
    """Distinct order exports that left the source more than ``days`` after the order was placed."""
    delay_us = micros_between("orderdate", "extracted_at")
    late = orders.select("orderid", "extracted_at", "orderdate", delay_us.alias("_delay_us")).filter(
        F.col("orderdate").isNotNull() & (F.col("_delay_us") > F.lit(int(days * 86_400_000_000)))
    )
    return late.select(
        "orderid", "extracted_at", "orderdate", (F.col("_delay_us") / F.lit(86_400_000_000.0)).alias("delay_days")
    ).distinct()


LATE_ORDER_ARRIVALS_SQL = """
SELECT DISTINCT orderid, extracted_at, orderdate, date_diff('microsecond', orderdate, extracted_at) / 86400000000.0 AS delay_days
FROM shop_orders
WHERE orderdate IS NOT NULL AND date_diff('microsecond', orderdate, extracted_at) > 30 * 86400000000
"""


def distinct_order_places(orders: DataFrame) -> DataFrame:
    """Distinct (state, city) pairs as stored; NULL equals NULL."""
    return orders.select("state", "city").distinct()


DISTINCT_ORDER_PLACES_SQL = "SELECT DISTINCT state, city FROM shop_orders"


def order_preview(orders: DataFrame, n: int = 10) -> DataFrame:
    """The first n orders by order number and export time, repeats kept."""
    return preview(orders, n, [F.asc("orderid"), F.asc("extracted_at")])


ORDER_PREVIEW_SQL = "SELECT * FROM shop_orders ORDER BY orderid, extracted_at LIMIT 10"


def order_time_buckets(orders: DataFrame, duration: str = "5 seconds") -> DataFrame:
    """Every order with a known order time, tagged with its epoch-aligned bucket [start, end)."""
    dated = orders.filter(F.col("orderdate").isNotNull())
    return dated.select("orderid", "orderdate", time_bucket("orderdate", duration).alias("bucket"))


ORDER_TIME_BUCKETS_SQL = """
SELECT orderid, orderdate, time_bucket(INTERVAL 5 SECOND, orderdate, TIMESTAMP '1970-01-01') AS bucket_start,
       time_bucket(INTERVAL 5 SECOND, orderdate, TIMESTAMP '1970-01-01') + INTERVAL 5 SECOND AS bucket_end
FROM shop_orders WHERE orderdate IS NOT NULL
"""


def order_read_stamp(orders: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders with the read date (dd/MM/yyyy), the read time and the 5-second bucket of the read time.

    Order totals and units are renamed so that they cannot clash with the line
    columns of the same names in later joins.
    """
    stamped = rename_columns(orders, {"totalprice": "totalprice_order", "numunits": "numunits_orders"})
    stamped = stamped.withColumns(
        {
            "date_lecture": format_date(read_date(as_of), "dd/MM/yyyy"),
            "date_lecture_complete": read_timestamp(as_of),
        }
    )
    return stamped.withColumn("periode_seconde", time_bucket("date_lecture_complete", "5 seconds"))


# ---------------------------------------------------------------- approximate order reports


def approx_distinct_customers_by_city(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per city as stored, over all order rows."""
    return orders.groupBy("city").agg(approx_distinct("customerid", rsd).alias("customers"))


EXACT_DISTINCT_CUSTOMERS_BY_CITY_SQL = """
SELECT city, CAST(count(DISTINCT customerid) AS DOUBLE) AS customers FROM shop_orders GROUP BY city
"""


def order_value_quantiles(orders: DataFrame, probabilities: list[float] | None = None) -> DataFrame:
    """Approximate percentiles of the total of current orders; rank error at most 0.0001 of the count."""
    current = current_orders(orders, ["totalprice"]).filter(F.col("totalprice").isNotNull())
    return approx_quantiles(current, "totalprice", probabilities or ORDER_VALUE_PROBABILITIES)


def campaign_redemption(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: current orders, their value and the discount granted on them.

    The discount of an order is round(totalprice x discount, 2), half away
    from zero, with a missing discount counted as none. Orders of ids in no
    campaign are left out.
    """
    current = current_orders(orders, ["campaignid", "totalprice"]).filter(F.col("campaignid").isNotNull())
    terms = checked_broadcast(campaigns.select("campaignid", "campaignname", "channel", "discount"))
    joined = current.join(terms, "campaignid")
    discount_cents = rounded_product(F.col("totalprice"), F.coalesce(F.col("discount"), F.lit(0.0)), 2)
    return joined.groupBy("campaignid", "campaignname", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        order_value_of("totalprice").alias("revenue"),
        sum_amounts(discount_cents).alias("discount_given"),
    )


CAMPAIGN_REDEMPTION_SQL = f"""
SELECT o.campaignid, c.campaignname, c.channel, count(*) AS orders,
       CAST(sum(CAST(o.totalprice AS DECIMAL(24,6))) AS DOUBLE) AS revenue,
       CAST(sum(round(CAST(o.totalprice AS DECIMAL(24,6)) * CAST(coalesce(c.discount, 0) AS DECIMAL(24,6)), 2)) AS DOUBLE) AS discount_given
FROM {_CURRENT_ORDERS} o JOIN campaigns c ON o.campaignid = c.campaignid
GROUP BY 1, 2, 3
"""


def order_fulfilment_delay(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of order date and state: shipped current orders and days from order to last shipment.

    Distinct lines with a readable ship date (yyyy-MM-dd) are reduced to the
    last ship date per order (map-side partial aggregation) before joining the
    current orders; orders without a known order date or shipped line are
    left out.
    """
    ship = F.trim("shipdate")
    ship_date = F.when(ship.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(ship, F.lit("yyyy-MM-dd"))).cast(
        "date"
    )
    shipped = (
        lines.select("orderlineid", lenient_bigint("orderid").alias("orderid"), ship_date.alias("ship_date"))
        .filter(F.col("orderid").isNotNull() & F.col("ship_date").isNotNull())
        .distinct()
        .groupBy("orderid")
        .agg(F.max("ship_date").alias("last_ship"))
    )
    current = current_orders(orders, ["state", "orderdate"]).filter(F.col("orderdate").isNotNull())
    joined = shipped.join(current, "orderid").select(
        month_start("orderdate").alias("month"),
        "state",
        F.datediff("last_ship", F.to_date("orderdate")).alias("days"),
    )
    return joined.groupBy("month", "state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days")
    )


ORDER_FULFILMENT_DELAY_SQL = f"""
WITH l AS (SELECT DISTINCT orderlineid, {_LENIENT_OID} AS oid,
                  CASE WHEN regexp_matches(trim(shipdate), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(trim(shipdate) AS DATE) END AS ship_date
           FROM order_lines),
s AS (SELECT oid, max(ship_date) AS last_ship FROM l WHERE oid IS NOT NULL AND ship_date IS NOT NULL GROUP BY oid),
c AS {_CURRENT_ORDERS}
SELECT CAST(date_trunc('month', c.orderdate) AS DATE) AS month, c.state, count(*) AS orders,
       avg(date_diff('day', CAST(c.orderdate AS DATE), s.last_ship)) AS avg_days,
       CAST(max(date_diff('day', CAST(c.orderdate AS DATE), s.last_ship)) AS INTEGER) AS max_days
FROM s JOIN c ON s.oid = c.orderid WHERE c.orderdate IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- buyers over time, extracts for others


def daily_buyers(orders: DataFrame, log2_size: int = 14) -> DataFrame:
    """(day, buyers): per day of order time a summary of its different buyers, of some kilobytes at most.

    Summaries can be joined: that of two days counts a buyer of both once, and
    adding a summary twice changes nothing. With 2^14 cells the counts taken
    from them have a standard error below 1 %.
    """
    ordered = orders.filter(F.col("orderdate").isNotNull()).select(F.to_date("orderdate").alias("day"), "customerid")
    return ordered.groupBy("day").agg(F.hll_sketch_agg("customerid", F.lit(log2_size)).alias("buyers"))


def active_buyers(summaries: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per calendar day, the estimated number of different buyers of the last n days, for every n of ``periods``.

    Reads nothing but the summaries of ``daily_buyers``, of which a day may have several.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    reached = summaries.select("day", "buyers", ahead).select(F.date_add("day", F.col("age")).alias("day"), "age", "buyers")
    count = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("buyers"))))
    counted = reached.groupBy("day").agg(*(count(n).alias(f"buyers_{n}") for n in periods))
    estimates = [F.coalesce(F.col(f"buyers_{n}"), F.lit(0)).cast("double").alias(f"buyers_{n}") for n in periods]
    return days.join(counted, "day", "left").select("day", *estimates)


EXACT_ACTIVE_BUYERS_SQL = """
WITH a AS (SELECT DISTINCT CAST(orderdate AS DATE) AS day, customerid FROM shop_orders WHERE orderdate IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM a), (SELECT max(day) FROM a), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, count(DISTINCT customerid) FILTER (WHERE a.day > d.day - 7) AS buyers_7, count(DISTINCT customerid) AS buyers_30
FROM d LEFT JOIN a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY 1
"""


def orders_anonymous_extract(orders: DataFrame, k: int = 5) -> DataFrame:
    """Current orders by month and place, the place as coarse as it takes to have ``k`` buyers behind each.

    Places go from postcode over department and state to none at all. At each
    level, groups with at least ``k`` different buyers among the orders not yet
    released are released. What is left at the end is withheld.

    Whether an order is released depends on its month, postcode and state only,
    so groups are counted over the different buyers of these, and the orders
    themselves are read once more at the end.
    """
    current = current_orders(orders, ["customerid", "orderdate", "zipcode", "state", "paymenttype", "totalprice"])
    current = written(current.withColumn("month", month_start("orderdate")).drop("orderid", "orderdate"), "orders-to-release")
    places = {"zipcode": F.col("zipcode"), "department": F.substring("zipcode", 1, 2), "state": F.col("state"), "all": F.lit("")}
    waiting = current.select("month", "zipcode", "state", "customerid").distinct()
    marked = current
    for level, place in places.items():
        groups = waiting.filter(place.isNotNull()).groupBy(F.col("month").alias("group_month"), place.alias("group_place"))
        groups = groups.agg(F.count_distinct("customerid").alias("buyers")).filter(F.col("buyers") >= k).drop("buyers")
        groups = checked_broadcast(written(groups, f"groups-by-{level}"))
        member = F.col("month").eqNullSafe(F.col("group_month")) & (place == F.col("group_place"))
        waiting = waiting.join(groups, member, "left_anti")
        found = F.when(F.col("group_place").isNotNull(), F.struct(F.lit(level).alias("level"), F.col("group_place").alias("place")))
        marked = marked.join(groups, member, "left").withColumn(f"by_{level}", found).drop("group_month", "group_place")
    released = marked.withColumn("release", F.coalesce(*(f"by_{level}" for level in places))).filter("release IS NOT NULL")
    place = F.when(F.col("release.level") != "all", F.col("release.place"))
    return released.select("month", "release.level", place.alias("place"), "paymenttype", "totalprice")


ORDERS_ANONYMOUS_EXTRACT_SQL = """
WITH o AS (
  SELECT orderid, customerid, CAST(date_trunc('month', orderdate) AS DATE) AS month, zipcode, state, paymenttype, totalprice
  FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY extracted_at DESC) AS rn FROM shop_orders) WHERE rn = 1),
a AS (SELECT *, zipcode IS NOT NULL AND list_unique(list(customerid) OVER (PARTITION BY month, zipcode)) >= 5 AS r FROM o),
b AS (SELECT * REPLACE (zipcode IS NOT NULL AND list_unique(list(customerid) OVER (PARTITION BY month, zipcode[1:2])) >= 5 AS r) FROM a WHERE NOT r),
c AS (SELECT * REPLACE (state IS NOT NULL AND list_unique(list(customerid) OVER (PARTITION BY month, state)) >= 5 AS r) FROM b WHERE NOT r),
d AS (SELECT * REPLACE (list_unique(list(customerid) OVER (PARTITION BY month)) >= 5 AS r) FROM c WHERE NOT r)
SELECT month, 'zipcode' AS level, zipcode AS place, paymenttype, totalprice FROM a WHERE r
UNION ALL SELECT month, 'department', zipcode[1:2], paymenttype, totalprice FROM b WHERE r
UNION ALL SELECT month, 'state', state, paymenttype, totalprice FROM c WHERE r
UNION ALL SELECT month, 'all', NULL, paymenttype, totalprice FROM d WHERE r
"""
