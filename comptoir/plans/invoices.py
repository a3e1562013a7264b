"""Retail invoice lines from the daily CSV exports.

A line is identified by (source_file, row_index); repeated rows are identical
copies, so "distinct lines" are the distinct rows. A line amount is
round(quantity x unit_price, 2), half away from zero, computed in decimal and
summed as whole cents. An invoice whose number starts with 'C' is cancelled.

Copies are removed by a distinct over the whole row, which collapses copies
map-side and spreads rows by their full content, so neither a hot invoice
nor a hot stock code lands in one task; the per-invoice and per-code
aggregations that follow shuffle only map-side partial results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.casts import lenient_int
from comptoir.functions.codes import composite_key, starts_with
from comptoir.functions.money import line_amount as money_line_amount
from comptoir.functions.money import amount_as_double, sum_amounts
from comptoir.functions.time import month_start, read_timestamp
from comptoir.operators.relational import project

# Scale of invoice line amounts (cents).
AMOUNT_SCALE = 2
# Constant column stamped on enriched invoice lines.
CONSTANT_VALUE = 56


def amount_cents() -> Column:
    """round(quantity x unit_price, 2) as an exact decimal."""
    return money_line_amount("quantity", "unit_price", AMOUNT_SCALE)


def cents_total(col: str = "amount_c") -> Column:
    """Sum of cents as a double amount."""
    return sum_amounts(F.col(col))


def cancelled() -> Column:
    """True for lines of a cancelled invoice (number starting with an upper-case 'C')."""
    return starts_with("invoice_no", "C")


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per invoice line with ``columns`` and its key, the row number within its file; copies are identical rows."""
    return lines.select(*dict.fromkeys(["source_file", "row_index", *columns])).distinct()


# ---------------------------------------------------------------- per invoice


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: lines, units, amount, earliest date, smallest customer id and the cancellation flag."""
    distinct = distinct_lines(lines, "invoice_no", "quantity", "unit_price", "invoice_date", "customer_id").withColumn("amount_c", amount_cents())
    return distinct.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        cents_total().alias("amount"),
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
    ).withColumn("cancelled", cancelled())


_AMOUNT_SQL = "round(CAST(quantity AS DECIMAL(24,6)) * CAST(unit_price AS DECIMAL(24,6)), 2)"

INVOICE_TOTALS_SQL = f"""
SELECT invoice_no, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS amount, min(invoice_date) AS invoice_date,
       min(customer_id) AS customer_id, starts_with(invoice_no, 'C') AS cancelled
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY invoice_no
"""


def _per_invoice(lines: DataFrame, *keys: Column) -> DataFrame:
    """Distinct lines reduced to one row per (keys, invoice_no) with amounts and dates."""
    distinct = distinct_lines(lines, "invoice_no", "quantity", "unit_price", "invoice_date", "customer_id")
    return distinct.groupBy(*keys, "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount_cents()).alias("amount_c"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def invoice_cancellations(lines: DataFrame) -> DataFrame:
    """Per month of invoice date: invoices, cancelled invoices, cancelled amount and cancel rate."""
    per_invoice = _per_invoice(lines, month_start("invoice_date").alias("month"))
    is_cancelled = cancelled()
    monthly = per_invoice.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(is_cancelled, 1)).alias("cancelled_invoices"),
        F.coalesce(
            F.sum(F.when(is_cancelled, F.col("amount_c"))), F.lit(0).cast("bigint")
        ).alias("cancelled_c"),
    )
    return monthly.select(
        "month",
        "invoices",
        "cancelled_invoices",
        amount_as_double(F.col("cancelled_c")).alias("cancelled_amount"),
        (F.col("cancelled_invoices") / F.col("invoices")).alias("cancel_rate"),
    )


INVOICE_CANCELLATIONS_SQL = f"""
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancelled_invoices,
       CAST(coalesce(sum({_AMOUNT_SQL}) FILTER (WHERE starts_with(invoice_no, 'C')), 0) AS DOUBLE) AS cancelled_amount,
       (count(DISTINCT invoice_no) FILTER (WHERE starts_with(invoice_no, 'C')))::DOUBLE / count(DISTINCT invoice_no) AS cancel_rate
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1
"""


def revenue_by_country(lines: DataFrame) -> DataFrame:
    """Per country: distinct invoices, distinct known buyers and net revenue of all distinct lines."""
    distinct = lines.select("country", "invoice_no", "customer_id", "source_file", "row_index",
                            amount_cents().alias("amount_c")).distinct()
    return distinct.groupBy("country").agg(
        F.countDistinct("invoice_no").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"),
        cents_total().alias("revenue"),
    )


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY country
"""


def stock_code_sales(lines: DataFrame) -> DataFrame:
    """Per stock code outside cancelled invoices: lines, quantity, revenue and the usual description.

    The usual description is the most frequent non-NULL description with
    trailing spaces removed, ties going to the smallest text. Votes are
    counted per (stock code, description) first, so no code's descriptions
    are ever gathered in one place.
    """
    kept = distinct_lines(lines, "invoice_no", "stock_code", "description", "quantity", "unit_price").filter(~cancelled())
    votes = kept.groupBy("stock_code", F.rtrim("description").alias("description")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(amount_cents()).alias("amount_c"),
    )
    known = F.col("description").isNotNull()
    return votes.groupBy("stock_code").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        cents_total().alias("revenue"),
        F.min_by(F.col("description"), F.when(known, F.struct(-F.col("lines"), F.col("description")))).alias(
            "description"
        ),
    )


STOCK_CODE_SALES_SQL = f"""
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM invoice_lines) WHERE NOT starts_with(invoice_no, 'C')),
d AS (SELECT stock_code, rtrim(description) AS description, count(*) AS n FROM l WHERE description IS NOT NULL GROUP BY 1, 2),
best AS (SELECT stock_code, description FROM (
           SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn FROM d) WHERE rn = 1)
SELECT l.stock_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS revenue,
       any_value(best.description) AS description
FROM l LEFT JOIN best ON l.stock_code = best.stock_code GROUP BY l.stock_code
"""


def customer_invoice_summary(lines: DataFrame) -> DataFrame:
    """Per known buyer: non-cancelled invoices, their first and last date, and net spend of all lines."""
    per_invoice = _per_invoice(lines.filter(F.col("customer_id").isNotNull()), F.col("customer_id"))
    kept = ~cancelled()
    return per_invoice.groupBy("customer_id").agg(
        F.count(F.when(kept, 1)).alias("invoices"),
        F.min(F.when(kept, F.col("first_date"))).alias("first_purchase"),
        F.max(F.when(kept, F.col("last_date"))).alias("last_purchase"),
        cents_total().alias("spend"),
    )


CUSTOMER_INVOICE_SUMMARY_SQL = f"""
SELECT customer_id, count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS invoices,
       min(invoice_date) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS first_purchase,
       max(invoice_date) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS last_purchase,
       CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS spend
FROM (SELECT DISTINCT * FROM invoice_lines) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def file_day() -> Column:
    """Date embedded in the daily file name 'invoices_yyyy-MM-dd.csv'."""
    text = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def daily_invoice_revenue(lines: DataFrame) -> DataFrame:
    """Per invoice day: lines, invoices, net revenue and lines that arrived in a later daily file."""
    distinct = distinct_lines(lines, "invoice_no", "quantity", "unit_price", "invoice_date")
    day = F.to_date("invoice_date")
    per_invoice = distinct.groupBy(day.alias("day"), "invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(amount_cents()).alias("amount_c"),
        F.count(F.when(file_day() > day, 1)).alias("late_lines"),
    )
    return per_invoice.groupBy("day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
        cents_total().alias("revenue"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


DAILY_INVOICE_REVENUE_SQL = f"""
SELECT CAST(invoice_date AS DATE) AS day, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       CAST(sum({_AMOUNT_SQL}) AS DOUBLE) AS revenue,
       count(*) FILTER (WHERE CAST(regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) > CAST(invoice_date AS DATE)) AS late_lines
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1
"""


# ---------------------------------------------------------------- typed extracts and enrichment


def stock_code_lenient_int(lines: DataFrame) -> DataFrame:
    """Every distinct stock code text with its lenient 32-bit integer value."""
    codes = lines.select("stock_code").distinct()
    return codes.select("stock_code", lenient_int("stock_code").alias("code_int"))


_LENIENT_STOCK_SQL = (
    "CASE WHEN regexp_matches(trim(stock_code), '^[+-]?[0-9]*(\\.[0-9]*)?$') AND trim(stock_code) NOT IN ('', '+', '-') "
    "THEN TRY_CAST(regexp_extract(trim(stock_code), '^([+-]?)', 1) || '0' || "
    "regexp_extract(trim(stock_code), '^[+-]?([0-9]*)', 1) AS INTEGER) END"
)

STOCK_CODE_LENIENT_INT_SQL = f"SELECT stock_code, {_LENIENT_STOCK_SQL} AS code_int FROM (SELECT DISTINCT stock_code FROM invoice_lines)"


def enrich_invoices(lines: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Invoice lines with an integer stock code, a composite order key, a rounded amount, a constant and a load time.

    ``row_index`` becomes ``ID_client``; ``ID_commande`` is invoice number and
    ``ID_client`` joined by '|'; ``total_amount`` is round(quantity x
    unit_price, 2); ``Created_dt`` is ``as_of`` (the query time by default).
    """
    return lines.select(
        F.col("row_index").alias("ID_client"),
        F.col("invoice_no").cast("string").alias("invoice_no"),
        lenient_int("stock_code").alias("stock_code"),
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        "source_file",
        F.lit(CONSTANT_VALUE).alias("val_const"),
        composite_key("|", "invoice_no", "row_index").alias("ID_commande"),
        amount_as_double(amount_cents()).alias("total_amount"),
        read_timestamp(as_of).alias("Created_dt"),
    )


INVOICE_ENRICHMENT_SQL = f"""
SELECT row_index AS ID_client, invoice_no, {_LENIENT_STOCK_SQL} AS stock_code, description, quantity, invoice_date,
       unit_price, customer_id, country, source_file, 56 AS val_const, concat_ws('|', invoice_no, CAST(row_index AS VARCHAR)) AS ID_commande,
       CAST({_AMOUNT_SQL} AS DOUBLE) AS total_amount, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS Created_dt
FROM invoice_lines
"""


def invoice_extract_quantities(lines: DataFrame) -> DataFrame:
    """Typed extract: row id, invoice number, quantity and the stock code as a lenient integer."""
    return project(
        lines,
        [
            ("Identifiant", "row_index"),
            ("InvoiceNo", "invoice_no"),
            ("Quantity", "quantity"),
            ("Code_marchandise", lenient_int("stock_code")),
        ],
    )


INVOICE_EXTRACT_QUANTITIES_SQL = f"""
SELECT row_index AS Identifiant, invoice_no AS InvoiceNo, quantity AS Quantity, {_LENIENT_STOCK_SQL} AS Code_marchandise
FROM invoice_lines
"""


def invoice_extract_descriptions(lines: DataFrame) -> DataFrame:
    """Typed extract: row id, invoice number, description, integer stock code and the invoice number again."""
    return project(
        lines,
        [
            ("Identifiant", "row_index"),
            ("InvoiceNo", "invoice_no"),
            ("Description", "description"),
            ("StockCode", lenient_int("stock_code")),
            ("ID_commande", "invoice_no"),
        ],
    )


INVOICE_EXTRACT_DESCRIPTIONS_SQL = f"""
SELECT row_index AS Identifiant, invoice_no AS InvoiceNo, description AS Description, {_LENIENT_STOCK_SQL} AS StockCode,
       invoice_no AS ID_commande
FROM invoice_lines
"""


def invoice_file_lateness(lines: DataFrame) -> DataFrame:
    """Per daily file: its distinct lines, those of earlier invoice days, and the largest delay in days."""
    delay = F.datediff(file_day(), F.to_date("invoice_date"))
    return distinct_lines(lines, "invoice_date").groupBy(F.col("source_file")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay > 0, 1)).alias("late_lines"),
        F.max(delay).alias("max_delay_days"),
    )


INVOICE_FILE_LATENESS_SQL = """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) > CAST(invoice_date AS DATE)) AS late_lines,
       CAST(max(date_diff('day', CAST(invoice_date AS DATE), CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE))) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY source_file
"""


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Buyer retention: per month of first purchase (cohort) and later month, the buyers active in it.

    A buyer is active in a month when a non-cancelled invoice line of theirs
    is dated in it; the cohort is the first such month. Activity is reduced
    to one row per (buyer, month) with map-side partial aggregation before the
    cohort of each buyer is attached.
    """
    active = (
        lines.filter(F.col("customer_id").isNotNull() & ~cancelled())
        .select("customer_id", month_start("invoice_date").alias("activity_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id")
    counts = joined.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("buyers"))
    return counts.select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "buyers",
    )


CUSTOMER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS activity_month
           FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')),
c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM a GROUP BY customer_id)
SELECT c.cohort_month, a.activity_month, CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       count(*) AS buyers
FROM a JOIN c USING (customer_id) GROUP BY 1, 2
"""


def stock_code_prices(lines: DataFrame) -> DataFrame:
    """Per stock code and unit price, outside cancelled invoices: distinct lines and first and last invoice time.

    Shows at which prices each code was sold and when a price appeared or
    stopped, to check price consistency across the daily files. Grouping by
    (code, price) keeps a frequent code spread over its prices and reduced
    map-side.
    """
    kept = distinct_lines(lines, "invoice_no", "stock_code", "unit_price", "invoice_date").filter(~cancelled())
    return kept.groupBy("stock_code", "unit_price").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
    )


STOCK_CODE_PRICES_SQL = """
SELECT stock_code, unit_price, count(*) AS lines, min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
FROM (SELECT DISTINCT * FROM invoice_lines) WHERE NOT starts_with(invoice_no, 'C') GROUP BY 1, 2
"""
