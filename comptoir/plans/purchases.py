"""Retail buyers and what they buy: segments, returns, baskets and demand.

All reports work on distinct invoice lines (``comptoir.plans.invoices``). A
line is a purchase when its quantity is positive and its invoice not cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.time import month_start, ntz_micros
from comptoir.operators.joins import join_dimension
from comptoir.operators.ranking import share_borders
from comptoir.plans.invoices import _AMOUNT_SQL, amount_cents, cancelled, distinct_lines
from comptoir.session import written

# Codes offered to buyers that one task sums up in memory.
_OFFERS_PER_TASK = 1_000_000

_PURCHASED_SQL = "(NOT starts_with(invoice_no, 'C') AND quantity > 0)"


def purchased() -> Column:
    """True for lines that sell goods."""
    return ~cancelled() & (F.col("quantity") > 0)


def returns_by_stock_code(lines: DataFrame) -> DataFrame:
    """Per stock code: units sold, units returned on cancelled invoices, and their ratio (NULL when none were sold)."""
    units = F.col("quantity").cast("bigint")
    total = lambda rows, value: F.coalesce(F.sum(F.when(rows, value)), F.lit(0)).cast("bigint")
    per_code = distinct_lines(lines, "invoice_no", "stock_code", "quantity").groupBy("stock_code").agg(
        total(purchased(), units).alias("units_sold"), total(cancelled() & (units < 0), -units).alias("units_returned")
    )
    return per_code.withColumn("return_rate", F.when(F.col("units_sold") > 0, F.try_divide("units_returned", "units_sold")))


RETURNS_BY_STOCK_CODE_SQL = f"""
SELECT *, CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate FROM (
  SELECT stock_code, CAST(coalesce(sum(quantity) FILTER (WHERE {_PURCHASED_SQL}), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(-sum(quantity) FILTER (WHERE starts_with(invoice_no, 'C') AND quantity < 0), 0) AS BIGINT) AS units_returned
  FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY stock_code)
"""


def buyer_measures(lines: DataFrame) -> DataFrame:
    """Per buyer with an invoice that is not cancelled: time of the latest, their number, and net spend."""
    known = distinct_lines(lines, "invoice_no", "quantity", "unit_price", "invoice_date", "customer_id").filter("customer_id IS NOT NULL")
    per_invoice = known.groupBy("customer_id", "invoice_no").agg(F.max("invoice_date").alias("invoice_date"), F.sum(amount_cents()).alias("amount"))
    buyers = per_invoice.groupBy("customer_id").agg(
        F.max(F.when(~cancelled(), F.col("invoice_date"))).alias("latest"),
        F.count(F.when(~cancelled(), 1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
    )
    return buyers.filter("frequency > 0").withColumn("recency", ntz_micros("latest")).drop("latest")


def buyer_segments(lines: DataFrame, scores: int = 5) -> DataFrame:
    """Every buyer scored from 1 to ``scores`` on recency, frequency and spend, by the share of buyers strictly below."""
    buyers = written(buyer_measures(lines), "buyer-measures")

    def score(name: str) -> Column:
        passed = [F.when(F.col(name) >= F.lit(border), 1).otherwise(0) for border in share_borders(buyers, name, scores) if border is not None]
        return sum(passed, F.lit(1)).cast("int").alias(name)

    return buyers.select("customer_id", score("recency"), score("frequency"), score("monetary"))


BUYER_SEGMENTS_SQL = f"""
WITH b AS (
  SELECT customer_id, max(invoice_date) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS latest,
         count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS invoices, sum({_AMOUNT_SQL}) AS spend
  FROM (SELECT DISTINCT * FROM invoice_lines) WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(1 + (5 * (rank() OVER (ORDER BY latest) - 1)) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + (5 * (rank() OVER (ORDER BY invoices) - 1)) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + (5 * (rank() OVER (ORDER BY spend) - 1)) // count(*) OVER () AS INTEGER) AS monetary
FROM b WHERE invoices > 0
"""


def return_purchase_match(lines: DataFrame) -> DataFrame:
    """Every cancelled line with the buyer's latest earlier purchase of the same stock code, if there is one.

    Returns and purchases are put in time order within each month; the latest
    purchase of the months before is carried in. So a wholesale buyer's long
    history of one code is spread over several tasks.
    """
    keys = ["customer_id", "stock_code", "month"]
    distinct = distinct_lines(lines, "invoice_no", "stock_code", "quantity", "invoice_date", "customer_id").withColumn("month", month_start("invoice_date"))
    known = F.col("customer_id").isNotNull()
    bought = distinct.filter(purchased() & known).groupBy(*keys, "invoice_date").agg(F.min("invoice_no").alias("no"))
    bought = bought.select(*keys, "invoice_date", F.struct(F.col("invoice_date").alias("at"), "no").alias("purchase"))
    returned = distinct.filter(cancelled()).select("source_file", "row_index", "invoice_no", *keys, "invoice_date")
    events = returned.filter(known).unionByName(bought, allowMissingColumns=True)

    # Of events at the same time returns come first, since only strictly earlier purchases count.
    in_time = Window.partitionBy(*keys).orderBy("invoice_date", F.col("purchase").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    same_month = events.withColumn("found", F.last("purchase", ignorenulls=True).over(in_time)).filter("source_file IS NOT NULL")
    months = Window.partitionBy(*keys[:2]).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*keys).agg(F.max("purchase").alias("latest")).withColumn("carried", F.last("latest", ignorenulls=True).over(months))
    matched = same_month.join(carried.select(*keys, "carried"), keys, "left").withColumn("purchase", F.coalesce("found", "carried"))
    rows = matched.unionByName(returned.filter(~known), allowMissingColumns=True)
    return rows.select(
        "source_file",
        "row_index",
        "invoice_no",
        "stock_code",
        "customer_id",
        F.col("purchase.no").alias("purchase_invoice_no"),
        F.col("purchase.at").alias("purchased_at"),
        F.datediff(F.to_date("invoice_date"), F.to_date("purchase.at")).alias("days"),
    )


RETURN_PURCHASE_MATCH_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM invoice_lines),
p AS (SELECT customer_id, stock_code, invoice_date AS purchased_at, min(invoice_no) AS purchase_invoice_no
      FROM l WHERE {_PURCHASED_SQL} AND customer_id IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT * FROM l WHERE starts_with(invoice_no, 'C'))
SELECT c.source_file, c.row_index, c.invoice_no, c.stock_code, c.customer_id, p.purchase_invoice_no, p.purchased_at,
       CAST(date_diff('day', p.purchased_at, c.invoice_date) AS INTEGER) AS days
FROM c ASOF LEFT JOIN p ON c.customer_id = p.customer_id AND c.stock_code = p.stock_code AND c.invoice_date > p.purchased_at
"""


def stock_code_demand_forecast(lines: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Next week's demand per stock code by simple exponential smoothing of its weekly units, and the past mean error.

    Units are summed per code and week first, so the series of a code is as
    long as the period in weeks, however much was sold.
    """
    day = F.to_date("invoice_date")
    monday = F.date_sub(day, F.weekday(day)).alias("week")
    last_week = lines.filter(purchased()).agg(F.max(monday)).scalar()
    weekly = distinct_lines(lines, "invoice_no", "stock_code", "quantity", "invoice_date").filter(purchased())
    weekly = weekly.groupBy("stock_code", monday).agg(F.sum("quantity").alias("units"))
    codes = weekly.groupBy("stock_code").agg(F.min("week").alias("first_week"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("sold"))
    weeks = F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    demand = F.transform(weeks, lambda week: F.coalesce(F.try_element_at("sold", week), F.lit(0)).cast("double"))
    series = codes.withColumn("last_week", last_week).select("stock_code", "first_week", demand.alias("demand"))

    def smooth(seen: Column, units: Column) -> Column:
        level = F.lit(alpha) * units + F.lit(1 - alpha) * seen["level"]
        return F.struct(level.alias("level"), (seen["error"] + F.abs(units - seen["level"])).alias("error"))

    start = F.struct(F.col("demand")[0].alias("level"), F.lit(0.0).alias("error"))
    smoothed = series.withColumn("end", F.aggregate(F.slice("demand", 2, F.size("demand")), start, smooth))
    weeks_after = F.size("demand") - 1
    return smoothed.select(
        "stock_code",
        "first_week",
        F.size("demand").alias("weeks"),
        F.col("end.level").alias("forecast"),
        F.when(weeks_after > 0, F.try_divide(F.col("end.error"), weeks_after)).alias("mean_error"),
    )


def stock_codes_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of stock codes on one invoice: invoices with both and with each, and how far beyond chance (lift)."""
    baskets = written(lines.filter(purchased()).select("invoice_no", "stock_code").distinct(), "baskets")
    codes = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
    side = lambda name: baskets.select("invoice_no", F.col("stock_code").alias(f"code_{name}"))
    pairs = side("a").join(side("b"), "invoice_no").filter("code_a < code_b").groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("invoices"))
    for name in "ab":
        pairs = join_dimension(pairs, codes.select(F.col("stock_code").alias(f"code_{name}"), F.col("invoices").alias(f"invoices_{name}")), f"code_{name}")
    every = baskets.agg(F.countDistinct("invoice_no")).scalar().cast("double")
    lift = F.col("invoices") * every / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return pairs.select("code_a", "code_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))


STOCK_CODES_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines WHERE {_PURCHASED_SQL}),
c AS (SELECT stock_code, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.stock_code AS code_a, y.stock_code AS code_b, count(*) AS invoices
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY 1, 2)
SELECT code_a, code_b, invoices, a.n AS invoices_a, z.n AS invoices_b,
       invoices * (SELECT count(DISTINCT invoice_no) FROM b) / (a.n * z.n) AS lift
FROM p JOIN c a ON a.stock_code = code_a JOIN c z ON z.stock_code = code_b
"""


def stock_code_recommendations(lines: DataFrame, neighbours: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` stock codes that each buyer has not bought yet and that go best with what they have.

    Two codes are as similar as their buyers overlap (cosine). Each bought code
    speaks for its ``neighbours`` most similar codes with that similarity, and
    a code's score is the sum. Similarities are added as decimals, so that
    equal scores are equal and ranks do not depend on the order of adding.
    A buyer adds one row per pair of their different codes, summed before the shuffle.
    """
    known = lines.filter(purchased() & F.col("customer_id").isNotNull())
    bought = written(known.select("customer_id", "stock_code").distinct(), "bought-codes")
    buyers = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    side = lambda name: bought.select("customer_id", F.col("stock_code").alias(name))
    both = side("code").join(side("other"), "customer_id").filter("code < other").groupBy("code", "other").agg(F.count(F.lit(1)).alias("both"))
    for name in ("code", "other"):
        both = join_dimension(both, buyers.select(F.col("stock_code").alias(name), F.col("buyers").alias(f"{name}_buyers")), name)
    cosine = F.round(F.col("both") / F.sqrt(F.col("code_buyers").cast("double") * F.col("other_buyers")), 6).cast("decimal(7,6)")
    pairs = both.select("code", "other", cosine.alias("similarity")).filter("similarity > 0")
    pairs = pairs.select(F.explode(F.array(F.struct("code", "other", "similarity"), F.struct(F.col("other").alias("code"), F.col("code").alias("other"), "similarity"))).alias("p")).select("p.*")
    nearest = Window.partitionBy("code").orderBy(F.desc("similarity"), "other")
    # Written, as both its size and its rows are asked for, and counting pairs is most of the work.
    near = written(pairs.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= neighbours), "nearest-codes")

    # Each code also offers itself, which marks what a buyer has.
    own = near.filter("place = 1").withColumn("other", F.col("code"))
    # All offers to a buyer are made, summed and ranked in one task, so that only bought codes are shuffled.
    tasks = bought.count() * (neighbours + 1) // _OFFERS_PER_TASK + 1
    offers = join_dimension(side("code").repartition(tasks, "customer_id"), near.unionByName(own), "code")
    offered = offers.groupBy("customer_id", F.col("other").alias("stock_code")).agg(F.sum("similarity").alias("score"), F.max(F.col("code") == F.col("other")).alias("has"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    ranked = offered.filter(~F.col("has")).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "stock_code", F.col("score").cast("double").alias("score"))


STOCK_CODE_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, stock_code FROM invoice_lines WHERE {_PURCHASED_SQL} AND customer_id IS NOT NULL),
c AS (SELECT stock_code, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.stock_code AS code, y.stock_code AS other, count(*) AS n
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.stock_code <> y.stock_code GROUP BY 1, 2),
s AS (SELECT code, other, CAST(round(p.n / sqrt(CAST(a.n AS DOUBLE) * z.n), 6) AS DECIMAL(7,6)) AS similarity
      FROM p JOIN c a ON a.stock_code = code JOIN c z ON z.stock_code = other),
t AS (SELECT * FROM s WHERE similarity > 0 QUALIFY row_number() OVER (PARTITION BY code ORDER BY similarity DESC, other) <= 20),
o AS (SELECT customer_id, other AS stock_code, sum(similarity) AS score FROM b JOIN t ON b.stock_code = t.code GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
       stock_code, CAST(score AS DOUBLE) AS score
FROM o ANTI JOIN b USING (customer_id, stock_code)
QUALIFY rank <= 10
"""
