"""Allow and block rules for urls, by host and path prefix.

A rule ``example.com/en/`` covers the host, all its subdomains, and the paths
that start with ``/en/``. Written as ``com.example.`` + path, rules and urls
sort so that everything a rule covers on one host is one interval, and
intervals either nest or lie apart. A sweep in key order then needs only the
stack of rules that are open at each point:

1. opening and closing points of the rules are swept per host; a point's depth
   is the number of open rules, and one column per depth holds the last rule
   opened there, which is the stack; what lies on top covers the keys up to the
   next point;
2. the urls' keys and these points are dealt out by key range, sorted, and each
   key takes the last point before it, if need be the last one of an earlier
   range.

A url is looked up once per host level (``www.example.com``, ``example.com``,
``com``), and the longest rule found wins. Only distinct urls are swept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.support import stored


def url_host(url: Column) -> Column:
    """Host of a url: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url: what follows the host, up to ``?``, ``#`` or the end; '' for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_intervals(rules: DataFrame) -> DataFrame:
    """(host, point, rule, verdict): from each point on, up to the host's next one, that rule is the innermost.

    ``rules`` has (rule, verdict), a rule being a host and a path. Points are
    UTF-8 bytes; an interval closes at its path followed by byte FF, which no
    text holds. Of repeated rules, ``block`` counts before ``allow``.
    """
    named = rules.filter(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    cut = F.instr("rule", "/")
    parts = named.select(
        F.lower(F.when(cut > 0, F.substring("rule", F.lit(1), cut - 1)).otherwise(F.col("rule"))).alias("host"),
        F.encode(F.when(cut > 0, F.substring("rule", cut, F.length("rule"))).otherwise(F.lit("/")), "UTF-8").alias("path"),
        F.struct("rule", "verdict").alias("given"),
    )
    points = parts.select(
        "host",
        F.explode(
            F.array(
                F.struct(F.col("path").alias("point"), F.lit(1).alias("step"), "given"),
                F.struct(F.concat("path", F.lit(b"\xff")).alias("point"), F.lit(-1).alias("step"), "given"),
            )
        ).alias("at"),
    ).select("host", "at.*")
    # At one point, inner rules close before outer ones; only openings write to the stack.
    order = Window.partitionBy("host").orderBy("point", "step").rowsBetween(Window.unboundedPreceding, 0)
    swept = stored(points.withColumn("depth", F.sum("step").over(order)), "rule-points")
    deepest = swept.agg(F.max("depth")).first()[0] or 0
    opened = lambda level: F.when((F.col("step") == 1) & (F.col("depth") == level), F.col("given"))
    stack = [F.last(opened(d), ignorenulls=True).over(order) for d in range(1, deepest + 1)]
    top = F.coalesce(*(F.when(F.col("depth") == d, s) for d, s in enumerate(stack, 1)), F.lit(None)) if stack else F.lit(None)
    return swept.select("host", "point", top.cast("struct<rule:string,verdict:string>").alias("open"))


def match_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each distinct (host, path) of ``urls`` that a rule covers; the longest wins."""
    spark = urls.sparkSession
    distinct = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    levels = distinct.select(
        "host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("level")
    )
    backwards = lambda host: F.array_join(F.reverse(F.split(host, r"\.")), ".")
    keys = levels.select(
        backwards("level").alias("key"), F.encode("path", "UTF-8").alias("point"), F.lit(1).alias("kind"), F.xxhash64("host").alias("spread"), "host", "path",
        F.lit(None).cast("struct<key:string,rule:string,verdict:string>").alias("open"),
    )
    points = rule_intervals(rules).select(
        backwards("host").alias("key"), "point", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("spread"), F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
        F.struct(backwards("host").alias("key"), "open.rule", "open.verdict").alias("open"),
    )
    # The hash of the whole host spreads the urls of a hot domain over several ranges.
    order = ["key", "point", "kind", "spread"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(keys.unionByName(points).repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "url-ranges")
    # One row per range: the last point in it, and from that the last one before each range.
    last_points = dealt.filter("kind = 0").groupBy("range").agg(F.max_by("open", F.struct("key", "point")).alias("open"))
    all_ranges = spark.range(ranges).select(F.col("id").cast("int").alias("range"))
    before = all_ranges.join(last_points, "range", "left").select(
        "range", F.last("open", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    )
    sweep = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = dealt.withColumn("open", F.last("open", ignorenulls=True).over(sweep)).filter("kind = 1").join(F.broadcast(before), "range")
    open_rule = F.coalesce("open", "before")
    covered = found.withColumn("open", open_rule).filter((F.col("open.key") == F.col("key")) & F.col("open.rule").isNotNull())
    longest = F.max(F.struct(F.length("open.rule").alias("size"), F.col("open.rule").alias("rule"), F.col("open.verdict").alias("verdict")))
    return covered.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    Urls that no rule covers, NULL and malformed ones included, get a NULL
    rule and the ``default`` verdict. Repeated rows are all judged; an empty
    rule table judges everything by default. Other columns are not read.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    matched = stored(match_urls(urls, rules), "url-verdicts")
    return urls.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
