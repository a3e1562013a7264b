"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def _flatten(row) -> tuple:
    out = []
    for v in row:
        if hasattr(v, "asDict"):
            out.extend(_flatten(list(v)))
        elif isinstance(v, dict):
            out.extend(_flatten(list(v.values())))
        else:
            out.append(v)
    return tuple(out)


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in _flatten(r)) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in _flatten(r)) for r in con.execute(sql).fetchall())


def assert_same_rows(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing {missing}; unexpected {extra}"
        )


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The physical plan Spark prints for ``df``."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
