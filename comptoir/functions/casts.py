"""Lenient text-to-number casts that never fail, whatever the session's ANSI mode.

The jobs read numbers out of dirty text exports. Two readings are used:

- *lenient integer*: after trimming spaces, an optional sign, digits and an
  optional fraction that is truncated toward zero ('12.7' -> 12, '.5' -> 0,
  '007' -> 7). Anything else, and values outside the target type's range,
  give NULL. This is the classic non-ANSI Spark string-to-int cast.
- *plain decimal*: after trimming spaces, an optional sign, digits and an
  optional point with digits. '$12.50', '12,50', '1e3', empty or NULL give NULL.

Both are pure column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text accepted by the lenient integer reading (sign, digits, optional fraction).
LENIENT_INT_PATTERN = r"^[+-]?[0-9]*(\.[0-9]*)?\z"
# The same text split into the parts kept by the lenient reading.
LENIENT_INT_PARTS = r"^(?<sign>[+-]?)(?<digits>[0-9]*)(\.[0-9]*)?\z"
# Whole text accepted by the plain decimal reading; at least one digit is required.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str, type_name: str = "int") -> Column:
    """Lenient integer reading of text (see module doc); ``type_name`` is 'int' or 'bigint'."""
    t = F.trim(_col(c))
    readable = t.rlike(LENIENT_INT_PATTERN) & ~t.isin("", "+", "-")
    # Keep sign and integer digits, drop the fraction; the leading '0' makes '.5' and '-.5' read as zero.
    whole = F.regexp_replace(t, LENIENT_INT_PARTS, "${sign}0${digits}")
    return F.when(readable, whole.try_cast(type_name))


def lenient_bigint(c: Column | str) -> Column:
    """Lenient integer reading into a 64-bit integer, used for order ids."""
    return lenient_int(c, "bigint")


def plain_decimal(c: Column | str, type_name: str = "double") -> Column:
    """Plain decimal reading of text into ``type_name`` (double or a decimal type)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(type_name))


def lenient_double(c: Column | str) -> Column:
    """Text used as a number in arithmetic: plain decimal text as a double, else NULL."""
    return plain_decimal(c, "double")


def to_text(c: Column | str) -> Column:
    """Any value as text."""
    return _col(c).cast("string")
