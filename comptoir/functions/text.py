"""Text expressions with the JVM string semantics the text jobs rely on.

Tokens are split on the single space U+0020 the way ``String.split(" ")``
does on the JVM: trailing empty tokens are dropped, leading and inner empty
tokens are kept, an empty line is one empty token and a line made only of
spaces has no token. Spark's SQL ``split`` keeps trailing empty tokens, so
the trailing spaces are removed first.

Lengths are counted in UTF-16 code units, as JVM strings do: a character
beyond U+FFFF counts twice, while Spark's ``length`` counts code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: Column | str) -> Column:
    """Array of space-separated tokens with JVM ``split(" ")`` semantics."""
    v = _col(c)
    trimmed = F.rtrim(v)
    only_spaces = (v != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (int); NULL for NULL."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / F.lit(2)).cast("int")


def contains_text(c: Column | str, needle: str) -> Column:
    """Case-sensitive substring test, not a word match ('lune' contains 'une')."""
    return _col(c).contains(needle)


def lowercase(c: Column | str) -> Column:
    """Unicode lower-casing."""
    return F.lower(_col(c))


def normalize_name(c: Column | str) -> Column:
    """Text trimmed, Unicode upper-cased, with runs of spaces made one."""
    return F.regexp_replace(F.upper(F.trim(_col(c))), " {2,}", " ")


def trim_upper(c: Column | str) -> Column:
    """Text without leading and trailing spaces, Unicode upper-cased; accents kept."""
    return F.upper(F.trim(_col(c)))


def tuple_text(*cols: Column | str) -> Column:
    """Record as a JVM tuple prints: '(a,b,c)', NULL fields printed as 'null'."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
