"""Token operators over lines of text: explode, pair, count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import contains_text, lowercase, split_tokens, utf16_length


def explode_tokens(
    lines: DataFrame,
    text_col: str = "value",
    keep: Sequence[str] = (),
    token_name: str = "token",
    pos_name: str | None = None,
) -> DataFrame:
    """One row per token of each line, with the ``keep`` columns and optionally a 1-based position."""
    tokens = split_tokens(text_col)
    if pos_name is None:
        return lines.select(*keep, F.explode(tokens).alias(token_name))
    return lines.select(*keep, F.posexplode(tokens).alias("_pos", token_name)).select(
        *keep, (F.col("_pos") + 1).cast("int").alias(pos_name), token_name
    )


def token_pairs(lines: DataFrame, text_col: str = "value", names: Sequence[str] = ("teste", "valeur")) -> DataFrame:
    """Every token occurrence paired with the count 1, as a two-column table."""
    word, one = names
    return explode_tokens(lines, text_col, token_name=word).select(word, F.lit(1).alias(one))


def word_count(
    lines: DataFrame,
    text_col: str = "value",
    by: Sequence[str] = (),
    word_name: str = "word",
    count_name: str = "n",
) -> DataFrame:
    """Occurrences of every token, optionally per ``by`` group; counted map-side before the shuffle."""
    tokens = explode_tokens(lines, text_col, keep=by, token_name=word_name)
    return tokens.groupBy(*by, word_name).agg(F.count(F.lit(1)).alias(count_name))


def text_features(lines: DataFrame, text_col: str = "value", needle: str = "une", keep: Sequence[str] = ()) -> DataFrame:
    """Per line: lower-cased text, UTF-16 length and substring flag, both taken on the original text."""
    return lines.select(
        *keep,
        lowercase(text_col).alias("text_lower"),
        utf16_length(text_col).alias("length"),
        contains_text(text_col, needle).alias("has_" + needle),
    )
