"""Reusable DataFrame operators. Every operator is a composition of built-in Spark operations,
except the heavy-hitter summary, which folds Arrow batches with pandas inside each task."""

from comptoir.operators.graph import component_sizes, connected_components
from comptoir.operators.joins import checked_broadcast, join_dimension, row_count_at_most, star_join
from comptoir.operators.quarantine import Checked, quarantine, write_checked
from comptoir.operators.relational import (
    constant_column,
    counts_side_by_side,
    derive_columns,
    distinct_list,
    distinct_values,
    filter_not_null,
    group_sum,
    is_empty,
    name_columns,
    preview,
    project,
    reduce_by_key,
    rename_columns,
    row_count,
    top_k,
)
from comptoir.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from comptoir.operators.tokens import explode_tokens, text_features, token_pairs, word_count
from comptoir.operators.versions import copies_per_key, distinct_rows, latest_per_key, one_per_key

__all__ = [
    "Checked",
    "approx_distinct",
    "approx_quantiles",
    "checked_broadcast",
    "component_sizes",
    "connected_components",
    "constant_column",
    "copies_per_key",
    "counts_side_by_side",
    "derive_columns",
    "distinct_list",
    "distinct_rows",
    "distinct_values",
    "explode_tokens",
    "filter_not_null",
    "group_sum",
    "frequent_items",
    "is_empty",
    "join_dimension",
    "latest_per_key",
    "name_columns",
    "one_per_key",
    "preview",
    "project",
    "quarantine",
    "reduce_by_key",
    "rename_columns",
    "row_count",
    "row_count_at_most",
    "star_join",
    "text_features",
    "token_pairs",
    "top_k",
    "word_count",
    "write_checked",
]
