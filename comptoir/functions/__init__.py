"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from comptoir.functions.casts import lenient_bigint, lenient_double, lenient_int, plain_decimal, to_text
from comptoir.functions.codes import (
    PROVENANCE_LABELS,
    composite_key,
    decode_codes,
    department_code,
    prefix,
    provenance_label,
)
from comptoir.functions.money import line_amount, line_amount_from_text, round_half_up, rounded_product, sum_amounts
from comptoir.functions.text import contains_text, lowercase, normalize_name, split_tokens, tuple_text, utf16_length
from comptoir.functions.time import format_date, month_start, read_date, read_timestamp, time_bucket

__all__ = [
    "PROVENANCE_LABELS",
    "composite_key",
    "contains_text",
    "decode_codes",
    "department_code",
    "format_date",
    "lenient_bigint",
    "lenient_double",
    "lenient_int",
    "line_amount",
    "line_amount_from_text",
    "lowercase",
    "month_start",
    "normalize_name",
    "plain_decimal",
    "prefix",
    "provenance_label",
    "read_date",
    "read_timestamp",
    "round_half_up",
    "rounded_product",
    "split_tokens",
    "sum_amounts",
    "time_bucket",
    "to_text",
    "tuple_text",
    "utf16_length",
]
