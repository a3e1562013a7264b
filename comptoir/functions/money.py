"""Money arithmetic: exact products, half-away-from-zero rounding and exact sums.

Amounts are computed in decimal arithmetic so that rounding a product such as
3 x 0.335 goes up, as on paper, instead of depending on the binary value of a
double. Each product is rounded once, from all of its digits. Amounts and sums
stay decimals, which Spark adds up in its fast hash aggregation with map-side
partial sums, so totals are exact and independent of the order in which
partitions are combined. The final value is returned as a double, the nearest
one to the decimal total.

Factors with more than eight decimals keep up to 15 of them when the other is a
whole number, and up to 12 otherwise.

Factors of ten or more integer digits are multiplied as doubles instead; they
have too few digits left for cents to matter. Amounts up to 10^33 are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.casts import plain_decimal

# Factors with at most ten integer digits: a product of two has 37 digits and needs no rounding.
FACTOR_TYPE = "decimal(18,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(value: Column, scale: int) -> Column:
    """A number rounded half away from zero to ``scale`` places, as a decimal that can be summed exactly."""
    return F.round(value, scale).try_cast(f"decimal(38,{scale})")


def as_decimal(c: Column | str) -> Column:
    """A numeric column (int or double) as an exact decimal; a double keeps its shortest text form."""
    return _col(c).try_cast("decimal(38,8)")


def round_half_up(c: Column | str, scale: int) -> Column:
    """A numeric column rounded to ``scale`` places, half away from zero on its decimal value, as a double."""
    return F.coalesce(F.round(_col(c).try_cast("decimal(38,18)"), scale).cast("double"), _col(c).cast("double"))


def _fine_amount(a: Column, b: Column, scale: int) -> Column:
    """round(a x b, scale) for factors with many decimals; NULL when they have too many digits."""
    whole = lambda x: F.when(x.cast("double") % 1 == 0, x.try_cast("decimal(18,0)"))
    fine = lambda x: x.try_cast("decimal(19,15)")
    middle = lambda x: x.try_cast("decimal(18,12)")
    return F.coalesce(*(exact_amount(product, scale) for product in (whole(a) * fine(b), fine(a) * whole(b), middle(a) * middle(b))))


def rounded_product(a: Column, b: Column, scale: int) -> Column:
    """round(a x b, scale) of two numbers or plain-decimal texts, as a decimal; NULL if either factor is NULL."""
    short_a, short_b = a.try_cast(FACTOR_TYPE), b.try_cast(FACTOR_TYPE)
    in_full = (short_a.cast("double") == a.cast("double")) & (short_b.cast("double") == b.cast("double"))
    exact = F.when(in_full, exact_amount(short_a * short_b, scale)).otherwise(_fine_amount(a, b, scale))
    large = a.cast("double") * b.cast("double")
    return F.coalesce(exact, F.round(large, scale).try_cast(f"decimal(38,{scale})"))


def sum_amounts(amounts: Column) -> Column:
    """Sum of exact amounts as a double; NULL when every input is NULL."""
    return F.sum(amounts).cast("double")


def amount_as_double(amount: Column) -> Column:
    """One exact amount as a double."""
    return amount.cast("double")


def line_amount_from_text(units_text: Column | str, price_text: Column | str, scale: int = 3) -> Column:
    """round(units x price, scale) of two plain-decimal texts, as an exact amount."""
    return rounded_product(plain_decimal(units_text, "string"), plain_decimal(price_text, "string"), scale)


def line_amount(quantity: Column | str, unit_price: Column | str, scale: int = 2) -> Column:
    """round(quantity x unit_price, scale) of numeric columns, as an exact amount."""
    return rounded_product(_col(quantity), _col(unit_price), scale)
