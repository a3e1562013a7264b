"""Business codes derived from text: departments, provenance labels, keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address provenance codes and their labels, matched exactly and case-sensitively.
PROVENANCE_LABELS = {
    "OSM": "OpenStreetMap",
    "OD": "OpenData",
    "O+O": "OpenData OSM",
    "CAD": "Cadastre",
    "C+O": "Cadastre OSM",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix(c: Column | str, n: int) -> Column:
    """First ``n`` characters; shorter text is kept whole and NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def department_code(postcode: Column | str) -> Column:
    """Department of a French postcode: its first two characters ('01', '20' Corsica, '97' overseas)."""
    return prefix(postcode, 2)


def decode_codes(c: Column | str, mapping: dict[str, str]) -> Column:
    """Map codes to labels; unknown codes and NULL give NULL."""
    v = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(v == F.lit(code), F.lit(label)) if expr is None else expr.when(v == F.lit(code), F.lit(label))
    return expr


def provenance_label(code: Column | str) -> Column:
    """Label of an address provenance code, NULL when the code is unknown."""
    return decode_codes(code, PROVENANCE_LABELS)


def composite_key(sep: str, *cols: Column | str) -> Column:
    """Values joined with ``sep`` as text, NULL parts skipped."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def starts_with(c: Column | str, text: str) -> Column:
    """Case-sensitive prefix test."""
    return _col(c).startswith(text)
