"""Text cleaning expressions.

White space here means any Unicode white-space character (the regex class
``(?U)\\s``), so no-break spaces, tabs and newlines are handled like blanks.
All functions keep null as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"(?U)\s"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, rf"{_WS}+$|^{_WS}+", "")


def collapse_ws(col: Column) -> Column:
    """Strip, then replace each inner run of white space by one space."""
    return F.regexp_replace(strip_ws(col), rf"{_WS}+", " ")


def normalize_text(col: Column) -> Column:
    """Strip, collapse white space and lower-case (Unicode rules)."""
    return F.lower(collapse_ws(col))


def title_case(col: Column) -> Column:
    """Capitalize every maximal run of letters, lower-casing the rest of the run.

    ``o'neil-smith`` becomes ``O'Neil-Smith``; non-letters are kept as they are.
    """
    pieces = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def digits_only(col: Column) -> Column:
    """Keep only decimal digits (an extension's digits included)."""
    return F.regexp_replace(col, r"\P{Nd}", "")


def contains_ci(col: Column, needle: str) -> Column:
    """Case-insensitive substring test; null is false."""
    return F.coalesce(F.lower(col).contains(needle.lower()), F.lit(False))


def canonicalize(col: Column, rules: list[tuple[str, str]]) -> Column:
    """Apply ordered substring rules, each to the result of the previous one.

    ``rules`` is a list of ``(substring, label)``: a value containing the
    substring (any case) becomes the label.
    """
    out = col
    for needle, label in rules:
        out = F.when(contains_ci(out, needle), F.lit(label)).otherwise(out)
    return out
