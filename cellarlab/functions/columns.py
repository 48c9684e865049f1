"""Scalar column expressions.

These are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage codegen and Catalyst can push them down or fold them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarlab.schema import HIGH_QUALITY_THRESHOLD


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, floating: bool = True) -> Column:
    """True when a value is NULL, or NaN for floating-point columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def valid_number(c: str | Column) -> Column:
    """True when a value is neither NULL nor NaN."""
    return ~is_missing(c)


def any_missing(cols: Iterable[str]) -> Column:
    """True when any of the floating-point columns is NULL or NaN."""
    cols = list(cols)
    expr = F.lit(False)
    for c in cols:
        expr = expr | is_missing(c)
    return expr


def all_present(cols: Iterable[str]) -> Column:
    """True when none of the floating-point columns is NULL or NaN."""
    return ~any_missing(cols)


def high_quality_label(
    score: str | Column = "quality", threshold: int = HIGH_QUALITY_THRESHOLD
) -> Column:
    """1 when the taster score is at least ``threshold``, else 0.

    A missing score gives 0: the label is derived before incomplete rows are
    dropped, so such a row survives as a negative example.
    """
    s = _col(score)
    ok = s.isNotNull() & ~F.isnan(s.cast("double"))
    return F.when(ok & (s >= threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_red_flag(wine_type: str | Column = "wine_type") -> Column:
    """1 for red samples, 0 otherwise."""
    return F.when(_col(wine_type) == "red", 1).otherwise(0).cast("int")


def lot_key(lot_code: str | Column = "lot_code") -> Column:
    """Production lot with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(_col(lot_code), r"^\s+|\s+$", ""))


def seeded_hash(seed: int, keys: Iterable[str | Column]) -> Column:
    """Hex MD5 of ``seed:key1:key2...``; a repeatable, engine-independent row order."""
    parts = [F.lit(str(seed))] + [_col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))
