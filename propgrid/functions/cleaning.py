"""Cleaning rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propgrid.presets import RUCA_MISSING, RUCA_URBANICITY


def within_bounds(c: Column | str, lo=None, hi=None) -> Column:
    """The value when it lies within inclusive bounds (None = open side), else NULL.

    NaN fails every comparison and so becomes NULL; the input type is kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    # NaN compares above every number in Spark, so it is excluded explicitly.
    cond = cond & ~F.isnan(c.cast("double"))
    return F.when(cond, c)


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Exact-match rename; any other value, NULL included, passes through."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def sentinel_to_null(c: Column | str, sentinel) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(sentinel))


def positive_or_null(c: Column | str) -> Column:
    """Values at or below zero (missing-value codes) and NaN become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((c > 0) & ~F.isnan(c.cast("double")), c)


def urbanicity(code: Column | str, mapping: dict[int, str] = RUCA_URBANICITY) -> Column:
    """Urban, Suburban or Rural from a rural-urban code; anything else (99 too) is NULL."""
    code = F.col(code) if isinstance(code, str) else code
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, code)


def ruca_clean(code: Column | str) -> Column:
    return sentinel_to_null(code, RUCA_MISSING)
