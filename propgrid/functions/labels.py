"""Ordinal condition labels as column expressions (no data-dependent indexing)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propgrid.presets import CONDITION_LEVELS


def _label_map(levels: list[str]) -> Column:
    return F.create_map(*[x for i, name in enumerate(levels) for x in (F.lit(name), F.lit(i))])


def encode_label(c: Column | str, levels: list[str] = CONDITION_LEVELS) -> Column:
    """Code 0..len-1 of an exactly matching label; any other text, or NULL, gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(_label_map(levels), c).cast("int")


def decode_label(code: Column | str, levels: list[str] = CONDITION_LEVELS) -> Column:
    """Label of a code; NULL or an out-of-range code gives NULL."""
    code = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(F.array(*[F.lit(x) for x in levels]), code + 1)


def is_observed(c: Column | str, levels: list[str] = CONDITION_LEVELS) -> Column:
    """True when the label is exactly one of the levels (never NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.isin(*levels), F.lit(False))
