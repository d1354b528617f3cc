"""Parsing and recoding expressions: money, percentages, flags, casts, lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(col) -> Column:
    """``$1,250.00`` to 1250.0: drop every ``$`` and ``,``; NULL when the rest is not a number."""
    return F.regexp_replace(_c(col), r"[$,]", "").try_cast("double")


def parse_percent(col) -> Column:
    """``95%`` to 95.0 (not 0.95); ``N/A`` or other text gives NULL."""
    return F.trim(F.regexp_replace(_c(col), "%", "")).try_cast("double")


def parse_flagged_decimal(col, precision: int = 4, scale: int = 2) -> Column:
    """Strip lower-case footnote letters (``12.3 p``) and read as a decimal."""
    return F.trim(F.regexp_replace(_c(col), "[a-z]", "")).try_cast(f"decimal({precision},{scale})")


def parse_flag(col, true: str = "t", false: str = "f") -> Column:
    """``t`` to 1, ``f`` to 0, anything else (other case, NULL) to NULL."""
    c = _c(col)
    return F.when(c == true, F.lit(1)).when(c == false, F.lit(0)).otherwise(F.lit(None).cast("int"))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts that give NULL instead of failing on bad text."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def recode(col, mapping: Mapping) -> Column:
    """Dictionary lookup; NULL when the value is not in the mapping."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def null_if_marker(col, *markers: str) -> Column:
    """Missing-value spellings (``\\N``, one space, ``None``) to SQL NULL."""
    c = _c(col)
    return F.when(c.isin(*markers), F.lit(None)).otherwise(c)


def round_half_up(col, n: int = 0) -> Column:
    """Round half away from zero (Spark ``round``)."""
    return F.round(_c(col), n)


def round_half_even(col, n: int = 0) -> Column:
    """Banker's rounding (``bround``), the rule pandas and numpy use."""
    return F.bround(_c(col), n)


def first_non_null(*cols) -> Column:
    """Row-wise back-fill: the first non-NULL of the columns."""
    return F.coalesce(*[_c(c) for c in cols])
