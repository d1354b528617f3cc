"""String column expressions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_fields(*cols, sep: str = " ") -> Column:
    """Join columns or struct fields with ``sep``; NULL if any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_c(c))
    return F.concat(*parts)


def split_field(col, sep: str, i: int) -> Column:
    """The ``i``-th (0-based) piece of a compound value split on a literal separator;
    NULL when there are fewer pieces."""
    import re
    return F.get(F.split(_c(col), re.escape(sep)), i)


def replace_text(col, pattern: str, to: str, regex: bool = True) -> Column:
    """Regex (default) or literal replacement of every occurrence."""
    if regex:
        return F.regexp_replace(_c(col), pattern, to)
    return F.replace(_c(col), F.lit(pattern), F.lit(to))


def matches(col, pattern: str, regex: bool = True, ignore_case: bool = False) -> Column:
    """Substring or regex test; ``ignore_case`` makes the regex case-insensitive."""
    if not regex:
        return _c(col).contains(pattern)
    return _c(col).rlike(("(?i)" if ignore_case else "") + pattern)


def extract(col, pattern: str, group: int = 1) -> Column:
    """A regex capture group, NULL (not empty text) when the pattern is absent."""
    return F.nullif(F.regexp_extract(_c(col), pattern, group), F.lit(""))


def tidy_text(col, strip: str | None = None, lower: bool = False) -> Column:
    """Trim whitespace (or the characters in ``strip``) and optionally lower-case."""
    c = _c(col)
    c = F.btrim(c, F.lit(strip)) if strip else F.trim(c)
    return F.lower(c) if lower else c


def collated(col, collation: str = "UNICODE_CI_AI") -> Column:
    """The column under a collation; ``UNICODE_CI_AI`` compares ignoring case and accents."""
    return F.collate(_c(col), collation)


def has_token(col, token: str, sep: str = " ") -> Column:
    """Exact whole-word test after splitting on a literal separator (case-sensitive)."""
    import re
    return F.coalesce(F.array_contains(F.split(_c(col), re.escape(sep)), F.lit(token)), F.lit(False))


def parse_list(col, strip_leading_numbers: bool = False) -> Column:
    """A Python- or JSON-style list held as text to an array of trimmed items.

    Brackets, quotes and backslash escapes are removed and the rest is split on
    commas; empty items are dropped.  ``None`` or ``[]`` give an empty array.
    """
    c = _c(col)
    body = F.regexp_replace(F.regexp_replace(c, r"^\s*\[|\]\s*$", ""), r"\\.|[\"']", "")
    if strip_leading_numbers:
        body = F.regexp_replace(body, r"(^|,)\s*\d+\s+", "$1")
    items = F.transform(F.split(body, ","), lambda x: F.trim(x))
    items = F.filter(items, lambda x: x != "")
    return F.when(c.isNull() | (F.trim(c) == "None"), F.array().cast("array<string>")).otherwise(items)


def json_string_list(col) -> Column:
    """A JSON array of strings to an array of non-empty items trimmed of
    surrounding (Unicode) whitespace.

    Escapes are decoded by the JSON parser; text that is not a JSON array of
    strings gives an empty array (it adds nothing).
    """
    arr = F.from_json(_c(col), "array<string>", {"mode": "PERMISSIVE"})
    items = F.transform(F.coalesce(arr, F.array().cast("array<string>")),
                        lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.filter(items, lambda x: x.isNotNull() & (x != ""))


def normalise_name(col_or_text) -> Column:
    """Lower snake case: lower-cased, runs of non-alphanumerics to one underscore,
    edge underscores removed."""
    c = _c(col_or_text)
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")


def normalise_text(text: str) -> str:
    """Python twin of :func:`normalise_name`, for building column names."""
    import re
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", text.lower()))
