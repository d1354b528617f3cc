"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English three-letter month abbreviations, January first; month-year text such
# as ``Sep-21`` is parsed against them ignoring case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combine_date_time(date, time) -> Column:
    """A date plus ``HH:mm:ss`` text to a wall-clock timestamp (no zone);
    NULL when the time is missing (``\\N``), padded or out of range.  Built from
    the parts, so the result does not depend on the session time zone."""
    t = _c(time)
    pattern = r"^(\d{2}):(\d{2}):(\d{2})$"
    h, m, s = (F.regexp_extract(t, pattern, i).try_cast("int") for i in (1, 2, 3))
    d = _c(date)
    valid = h.between(0, 23) & m.between(0, 59) & s.between(0, 59) & d.isNotNull()
    return F.when(valid, F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m, s))


def parse_month_year(col, pivot_year: int = 69) -> Column:
    """``Sep-21`` to 2021-09-01.

    Month names match the English abbreviations ignoring case.  Two-digit years
    below ``pivot_year`` are 20yy, the others 19yy (the POSIX rule Python's
    ``%y`` uses).  Anything else gives NULL.
    """
    c = F.trim(_c(col))
    m = F.regexp_extract(c, r"^([A-Za-z]{3})-(\d{2})$", 1)
    y = F.regexp_extract(c, r"^([A-Za-z]{3})-(\d{2})$", 2)
    months = F.array(*[F.lit(x) for x in MONTH_ABBREVIATIONS])
    month_no = F.array_position(months, F.lower(m))
    yy = F.nullif(y, F.lit("")).try_cast("int")
    year = F.when(yy < pivot_year, yy + 2000).otherwise(yy + 1900)
    return F.when((month_no > 0) & yy.isNotNull(),
                  F.make_date(year, month_no.cast("int"), F.lit(1)))


def date_parts(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Year, month and day columns of a date."""
    p = prefix if prefix is not None else f"{col}_"
    return df.withColumns({f"{p}year": F.year(col), f"{p}month": F.month(col), f"{p}day": F.dayofmonth(col)})


def format_time(col, fmt: str) -> Column:
    return F.date_format(_c(col), fmt)


def year_week_key(year, week) -> Column:
    """``2020-W05``: ISO week key with a zero-padded week."""
    return F.concat(_c(year).cast("string"), F.lit("-W"), F.lpad(_c(week).cast("string"), 2, "0"))


def normalise_year_week(col) -> Column:
    """``2020-W5`` to ``2020-W05``; other text is returned unchanged."""
    c = _c(col)
    y = F.regexp_extract(c, r"^(\d{4})-W(\d{1,2})$", 1)
    w = F.regexp_extract(c, r"^(\d{4})-W(\d{1,2})$", 2)
    return F.when(y != "", year_week_key(y, w)).otherwise(c)


def iso_week_monday(col) -> Column:
    """Monday of the ISO week named by a ``YYYY-Www`` key.

    ISO week 1 is the week holding 4 January, so its Monday is the Monday on or
    before 4 January.
    """
    c = _c(col)
    y = F.regexp_extract(c, r"^(\d{4})-W(\d{1,2})$", 1).try_cast("int")
    w = F.regexp_extract(c, r"^(\d{4})-W(\d{1,2})$", 2).try_cast("int")
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    return F.date_add(week1_monday, (w - 1) * 7)


def minutes_between(start: str, end: str) -> Column:
    """Minute boundaries crossed from column ``start`` to column ``end``
    (10:00:59 to 10:01:01 is 1; negative when ``end`` is earlier)."""
    return F.expr(f"timestampdiff(MINUTE, date_trunc('minute', `{start}`), date_trunc('minute', `{end}`))")


def to_local_time(ts, zone: str = "America/Los_Angeles") -> Column:
    """A UTC instant shown as wall-clock time in ``zone``."""
    return F.from_utc_timestamp(_c(ts), zone)


def weekend_flag(day_name) -> Column:
    """``Y`` for Saturday or Sunday, else ``N``."""
    return F.when(_c(day_name).isin("Saturday", "Sunday"), F.lit("Y")).otherwise(F.lit("N"))


def minute_of_day(hhmm) -> Column:
    """``HH:mm`` text (spaces trimmed) to minutes after midnight; NULL when malformed."""
    c = F.trim(_c(hhmm))
    h = F.regexp_extract(c, r"^(\d{1,2}):(\d{2})$", 1)
    m = F.regexp_extract(c, r"^(\d{1,2}):(\d{2})$", 2)
    return F.when(h != "", h.cast("int") * 60 + m.cast("int"))


def hhmm(minutes) -> Column:
    """Minutes after midnight to zero-padded ``HH:mm``."""
    mc = _c(minutes)
    return F.format_string("%02d:%02d", F.floor(mc / 60).cast("int"), (mc % 60).cast("int"))
