"""Cleaning and feature engineering: presence flags, rule fills, text
inference, group-mean fills, parsing, binning, encodings.

All row work is built-in expressions; the only values collected are bounded
vocabularies (the top-k items of a list column, the levels of a category).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise_text
from quarry.operators.ranges import running_total
from quarry.operators.stats import attach_scalars


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(col) -> Column:
    """True when the value is not NULL and holds a non-whitespace character
    (Unicode whitespace counts as blank)."""
    return F.coalesce(_c(col).rlike(r"(?U)\S"), F.lit(False))


def presence_flags(df: DataFrame, cols: Sequence[str], prefix: str = "has_") -> DataFrame:
    """Replace free text by 1 when present, else 0."""
    return df.withColumns({f"{prefix}{c}": has_text(c).cast("int") for c in cols}).drop(*cols)


def fill_by_rules(df: DataFrame, col: str, rules: Sequence[tuple[Column, Column]]) -> DataFrame:
    """Ordered conditional overrides; each later rule sees the earlier result."""
    out = df
    for cond, value in rules:
        out = out.withColumn(col, F.when(cond, value).otherwise(F.col(col)))
    return out


# --------------------------------------------------------------------------- bedrooms from text

# Number words read as counts, one to ten.
NUMBER_WORDS = {"one": 1, "two": 2, "three": 3, "four": 4, "five": 5,
                "six": 6, "seven": 7, "eight": 8, "nine": 9, "ten": 10}
# Keywords after a digit count: bdr, bdrs, bedroom, bedrooms, bd, bds.
DIGIT_KEYWORD = r"(?:bdrs?|bedrooms?|bds?)"
# Keywords after a number word: bdr, bdrs, bedroom, bedrooms.
WORD_KEYWORD = r"(?:bdrs?|bedrooms?)"


def _digits_before(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, rf"(?i)(\d+)\s*{DIGIT_KEYWORD}\b", 1), F.lit("")).try_cast("int")


def _word_before(text: Column) -> Column:
    words = "|".join(NUMBER_WORDS)
    w = F.lower(F.regexp_extract(text, rf"(?i)\b({words})\s*{WORD_KEYWORD}\b", 1))
    pairs = []
    for k, v in NUMBER_WORDS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), w)


def infer_count_from_text(texts: Sequence[str]) -> Column:
    """Bedrooms read from free text: 0 when any text says ``studio``; else the
    largest digit count before a keyword; else the largest number word before
    a keyword; else NULL."""
    studio = F.lit(False)
    for t in texts:
        studio = studio | F.coalesce(F.col(t).rlike(r"(?i)\bstudio\b"), F.lit(False))
    digits = F.greatest(*[_digits_before(F.col(t)) for t in texts]) if len(texts) > 1 else _digits_before(F.col(texts[0]))
    words = F.greatest(*[_word_before(F.col(t)) for t in texts]) if len(texts) > 1 else _word_before(F.col(texts[0]))
    return F.when(studio, F.lit(0)).otherwise(F.coalesce(digits, words)).cast("int")


# --------------------------------------------------------------------------- fills


def fill_group_mean(df: DataFrame, col: str, by: str, digits: int = 0, out: str | None = None) -> DataFrame:
    """Fill NULLs with the half-even rounded mean of the group (one pass over the
    original values); a NULL key or an all-NULL group stays NULL."""
    out = out or col
    means = df.groupBy(by).agg(F.avg(col).alias("__mean")).filter(F.col(by).isNotNull())
    typ = dict(df.dtypes)[col]
    filled = F.coalesce(F.col(col), F.bround("__mean", digits).cast(typ))
    return df.join(means, by, "left").withColumn(out, filled).drop("__mean")


def fill_mean(df: DataFrame, cols: Sequence[str], sentinel=None) -> DataFrame:
    """Fill NULL (or ``sentinel``) with the column mean over present values."""
    clean = {c: (F.when(F.col(c) == F.lit(sentinel), F.lit(None)).otherwise(F.col(c)) if sentinel is not None
                 else F.col(c)) for c in cols}
    base = df.withColumns(clean)
    means = base.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols])
    j = attach_scalars(base, means)
    return j.withColumns({c: F.coalesce(F.col(c), F.col(f"__m_{c}")) for c in cols}).drop(
        *[f"__m_{c}" for c in cols])


def fill_mean_time(df: DataFrame, col: str, out: str, flag: str | None = None) -> DataFrame:
    """Fill missing ``HH:mm`` with the floor of the arithmetic mean minute of day."""
    from quarry.functions.dates import hhmm, minute_of_day
    from quarry.operators.stats import attach_scalars
    t = F.trim(F.col(col))
    m = minute_of_day(t)
    base = df.withColumn("__t", F.when(m.isNotNull(), t)).withColumn("__m", m)
    mean = base.agg(F.floor(F.avg("__m")).alias("__avg"))
    j = attach_scalars(base, mean)
    filled = F.coalesce(F.col("__t"), hhmm(F.col("__avg")))
    j = j.withColumn(out, filled)
    if flag:
        j = j.withColumn(flag, F.col("__t").isNull())
    return j.drop("__t", "__m", "__avg")


# --------------------------------------------------------------------------- parsing


def parse_quantity_text(text: Column, room_type: Column, bedrooms: Column) -> tuple[Column, Column]:
    """Bathroom text to (number, type).

    Number: the first number in the text; ``Shared half-bath`` and
    ``Private half-bath`` are 0.5.  Type, in order: ``private`` when the text
    after the number says private, else ``shared``; ``private`` for a whole
    home; ``private`` when there are at least as many bathrooms as bedrooms.
    """
    num = F.nullif(F.regexp_extract(text, r"(\d+(?:\.\d+)?)", 1), F.lit("")).try_cast("double")
    half = F.when(text.isin("Shared half-bath", "Private half-bath"), F.lit(0.5))
    baths = F.coalesce(num, half)
    after = F.regexp_extract(text, r"(?s)\d+(?:\.\d+)?\s*(.*)", 1)
    typ = F.when(num.isNotNull() & F.lower(after).contains("private"), F.lit("private")).otherwise(F.lit("shared"))
    typ = F.when(room_type == "Entire home/apt", F.lit("private")).otherwise(typ)
    typ = F.when(baths.isNotNull() & bedrooms.isNotNull() & (baths >= bedrooms), F.lit("private")).otherwise(typ)
    return baths, typ


def bucketize(col, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]``; at or below the first edge,
    above the last, or NULL gives NULL."""
    c = _c(col)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= (hi if isinstance(hi, Column) else F.lit(hi)))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def log1p_columns(df: DataFrame, cols: Sequence[str], prefix: str = "log_", replace: bool = True) -> DataFrame:
    """``log_<c> = ln(c + 1)``; NULL when the value is NULL or at most -1."""
    out = df.withColumns({f"{prefix}{c}": F.when(F.col(c) > -1, F.log1p(F.col(c).cast("double"))) for c in cols})
    return out.drop(*cols) if replace else out


# --------------------------------------------------------------------------- encodings


def top_items(df: DataFrame, list_col: str, k: int) -> list[str]:
    """The ``k`` items held by the most rows (ties by item), a bounded vocabulary."""
    counts = (df.select(F.explode(F.array_distinct(F.col(list_col))).alias("item"))
              .groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    return [r.item for r in counts.orderBy(F.col("n").desc(), F.col("item").asc()).limit(k).collect()]


def multi_hot_long(df: DataFrame, id_col: str, list_col: str, items: Sequence[str],
                   item_name: str = "item", flag_name: str = "has_item") -> DataFrame:
    """One row per (id, vocabulary item): 1 when the row's list holds exactly that item."""
    vocab = F.array(*[F.lit(x) for x in items]) if items else F.array().cast("array<string>")
    lst = F.coalesce(F.col(list_col), F.array().cast("array<string>"))
    e = df.select(id_col, lst.alias("__l"), F.explode(vocab).alias(item_name))
    return e.select(id_col, item_name, F.array_contains("__l", F.col(item_name)).cast("int").alias(flag_name))


def column_names(items: Sequence[str], prefix: str) -> list[str]:
    """A column name for each item; items that normalise alike get a number, so none is lost."""
    names: list[str] = []
    for item in items:
        base = name = f"{prefix}{normalise_text(item)}"
        turn = 1
        while name in names:
            turn += 1
            name = f"{base}_{turn}"
        names.append(name)
    return names


def multi_hot_wide(df: DataFrame, list_col: str, items: Sequence[str], prefix: str) -> DataFrame:
    """0/1 columns for each vocabulary item (whole-item match)."""
    lst = F.coalesce(F.col(list_col), F.array().cast("array<string>"))
    return df.withColumns({n: F.array_contains(lst, F.lit(x)).cast("int") for x, n in zip(items, column_names(items, prefix))})


def ordinal_encode(col, order: Sequence[str]) -> Column:
    """0-based code of a value in a given order; other values give NULL."""
    pairs = []
    for i, v in enumerate(order):
        pairs += [F.lit(v), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def category_levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-NULL values of a category column, for one column each; see ``one_hot_sparse`` for very many."""
    vals = [r[0] for r in df.select(col).distinct().filter(F.col(col).isNotNull()).collect()]
    return sorted(vals, key=lambda s: s.encode("utf-8"))


def level_table(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-NULL values of a category column with their places from 0, in order: ``level, index``."""
    levels = df.select(F.col(col).alias("level")).filter(F.col(col).isNotNull()).distinct()
    return running_total(levels, [], [F.col("level").asc()], out="index")


def one_hot_sparse(df: DataFrame, col: str, out: str, levels: DataFrame | None = None) -> DataFrame:
    """One-hot encoding with any number of levels: ``out`` holds ``size`` and the ``indices`` that are 1.

    ``levels`` is a table of ``level_table``, that of ``df`` if not given.  A NULL or
    a level that the table lacks has no index.
    """
    levels = level_table(df, col) if levels is None else levels
    size = levels.agg(F.count("*").alias("__size"))
    known = levels.select(F.col("level").alias("__level"), F.col("index").alias("__index"))
    j = attach_scalars(df.join(known, F.col(col) == F.col("__level"), "left"), size)
    vector = F.struct(F.col("__size").alias("size"), F.array_compact(F.array("__index")).alias("indices"))
    return j.withColumn(out, vector).drop("__level", "__index", "__size")


def one_hot_names(levels: Sequence[str], prefix: str, drop_last: bool = True) -> list[tuple[str, str]]:
    """(level, column name) pairs: sorted levels, the last dropped."""
    keep = list(levels)[:-1] if drop_last else list(levels)
    return list(zip(keep, column_names(keep, prefix)))


def one_hot_long(df: DataFrame, id_col: str, col: str, prefix: str, drop_last: bool = True) -> DataFrame:
    """Long one-hot form: ``id, column_name, value``; NULL gives 0 everywhere."""
    names = one_hot_names(category_levels(df, col), prefix, drop_last)
    pairs = F.array(*[F.struct(F.lit(v).alias("level"), F.lit(n).alias("column_name")) for v, n in names]) \
        if names else F.array().cast("array<struct<level:string,column_name:string>>")
    e = df.select(id_col, col, F.inline(pairs))
    return e.select(id_col, "column_name", F.coalesce(F.col(col) == F.col("level"), F.lit(False)).cast("int")
                    .alias("value"))


def one_hot_wide(df: DataFrame, col: str, prefix: str, drop_last: bool = True) -> DataFrame:
    names = one_hot_names(category_levels(df, col), prefix, drop_last)
    return df.withColumns({n: F.coalesce(F.col(col) == F.lit(v), F.lit(False)).cast("int") for v, n in names})


def rank_in_group(order: Sequence[Column], by: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))
