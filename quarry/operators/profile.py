"""Profiling and data-quality reports.

Each profile is one aggregate over all columns, turned into a row per column
(``inline`` of an array of structs), never one job per column.  Only column
names ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _long(one: DataFrame, structs: list[Column]) -> DataFrame:
    return one.select(F.inline(F.array(*structs)))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def schema_report(df: DataFrame) -> DataFrame:
    """Position, name, Spark type, non-NULL count per column, and the row count."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"),
                        F.col("__rows").alias("row_count")) for i, f in enumerate(fields)]
    return _long(one, structs)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, ``position`` 1 for the most NULLs (ties by name)."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                        F.col("__rows").alias("row_count")) for i, c in enumerate(cols)]
    out = _long(one, structs)
    # ranks the per-column rows only
    pos = F.row_number().over(Window.orderBy(F.col("null_count").desc(), F.col("column_name").asc()))
    return out.select("column_name", "null_count", pos.cast("int").alias("position"), "row_count")


def sparsest_columns(df: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` columns with the most NULLs: ``position, column_name, null_count``."""
    return null_profile(df).filter(F.col("position") <= k).select("position", "column_name", "null_count")


def drop_sparsest(df: DataFrame, k: int = 7) -> tuple[DataFrame, list[str]]:
    names = [r.column_name for r in sparsest_columns(df, k).collect()]
    return df.drop(*names), names


def redacted_columns(df: DataFrame, marker: str, min_hits: int = 1) -> DataFrame:
    """Cells holding ``marker`` (case-sensitive substring) per string column;
    columns with at least ``min_hits`` hits."""
    cols = string_columns(df)
    one = df.agg(*[F.count_if(F.col(f"`{c}`").contains(marker)).alias(f"h{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"h{i}").alias("hits")) for i, c in enumerate(cols)]
    return _long(one, structs).filter(F.col("hits") >= min_hits)


def drop_redacted(df: DataFrame, marker: str, min_hits: int = 1) -> tuple[DataFrame, DataFrame]:
    report = redacted_columns(df, marker, min_hits)
    names = [r.column_name for r in report.select("column_name").collect()]
    return df.drop(*names), report


BLANK = " "  # the feed's spelling of an empty cell: exactly one space


def blank_counts(df: DataFrame) -> DataFrame:
    """Single-space cells per string column, with the row count."""
    cols = string_columns(df)
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(f"`{c}`") == BLANK).alias(f"b{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("blank_count"),
                        F.col("__rows").alias("row_count")) for i, c in enumerate(cols)]
    return _long(one, structs)


def blank_profile(df: DataFrame, min_blanks: int = 100) -> DataFrame:
    """Columns with more than ``min_blanks`` blank cells and each of their
    distinct values (NULL included): ``column_name, blank_count, value``."""
    q = blank_counts(df).filter(F.col("blank_count") > min_blanks)
    names = {r.column_name: r.blank_count for r in q.collect()}
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column_name string, blank_count bigint, value string")
    cols = list(names)
    # one scan: every qualifying column unpivoted, then distinct pairs
    long = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").distinct()
    counts = spark.createDataFrame(list(names.items()), "column_name string, blank_count bigint")
    return long.join(F.broadcast(counts), "column_name").select("column_name", "blank_count", "value")


def blank_drops(df: DataFrame, min_blanks: int = 100, name_pattern: str = "unknown") -> DataFrame:
    """Of the mostly blank columns, those to drop: wholly blank ones
    (``all_blank``) and ones whose name holds ``name_pattern`` in any case."""
    q = blank_counts(df).filter(F.col("blank_count") > min_blanks)
    reason = (F.when(F.col("blank_count") == F.col("row_count"), F.lit("all_blank"))
              .when(F.lower(F.col("column_name")).contains(name_pattern.lower()), F.lit("unknown_name")))
    return q.select("column_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_report(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows, repeated rows (rows minus distinct rows) and, for ``key``, its
    distinct non-NULL values and whether it identifies every row."""
    rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    totals = rows.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    out = totals.select(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                        .alias("duplicate_rows"))
    if key is None:
        return out
    k = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    ks = k.agg(F.count_if(F.col(key).isNotNull()).alias("distinct_ids"),
               F.coalesce(F.max(F.when(F.col(key).isNull(), 1).otherwise(F.col("__n"))), F.lit(1)).alias("__mx"),
               F.count_if(F.col(key).isNull()).alias("__nulls"))
    from quarry.operators.stats import attach_scalars
    j = attach_scalars(out, ks)
    return j.select("rows", "duplicate_rows", F.col("distinct_ids").alias(f"distinct_{key}s"),
                    ((F.col("__mx") <= 1) & (F.col("__nulls") == 0)).alias(f"{key}_unique"))


def max_lengths(df: DataFrame) -> DataFrame:
    """Longest value (Unicode characters, trailing spaces ignored) of each string column."""
    cols = string_columns(df)
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.max(F.char_length(F.rtrim(F.col(f"`{c}`")))).alias(f"m{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("int").alias("max_length"),
                        F.col("__rows").alias("row_count")) for i, c in enumerate(cols)]
    return _long(one, structs)


def binary_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zeros, ones and NULLs per column; binary when only 0 and 1 occur, both do, and no NULL."""
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[x for i, c in enumerate(cols) for x in (
                     F.count_if(F.col(c) == 0).alias(f"z{i}"), F.count_if(F.col(c) == 1).alias(f"o{i}"),
                     F.count_if(F.col(c).isNull()).alias(f"n{i}"))])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"z{i}").alias("zeros"), F.col(f"o{i}").alias("ones"),
                        F.col(f"n{i}").alias("nulls"),
                        ((F.col(f"z{i}") + F.col(f"o{i}") == F.col("__rows")) & (F.col(f"z{i}") > 0)
                         & (F.col(f"o{i}") > 0)).alias("is_binary")) for i, c in enumerate(cols)]
    return _long(one, structs)


def partial_null_groups(df: DataFrame, col: str, key: str, count: str = "listings") -> DataFrame:
    """Known values of ``col`` within the groups of ``key`` that also hold a NULL ``col``."""
    with_nulls = df.filter(F.col(key).isNotNull() & F.col(col).isNull()).select(key).distinct()
    return (df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
            .join(with_nulls, key, "left_semi")
            .groupBy(key, col).agg(F.count(F.lit(1)).alias(count)))


def proxy_agreement(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """Rows where both are present: matches, mismatches and
    ``round_half_even(100 * mismatches / matches)``."""
    both = a.isNotNull() & b.isNotNull()
    g = df.agg(F.count_if(both & (a == b)).alias("matches"), F.count_if(both & (a != b)).alias("mismatches"))
    return g.select("matches", "mismatches",
                    F.bround(F.try_divide(F.col("mismatches") * 100.0, F.col("matches")), 0).cast("bigint")
                    .alias("ratio"))


def count_violations(df: DataFrame, by: Sequence[str] = (), **rules: Column) -> DataFrame:
    """Rows breaking each rule (a rule that evaluates to NULL is no violation)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                               *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])


# --------------------------------------------------------------------------- DuckDB statements of the same results,
# generated from a table's column list (each profile is one column per output row)


def null_profile_sql(table: str, columns: list[str]) -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS null_count FROM {table}"
                               for c in columns)
    return (f"WITH n AS ({parts}) SELECT column_name, null_count, CAST(row_number() OVER "
            f"(ORDER BY null_count DESC, column_name) AS INT) AS position, (SELECT count(*) FROM {table}) AS row_count "
            f"FROM n")


def sparsest_columns_sql(table: str, columns: list[str], k: int) -> str:
    return (f"SELECT position, column_name, null_count FROM ({null_profile_sql(table, columns)}) "
            f"WHERE position <= {k}")


def redacted_columns_sql(table: str, text_columns: list[str], marker: str) -> str:
    parts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE contains(\"{c}\", '{marker}')) "
                               f"AS hits FROM {table}" for c in text_columns)
    return f"SELECT * FROM ({parts}) WHERE hits >= 1"


def blank_profile_sql(table: str, text_columns: list[str], min_blanks: int) -> str:
    counts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" = ' ') AS blank_count "
                                f"FROM {table}" for c in text_columns)
    values = " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS column_name, \"{c}\" AS value FROM {table}"
                                for c in text_columns)
    return (f"WITH b AS ({counts}), v AS ({values}) SELECT b.column_name, b.blank_count, v.value "
            f"FROM b JOIN v ON v.column_name = b.column_name WHERE b.blank_count > {min_blanks}")


def blank_drops_sql(table: str, text_columns: list[str], min_blanks: int, name_pattern: str = "unknown") -> str:
    counts = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" = ' ') AS blank_count "
                                f"FROM {table}" for c in text_columns)
    return (f"WITH b AS ({counts}) SELECT column_name, CASE WHEN blank_count = (SELECT count(*) FROM {table}) "
            f"THEN 'all_blank' WHEN contains(lower(column_name), '{name_pattern}') THEN 'unknown_name' END AS reason "
            f"FROM b WHERE blank_count > {min_blanks} AND (blank_count = (SELECT count(*) FROM {table}) "
            f"OR contains(lower(column_name), '{name_pattern}'))")


def schema_report_sql(table: str, columns: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(\"{c}\") AS non_null, "
        f"count(*) AS row_count FROM {table}" for i, (c, t) in enumerate(columns))
