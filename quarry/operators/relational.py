"""Relational building blocks: projection, filtering, joins, grouping,
reshaping, ranking, ordering and set operations.

Where an operation is already one Spark call (``filter``, ``orderBy``,
``join(..., 'left')``) jobs call Spark directly; what lives here adds a rule
worth naming -- a deterministic survivor, a null-safe join, a percent of all
rows, a zero-filled matrix.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise_text


# --------------------------------------------------------------------------- projections and predicates


def project(df: DataFrame, keep: Sequence[str] | None = None, rename: Mapping[str, str] | None = None,
            drop: Sequence[str] | None = None) -> DataFrame:
    """Select and reorder, then rename, then drop."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if drop:
        out = out.drop(*drop)
    return out


def rename_by_rule(df: DataFrame, rule: str = "snake", prefix: str = "", pattern: str | None = None,
                   to: str = "") -> DataFrame:
    """Rename every column: ``snake`` (lower snake case), ``prefix`` or a regex
    substitution.  Colliding results are rejected."""
    names = []
    for c in df.columns:
        n = c
        if pattern is not None:
            n = re.sub(pattern, to, n)
        if rule == "snake":
            n = normalise_text(re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", n))
        names.append(prefix + n)
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would collide: {names}")
    return df.toDF(*names)


def conditional_split(df: DataFrame, branches: Sequence[tuple[str, Column]], tag: str = "branch") -> DataFrame:
    """Tag each row with its first matching branch; rows matching none are dropped.

    One ``when`` chain; callers filter per branch (or group by the tag), so the
    input is read once.
    """
    expr = None
    for name, cond in branches:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(tag, expr).filter(F.col(tag).isNotNull())


def case_when(branches: Sequence[tuple[Column, object]], default=None) -> Column:
    """``CASE WHEN``; NULL when nothing matches and there is no default."""
    expr = None
    for cond, val in branches:
        v = val if isinstance(val, Column) else F.lit(val)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def select_by_type(df: DataFrame, kinds: Sequence[str] = ("numeric",)) -> DataFrame:
    """Keep numeric and/or string columns."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    keep = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if ("numeric" in kinds and (t in numeric or t.startswith("decimal"))) or ("string" in kinds and t == "string"):
            keep.append(f.name)
    return df.select(*keep)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first under ``order`` (a total order makes the
    survivor deterministic); without an order, any one row."""
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


# --------------------------------------------------------------------------- joins


def lookup_one(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, order: Sequence[Column],
               prefix: str = "") -> DataFrame:
    """Left join taking at most one dimension row per key (the first under
    ``order``), so the fact's row count is unchanged."""
    one = dedupe_by_key(dim.filter(F.col(right_on).isNotNull()), [right_on], order)
    one = one.select(*[F.col(c).alias(prefix + c) for c in one.columns])
    return df.join(one, df[left_on] == one[prefix + right_on], "left")


def outer_join_indicator(left: DataFrame, right: DataFrame, keys: Sequence[str], label: str = "side") -> DataFrame:
    """Full outer join on null-safe key equality labelled ``both``,
    ``left_only`` or ``right_only``."""
    lk = left.select(*[F.col(k).alias(f"__l_{k}") for k in keys]).distinct().withColumn("__l", F.lit(True))
    rk = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys]).distinct().withColumn("__r", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    j = lk.join(rk, cond, "full_outer")
    side = F.when(F.col("__l") & F.col("__r"), "both").when(F.col("__l"), "left_only").otherwise("right_only")
    return j.select(*[F.coalesce(f"__l_{k}", f"__r_{k}").alias(k) for k in keys], side.alias(label))


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every shared column name."""
    shared = [c for c in left.columns if c in right.columns]
    return left.join(right, shared, how)


def fill_from_lookup(df: DataFrame, other: DataFrame, key: str, col: str) -> DataFrame:
    """Fill NULLs of ``col`` from another table's value for the same key."""
    o = other.select(F.col(key), F.col(col).alias("__fill")).dropDuplicates([key])
    return df.join(o, key, "left").withColumn(col, F.coalesce(F.col(col), F.col("__fill"))).drop("__fill")


def affected_groups(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of the groups a batch touches (a semi-join, not a collected list)."""
    return table.join(batch.select(*keys).distinct(), list(keys), "left_semi")


# --------------------------------------------------------------------------- aggregation and reshaping


def value_counts(df: DataFrame, col: str, value_name: str | None = None, digits: int = 2) -> DataFrame:
    """Frequency and percent of all rows per non-NULL value, most frequent first
    (``position``; ties by value).  NULL rows count in the total only."""
    name = value_name or col
    g = df.groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("frequency"))
    # windows below run over the distinct values only
    total = F.sum("frequency").over(Window.partitionBy())
    g = g.withColumn("percent", F.bround(F.lit(100.0) * F.col("frequency") / total, digits)).filter(
        F.col(name).isNotNull())
    return g.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("frequency").desc(), F.col(name).asc())).cast("int"))


def pivot_sum(df: DataFrame, keys: Sequence[str], on: str, values: Mapping[str, str], measure: str) -> DataFrame:
    """Sum ``measure`` into one column per listed value of ``on``
    (``values`` maps the value to its output column); an empty cell is NULL.

    Conditional sums in one aggregate: no extra job to discover values, and
    values not listed are ignored.
    """
    aggs = [F.sum(F.when(F.col(on) == F.lit(v), F.col(measure))).alias(name) for v, name in values.items()]
    return df.groupBy(*keys).agg(*aggs)


def pivot_map(df: DataFrame, keys: Sequence[str], on: str, measure: str, out: str) -> DataFrame:
    """Sums of ``measure`` for each value of ``on``, whatever values there are, as one map per key.

    Values are compared exactly, so those alike but for case, dots or blanks keep
    their own entries; a NULL value of ``on`` has none.
    """
    cells = df.filter(F.col(on).isNotNull()).groupBy(*keys, on).agg(F.sum(measure).alias("__sum"))
    return cells.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(on, "__sum"))).alias(out))


def map_columns(df: DataFrame, col: str) -> DataFrame:
    """A column for each key that the maps of ``col`` hold, in order; NULL where a row's map lacks it.

    Column names ignore case, so a key that another one equals but for case, or that
    another column is named like, gets a number.
    """
    found = sorted(r[0] for r in df.select(F.explode(F.map_keys(col))).distinct().collect())
    taken = {c.lower() for c in df.columns if c != col}
    made = []
    for key in found:
        name, turn = key, 1
        while name.lower() in taken:
            turn += 1
            name = f"{key}_{turn}"
        taken.add(name.lower())
        made.append(F.try_element_at(F.col(col), F.lit(key)).alias(name))
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != col], *made)


def crosstab_long(df: DataFrame, row: str, col: str) -> DataFrame:
    """Zero-filled count matrix in long form: every (row value, column value)
    pair of values present in the data, with the row's total.

    The column values are listed in one aggregate row and laid out for each row
    value, so they may be any text and never become column names.  Rows without a
    row value are left out; a missing column value is no value of its own.
    """
    from quarry.operators.stats import attach_scalars

    df = df.filter(F.col(row).isNotNull())
    counts = df.filter(F.col(col).isNotNull()).groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    cells = attach_scalars(df.select(row).distinct(), df.agg(F.collect_set(col).alias("__values"))) \
        .select(row, F.explode("__values").alias(col))
    filled = cells.join(counts, [row, col], "left").select(row, col, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    return filled.withColumn("row_total", F.sum("count").over(Window.partitionBy(row)).cast("bigint"))


def unpivot(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str = "variable",
            value: str = "value") -> DataFrame:
    """Wide to long; NULL cells are dropped."""
    return df.unpivot(list(ids), list(cols), var, value).filter(F.col(value).isNotNull())


def token_counts(df: DataFrame, list_col: str, item: str = "item", count: str = "rows",
                 once_per_row: bool = True, key: str | None = None) -> DataFrame:
    """Frequency of list items; with ``once_per_row`` an item counts once per row."""
    e = df.select(*([key] if key else []), F.explode(
        F.array_distinct(F.col(list_col)) if once_per_row else F.col(list_col)).alias(item))
    return e.groupBy(item).agg(F.count(F.lit(1)).alias(count))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The best ``k`` rows under a total order, numbered 1..k (planned as a
    take-ordered, so no full sort)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 3,
                    position: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered by ``order`` (Spark pushes the limit
    into the window as a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).filter(F.col(position) <= n)


def build_dimension(df: DataFrame, col: str, id_col: str = "id", labels: Sequence[str] | None = None) -> DataFrame:
    """Sorted distinct values with a 1-based id and labels matched by position."""
    d = df.select(col).distinct().filter(F.col(col).isNotNull())
    # numbering the distinct values: a window over the dimension, not the facts
    d = d.withColumn(id_col, F.row_number().over(Window.orderBy(col)))
    if labels:
        arr = F.array(*[F.lit(x) for x in labels])
        d = d.withColumn("label", F.try_element_at(arr, F.col(id_col)))
    return d


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


# --------------------------------------------------------------------------- lineage and joins


def with_audit_columns(df: DataFrame, source: str | None = None, file_date: str | None = None,
                       load_id: str | None = None, now=None, time_col: str = "ingestion_date") -> DataFrame:
    """Stamp lineage: the load time (the query's clock unless ``now`` is given)
    and, when given, the data source, drop date and load id."""
    clock = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    cols = {time_col: clock}
    if source is not None:
        cols["data_source"] = F.lit(source)
    if file_date is not None:
        cols["file_date"] = F.lit(file_date)
    if load_id is not None:
        cols["load_id"] = F.lit(load_id)
    return df.withColumns(cols)


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner-join a fact to each (dimension, key) in turn; facts without a
    match in any dimension drop out.  Join order and strategy are left to the
    optimizer and AQE's runtime sizes."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, on if isinstance(on, (list, tuple)) else [on], "inner")
    return out


def pair_sides(df: DataFrame, key: str, side: str, label: str, home: str = "home", away: str = "away",
               sep: str = " - ") -> DataFrame:
    """Pair each key's ``home`` row with its ``away`` row: ``key, home label,
    away label, HOME - AWAY``; keys missing a side drop out."""
    h = df.filter(F.col(side) == home).select(key, F.col(label).alias(f"{home}_{label}"))
    a = df.filter(F.col(side) == away).select(key, F.col(label).alias(f"{away}_{label}"))
    return h.join(a, key).withColumn("pair", F.concat_ws(sep, f"{home}_{label}", f"{away}_{label}"))


def join_calendar(df: DataFrame, calendar: DataFrame, ts: str, date_col: str = "date") -> DataFrame:
    """Join each row to the calendar day of its timestamp."""
    return df.join(calendar, F.to_date(F.col(ts)) == calendar[date_col], "inner")


def register_view(df_or_sql, name: str, stored: bool = False, spark=None) -> None:
    """A named query -- a DataFrame, or SQL text run on ``spark`` -- as a
    temporary view of the session.  With ``stored``, SQL text over catalog tables
    becomes a view in the catalog, which other sessions can read."""
    if not stored:
        (spark.sql(df_or_sql) if isinstance(df_or_sql, str) else df_or_sql).createOrReplaceTempView(name)
    elif isinstance(df_or_sql, str):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {df_or_sql}")
    else:
        raise ValueError("a stored view needs SQL text; see store_view for files")


def time_of_day_counts(df: DataFrame, ts: str, minutes: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """Rows per left-closed bucket of ``minutes`` of the time of day of ``ts``
    (a timestamp), labelled ``HH:mm``.  Without ``by``, empty buckets between
    the first and last non-empty one are listed with 0."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    b = F.floor(minute / minutes).cast("int")
    counts = df.filter(F.col(ts).isNotNull()).groupBy(*by, b.alias("__b")).agg(F.count(F.lit(1)).alias("rows"))
    label = F.format_string("%02d:%02d", F.floor(F.col("__b") * minutes / 60).cast("int"),
                            (F.col("__b") * minutes % 60).cast("int"))
    if by:
        return counts.select(*by, label.alias("bucket_start"), "rows")
    span = counts.agg(F.min("__b").alias("lo"), F.max("__b").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("__b"))
    return grid.join(counts, "__b", "left").select(label.alias("bucket_start"),
                                                   F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
