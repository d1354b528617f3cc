"""Sinks and table maintenance: full refresh, partition rewrites, keyed upserts,
audited merges, create-table-as-select, delimited export and transcoding.

Tables are Parquet folders, optionally Hive-partitioned, optionally registered
in the catalog.  There is no transaction log, so the keyed upsert is built from
three plain steps that are each safe to replay:

1. read only the partitions the batch touches,
2. merge them with the batch and write the result to a staging folder,
3. overwrite exactly those partitions from staging (dynamic partition
   overwrite on the table path; other partitions keep their files).

Writes go through ``REBALANCE`` on the partition columns so AQE can split a hot
partition over several tasks and merge tiny ones, instead of one task per value.
Where few rows go to many folders, making the folders takes the time: these
writes go through :func:`spread` instead.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_PRIO = "__quarry_prio"
_RANK = "__quarry_rank"


def _as_list(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def _rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    by = _as_list(by)
    return df.hint("rebalance", *by) if by else df.hint("rebalance")


def spread(df: DataFrame, by: Sequence[str], then: Sequence[str | Column] = ()) -> DataFrame:
    """Rows in ranges of ``by``, over as many tasks as run at once, however few rows there are.
    Values of ``then`` say where a folder with very many rows is cut."""
    return df.repartitionByRange(df.sparkSession.sparkContext.defaultParallelism, *by, *then)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return False
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def has_match(spark: SparkSession, pattern: str) -> bool:
    """True when a file or folder matches ``pattern`` (any Hadoop file system)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created itself in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)


# --------------------------------------------------------------------------- K1, K2, K3


def overwrite_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Full refresh of an unpartitioned table at ``path``; returns the table as read back."""
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    if name:
        register_external_table(df.sparkSession, name, path)
    return out


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    """Full refresh into Hive-style partition folders (all old partitions are replaced)."""
    by = _as_list(by)
    _rebalanced(df, by).write.mode("overwrite").partitionBy(*by).parquet(path)
    if name:
        register_external_table(df.sparkSession, name, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; create the table on first use.

    Always a path write: the catalog writers ignore dynamic mode and would drop
    the other partitions.
    """
    by = _as_list(by)
    (_rebalanced(df, by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


# --------------------------------------------------------------------------- K4


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def _is_numeric(t: str) -> bool:
    return t in _NUMERIC or t.startswith("decimal")


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Keep, for each key, the first row under ``order`` -- a list of
    ``(column, descending)``, NULLs last in every column.

    Built as an aggregate (``min_by``/``max_by`` over an ordering struct), so
    rows are combined on each executor before the shuffle: a key holding a
    large share of the rows (many repeated copies) costs one partial row per
    task, not one task for all its rows.  Descending non-numeric columns need
    every other column to be descending or numeric.  Rows equal on every
    order column are interchangeable.
    """
    keys = _as_list(keys)
    types = dict(df.dtypes)
    use_max = any(d and not _is_numeric(types[c]) for c, d in order) or all(d for _, d in order)
    parts = []
    for c, desc in order:
        col = F.col(c)
        if use_max:
            if not desc and not _is_numeric(types[c]):
                raise ValueError(f"cannot order {c} ascending among descending text columns")
            parts += [col.isNotNull(), col if desc else -col]
        else:
            parts += [col.isNull(), -col if desc else col]
    value_cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if use_max else F.min_by
    row = pick(F.struct(*[F.col(c) for c in value_cols]), F.struct(*parts)).alias(_RANK)
    return df.groupBy(*keys).agg(row).select(*keys, f"{_RANK}.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row under sort expressions ``order``
    (a window; use :func:`first_by` on large inputs)."""
    w = Window.partitionBy(*_as_list(keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def merge_frames(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 version: str | None = None) -> DataFrame:
    """Pure keyed merge: source rows replace target rows with the same key,
    new keys are inserted, nothing is deleted.

    With ``version``, a source row only replaces a target row whose version is
    not newer, so merging drops in any order, or replaying one, gives the same
    table (last writer by version wins; on equal versions the source wins).
    """
    keys = _as_list(keys)
    cols = source.columns
    t = target.select(*cols).withColumn(_PRIO, F.lit(0))
    s = source.withColumn(_PRIO, F.lit(1))
    order = ([(version, True)] if version else []) + [(_PRIO, True)]
    return first_by(t.unionByName(s), keys, order).drop(_PRIO)


def collapse_batch(source: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Collapse an ordered batch of drops to one row per key: the row that
    applying the drops one by one would leave (the first under ``order``,
    e.g. ``[("file_date", True)]`` for the latest drop)."""
    return first_by(source, keys, order)


def check_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Reject NULL or repeated keys in an upsert batch; either breaks replay.

    One aggregate job over the batch, returning two numbers.
    """
    keys = _as_list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("z"))
    row = counts.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.coalesce(F.max("z"), F.lit(0)).alias("z")).first()
    if row["z"]:
        raise ValueError(f"upsert batch holds NULL keys in {keys}")
    if row["n"] > 1:
        raise ValueError(f"upsert batch repeats keys {keys}")


def _touched_rows(spark: SparkSession, path: str, source: DataFrame, by: Sequence[str],
                  touched: Sequence | None) -> DataFrame | None:
    """Stored rows of the partitions that ``source`` touches; None if there are none.

    Whole numbers name their folders, so only those are listed and read, and the cost
    doesn't grow with the table; for other types the scan is pruned by their range.
    """
    table = spark.read.schema(source.schema)
    parts = source.select(*by).distinct()
    if dict(source.dtypes)[by[0]] in ("tinyint", "smallint", "int", "bigint"):
        if touched is None:  # as many values as folders to rewrite
            touched = [r[0] for r in source.select(by[0]).distinct().collect()]
        values = sorted({v for v in touched if v is not None})
        folders = f"{path}/{by[0]}={{{','.join(map(str, values))}}}"
        if not values or not has_match(spark, folders):
            return None
        stored = table.option("basePath", path).parquet(folders)
        if len(by) == 1:  # these folders hold nothing else
            return stored
    else:
        lo, hi = parts.agg(F.min(by[0]), F.max(by[0])).first()
        stored = table.parquet(path).filter(F.col(by[0]).between(lo, hi))
    return stored.join(parts, by, "left_semi")


def upsert(source: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str],
           staging: str, version: str | None = None, validate: bool = True, touched: Sequence | None = None) -> None:
    """Keyed upsert of ``source`` into the partitioned Parquet table at ``path``.

    Matched rows are replaced, new rows inserted, none deleted; the table is
    created on first use.  The partition columns must be part of the key, so
    the rows a key can match all live in the partitions the batch touches:
    only those are read and rewritten, the others keep their files.  The merge
    is staged in ``staging`` (a folder this run owns) and then swapped in, so a
    failed run can be replayed from the start.

    ``touched`` holds all values of the first partition column in ``source``, for
    callers that know them already; otherwise they are looked up.
    """
    spark = source.sparkSession
    keys, by = _as_list(keys), _as_list(partition_by)
    missing = [c for c in by if c not in keys]
    if missing:
        raise ValueError(f"partition columns {missing} must be part of the merge key")
    if validate:
        check_keys(source, keys)
    if not has_match(spark, f"{path}/{by[0]}=*"):
        write_partitioned(source, path, by)
        return
    target = _touched_rows(spark, path, source, by, touched)
    merged = source if target is None else merge_frames(target, source, keys, version)
    merged.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(source.schema).parquet(staging)
    (spread(staged, by, [k for k in keys if k not in by]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    remove_own_folder(spark, staging)


# --------------------------------------------------------------------------- K5


def merge_audited(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                  update_cols: Sequence[str], now: Column | None = None,
                  order: str | None = None,
                  created_col: str = "created_date", updated_col: str = "updated_date") -> DataFrame:
    """Audited keyed merge, as a pure function of two frames.

    A matched key updates only ``update_cols`` and sets ``updated_date``; an
    unmatched source row is inserted with ``created_date``; target rows the
    source does not touch are kept.  ``source`` may hold an ordered batch of
    drops (``order`` names the drop column): per key the first drop inserts and
    the last drop's values are the final update, with ``updated_date`` set when
    the key was seen more than once -- the same table as merging drop by drop.
    """
    keys, update_cols = _as_list(keys), _as_list(update_cols)
    now = now if now is not None else F.current_timestamp()
    value_cols = [c for c in source.columns if c not in keys and c != order]
    if order:
        # per key: the first drop's row inserts, the last drop's values update
        first = F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order))
        last = F.max_by(F.struct(*[F.col(c) for c in update_cols]), F.col(order))
        g = source.groupBy(*keys).agg(first.alias("__first"), last.alias("__last"),
                                      F.count(F.lit(1)).alias("__n"))
        src = g.select(*keys, *[F.col(f"__last.{c}").alias(c) if c in update_cols else F.col(f"__first.{c}").alias(c)
                                for c in value_cols], "__n")
    else:
        src = source.select(*keys, *value_cols).withColumn("__n", F.lit(1))
    s = src.withColumn("__in_s", F.lit(True))
    out_cols = keys + value_cols
    if target is None:
        return s.select(*keys, *value_cols,
                        now.alias(created_col),
                        F.when(F.col("__n") > 1, now).cast("timestamp").alias(updated_col))
    t = target.withColumn("__in_t", F.lit(True))
    j = t.alias("t").join(s.alias("s"), keys, "full_outer")
    sel = []
    for c in out_cols:
        if c in keys:
            sel.append(F.col(c))
        elif c in update_cols:
            sel.append(F.when(F.col("s.__in_s"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            sel.append(F.when(F.col("t.__in_t"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    sel.append(F.when(F.col("t.__in_t"), F.col(f"t.{created_col}")).otherwise(now).alias(created_col))
    sel.append(F.when(F.col("t.__in_t") & F.col("s.__in_s"), now)
               .when(F.col("t.__in_t"), F.col(f"t.{updated_col}"))
               .when(F.col("s.__n") > 1, now).cast("timestamp").alias(updated_col))
    return j.select(*sel)


# --------------------------------------------------------------------------- K6, K7, K8, K9, S14, S15


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                            partitioned: bool = False) -> None:
    """Drop and re-create a catalog table over existing files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if partitioned:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def store_view(spark: SparkSession, name: str, path: str, schema: str, partition_by: Sequence[str] = (),
               query: str = "SELECT * FROM {table}") -> None:
    """A view in the catalog over Parquet files, which other sessions can read too.

    The files are declared as the table ``<name>_files`` with ``schema``, so partition
    columns keep their declared types (``01`` stays text), and new partitions are
    found.  Running it again points the view at ``path``; a table of that name that
    owns its files is an error, since replacing it would delete them.
    """
    table = f"{name}_files"
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and owns its files")
        spark.sql(f"DROP TABLE {table}")
    parts = _as_list(partition_by)
    by = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING PARQUET {by} LOCATION '{path}'")
    if parts:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(table=table)}")


def create_layer(spark: SparkSession, name: str, location: str, reset: bool = False) -> None:
    """Create a layer's database at ``location``; with ``reset`` drop it first."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def materialize(queries_by_table: dict[str, DataFrame], root: str, database: str | None = None) -> dict[str, DataFrame]:
    """Create-table-as-select of each frame to Snappy Parquet under ``root``;
    registered as ``database.name`` when a database is given."""
    out = {}
    for name, df in queries_by_table.items():
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        if database:
            register_external_table(df.sparkSession, f"{database}.{name}", path)
        out[name] = df.sparkSession.read.parquet(path)
    return out


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    quote_all: bool = False, compression: str | None = None) -> None:
    """Delimited text export (CSV, TSV, pipe), optionally compressed; blanks around a text are kept."""
    w = (df.write.mode("overwrite").option("sep", sep).option("header", header)
         .option("quoteAll", quote_all).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def transcode_parquet(spark: SparkSession, src: str, dst: str, codec: str,
                      partition_by: Sequence[str] | None = None) -> DataFrame:
    """Copy a Parquet dataset (recursively) to another compression codec,
    rows and types unchanged; returns the copy as read back."""
    df = spark.read.parquet(src)
    by = _as_list(partition_by)
    w = df.write.mode("overwrite").option("compression", codec)
    if by:
        w = w.partitionBy(*by)
    w.parquet(dst)
    return spark.read.schema(df.schema).parquet(dst)


def clock(now: _dt.datetime | None = None) -> Column:
    """The load time as a column: a fixed instant when given, else the query's clock."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


__all__ = [
    "table_exists", "path_exists", "overwrite_table", "write_partitioned", "overwrite_partitions",
    "first_by", "latest_per_key", "merge_frames", "collapse_batch", "check_keys", "upsert", "merge_audited",
    "register_external_table", "store_view", "create_layer", "materialize", "write_delimited", "transcode_parquet",
    "clock", "remove_own_folder",
]
