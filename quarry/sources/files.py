"""Readers: typed and inferred CSV, delimited and escaped text, positional
columns, JSON lines and arrays, Parquet, partitioned folders, file metadata,
reject diversion, dated drops and validated loads.

Schemas are declared wherever the layout is known, so no read pays for an
inference pass.  Compressed text and multi-line JSON cannot be split; convert
them to Parquet once and read that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.session import new_workspace
from quarry.sources.tables import path_exists


def read_csv_typed(spark: SparkSession, path, schema, header: bool = True, **options) -> DataFrame:
    """CSV with a header and declared types."""
    return spark.read.schema(schema).options(**options).csv(path, header=header)


def read_csv_inferred(spark: SparkSession, path, infer: bool = True, header: bool = True) -> DataFrame:
    """CSV with inferred types (one extra pass), or every column as text."""
    return spark.read.csv(path, header=header, inferSchema=infer)


def read_delimited(spark: SparkSession, path, schema=None, sep: str = "\t", quote: str = '"',
                   header: bool = True, escape: str | None = None) -> DataFrame:
    """Tab, pipe or quoted text; gzip and other codecs follow the file extension."""
    r = spark.read.option("sep", sep).option("quote", quote).option("header", header)
    if escape:
        r = r.option("escape", escape)
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def read_csv_escaped(spark: SparkSession, path, columns: Sequence[str], sep: str = ",",
                     skip_header: bool = True) -> DataFrame:
    """Delimited text whose fields may hold a backslash-escaped delimiter (``a\\,b``).

    Lines are split on delimiters not preceded by a backslash, then unescaped;
    all columns are text (cast afterwards).  The first line of every file is its
    header, whatever it says; blank lines are left out.
    """
    # whole lines: a separator that text doesn't hold, and no quotes or escapes
    lines = (spark.read.schema("value string").option("header", skip_header).option("sep", "\u0001")
             .option("quote", "").option("escape", "").csv(path))
    parts = F.split(F.col("value"), rf"(?<!\\){_re_escape(sep)}")

    def unescape(c):
        return F.regexp_replace(c, rf"\\({_re_escape(sep)})", "$1")

    return lines.select(*[unescape(F.get(parts, i)).alias(c) for i, c in enumerate(columns)])


def _re_escape(s: str) -> str:
    import re
    return re.escape(s)


def read_csv_positional(spark: SparkSession, path, ordinals: dict[int, tuple[str, str]],
                        skip_header: bool = False) -> DataFrame:
    """Pick columns by 1-based position from (possibly headerless) text and
    name and type them: ``ordinals = {1: ("race_id", "bigint"), ...}``."""
    raw = spark.read.csv(path, header=skip_header)
    cols = raw.columns
    return raw.select(*[F.col(cols[i - 1]).try_cast(t).alias(n) for i, (n, t) in sorted(ordinals.items())])


def read_many(spark: SparkSession, paths, fmt: str = "parquet", schema=None, recursive: bool = False,
              **options) -> DataFrame:
    """A folder, a glob, a list of paths, or a whole tree (``recursive``; note
    that recursive lookup turns partition discovery off)."""
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r.load(paths if isinstance(paths, (list, tuple)) else [paths])


def read_json_lines(spark: SparkSession, path, schema) -> DataFrame:
    """One JSON object per line; fields that do not fit the schema become NULL."""
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path, schema) -> DataFrame:
    """Each file is one JSON array (or object); one row per element."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_parquet(spark: SparkSession, path, columns: Sequence[str] | None = None,
                 schema: StructType | str | None = None) -> DataFrame:
    """Parquet, whole or as a column subset (only those columns are read)."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    df = r.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", where: str | None = None) -> DataFrame:
    """Current contents of a stored table, optionally filtered (pushed to the scan)."""
    df = spark.read.format(fmt).load(path)
    return df.filter(where) if where else df


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add the source file's name and path as columns (usable in filters)."""
    return df.select("*", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_path").alias("file_path"))


def read_partitioned(spark: SparkSession, root: str, schema: StructType | str,
                     where: str | None = None, fmt: str = "parquet") -> DataFrame:
    """A ``key=value/...`` folder tree.  Declare the partition columns in
    ``schema`` (as strings, so ``month=01`` keeps its zero); filters on them
    prune folders before any file is opened."""
    df = spark.read.format(fmt).schema(schema).load(root)
    return df.filter(where) if where else df


def read_with_rejects(spark: SparkSession, path, schema: StructType, reject_path: str,
                      max_rejects: int | None = None, header: bool = True, sep: str = ",") -> DataFrame:
    """Typed delimited text with malformed rows diverted to ``reject_path``.

    Rows that do not fit the schema are written (as their raw text) to the
    reject folder; more than ``max_rejects`` of them, if given, fail the load.
    Good and rejected rows together are exactly the input rows.
    """
    corrupt = "_corrupt_record"
    full = StructType(list(schema.fields) + [StructField(corrupt, StringType(), True)])
    raw = (spark.read.schema(full).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", corrupt).csv(path))
    # the corrupt-record column may only be queried from a materialised scan
    folder = f"{new_workspace(spark, 'typed_rows')}/rows"
    raw.write.parquet(folder)
    staged = spark.read.schema(full).parquet(folder)
    bad = staged.filter(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("raw_line"))
    n_bad = bad.count()
    if n_bad:
        bad.write.mode("overwrite").text(reject_path)
    if max_rejects is not None and n_bad > max_rejects:
        raise ValueError(f"{n_bad} rejected rows exceed the limit of {max_rejects}")
    return staged.filter(F.col(corrupt).isNull()).drop(corrupt)


def read_batch(spark: SparkSession, root: str, file_date: str, feed: str, reader) -> DataFrame | None:
    """One dated drop ``<root>/<file_date>/<feed>``; None when its folder is absent."""
    path = f"{root.rstrip('/')}/{file_date}/{feed}"
    if not path_exists(spark, path):
        return None
    return reader(path)


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """Small literal table to join against."""
    return spark.createDataFrame(rows, schema)
