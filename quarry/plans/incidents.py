"""Vehicle incident reports: profiling, cleaning and time-of-day counts.

Reports arrive one row per report version.  Cleaning, in order: drop the
sparsest columns and the columns holding withheld personal data, keep the
latest version of each report, parse month-year text, fill missing times with
the mean time of day, and drop mostly blank columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import hhmm, minute_of_day, parse_month_year
from quarry.operators import profile as D
from quarry.operators.relational import crosstab_long
from quarry.operators.stats import attach_scalars
from quarry.session import new_workspace, read_table
from quarry.sources import tables as T

REDACTION_MARKER = "PERSONALLY IDENTIFIABLE INFORMATION"  # substring of withheld cells
SPARSE_K = 7
MIN_BLANKS = 100
LATEST_COLUMNS = ["report_id", "report_version", "report_year", "report_submission_date", "incident_date",
                  "incident_time", "make", "lighting", "roadway_type", "roadway_surface"]
# Order that picks one row among equal versions of a report.
TIE_ORDER = ["incident_date", "incident_time", "make", "lighting", "roadway_type", "roadway_surface",
             "report_submission_date"]
# The incident table's columns and Spark types, in table order.
INCIDENT_SCHEMA = [
    ("report_id", "string"), ("report_version", "int"), ("report_month", "int"), ("report_year", "int"),
    ("report_submission_date", "string"), ("reporting_entity", "string"), ("make", "string"), ("model", "string"),
    ("model_year", "int"), ("automation_level", "string"), ("incident_date", "string"), ("incident_time", "string"),
    ("city", "string"), ("state", "string"), ("address", "string"), ("zip_code", "string"), ("latitude", "string"),
    ("longitude", "string"), ("roadway_type", "string"), ("roadway_surface", "string"), ("lighting", "string"),
    ("weather_clear", "string"), ("weather_rain", "string"), ("weather_unknown", "string"),
    ("weather_other_text", "string"), ("crash_with", "string"), ("highest_injury_severity", "string"),
    ("narrative", "string"), ("serial_number", "string"), ("officer_name", "string"), ("officer_email", "string"),
    ("officer_phone", "string"), ("source_other", "string"), ("agency", "string")]
COUNT_DIMENSIONS = ["make", "lighting", "submission_month", "roadway_surface", "roadway_type"]
BUCKET_MINUTES = 30


def _incidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incidents")


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per non-NULL report id: the highest version (NULL lowest), ties
    broken by the tie order with NULLs last."""
    order = [("report_version", True)] + [(c, False) for c in TIE_ORDER if c in df.columns]
    return T.first_by(df.filter(F.col("report_id").isNotNull()), ["report_id"], order)


def incident_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each incident report."""
    return latest_versions(_incidents(spark, root)).select(*LATEST_COLUMNS)


# Fields whose changes from version to version are listed.
REVISED = ["incident_date", "incident_time", "make", "lighting", "roadway_type", "roadway_surface", "highest_injury_severity"]


def revisions(df: DataFrame) -> DataFrame:
    """One row for each field that a report's version changed against the one before it; outer blanks don't count."""
    keys = ["report_id", "report_version"]
    order = [(c, False) for c in [*TIE_ORDER, "highest_injury_severity"] if c in df.columns]
    one = T.first_by(df.filter(F.col("report_id").isNotNull() & F.col("report_version").isNotNull()), keys, order)
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.trim(c).alias("value")) for c in REVISED])
    before = Window.partitionBy("report_id").orderBy("report_version")
    pairs = one.select(*keys, values.alias("new")).withColumns(
        {"previous_version": F.lag("report_version").over(before), "old": F.lag("new").over(before)})
    changes = F.filter(F.zip_with("old", "new", lambda o, n: F.struct(
        n["field"].alias("field"), o["value"].alias("old_value"), n["value"].alias("new_value"))),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.filter("previous_version IS NOT NULL").select(*keys, "previous_version", F.inline(changes))


def incident_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What each new version of a report changed."""
    return revisions(_incidents(spark, root))


def incident_month_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct month-year text of incident and submission dates, parsed."""
    i = _incidents(spark, root)
    texts = i.select(F.explode(F.array("incident_date", "report_submission_date")).alias("text")) \
        .filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_month_year("text").alias("parsed"))


def incident_counts_rows(latest: DataFrame) -> DataFrame:
    """Frequency and percent of all reports per value of each dimension, in one scan."""
    dims = latest.select(
        F.col("make").cast("string"), F.col("lighting").cast("string"),
        F.month(parse_month_year("report_submission_date")).cast("string").alias("submission_month"),
        F.col("roadway_surface").cast("string"), F.col("roadway_type").cast("string"))
    long = dims.unpivot([], COUNT_DIMENSIONS, "dimension", "value")
    g = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("frequency"))
    # totals over the grouped rows of each dimension (NULL values included)
    total = F.sum("frequency").over(Window.partitionBy("dimension"))
    return g.withColumn("percent", F.bround(F.lit(100.0) * F.col("frequency") / total, 2)) \
        .filter(F.col("value").isNotNull()).select("dimension", "value", "frequency", "percent")


def incident_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies and percents by make, lighting, submission month, surface and road type."""
    return incident_counts_rows(latest_versions(_incidents(spark, root)))


def time_filled(latest: DataFrame) -> DataFrame:
    """Trimmed incident times; missing ones filled with the floor of the mean
    minute of day over valid ``HH:mm`` times."""
    t = F.trim(F.col("incident_time"))
    base = latest.withColumn("__t", t).withColumn("__m", minute_of_day(t))
    mean = base.agg(F.floor(F.avg("__m")).alias("__avg"))
    j = attach_scalars(base, mean)
    return (j.withColumn("incident_time_filled", F.coalesce(F.col("__t"), hhmm(F.col("__avg"))))
            .withColumn("was_filled", F.col("__t").isNull()).drop("__t", "__m", "__avg"))


def incident_time_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing incident times filled with the mean time of day, cut to the minute."""
    return time_filled(latest_versions(_incidents(spark, root))).select(
        "report_id", "incident_time_filled", "was_filled")


def _bucket(col: str = "incident_time_filled") -> Column:
    return F.floor(minute_of_day(F.col(col)) / BUCKET_MINUTES).cast("int")


def half_hour_counts(filled: DataFrame) -> DataFrame:
    """Counts per half hour from the first to the last non-empty bucket, gaps as 0."""
    counts = filled.select(_bucket().alias("b")).filter(F.col("b").isNotNull()).groupBy("b") \
        .agg(F.count(F.lit(1)).alias("incidents"))
    span = counts.agg(F.min("b").alias("lo"), F.max("b").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("b"))
    return grid.join(counts, "b", "left").select(
        hhmm(F.col("b") * BUCKET_MINUTES).alias("bucket_start"),
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"))


def incident_half_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incident counts per half hour of the day."""
    return half_hour_counts(time_filled(latest_versions(_incidents(spark, root))))


def road_type_crosstab(filled: DataFrame) -> DataFrame:
    """Zero-filled (half hour, road type) counts in long form with the bucket's total."""
    cells = crosstab_long(filled.select(_bucket().alias("b"), "roadway_type"), "b", "roadway_type")
    return cells.select(hhmm(F.col("b") * BUCKET_MINUTES).alias("bucket_start"), "roadway_type",
                        F.col("count").alias("incidents"), F.col("row_total").alias("bucket_total"))


def incident_road_type_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Half hour by road type count matrix (long form) with row totals."""
    return road_type_crosstab(time_filled(latest_versions(_incidents(spark, root))))


def incident_proxy_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether the submission year can stand in for the report year."""
    latest = latest_versions(_incidents(spark, root))
    sub_year = F.year(parse_month_year("report_submission_date"))
    return D.proxy_agreement(latest, sub_year, F.col("report_year"))


def incident_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """The seven columns with the most NULLs; the table without them is written beside the run."""
    i = _incidents(spark, root)
    report = D.sparsest_columns(i, SPARSE_K)
    names = [r.column_name for r in report.select("column_name").collect()]
    i.drop(*names).write.mode("overwrite").parquet(f"{new_workspace(spark, 'incidents_sparse')}/incidents")
    return report


def incident_redacted_columns(spark: SparkSession, root: str) -> DataFrame:
    """Withheld-data marker hits per text column; the table without those columns is written."""
    i = _incidents(spark, root)
    pruned, report = D.drop_redacted(i, REDACTION_MARKER, 1)
    pruned.write.mode("overwrite").parquet(f"{new_workspace(spark, 'incidents_redacted')}/incidents")
    return report


def incident_blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """Text columns with more than 100 single-space cells and their distinct values."""
    return D.blank_profile(_incidents(spark, root), MIN_BLANKS)


def incident_blank_drops(spark: SparkSession, root: str) -> DataFrame:
    """Mostly blank columns to drop (wholly blank, or named unknown); the table without them is written."""
    i = _incidents(spark, root)
    drops = D.blank_drops(i, MIN_BLANKS)
    names = [r.column_name for r in drops.select("column_name").collect()]
    i.drop(*names).write.mode("overwrite").parquet(f"{new_workspace(spark, 'incidents_blank')}/incidents")
    return drops


def incident_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and non-NULL count of every incident column."""
    return D.schema_report(_incidents(spark, root))


def incident_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and whether the report id is unique."""
    return D.duplicate_report(_incidents(spark, root), "report_id")


def incident_make_severity(spark: SparkSession, root: str) -> DataFrame:
    """Latest reports per make and highest injury severity, with the share of
    the make's reports (half-even, 2 places)."""
    latest = latest_versions(_incidents(spark, root))
    g = latest.groupBy("make", "highest_injury_severity").agg(F.count(F.lit(1)).alias("reports"))
    # the make totals are taken over the grouped rows, one per (make, severity)
    total = F.sum("reports").over(Window.partitionBy("make"))
    return g.withColumn("share", F.bround(F.lit(100.0) * F.col("reports") / total, 2))


def clean(raw: DataFrame) -> DataFrame:
    """The cleaning pipeline, in order; steps whose columns were dropped earlier are skipped."""
    df, _ = D.drop_sparsest(raw, SPARSE_K)
    df, _ = D.drop_redacted(df, REDACTION_MARKER, 1)
    if "report_id" in df.columns and "report_version" in df.columns:
        df = latest_versions(df)
    for c in ("incident_date", "report_submission_date"):
        if c in df.columns:
            df = df.withColumn(f"{c}_parsed", parse_month_year(c))
    if "incident_time" in df.columns:
        df = time_filled(df).withColumn("incident_time", F.col("incident_time_filled")).drop("incident_time_filled")
    drops = [r.column_name for r in D.blank_drops(df, MIN_BLANKS).select("column_name").collect()]
    return df.drop(*drops)


def clean_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned incident table, written and read back."""
    path = f"{new_workspace(spark, 'clean_incidents')}/incidents"
    clean(_incidents(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- DuckDB statements of the same results

_LATEST = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY report_version DESC NULLS LAST,
      incident_date ASC NULLS LAST, incident_time ASC NULLS LAST, make ASC NULLS LAST, lighting ASC NULLS LAST,
      roadway_type ASC NULLS LAST, roadway_surface ASC NULLS LAST, report_submission_date ASC NULLS LAST) AS rn
    FROM incidents WHERE report_id IS NOT NULL) WHERE rn = 1)
"""

_MONTH = """
CASE WHEN regexp_matches(trim({c}), '^[A-Za-z]{{3}}-[0-9]{{2}}$')
      AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                        lower(substr(trim({c}), 1, 3))) IS NOT NULL
     THEN make_date(CASE WHEN CAST(substr(trim({c}), 5, 2) AS INT) < 69 THEN 2000 ELSE 1900 END
                    + CAST(substr(trim({c}), 5, 2) AS INT),
                    list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                  lower(substr(trim({c}), 1, 3))), 1) END"""

INCIDENT_LATEST_VERSION_SQL = _LATEST + """
SELECT report_id, report_version, report_year, report_submission_date, incident_date, incident_time, make,
       lighting, roadway_type, roadway_surface FROM latest
"""

INCIDENT_REVISIONS_SQL = """
WITH versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_id, report_version ORDER BY """ + ", ".join(
    f"{c} NULLS LAST" for c in [*TIE_ORDER, "highest_injury_severity"]) + """) AS k FROM incidents) WHERE k = 1),
pairs AS (
  SELECT *, lag(report_version) OVER w AS previous_version, """ + ", ".join(
    f"trim({c}) AS new_{c}, lag(trim({c})) OVER w AS old_{c}" for c in REVISED) + """
  FROM versions WINDOW w AS (PARTITION BY report_id ORDER BY report_version))
""" + "\nUNION ALL\n".join(f"""SELECT report_id, report_version, previous_version, '{c}' AS field, old_{c} AS old_value, new_{c} AS new_value
FROM pairs WHERE previous_version IS NOT NULL AND old_{c} IS DISTINCT FROM new_{c}""" for c in REVISED)

INCIDENT_MONTH_PARSE_SQL = """
WITH t AS (SELECT incident_date AS text FROM incidents UNION SELECT report_submission_date FROM incidents)
SELECT text, """ + _MONTH.format(c="text") + """ AS parsed FROM t WHERE text IS NOT NULL
"""

INCIDENT_COUNTS_SQL = _LATEST + """
, d AS (SELECT make, lighting, CAST(month(""" + _MONTH.format(c="report_submission_date") + """) AS VARCHAR)
               AS submission_month, roadway_surface, roadway_type FROM latest),
l AS (SELECT 'make' AS dimension, make AS value FROM d
      UNION ALL SELECT 'lighting', lighting FROM d
      UNION ALL SELECT 'submission_month', submission_month FROM d
      UNION ALL SELECT 'roadway_surface', roadway_surface FROM d
      UNION ALL SELECT 'roadway_type', roadway_type FROM d),
g AS (SELECT dimension, value, count(*) AS frequency FROM l GROUP BY 1, 2)
SELECT dimension, value, frequency,
       round_even(100.0 * frequency / (SELECT count(*) FROM latest), 2) AS percent
FROM g WHERE value IS NOT NULL
"""

_FILLED = _LATEST + """
, t AS (SELECT *, trim(incident_time) AS tt,
               CASE WHEN regexp_matches(trim(incident_time), '^[0-9]{1,2}:[0-9]{2}$')
                    THEN CAST(split_part(trim(incident_time), ':', 1) AS INT) * 60
                         + CAST(split_part(trim(incident_time), ':', 2) AS INT) END AS m FROM latest),
f AS (SELECT *, coalesce(tt, lpad(CAST(CAST(floor((SELECT avg(m) FROM t) / 60) AS INT) AS VARCHAR), 2, '0') || ':' ||
                  lpad(CAST(CAST(floor((SELECT avg(m) FROM t)) AS INT) % 60 AS VARCHAR), 2, '0')) AS filled,
             tt IS NULL AS was_filled FROM t),
b AS (SELECT *, CASE WHEN regexp_matches(filled, '^[0-9]{1,2}:[0-9]{2}$')
                     THEN CAST(floor((CAST(split_part(filled, ':', 1) AS INT) * 60
                                      + CAST(split_part(filled, ':', 2) AS INT)) / 30) AS INT) END AS bucket FROM f)
"""

INCIDENT_TIME_FILL_SQL = _FILLED + """
SELECT report_id, filled AS incident_time_filled, was_filled FROM b
"""

INCIDENT_HALF_HOUR_COUNTS_SQL = _FILLED + """
, c AS (SELECT bucket, count(*) AS n FROM b WHERE bucket IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(bucket) FROM c), (SELECT max(bucket) FROM c) + 1)) AS bucket)
SELECT lpad(CAST(g.bucket * 30 // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(g.bucket * 30 % 60 AS VARCHAR), 2, '0')
         AS bucket_start, coalesce(c.n, 0) AS incidents
FROM g LEFT JOIN c ON g.bucket = c.bucket
"""

INCIDENT_ROAD_TYPE_CROSSTAB_SQL = _FILLED + """
, bk AS (SELECT DISTINCT bucket FROM b WHERE bucket IS NOT NULL),
ty AS (SELECT DISTINCT roadway_type FROM b WHERE roadway_type IS NOT NULL),
c AS (SELECT bucket, roadway_type, count(*) AS n FROM b WHERE bucket IS NOT NULL AND roadway_type IS NOT NULL
      GROUP BY 1, 2),
m AS (SELECT bk.bucket, ty.roadway_type, coalesce(c.n, 0) AS incidents
      FROM bk CROSS JOIN ty LEFT JOIN c ON c.bucket = bk.bucket AND c.roadway_type = ty.roadway_type)
SELECT lpad(CAST(bucket * 30 // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(bucket * 30 % 60 AS VARCHAR), 2, '0')
         AS bucket_start, roadway_type, incidents, sum(incidents) OVER (PARTITION BY bucket) AS bucket_total
FROM m
"""

INCIDENT_PROXY_AGREEMENT_SQL = _LATEST + """
, p AS (SELECT report_year, year(""" + _MONTH.format(c="report_submission_date") + """) AS sy FROM latest),
g AS (SELECT count(*) FILTER (WHERE report_year IS NOT NULL AND sy IS NOT NULL AND sy = report_year) AS matches,
             count(*) FILTER (WHERE report_year IS NOT NULL AND sy IS NOT NULL AND sy <> report_year) AS mismatches
      FROM p)
SELECT matches, mismatches, CAST(round_even(100.0 * mismatches / nullif(matches, 0), 0) AS BIGINT) AS ratio FROM g
"""

INCIDENT_DUPLICATE_REPORT_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS duplicate_rows,
       count(DISTINCT report_id) AS distinct_report_ids,
       count(report_id) = count(*) AND count(DISTINCT report_id) = count(*) AS report_id_unique
FROM incidents
"""

INCIDENT_MAKE_SEVERITY_SQL = _LATEST + """
, g AS (SELECT make, highest_injury_severity, count(*) AS reports FROM latest GROUP BY 1, 2)
SELECT make, highest_injury_severity, reports,
       round_even(100.0 * reports / sum(reports) OVER (PARTITION BY make), 2) AS share
FROM g
"""

_ALL = [c for c, _ in INCIDENT_SCHEMA]
_TEXT = [c for c, t in INCIDENT_SCHEMA if t == "string"]
INCIDENT_SPARSE_COLUMNS_SQL = D.sparsest_columns_sql("incidents", _ALL, SPARSE_K)
INCIDENT_REDACTED_COLUMNS_SQL = D.redacted_columns_sql("incidents", _TEXT, REDACTION_MARKER)
INCIDENT_BLANK_PROFILE_SQL = D.blank_profile_sql("incidents", _TEXT, MIN_BLANKS)
INCIDENT_BLANK_DROPS_SQL = D.blank_drops_sql("incidents", _TEXT, MIN_BLANKS)
INCIDENT_SCHEMA_REPORT_SQL = D.schema_report_sql("incidents", INCIDENT_SCHEMA)
