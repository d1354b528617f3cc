"""Health indicator feeds: country lookups, indicator splits and pivots,
weekly bounds, population by age, and the raw-layer ingest of listed feeds.

Feed rows that were loaded twice differ only in their load columns, so they
are collapsed on every other column first.  The country lookup takes at most
one row per name (the smallest three-letter code), so it never multiplies the
feed's rows; the lookup is a fixed table of a few dozen rows and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import iso_week_monday, normalise_year_week, to_local_time, year_week_key
from quarry.functions.parse import parse_flagged_decimal
from quarry.functions.text import has_token, split_field
from quarry.operators.relational import conditional_split, dedupe_by_key, pivot_sum
from quarry.session import new_workspace, read_table
from quarry.sources import tables as T

LOAD_COLUMNS = ["load_id", "load_time"]
LOCAL_ZONE = "America/Los_Angeles"
CASE_INDICATORS = {"confirmed": "cases_confirmed_count", "deaths": "cases_deaths_count"}
DAILY_INDICATORS = {"Daily hospital occupancy": "daily_hospital_occupancy",
                    "Daily ICU occupancy": "daily_icu_occupancy"}
WEEKLY_INDICATORS = {"Weekly new hospital admissions per 100k": "weekly_hospital_admissions_per_100k",
                     "Weekly new ICU admissions per 100k": "weekly_icu_admissions_per_100k"}
# Age bands kept from the population file, as coded there.
AGE_BANDS = ["Y15-24", "Y25-49", "Y50-64", "Y65-79", "Y80-MAX"]


def distinct_loads(df: DataFrame) -> DataFrame:
    """Collapse rows equal in everything but their load columns."""
    return df.drop(*[c for c in LOAD_COLUMNS if c in df.columns]).distinct()


def country_lookup(countries: DataFrame) -> DataFrame:
    """At most one lookup row per country name: the smallest three-letter code."""
    one = dedupe_by_key(countries.filter(F.col("country").isNotNull()), ["country"],
                        [F.col("country_code_3_digit").asc_nulls_last(), F.col("country_code_2_digit").asc_nulls_last()])
    return one.select(F.col("country").alias("__lk_country"), F.col("country_code_2_digit").alias("lk_code_2"),
                      F.col("country_code_3_digit").alias("lk_code_3"), F.col("population").alias("lk_population"))


def with_lookup(df: DataFrame, countries: DataFrame) -> DataFrame:
    lk = country_lookup(countries)
    return df.join(lk, df["country"] == lk["__lk_country"], "left").drop("__lk_country")


def cases_rows(cases: DataFrame, countries: DataFrame, now: Column | None = None) -> DataFrame:
    """European daily cases and deaths per country: filter, lookup, pivot, prefixed names."""
    c = distinct_loads(cases.filter((F.col("continent") == "Europe") & F.col("country_code").isNotNull()))
    j = with_lookup(c, countries)
    keys = ["country", "country_code", "continent", "population", "date"]
    aggs = [F.sum(F.when(F.col("indicator") == k, F.col("daily_count"))).cast("bigint").alias(v)
            for k, v in CASE_INDICATORS.items()]
    g = j.groupBy(*keys).agg(F.max("lk_code_2").alias("lk_code_2"), *aggs)
    clock = now if now is not None else F.current_timestamp()
    return g.select(F.col("country").alias("cases_country"), F.col("lk_code_2").alias("cases_country_code_2_digit"),
                    F.col("country_code").alias("cases_country_code_3_digit"),
                    F.col("continent").alias("cases_continent"), F.col("population").alias("cases_population"),
                    F.col("date").alias("cases_reported_date"), *CASE_INDICATORS.values(),
                    to_local_time(clock, LOCAL_ZONE).alias("process_time"))


def cases_and_deaths(spark: SparkSession, root: str) -> DataFrame:
    """European cases and deaths pivoted per country and day, written as a full refresh."""
    path = f"{new_workspace(spark, 'cases_and_deaths')}/processed/cases_deaths"
    rows = cases_rows(read_table(spark, root, "case_reports"), read_table(spark, root, "countries"))
    return T.overwrite_table(rows, path)


def indicator_branches(admissions: DataFrame) -> DataFrame:
    """Each row tagged ``weekly`` or ``daily`` by a whole word of its indicator
    (first match wins); rows with neither are dropped."""
    return conditional_split(admissions, [("weekly", has_token(F.col("indicator"), "Weekly")),
                                          ("daily", has_token(F.col("indicator"), "Daily"))])


def hospital_indicator_split(spark: SparkSession, root: str) -> DataFrame:
    """Rows routed to the weekly and daily branches, counted per indicator."""
    b = indicator_branches(read_table(spark, root, "hospital_admissions"))
    return b.groupBy("branch", "indicator").agg(F.count(F.lit(1)).alias("rows"))


DAILY_SCHEMA = ("country string, country_code_2_digit string, country_code_3_digit string, population int, "
                "reported_date date, source string, daily_hospital_occupancy double, daily_icu_occupancy double")
WEEKLY_SCHEMA = ("country string, country_code_2_digit string, country_code_3_digit string, population int, "
                 "year_week string, source string, weekly_hospital_admissions_per_100k double, "
                 "weekly_icu_admissions_per_100k double, week_start_date date, week_end_date date")


def daily_rows(admissions: DataFrame, countries: DataFrame) -> DataFrame:
    d = distinct_loads(admissions.filter(has_token(F.col("indicator"), "Daily")))
    j = with_lookup(d, countries)
    g = j.groupBy("country", F.col("date").alias("reported_date"), "source").agg(
        F.max("lk_code_2").alias("country_code_2_digit"), F.max("lk_code_3").alias("country_code_3_digit"),
        F.max("lk_population").alias("population"),
        *[F.sum(F.when(F.col("indicator") == k, F.col("value"))).alias(v) for k, v in DAILY_INDICATORS.items()])
    return g.select("country", "country_code_2_digit", "country_code_3_digit", "population", "reported_date",
                    "source", *DAILY_INDICATORS.values())


def weekly_rows(admissions: DataFrame, countries: DataFrame) -> DataFrame:
    w = admissions.filter(has_token(F.col("indicator"), "Weekly"))
    w = distinct_loads(w.withColumn("year_week", normalise_year_week("year_week")))
    j = with_lookup(w, countries)
    g = j.groupBy("country", "year_week", "source").agg(
        F.max("lk_code_2").alias("country_code_2_digit"), F.max("lk_code_3").alias("country_code_3_digit"),
        F.max("lk_population").alias("population"),
        *[F.sum(F.when(F.col("indicator") == k, F.col("value"))).alias(v) for k, v in WEEKLY_INDICATORS.items()])
    monday = iso_week_monday("year_week")
    return g.select("country", "country_code_2_digit", "country_code_3_digit", "population", "year_week", "source",
                    *WEEKLY_INDICATORS.values(), monday.alias("week_start_date"),
                    F.date_add(monday, 6).alias("week_end_date"))


def export_sorted(df: DataFrame, path: str, order: list[str], schema: str) -> DataFrame:
    """Write delimited text with a header, globally sorted (range-partitioned
    files in order); returns the export as read back with its types."""
    T.write_delimited(df.orderBy(*order), path, sep=",", header=True)
    return df.sparkSession.read.schema(schema).option("header", True).csv(path)


def hospital_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily hospital indicators pivoted per country, date and source; exported as CSV."""
    rows = daily_rows(read_table(spark, root, "hospital_admissions"), read_table(spark, root, "countries"))
    path = f"{new_workspace(spark, 'hospital_daily')}/processed/hospital_admissions_daily"
    return export_sorted(rows, path, ["reported_date", "country"], DAILY_SCHEMA)


def hospital_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly hospital indicators pivoted per country, ISO week and source, with week bounds."""
    rows = weekly_rows(read_table(spark, root, "hospital_admissions"), read_table(spark, root, "countries"))
    path = f"{new_workspace(spark, 'hospital_weekly')}/processed/hospital_admissions_weekly"
    return export_sorted(rows, path, ["year_week", "country"], WEEKLY_SCHEMA)


def week_report(cases: DataFrame, hospital: DataFrame) -> DataFrame:
    """Cases, deaths and admissions of each country and ISO week that either feed has.

    ``cases`` holds the daily rows of ``cases_rows``, ``hospital`` the weekly rows of
    ``weekly_rows``.  A figure that nobody reported is NULL, never 0.
    """
    day = F.col("cases_reported_date")
    thursday = F.date_add(day, 3 - F.weekday(day))
    weeks = cases.groupBy(F.col("cases_country").alias("country"), year_week_key(F.year(thursday), F.weekofyear(day)).alias("year_week")).agg(
        F.sum("cases_confirmed_count").alias("confirmed_count"), F.sum("cases_deaths_count").alias("deaths_count"))
    rates = hospital.groupBy("country", "year_week").agg(
        F.avg("weekly_hospital_admissions_per_100k").alias("hospital_admissions_per_100k"),
        F.avg("weekly_icu_admissions_per_100k").alias("icu_admissions_per_100k"))
    return weeks.join(rates, ["country", "year_week"], "full")


def country_week_report(spark: SparkSession, root: str) -> DataFrame:
    """Cases and deaths beside hospital and intensive-care admissions, per country and week; written as a full refresh."""
    cases, hospital, countries = (read_table(spark, root, t) for t in ("case_reports", "hospital_admissions", "countries"))
    path = f"{new_workspace(spark, 'country_week_report')}/processed/country_weeks"
    return T.overwrite_table(week_report(cases_rows(cases, countries), weekly_rows(hospital, countries)), path)


def rate_rows(cases: DataFrame, days: int = 14) -> DataFrame:
    """Cases and deaths per 100,000 people over the last ``days`` days, and how cases compare with as many days before.

    A sum is NULL without a count, or if its days begin before the country's first
    one; corrections count as they are.
    """
    country = ["country", "country_code_3_digit"]
    daily = cases.groupBy(F.col("cases_country").alias("country"), F.col("cases_country_code_3_digit").alias("country_code_3_digit"),
                          F.col("cases_reported_date").alias("reported_date")).agg(
        F.sum("cases_confirmed_count").alias("cases"), F.sum("cases_deaths_count").alias("deaths"), F.max("cases_population").alias("population"))
    daily = daily.withColumn("__day", F.unix_date("reported_date"))
    place = Window.partitionBy(*country).orderBy("__day")
    first = F.min("__day").over(Window.partitionBy(*country))

    def over(column: str, back: int) -> Column:
        known = F.col("__day") - back - days + 1 >= first
        return F.when(known, F.sum(column).over(place.rangeBetween(-back - days + 1, -back)))

    def rate(column: str) -> Column:
        return F.try_divide(over(column, 0) * F.lit(100000.0), F.col("population").cast("double"))

    before = over("cases", days)
    return daily.select(*country, "reported_date", rate("cases").alias("cases_per_100k"), rate("deaths").alias("deaths_per_100k"),
                        F.when(before > 0, over("cases", 0) / before).alias("cases_change"))


def case_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-day rates of cases and deaths for each country and day, and whether cases are rising."""
    return rate_rows(cases_rows(read_table(spark, root, "case_reports"), read_table(spark, root, "countries")))


# --------------------------------------------------------------------------- jobs over prepared feeds


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar dimension, one row per day: ISO year and week and the ``YYYY-Www`` key."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    iso_year = F.year(F.date_add("date", 3 - ((F.dayofweek("date") + 5) % 7)))
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), F.date_format("date", "EEEE").alias("day_name"),
                       F.weekofyear("date").alias("week_of_year"),
                       year_week_key(iso_year, F.weekofyear("date")).alias("year_week"))


def week_bounds(cal: DataFrame) -> DataFrame:
    """First and last calendar date of each ``YYYY-Www`` key."""
    return cal.groupBy("year_week").agg(F.min("date").alias("week_start_date"), F.max("date").alias("week_end_date"))


def weekly_testing_job(testing: DataFrame, countries: DataFrame, cal: DataFrame) -> DataFrame:
    """Testing figures with week bounds (left join) and countries by two-letter code (inner)."""
    t = testing.withColumn("year_week", normalise_year_week("year_week"))
    b = week_bounds(cal)
    c = countries.select(F.col("country_code_2_digit").alias("country_code"),
                         F.col("country_code_3_digit"), F.col("country").alias("lookup_country"))
    c = dedupe_by_key(c.filter(F.col("country_code").isNotNull()), ["country_code"],
                      [F.col("country_code_3_digit").asc_nulls_last()])
    j = t.join(b, "year_week", "left").join(c, "country_code", "inner")
    return j.select("country", "country_code", "country_code_3_digit", "population", "new_cases", "tests_done",
                    "testing_rate", "positivity_rate", "testing_data_source", "year_week", "week_start_date",
                    "week_end_date")


def population_by_age_job(raw: DataFrame, countries: DataFrame, code_col: str = "indic_de,geo\\time",
                          value_col: str = "2019 ", bands=AGE_BANDS) -> DataFrame:
    """Population shares by age band per country.

    The first column holds ``PC_<band>,<geo>``; regions with codes other than
    two letters are left out; the ``2019`` share loses its footnote letters and
    becomes a decimal; bands are pivoted (only the listed ones) and countries
    joined on the two-letter code.
    """
    code = F.col(f"`{code_col}`")
    band = F.regexp_replace(split_field(code, ",", 0), "^PC_", "")
    geo = split_field(code, ",", 1)
    rows = raw.select(band.alias("age_group"), geo.alias("country_code"),
                      parse_flagged_decimal(F.col(f"`{value_col}`")).alias("percentage"))
    rows = rows.filter(F.length("country_code") == 2)
    wide = pivot_sum(rows, ["country_code"], "age_group", {b: f"age_group_{b.replace('-', '_').lower()}" for b in bands},
                     "percentage")
    c = dedupe_by_key(countries.filter(F.col("country_code_2_digit").isNotNull()), ["country_code_2_digit"],
                      [F.col("country_code_3_digit").asc_nulls_last()])
    j = wide.join(c.select(F.col("country_code_2_digit").alias("country_code"), "country",
                           "country_code_3_digit", "population"), "country_code")
    return j.select("country", "country_code", "country_code_3_digit", "population",
                    *[f"age_group_{b.replace('-', '_').lower()}" for b in bands])


def ingest_manifest(spark: SparkSession, manifest: list[dict], raw_root: str, load_id: str,
                    now: dt.datetime | None = None) -> DataFrame:
    """Copy each listed source to its sink in the raw layer, stamping load id and time.

    ``manifest`` entries hold ``source`` (path), ``format``, ``sink`` (name) and
    optional reader ``options``.  Returns one status row per entry.
    """
    status = None
    clock = T.clock(now)
    for entry in manifest:
        src = spark.read.format(entry.get("format", "csv")).options(**entry.get("options", {})).load(entry["source"])
        out = f"{raw_root.rstrip('/')}/{entry['sink']}"
        src.withColumns({"load_id": F.lit(load_id), "load_time": clock}).write.mode("overwrite").parquet(out)
        written = spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(entry["sink"]).alias("sink"), F.lit(entry["source"]).alias("source"), F.lit(out).alias("path"),
            F.lit(load_id).alias("load_id"), "rows")
        status = written if status is None else status.unionByName(written)
    return status


def validate_files(spark: SparkSession, paths: list[str], n_columns: int = 13, min_bytes: int = 1024,
                   sep: str = "\t") -> DataFrame:
    """Status per candidate file (or folder of part files): exists, size and
    header width; ``ok`` only for files of at least ``min_bytes`` whose header
    has exactly ``n_columns`` fields.

    Sizes come from one ``binaryFile`` listing with the content column pruned
    (no file body is read); each header is read by a schema-only CSV read,
    which opens just the first line (compressed files included).  The list of
    candidates is a short, bounded manifest.
    """
    present = [p for p in paths if T.path_exists(spark, p)]
    absent = [(p, False, None, None, False) for p in paths if p not in present]
    schema = "source string, exists boolean, length bigint, columns int, ok boolean"
    status = spark.createDataFrame(absent, schema)
    if not present:
        return status
    for p in present:
        width = len(spark.read.option("sep", sep).option("header", True).csv(p).columns)
        files = (spark.read.format("binaryFile").load(p)
                 .select(F.col("path").alias("source"), F.lit(True).alias("exists"), "length",
                         F.lit(width).alias("columns"),
                         ((F.col("length") >= min_bytes) & F.lit(width == n_columns)).alias("ok")))
        status = status.unionByName(files)
    return status


# --------------------------------------------------------------------------- DuckDB statements of the same results

_LOOKUP = """
lk AS (SELECT country AS lk_country, country_code_2_digit AS lk_code_2, country_code_3_digit AS lk_code_3,
              population AS lk_population FROM (
         SELECT *, row_number() OVER (PARTITION BY country ORDER BY country_code_3_digit ASC NULLS LAST,
                                      country_code_2_digit ASC NULLS LAST) AS rn
         FROM countries WHERE country IS NOT NULL) WHERE rn = 1)
"""

CASES_AND_DEATHS_SQL = "WITH " + _LOOKUP + """,
c AS (SELECT DISTINCT country, country_code, continent, population, indicator, daily_count, date, rate_14_day, source
      FROM case_reports WHERE continent = 'Europe' AND country_code IS NOT NULL)
SELECT c.country AS cases_country, max(lk_code_2) AS cases_country_code_2_digit,
       c.country_code AS cases_country_code_3_digit, c.continent AS cases_continent, c.population AS cases_population,
       c.date AS cases_reported_date,
       CAST(sum(daily_count) FILTER (WHERE indicator = 'confirmed') AS BIGINT) AS cases_confirmed_count,
       CAST(sum(daily_count) FILTER (WHERE indicator = 'deaths') AS BIGINT) AS cases_deaths_count
FROM c LEFT JOIN lk ON lk.lk_country = c.country
GROUP BY c.country, c.country_code, c.continent, c.population, c.date
"""

HOSPITAL_INDICATOR_SPLIT_SQL = """
SELECT CASE WHEN list_contains(string_split(indicator, ' '), 'Weekly') THEN 'weekly' ELSE 'daily' END AS branch,
       indicator, count(*) AS rows
FROM hospital_admissions
WHERE list_contains(string_split(indicator, ' '), 'Weekly') OR list_contains(string_split(indicator, ' '), 'Daily')
GROUP BY 1, 2
"""

HOSPITAL_DAILY_SQL = "WITH " + _LOOKUP + """,
d AS (SELECT DISTINCT country, indicator, date, year_week, value, source, url FROM hospital_admissions
      WHERE list_contains(string_split(indicator, ' '), 'Daily'))
SELECT country, max(lk_code_2) AS country_code_2_digit, max(lk_code_3) AS country_code_3_digit,
       max(lk_population) AS population, date AS reported_date, source,
       sum(value) FILTER (WHERE indicator = 'Daily hospital occupancy') AS daily_hospital_occupancy,
       sum(value) FILTER (WHERE indicator = 'Daily ICU occupancy') AS daily_icu_occupancy
FROM d LEFT JOIN lk ON lk.lk_country = d.country
GROUP BY country, date, source
"""

HOSPITAL_WEEKLY_SQL = "WITH " + _LOOKUP + """,
w0 AS (SELECT country, indicator, date, value, source, url,
              CASE WHEN regexp_matches(year_week, '^[0-9]{4}-W[0-9]{1,2}$')
                   THEN split_part(year_week, '-W', 1) || '-W' || lpad(split_part(year_week, '-W', 2), 2, '0')
                   ELSE year_week END AS year_week
       FROM hospital_admissions WHERE list_contains(string_split(indicator, ' '), 'Weekly')),
w AS (SELECT DISTINCT * FROM w0),
g AS (SELECT country, year_week, source, max(lk_code_2) AS country_code_2_digit,
             max(lk_code_3) AS country_code_3_digit, max(lk_population) AS population,
             sum(value) FILTER (WHERE indicator = 'Weekly new hospital admissions per 100k')
               AS weekly_hospital_admissions_per_100k,
             sum(value) FILTER (WHERE indicator = 'Weekly new ICU admissions per 100k') AS weekly_icu_admissions_per_100k
      FROM w LEFT JOIN lk ON lk.lk_country = w.country GROUP BY country, year_week, source),
m AS (SELECT *, make_date(CAST(split_part(year_week, '-W', 1) AS INT), 1, 4) AS jan4,
             CAST(split_part(year_week, '-W', 2) AS INT) AS wk FROM g)
SELECT country, country_code_2_digit, country_code_3_digit, population, year_week, source,
       weekly_hospital_admissions_per_100k, weekly_icu_admissions_per_100k,
       CAST(jan4 - INTERVAL (isodow(jan4) - 1) DAY + INTERVAL ((wk - 1) * 7) DAY AS DATE) AS week_start_date,
       CAST(jan4 - INTERVAL (isodow(jan4) - 1) DAY + INTERVAL ((wk - 1) * 7 + 6) DAY AS DATE) AS week_end_date
FROM m
"""
