"""Incident profiling, cleaning and time-of-day counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.functions.dates import parse_month_year
from quarry.plans import incidents as I

CASES = [
    ("incident_latest_version", I.INCIDENT_LATEST_VERSION_SQL),
    ("incident_month_parse", I.INCIDENT_MONTH_PARSE_SQL),
    ("incident_counts", I.INCIDENT_COUNTS_SQL),
    ("incident_time_fill", I.INCIDENT_TIME_FILL_SQL),
    ("incident_half_hour_counts", I.INCIDENT_HALF_HOUR_COUNTS_SQL),
    ("incident_road_type_crosstab", I.INCIDENT_ROAD_TYPE_CROSSTAB_SQL),
    ("incident_proxy_agreement", I.INCIDENT_PROXY_AGREEMENT_SQL),
    ("incident_duplicate_report", I.INCIDENT_DUPLICATE_REPORT_SQL),
    ("incident_make_severity", I.INCIDENT_MAKE_SEVERITY_SQL),
    ("incident_sparse_columns", I.INCIDENT_SPARSE_COLUMNS_SQL),
    ("incident_redacted_columns", I.INCIDENT_REDACTED_COLUMNS_SQL),
    ("incident_blank_profile", I.INCIDENT_BLANK_PROFILE_SQL),
    ("incident_blank_drops", I.INCIDENT_BLANK_DROPS_SQL),
    ("incident_schema_report", I.INCIDENT_SCHEMA_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(I, name)(spark, root), duck(root, sql))


def test_month_year_pivot(spark):
    df = spark.createDataFrame([("Sep-21",), ("jan-69",), ("Dec-68",), ("Foo-21",), ("Sep21",), (None,)], "t string")
    got = [r.d for r in df.select(parse_month_year("t").cast("string").alias("d")).collect()]
    assert got == ["2021-09-01", "1969-01-01", "2068-12-01", None, None, None]


def test_profiles_on_small_frame(spark):
    # made-up report rows for the test: a redacted cell, blank cells, a tie on version
    rows = [("a", 1, " ", "[WITHHELD - PERSONALLY IDENTIFIABLE INFORMATION]", None, "10:00"),
            ("a", 2, " ", "x", None, " 11:15 "),
            ("a", 2, " ", "y", None, "09:00"),
            ("b", 1, " ", "z", None, None)]
    df = spark.createDataFrame(rows, "report_id string, report_version int, weather_unknown string, "
                                     "address string, agency string, incident_time string")
    from quarry.operators import profile as D
    red = {r.column_name: r.hits for r in D.redacted_columns(df, I.REDACTION_MARKER).collect()}
    assert red == {"address": 1}
    drops = {r.column_name: r.reason for r in D.blank_drops(df, 1).collect()}
    assert drops == {"weather_unknown": "all_blank"}
    latest = {r.report_id: r.address for r in I.latest_versions(df.withColumn("incident_date", F.lit("Sep-21"))
                                                                 .withColumn("make", F.lit("m"))).collect()}
    assert latest["a"] == "x"  # tie on version 2 broken by raw time text: " 11:15 " sorts before "09:00"
    filled = {r.report_id: (r.incident_time_filled, r.was_filled)
              for r in I.time_filled(df.filter("report_version = 1")).collect()}
    assert filled["b"] == ("10:00", True)
    sparse = [r.column_name for r in D.sparsest_columns(df, 1).collect()]
    assert sparse == ["agency"]


def _columns(root, table, text_only=False):
    d = duck(root, f"DESCRIBE {table}")
    return [r.column_name for r in d.itertuples() if not text_only or r.column_type == "VARCHAR"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profiles_match_sql(spark, folder):
    import os
    from quarry.operators import profile as D
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, text = _columns(root, "incidents"), _columns(root, "incidents", True)
    assert_same_rows(I.incident_sparse_columns(spark, root), duck(root, D.sparsest_columns_sql("incidents", cols, 7)))
    assert_same_rows(I.incident_redacted_columns(spark, root),
                     duck(root, D.redacted_columns_sql("incidents", text, I.REDACTION_MARKER)))
    assert_same_rows(I.incident_blank_profile(spark, root), duck(root, D.blank_profile_sql("incidents", text, 100)))
    from quarry.plans import listing_features as L
    assert_same_rows(L.listing_null_profile(spark, root),
                     duck(root, D.null_profile_sql("listings", _columns(root, "listings"))))
