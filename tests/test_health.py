"""Health feeds: lookups, splits, pivots and week bounds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.functions.dates import iso_week_monday, normalise_year_week
from quarry.plans import health as H

CASES = [
    ("cases_and_deaths", H.CASES_AND_DEATHS_SQL, ("process_time",)),
    ("hospital_indicator_split", H.HOSPITAL_INDICATOR_SPLIT_SQL, ()),
    ("hospital_daily", H.HOSPITAL_DAILY_SQL, ()),
    ("hospital_weekly", H.HOSPITAL_WEEKLY_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, ignore, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(H, name)(spark, root), duck(root, sql), ignore=ignore)


def test_iso_weeks(spark):
    df = spark.createDataFrame([("2020-W1",), ("2020-W05",), ("2021-W53",), ("2015-W53",), ("bad",)], "k string")
    out = df.select(normalise_year_week("k").alias("k"), iso_week_monday(normalise_year_week("k")).alias("m"))
    got = [(r.k, r.m) for r in out.collect()]
    assert got[0] == ("2020-W01", dt.date(2019, 12, 30))
    assert got[1] == ("2020-W05", dt.date(2020, 1, 27))
    assert got[3] == ("2015-W53", dt.date(2015, 12, 28))
    assert got[4] == ("bad", None)


def test_lookup_keeps_row_count(spark):
    feed = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), ("Z", 4)], "country string, v int")
    # two lookup rows for one name, and a name the feed lacks
    countries = spark.createDataFrame(
        [("A", "AA", "AAB", "Europe", 1), ("A", "AX", "AAA", "Europe", 2), ("B", None, "BBB", "Asia", 3)],
        "country string, country_code_2_digit string, country_code_3_digit string, continent string, population int")
    out = H.with_lookup(feed, countries)
    assert out.count() == 4
    codes = {r.v: r.lk_code_3 for r in out.collect()}
    assert codes == {1: "AAA", 2: "AAA", 3: "BBB", 4: None}


def test_split_first_branch_wins(spark):
    df = spark.createDataFrame([("Weekly Daily x",), ("Daily y",), ("weekly z",), ("Weekly-ish",)], "indicator string")
    got = {r.indicator: r.branch for r in H.indicator_branches(df).collect()}
    assert got == {"Weekly Daily x": "weekly", "Daily y": "daily"}
    assert df.filter(F.lit(True)).count() == 4
