"""Trip layers, folder audits, zone lookups and transcoding."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, duck
from quarry.functions.dates import minutes_between
from quarry.plans import taxi as X
from quarry.session import new_workspace

CASES = [
    ("trips_silver", X.TRIPS_SILVER_SQL, 9),
    ("trips_gold_daily", X.TRIPS_GOLD_DAILY_SQL, 9),
    ("trips_by_route", X.TRIPS_BY_ROUTE_SQL, 9),
    ("trips_by_passengers", X.TRIPS_BY_PASSENGERS_SQL, 9),
    ("trip_counts_by_folder", X.TRIP_COUNTS_BY_FOLDER_SQL, 9),
    ("trips_folder_violations", X.TRIPS_FOLDER_VIOLATIONS_SQL, 9),
    ("zone_max_lengths", X.ZONE_MAX_LENGTHS_SQL, 9),
    ("taxi_zone_silver", X.TAXI_ZONE_SILVER_SQL, 9),
    ("trips_transcode", X.TRIPS_TRANSCODE_SQL, 9),
    ("zone_name_lookup", X.ZONE_NAME_LOOKUP_SQL, 9),
    ("trips_hourly_profile", X.TRIPS_HOURLY_PROFILE_SQL, 9),
]


@pytest.mark.parametrize("name,sql,digits", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, digits, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(X, name)(spark, root), duck(root, sql), digits=digits)


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 10, 0, 59), dt.datetime(2020, 1, 1, 10, 1, 1)),
         (dt.datetime(2020, 1, 1, 10, 0, 1), dt.datetime(2020, 1, 1, 10, 0, 59)),
         (dt.datetime(2020, 1, 1, 10, 5, 0), dt.datetime(2020, 1, 1, 10, 3, 30))],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, 0, -2]


def test_silver_replaces_only_loaded_months(spark, sf01):
    trips = spark.read.parquet(f"{sf01}/trips.parquet")
    path = f"{new_workspace(spark, 't_silver')}/silver"
    X.trips_silver_job(trips, path, view=None)
    keep = sorted(os.listdir(f"{path}/year=2021/month=06"))
    X.trips_silver_job(trips, path, [("2020", "01")], view=None)
    assert sorted(os.listdir(f"{path}/year=2021/month=06")) == keep
    assert spark.read.parquet(path).count() == trips.count()
