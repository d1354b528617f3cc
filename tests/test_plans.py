"""Physical plans: filters and column pruning reach the scan, bounded lookups
are broadcast, and relational jobs run without Python evaluation."""

from __future__ import annotations

import pytest

from quarry.plans import health, incidents, racing, rentals, taxi


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_and_time_filters_reach_the_scan(spark, sf01):
    p = plan(taxi.trips_by_passengers(spark, sf01))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(lpep_pickup_datetime), EqualTo(year,2020)" in p
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,passenger_count:int,year:string,month:string>" in p


def test_zone_lookup_is_broadcast(spark, sf01):
    p = plan(taxi.gold_rows(taxi.silver_rows(spark.read.parquet(f"{sf01}/trips.parquet")),
                            spark.read.parquet(f"{sf01}/taxi_zones.parquet")))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_country_lookup_is_broadcast(spark, sf01):
    p = plan(health.daily_rows(spark.read.parquet(f"{sf01}/hospital_admissions.parquet"),
                               spark.read.parquet(f"{sf01}/countries.parquet")))
    assert "BroadcastHashJoin" in p


def test_survivor_selection_combines_before_the_shuffle(spark, sf01):
    p = plan(incidents.incident_latest_version(spark, sf01))
    assert "partial_min_by" in p and "Window" not in p


@pytest.mark.parametrize("make", [
    lambda s, r: rentals.host_revenue(s, r), lambda s, r: taxi.trips_folder_violations(s, r),
    lambda s, r: incidents.incident_counts(s, r), lambda s, r: racing.driver_season_laps(s, r),
    lambda s, r: health.hospital_indicator_split(s, r)])
def test_no_python_evaluation(spark, sf01, make):
    p = plan(make(spark, sf01))
    assert "EvalPython" not in p and "MapInPandas" not in p


def test_partial_aggregation_before_exchange(spark, sf01):
    p = plan(taxi.route_rows(spark.read.parquet(f"{sf01}/trips.parquet")))
    assert p.index("partial_count") > p.index("Exchange")  # the partial step sits below the exchange
