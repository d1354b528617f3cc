"""Reports over listings, countries, races and trips: SQL statements, laws that tie them to other reports, stored views."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.plans import health, incidents, listing_features, racing, taxi
from quarry.session import new_workspace, read_table
from quarry.sources import tables as T


@pytest.mark.parametrize("report, sql", [
    (incidents.incident_revisions, incidents.INCIDENT_REVISIONS_SQL),
    (racing.race_stint_pace, racing.RACE_STINT_PACE_SQL),
    (taxi.trip_layer_audit, taxi.TRIP_LAYER_AUDIT_SQL),
])
def test_report_equals_its_statement(spark, sf01, report, sql):
    assert_same_rows(report(spark, sf01), duck(sf01, sql))


def test_layers_can_be_read_by_another_session(spark, sf01):
    audit = {(r.year, r.month): r for r in taxi.trip_layer_audit(spark, sf01).collect()}
    other = spark.newSession()
    silver = other.table("silver_trips")
    assert dict(silver.dtypes)["month"] == "string"
    assert {(r.year, r.month): r["count"] for r in silver.groupBy("year", "month").count().collect()} == {k: r.silver_trips for k, r in audit.items()}
    fares = {(r.year, r.month): r.f for r in other.table("gold_trips_daily").groupBy("year", "month").agg(F.sum("fare_amount").alias("f")).collect()}
    assert all(math.isclose(fares[k], r.gold_fare_amount) for k, r in audit.items())
    assert all(r.silver_trips == r.gold_trips + r.missing_codes + r.unknown_zone for r in audit.values())


def test_view_never_replaces_a_table_that_owns_its_files(spark):
    path = f"{new_workspace(spark, 'views')}/rows"
    spark.range(3).write.parquet(path)
    T.store_view(spark, "three_rows", path, "id BIGINT")
    T.store_view(spark, "three_rows", path, "id BIGINT", query="SELECT id + 1 AS id FROM {table}")
    assert sorted(r.id for r in spark.newSession().table("three_rows").collect()) == [1, 2, 3]


def test_gap_fills_leave_known_values(spark, sf01):
    raw = {r.id: r for r in read_table(spark, sf01, "listings").collect()}
    for r in listing_features.listing_gap_fills(spark, sf01).collect():
        before = raw[r.id]
        if before.bedrooms is not None and before.property_type != "Camper/RV":
            assert r.bedrooms == before.bedrooms
        assert r.beds == (1 if before.room_type == "Private room" else before.beds if before.beds is not None else r.beds)
        assert (r.first_review is None) == (before.first_review is None and before.last_review is not None)


def test_weekly_figures_add_up_to_the_daily_ones(spark, sf01):
    total = "sum(confirmed_count)", "sum(deaths_count)"
    daily = health.cases_and_deaths(spark, sf01).selectExpr("sum(cases_confirmed_count)", "sum(cases_deaths_count)").first()
    assert tuple(health.country_week_report(spark, sf01).selectExpr(*total).first()) == tuple(daily)


def test_case_rates_of_one_country(spark):
    # made-up counts: 30 days of 1, 2, ... cases among 1,000 people, one day missing, one without a count
    days = [d for d in range(30) if d != 20]
    rows = spark.createDataFrame([("A", "AAA", d, None if d == 5 else d + 1, None, 1000) for d in days], "c string, k string, d int, n long, m long, p int").select(
        F.col("c").alias("cases_country"), F.col("k").alias("cases_country_code_3_digit"), F.date_add(F.lit("2020-12-20").cast("date"), "d").alias("cases_reported_date"),
        F.col("n").alias("cases_confirmed_count"), F.col("m").alias("cases_deaths_count"), F.col("p").alias("cases_population"))
    got = health.rate_rows(rows).orderBy("reported_date").collect()
    count = {d: d + 1 for d in days if d != 5}
    for d, r in zip(days, got):
        now, before = (sum(count.get(x, 0) for x in range(d - back - 13, d - back + 1)) for back in (0, 14))
        assert r.cases_per_100k == (now * 100.0 if d >= 13 else None) and r.deaths_per_100k is None
        assert r.cases_change == (now / before if d >= 27 else None)


def test_season_grid_adds_up_to_the_standings(spark, sf01):
    grid = racing.season_results_grid(spark, sf01)
    points = {(r.race_year, r.driver_id): r for r in grid.collect()}
    standings = {(r.race_year, r.driver_id): r.total_points for r in racing.driver_standings(spark, sf01).collect()}
    assert {k: r.total_points for k, r in points.items()} == standings
    assert all(math.isclose(sum(r.points_by_race.values()), r.total_points) for r in points.values())
    season = max(y for y, _ in points)
    races = {name for (y, _), r in points.items() if y == season for name in r.points_by_race}
    assert set(racing.season_table(grid, season).columns) == {"race_year", "driver_id", "driver_name", "total_points"} | races
