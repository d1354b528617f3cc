"""Racing pipelines: processed tables, incremental loads, presentation, standings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.plans import racing as R
from quarry.session import new_workspace
from quarry.sources import tables as T


SQL_CASES = [
    ("driver_standings", R.DRIVER_STANDINGS_SQL),
    ("team_standings", R.TEAM_STANDINGS_SQL),
    ("driver_season_laps", R.DRIVER_SEASON_LAPS_SQL),
    ("lap_result_reconciliation", R.LAP_RESULT_RECONCILIATION_SQL),
    ("weekly_drop_windows", R.WEEKLY_DROP_WINDOWS_SQL),
    ("fastest_lap_per_race", R.FASTEST_LAP_PER_RACE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(R, name)(spark, root), duck(root, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_calculated_results_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = R.calculated_race_results(spark, root)
    got = got.withColumn("was_updated", F.col("updated_date").isNotNull())
    assert got.filter(F.col("created_date").isNull()).count() == 0
    assert_same_rows(got.drop("created_date", "updated_date"), duck(root, R.CALCULATED_RACE_RESULTS_SQL))


def test_dominant_drivers_lowered_threshold(spark, sf01):
    load = R.RacingLoad(spark, sf01, "t_dominant")
    calc = R.calculated_race_results_job(load)
    ranked = R.dominant(calc, 3)
    assert_same_rows(ranked, duck(sf01, R.dominant_drivers_sql(3)))
    assert_same_rows(R.dominant_by_year(calc, ranked), duck(sf01, R.dominant_drivers_by_year_sql(3)))


def test_races_timestamp_and_nulls(spark):
    races = spark.createDataFrame(
        [(1, 2020, 1, 3, "A", dt.date(2020, 3, 1), "13:10:00", "u"),
         (2, 2020, 2, 3, "B", dt.date(2020, 3, 8), "\\N", "u"),
         (3, 2020, 3, 3, "C", dt.date(2020, 3, 15), "25:00:00", "u"),
         (4, 2020, 4, 3, "D", dt.date(2020, 3, 22), None, "u")],
        "raceId long, year int, round int, circuitId int, name string, date date, time string, url string")
    out = {r.race_id: r.race_timestamp for r in R.processed_races(races, "2021-01-01").collect()}
    assert out[1] == dt.datetime(2020, 3, 1, 13, 10)
    assert out[2] is None and out[3] is None and out[4] is None


def _results(spark, rows):
    schema = ("resultId long, raceId long, driverId long, constructorId long, grid int, position int, "
              "positionText string, positionOrder int, points double, laps int, time string, milliseconds int, "
              "fastestLap int, rank int, fastestLapTime string, fastestLapSpeed float, statusId int, file_date string")
    full = [(rid, race, drv, 1, 1, pos, str(pos), pos, pts, 50, "\\N", None, None, None, None, None, 1, fd)
            for rid, race, drv, pos, pts, fd in rows]
    return spark.createDataFrame(full, schema)


def test_results_upsert_replay_and_corrections(spark):
    ws = new_workspace(spark, "t_upsert")
    path = f"{ws}/results"
    feed = _results(spark, [
        (1, 10, 100, 1, 25.0, "2021-03-21"),
        (2, 10, 101, 2, 18.0, "2021-03-21"),
        (3, 10, 101, 2, 18.0, "2021-03-21"),   # same race and driver again under another id
        (2, 10, 101, 2, 18.0, "2021-03-21"),   # exact copy
        (4, 11, 100, 1, 25.0, "2021-03-28"),
        (1, 10, 100, 1, 12.5, "2021-04-18"),   # correction of result 1 in a later drop
    ])
    drops = ["2021-03-21", "2021-03-28", "2021-04-18"]
    for d in drops:
        assert R.ingest_results_job(feed, path, f"{ws}/stage", [d])
    one_by_one = sorted((r.result_id, r.points) for r in spark.read.parquet(path).collect())
    assert one_by_one == [(1, 12.5), (2, 18.0), (4, 25.0)]
    race_11_files = sorted(os.listdir(f"{path}/race_id=11"))
    # replaying an old drop leaves the table unchanged, and untouched partitions keep their files
    assert R.ingest_results_job(feed, path, f"{ws}/stage", ["2021-03-21"])
    assert sorted((r.result_id, r.points) for r in spark.read.parquet(path).collect()) == one_by_one
    assert sorted(os.listdir(f"{path}/race_id=11")) == race_11_files
    # a missing drop is a no-op
    assert not R.ingest_results_job(feed, path, f"{ws}/stage", ["2030-01-01"])
    # all drops at once give the same table
    path2 = f"{ws}/results_batch"
    R.ingest_results_job(feed, path2, f"{ws}/stage2")
    assert sorted((r.result_id, r.points) for r in spark.read.parquet(path2).collect()) == one_by_one


def test_standings_tie_ranks_fewer_wins_first(spark):
    rows = spark.createDataFrame(
        [Row(race_year=2021, driver_id=1, driver_name="a", points=25.0, position=1),
         Row(race_year=2021, driver_id=1, driver_name="a", points=0.0, position=11),
         Row(race_year=2021, driver_id=2, driver_name="b", points=18.0, position=2),
         Row(race_year=2021, driver_id=2, driver_name="b", points=7.0, position=4),
         Row(race_year=2021, driver_id=3, driver_name="c", points=10.0, position=5),
         Row(race_year=2021, driver_id=4, driver_name="d", points=10.0, position=5)])
    out = {r.driver_id: r.rank for r in R.driver_standings_rows(rows).collect()}
    assert out == {2: 1, 1: 2, 3: 3, 4: 3}


def test_audited_merge_sets_dates(spark):
    now = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")
    target = spark.createDataFrame(
        [(1, 1, "x", 5, None, None)], "k long, r long, name string, pos int, created_date timestamp, "
                                      "updated_date timestamp").withColumn("created_date", now)
    src = spark.createDataFrame([(1, 1, "y", 3), (2, 1, "z", 4)], "k long, r long, name string, pos int")
    out = {r.k: r for r in T.merge_audited(target, src, ["k", "r"], ["pos"], now).collect()}
    assert out[1].pos == 3 and out[1].name == "x" and out[1].updated_date is not None
    assert out[2].pos == 4 and out[2].updated_date is None and out[2].created_date is not None


INGEST_CASES = [
    ("ingest_races", R.INGEST_RACES_SQL, ("ingestion_date",)),
    ("ingest_racers", R.INGEST_RACERS_SQL, ("ingestion_date",)),
    ("ingest_teams", R.INGEST_TEAMS_SQL, ("ingestion_date",)),
    ("ingest_results", R.INGEST_RESULTS_SQL, ("ingestion_date",)),
    ("ingest_lap_times", R.INGEST_LAP_TIMES_SQL, ("ingestion_date",)),
    ("race_results_presentation", R.RACE_RESULTS_PRESENTATION_SQL, ("created_date",)),
]


@pytest.mark.parametrize("name,sql,ignore", INGEST_CASES, ids=[c[0] for c in INGEST_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_processed_tables_match_sql(spark, name, sql, ignore, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(R, name)(spark, root)
    assert got.filter(F.col(ignore[0]).isNull()).count() == 0
    assert_same_rows(got, duck(root, sql), ignore=ignore)


def test_absent_team_drop_is_a_no_op(spark, sf01):
    ws = new_workspace(spark, "t_teams")
    teams = spark.read.parquet(f"{sf01}/teams.parquet")
    first = R.ingest_teams_job(teams, f"{ws}/teams", R.latest_drop(teams))
    n = first.count()
    assert R.ingest_teams_job(teams, f"{ws}/teams", "1999-01-01") is None
    assert spark.read.parquet(f"{ws}/teams").count() == n
