"""Streaming jobs: batch equivalence, restart from the checkpoint, replayed batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.plans import racing as R
from quarry.plans import taxi as X
from quarry.streaming.jobs import land_feed, stream_file_arrivals

LAPS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date FROM lap_times
"""


def test_results_stream_equals_batch_standings(spark, sf01):
    load = R.RacingLoad(spark, sf01, "t_stream_results")
    got = R.stream_results_job(load, drops_per_batch=4)
    assert_same_rows(got, duck(sf01, R.DRIVER_STANDINGS_SQL))
    # a restart from the same checkpoint finds nothing new and changes nothing
    again = R.stream_results_job(load, drops_per_batch=4)
    assert_same_rows(again, duck(sf01, R.DRIVER_STANDINGS_SQL))
    # replaying a batch (as foreachBatch may after a failure) changes nothing
    handler = R.results_stream_handler(load, spark.read.parquet(load.path("races")),
                                       spark.read.parquet(load.path("drivers")), spark.read.parquet(load.path("teams")))
    first = load.raw("race_results").filter(F.col("file_date") == R.latest_drop(load.raw("race_results")))
    handler(first, 0)
    assert_same_rows(spark.read.parquet(load.path("driver_standings")).select(*got.columns),
                     duck(sf01, R.DRIVER_STANDINGS_SQL))


def test_results_of_unknown_races_are_kept_without_standings(spark, sf01):
    load = R.RacingLoad(spark, sf01, "t_stream_unknown")
    feed = load.raw("race_results")
    handler = R.results_stream_handler(load, load.races(), load.drivers(), load.teams())
    handler(feed.limit(0), 0)
    assert not os.path.exists(load.path("results"))
    handler(feed.limit(3).withColumn("raceId", F.lit(-1).cast(feed.schema["raceId"].dataType)), 1)  # a made-up race
    assert spark.read.parquet(load.path("results")).filter("race_id = -1").count() > 0
    assert not os.path.exists(load.path("driver_standings"))
    handler(feed, 2)
    assert_same_rows(spark.read.parquet(load.path("driver_standings")).select(
        "race_year", "driver_id", "driver_name", "total_points", "number_wins", "rank"), duck(sf01, R.DRIVER_STANDINGS_SQL))


def test_lap_arrivals_once_each(spark, sf01):
    got = R.stream_lap_arrivals(spark, sf01)
    assert_same_rows(got.drop("ingestion_date"), duck(sf01, LAPS_SQL))


def test_lap_arrivals_restart_new_and_empty_files(spark, sf01):
    load = R.RacingLoad(spark, sf01, "t_stream_laps")
    laps = load.raw("lap_times")
    landing, sink, ckpt = load.path("landing"), load.path("sink"), load.path("ckpt")
    drops = sorted(r.file_date for r in laps.select("file_date").distinct().collect())
    early, late = drops[: len(drops) // 2], drops[len(drops) // 2:]
    land_feed(laps.filter(F.col("file_date").isin(*early)), f"{landing}/a")
    stream_file_arrivals(spark, f"{landing}/*", laps.schema, sink, ckpt)
    n1 = spark.read.parquet(sink).count()
    stream_file_arrivals(spark, f"{landing}/*", laps.schema, sink, ckpt)
    assert spark.read.parquet(sink).count() == n1
    land_feed(laps.filter(F.col("file_date").isin(*late)), f"{landing}/b")
    laps.limit(0).write.parquet(f"{landing}/c")  # an empty file arrives too
    stream_file_arrivals(spark, f"{landing}/*", laps.schema, sink, ckpt)
    assert spark.read.parquet(sink).count() == laps.count()


def test_trip_daily_windows_match_sql(spark, sf01):
    assert_same_rows(X.stream_trip_daily_windows(spark, sf01), duck(sf01, X.STREAM_TRIP_DAILY_WINDOWS_SQL))


def test_trip_daily_windows_restart(spark, sf01):
    from quarry.session import new_workspace
    ws = new_workspace(spark, "t_windows")
    trips = spark.read.parquet(os.path.join(sf01, "trips.parquet"))
    land_feed(trips.filter("month <= '06'"), f"{ws}/landing", ["year", "month"])
    X.trips_daily_windows_job(spark, f"{ws}/landing", trips.schema, f"{ws}/out", f"{ws}/ckpt", max_files=3)
    land_feed(trips.filter("month > '06'"), f"{ws}/landing", ["year", "month"], mode="append")
    got = X.trips_daily_windows_job(spark, f"{ws}/landing", trips.schema, f"{ws}/out", f"{ws}/ckpt", max_files=3)
    assert_same_rows(got, duck(sf01, X.STREAM_TRIP_DAILY_WINDOWS_SQL))
