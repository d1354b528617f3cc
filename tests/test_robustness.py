"""Results that must not depend on the size of numbers, odd names, blanks or how files are split."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from quarry.operators import stats as M
from quarry.operators.relational import crosstab_long
from quarry.plans import health as H
from quarry.plans import racing as R
from quarry.session import new_workspace
from quarry.sources.tables import write_delimited
from quarry.streaming.jobs import land_feed


def _numbers(spark):
    rows = [(float(i), 3e12 * i + 7, 149.95, float(i * i % 7), 1e9 * (i * 5 % 11) + 1e9) for i in range(40)]
    return spark.createDataFrame(rows, "x double, line double, constant double, other double, large double")


def test_correlations_do_not_depend_on_size(spark):
    df = _numbers(spark)
    r = {(x.col_a, x.col_b): x.r for x in M.corr_matrix(df, df.columns).collect()}
    assert math.isclose(r["line", "x"], 1.0, abs_tol=1e-12)
    assert all(v is None for k, v in r.items() if "constant" in k)
    assert M.corr_eigenvalues(df, ["x", "constant", "other"]).count() == 2
    fit = M.linear_fit(df, "line", ["x", "constant"]).orderBy("column_name").collect()
    assert fit[0].slope is None and math.isclose(fit[1].slope, 3e12, rel_tol=1e-12) and math.isclose(fit[1].r2, 1.0)


def test_variance_factors_of_columns_of_very_different_size(spark):
    factors = {r.column_name: r.vif for r in M.vif(_numbers(spark), ["other", "large"]).collect()}
    assert None not in factors.values() and math.isclose(factors["other"], factors["large"], rel_tol=1e-9)


def test_histogram_bins_hold_what_their_bounds_say(spark):
    df = spark.createDataFrame([(i * 0.1,) for i in range(0, 71)], "v double")
    for r in M.histogram(df, "v", 7).collect():
        inside = df.filter((F.col("v") >= r.lower) & ((F.col("v") < r.upper) | (F.lit(r.bin == 6)))).count()
        assert inside == r["count"]


def test_crosstab_takes_any_text_as_a_value(spark):
    kinds = ["St. Road", "Street", "street", "b"]
    df = spark.createDataFrame([(i % 2, k) for i, k in enumerate(kinds)] + [(2, None)], "b int, kind string")
    cells = {(r.b, r.kind): (r["count"], r.row_total) for r in crosstab_long(df, "b", "kind").collect()}
    assert len(cells) == 12 and cells[0, "St. Road"] == (1, 2) and cells[1, "b"] == (1, 2) and cells[2, "Street"] == (0, 0)


def test_delimited_export_keeps_blanks(spark):
    path = f"{new_workspace(spark, 'blanks')}/out"
    write_delimited(spark.createDataFrame([(" Italy ",), ("Italy",)], "country string"), path)
    assert {r.country for r in spark.read.option("header", True).csv(path).collect()} == {" Italy ", "Italy"}


def test_every_candidate_file_and_feed_is_reported(spark):
    ws = new_workspace(spark, "files")
    wide = spark.range(200).select(*[F.sha2(F.concat("id", F.lit(i)), 256).alias(f"c{i}") for i in range(13)])
    wide.coalesce(1).select(F.concat_ws("\t", *wide.columns).alias("value")).write.text(f"{ws}/population_tsv")
    assert [r.ok for r in H.validate_files(spark, [f"{ws}/population_tsv"]).collect()] == [True]
    spark.createDataFrame([], "a string").write.parquet(f"{ws}/empty")
    status = H.ingest_manifest(spark, [{"source": f"{ws}/empty", "format": "parquet", "sink": "empty"}], f"{ws}/raw", "load-1")
    assert [(r.sink, r.load_id, r.rows) for r in status.collect()] == [("empty", "load-1", 0)]


def test_a_drop_in_several_files_arrives_whole(spark, sf01):
    load = R.RacingLoad(spark, sf01, "split_drops")
    feed, landing = load.raw("race_results"), load.path("landing/race_results")
    for part in (0, 1):  # each drop in two files, the two results of a race and driver apart
        land_feed(feed.filter(F.pmod("resultId", F.lit(2)) == part), f"{landing}/drops", ["file_date"], "append")
    land_feed(feed.select("file_date", F.lit(True).alias("landed")).distinct(), f"{landing}/markers", ["file_date"])
    assert_same_rows(R.stream_results_job(load, drops_per_batch=16), duck(sf01, R.DRIVER_STANDINGS_SQL))


def test_marked_drops_are_read_whole_whatever_their_names(spark):
    landing, got = f"{new_workspace(spark, 'drop_names')}/landing", []
    feed = spark.createDataFrame([(1, "2024/01/01"), (2, "2024/01/01"), (3, "8 Jan: é"), (4, "later")], "id long, file_date string")
    R.land_drops(feed, landing)
    run = R.whole_drops(landing, feed.schema, lambda rows, _: got.extend(tuple(r) for r in rows.collect()))
    run(feed.filter("id in (1, 3)").select("file_date"), 0)
    run(spark.createDataFrame([("missing",), (None,)], "file_date string"), 1)
    assert sorted(got) == [tuple(r) for r in feed.filter("id < 4").collect()]


def test_pit_stops_and_qualifying(spark, sf01):
    assert_same_rows(R.pit_stop_summary(spark, sf01), duck(sf01, R.PIT_STOP_SUMMARY_SQL))
    assert_same_rows(R.qualifying_grid(spark, sf01), duck(sf01, R.QUALIFYING_GRID_SQL))
    rows = R.ingest_pit_stops(spark, sf01)
    assert rows.count() == rows.select(*R.PIT_STOP_KEYS).distinct().count() > 0
    assert R.ingest_qualifying(spark, sf01).groupBy(*R.QUALIFYING_KEYS).count().filter("count > 1").isEmpty()


def test_replayed_and_missing_drops_change_nothing(spark):
    ws = new_workspace(spark, "stops")
    feed = spark.createDataFrame([(1, 7, 1, 9, "14:00:00", "24.1", 24100, "2024-01-01"), (1, 7, 1, 9, "14:00:00", "25.0", 25000, "2024-01-08")],
                                 "raceId long, driverId long, stop int, lap int, time string, duration string, milliseconds int, file_date string")
    job = lambda drops: R.ingest_drops_job(feed, R.PIT_STOP_COLUMNS, R.PIT_STOP_KEYS, f"{ws}/stops", f"{ws}/_staging", drops)
    assert job(["2024-01-01"]) and job(["2024-01-08"]) and job(["2024-01-01"]) and not job(["2023-01-01"])
    assert [r.milliseconds for r in spark.read.parquet(f"{ws}/stops").collect()] == [25000]


def test_circuits_come_from_one_drop(spark, sf01):
    rows = R.ingest_circuits(spark, sf01)
    assert rows.count() == rows.select("circuit_id").distinct().count() > 0
    assert R.ingest_circuits_job(spark.read.parquet(f"{sf01}/circuits.parquet"), "unused", "1900-01-01") is None
