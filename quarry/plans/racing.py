"""Racing series: dated drops to processed tables, presentation and standings.

Feeds arrive as dated drops (``file_date``).  Dimensions (races, drivers,
teams) are full refreshes; facts (results, lap times) are keyed upserts into
tables partitioned by race.  A batch may hold many drops: it is collapsed to
the row each key would hold after applying the drops in ``file_date`` order and
merged in one pass, and the merge is version-aware (a stored row is only
replaced by a row from the same or a later drop), so replaying any drop -- or
merging drops out of order -- leaves the same table.

Presentation joins each result to its race, driver and team; standings are
recomputed only for the seasons a batch touches, from all rows of those
seasons, and merged into a table partitioned by season.

Every ``*_job`` function takes DataFrames and paths; the functions named after
a query take ``(spark, root)`` with ``root`` a folder of Parquet tables and run
the job end to end in a fresh workspace under the shared folder.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import combine_date_time
from quarry.functions.text import concat_fields
from quarry.operators.relational import map_columns, pivot_map
from quarry.session import new_workspace, read_table
from quarry.sources import tables as T
from quarry.streaming.jobs import land_feed, stream_file_arrivals, stream_upsert

NULL_MARK = "\\N"  # the feeds' spelling of a missing value

# Trigger origin of the weekly load: windows of 168 hours are aligned to it.
WEEKLY_TRIGGER_ORIGIN = _dt.datetime(2021, 3, 14, 20, 14, 0, tzinfo=_dt.timezone.utc)
WEEKLY_WINDOW_HOURS = 168


def _nullify_mark(c: Column) -> Column:
    return F.when(c == NULL_MARK, F.lit(None)).otherwise(c)


def latest_drop(df: DataFrame) -> str | None:
    """The latest ``file_date`` of a feed (one small aggregate)."""
    return df.agg(F.max("file_date")).first()[0]


# --------------------------------------------------------------------------- dimensions


def processed_races(races: DataFrame, file_date: str, now: Column | None = None) -> DataFrame:
    """Races feed to the processed layout: snake-case keys, a wall-clock race
    timestamp from date plus ``HH:mm:ss`` (NULL when unknown), lineage columns."""
    ts = combine_date_time("date", "time")
    return races.select(
        F.col("raceId").cast("bigint").alias("race_id"),
        F.col("year").cast("int").alias("race_year"),
        F.col("round").cast("int").alias("round"),
        F.col("circuitId").cast("int").alias("circuit_id"),
        F.col("name").alias("race_name"),
        ts.alias("race_timestamp"),
        F.lit(file_date).alias("file_date"),
        (now if now is not None else F.current_timestamp()).alias("ingestion_date"),
    )


def processed_drivers(racers: DataFrame, file_date: str) -> DataFrame:
    """Drivers feed: nested name flattened to ``forename surname``, ``\\N`` to NULL."""
    return racers.select(
        F.col("driverId").cast("bigint").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        _nullify_mark(F.col("number")).alias("number"),
        _nullify_mark(F.col("code")).alias("code"),
        concat_fields(F.col("name.forename"), F.col("name.surname"), sep=" ").alias("name"),
        F.col("dob").cast("date").alias("dob"),
        F.col("nationality"),
        F.lit(file_date).alias("file_date"),
        F.current_timestamp().alias("ingestion_date"),
    )


def processed_teams(teams: DataFrame, file_date: str) -> DataFrame:
    """One drop of the constructors feed; repeated copies of a team count once."""
    drop = teams.filter(F.col("file_date") == F.lit(file_date))
    drop = T.first_by(drop, ["constructorId"], [("constructorRef", False), ("name", False), ("nationality", False)])
    return drop.select(
        F.col("constructorId").cast("bigint").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        F.col("name"),
        F.col("nationality"),
        F.lit(file_date).alias("file_date"),
        F.current_timestamp().alias("ingestion_date"),
    )


def ingest_races_job(races: DataFrame, path: str, file_date: str) -> DataFrame:
    """Full refresh of the processed races table, partitioned by season."""
    return T.write_partitioned(processed_races(races, file_date), path, ["race_year"])


def ingest_teams_job(teams: DataFrame, path: str, file_date: str) -> DataFrame | None:
    """Full refresh from one drop; an absent drop does nothing (returns None)."""
    batch = processed_teams(teams, file_date)
    if batch.isEmpty():
        return None
    return T.overwrite_table(batch, path)


# --------------------------------------------------------------------------- facts

RESULT_COLUMNS = [
    ("resultId", "result_id", "bigint"), ("raceId", "race_id", "bigint"), ("driverId", "driver_id", "bigint"),
    ("constructorId", "constructor_id", "bigint"), ("grid", "grid", "int"), ("position", "position", "int"),
    ("positionText", "position_text", "string"), ("positionOrder", "position_order", "int"),
    ("points", "points", "double"), ("laps", "laps", "int"), ("time", "time", "string"),
    ("milliseconds", "milliseconds", "int"), ("fastestLap", "fastest_lap", "int"), ("rank", "rank", "int"),
    ("fastestLapTime", "fastest_lap_time", "string"), ("fastestLapSpeed", "fastest_lap_speed", "float"),
    ("file_date", "file_date", "string"),
]


def results_batch(feed: DataFrame) -> DataFrame:
    """Results rows of one or more drops, renamed and deduplicated per drop:
    within a drop, one row per (race, driver) -- the smallest result id."""
    cols = [(_nullify_mark(F.col(src)) if src == "time" else F.col(src)).cast(t).alias(dst)
            for src, dst, t in RESULT_COLUMNS]
    renamed = feed.select(*cols)
    deduped = T.first_by(renamed, ["file_date", "race_id", "driver_id"], [("result_id", False)])
    return deduped.withColumn("ingestion_date", F.current_timestamp())


def upsert_drops(batch: DataFrame, path: str, keys: list[str], staging: str,
                 tiebreak: list[tuple[str, bool]], touched: list | None = None) -> None:
    """Merge a batch of drops into the race-partitioned table at ``path``.

    The batch is first collapsed to one row per key, the one from its latest
    drop (``tiebreak``, a list of ``(column, descending)``, orders rows of one
    drop that share a key), then merged with ``file_date`` as the version.
    ``touched`` lists the batch's races, if they are known already.
    """
    collapsed = T.collapse_batch(batch, keys, [("file_date", True)] + list(tiebreak))
    T.upsert(collapsed, path, keys, ["race_id"], staging, version="file_date", validate=False, touched=touched)


def ingest_results_job(feed: DataFrame, path: str, staging: str, drops: list[str] | None = None) -> bool:
    """Incremental load of results drops (all in the feed, or the listed ones).

    Returns False, writing nothing, when the selected drops hold no rows.
    """
    batch = results_batch(feed if drops is None else feed.filter(F.col("file_date").isin(*drops)))
    if drops is not None and batch.isEmpty():
        return False
    upsert_drops(batch, path, ["result_id", "race_id"], staging, [("driver_id", False)])
    return True


LAP_COLUMNS = [("raceId", "race_id", "bigint"), ("driverId", "driver_id", "bigint"), ("lap", "lap", "int"),
               ("position", "position", "int"), ("time", "time", "string"),
               ("milliseconds", "milliseconds", "int"), ("file_date", "file_date", "string")]


def laps_batch(feed: DataFrame) -> DataFrame:
    return feed.select(*[F.col(s).cast(t).alias(d) for s, d, t in LAP_COLUMNS]).withColumn(
        "ingestion_date", F.current_timestamp())


def ingest_lap_times_job(feed: DataFrame, path: str, staging: str, drops: list[str] | None = None) -> bool:
    """Incremental load of lap-time drops, upserted on (race, driver, lap)."""
    batch = laps_batch(feed if drops is None else feed.filter(F.col("file_date").isin(*drops)))
    if drops is not None and batch.isEmpty():
        return False
    upsert_drops(batch, path, ["race_id", "driver_id", "lap"], staging,
                 [("position", False), ("milliseconds", False), ("time", True)])
    return True


def processed_circuits(circuits: DataFrame, file_date: str) -> DataFrame:
    """One drop of the circuits feed: snake-case keys, url dropped, lineage columns; repeated copies count once."""
    drop = T.first_by(circuits.filter(F.col("file_date") == F.lit(file_date)), ["circuitId"],
                      [("circuitRef", False), ("name", False), ("location", False)])
    return drop.select(
        F.col("circuitId").cast("bigint").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
        F.col("name"), F.col("location"), F.col("country"), F.col("lat").cast("double").alias("latitude"),
        F.col("lng").cast("double").alias("longitude"), F.col("alt").cast("int").alias("altitude"),
        F.lit(file_date).alias("file_date"), F.current_timestamp().alias("ingestion_date"))


def ingest_circuits_job(circuits: DataFrame, path: str, file_date: str) -> DataFrame | None:
    """Full refresh from one drop; an absent drop does nothing (returns None)."""
    batch = processed_circuits(circuits, file_date)
    return None if batch.isEmpty() else T.overwrite_table(batch, path)


PIT_STOP_COLUMNS = [("raceId", "race_id", "bigint"), ("driverId", "driver_id", "bigint"), ("stop", "stop", "int"),
                    ("lap", "lap", "int"), ("time", "time", "string"), ("duration", "duration", "string"),
                    ("milliseconds", "milliseconds", "int"), ("file_date", "file_date", "string")]
QUALIFYING_COLUMNS = [("qualifyId", "qualify_id", "bigint"), ("raceId", "race_id", "bigint"),
                      ("driverId", "driver_id", "bigint"), ("constructorId", "constructor_id", "bigint"),
                      ("number", "number", "int"), ("position", "position", "int"), ("q1", "q1", "string"),
                      ("q2", "q2", "string"), ("q3", "q3", "string"), ("file_date", "file_date", "string")]
PIT_STOP_KEYS, QUALIFYING_KEYS = ["race_id", "driver_id", "stop"], ["qualify_id", "race_id"]


def renamed_batch(feed: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """Feed rows under their table's names and types, with the load time."""
    return feed.select(*[F.col(s).cast(t).alias(d) for s, d, t in columns]).withColumn("ingestion_date", F.current_timestamp())


def ingest_drops_job(feed: DataFrame, columns: list[tuple[str, str, str]], keys: list[str], path: str, staging: str,
                     drops: list[str] | None = None) -> bool:
    """Incremental load of drops (all in the feed, or the listed ones), upserted on
    ``keys`` into a race-partitioned table.  Returns False, writing nothing, when
    the selected drops hold no rows."""
    batch = renamed_batch(feed if drops is None else feed.filter(F.col("file_date").isin(*drops)), columns)
    if drops is not None and batch.isEmpty():
        return False
    upsert_drops(batch, path, keys, staging, [("driver_id", False)])
    return True


def presentation_rows(results: DataFrame, races: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Each result joined to its race, driver and team (inner joins: orphans
    vanish); one row per (race, driver), the latest drop then the larger result id."""
    r = results.select("race_id", "driver_id", "constructor_id", "result_id", "grid", "fastest_lap",
                       F.col("time").alias("race_time"), "points", "position", "file_date")
    r = T.first_by(r, ["race_id", "driver_id"], [("file_date", True), ("result_id", True)])
    ra = races.select("race_id", "race_year", "race_name", F.col("race_timestamp").alias("race_date"))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"))
    t = teams.select("constructor_id", F.col("name").alias("team"))
    j = r.join(ra, "race_id").join(d, "driver_id").join(t, "constructor_id")
    return j.select("race_id", "driver_id", "race_year", "race_name", "race_date", "driver_name", "driver_number",
                    "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
                    "file_date", F.current_timestamp().alias("created_date"))


def standings(rows: DataFrame, group: list[str], label: list[str] | None = None,
              wins_desc: bool = False) -> DataFrame:
    """Season standings: total points, wins and rank with gaps within the season.

    Equal points are ordered by wins ascending by default (fewer wins ranks
    higher, as the source pipeline does); ``wins_desc`` flips that.
    """
    label = label or []
    agg = rows.groupBy("race_year", *group).agg(
        *[F.max(c).alias(c) for c in label],
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("number_wins"))
    wins = F.col("number_wins").desc() if wins_desc else F.col("number_wins").asc()
    w = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(), wins)
    return agg.withColumn("rank", F.rank().over(w).cast("int"))


def refresh_standings(presentation: DataFrame, batch_races: DataFrame, path: str, staging: str,
                      group: list[str], label: list[str] | None = None) -> None:
    """Recompute the seasons a batch touches from all their rows and merge
    them into the season-partitioned standings table.

    Each touched season is recomputed whole, and results are never deleted,
    so the fresh rows of a season hold every key its stored rows hold: the
    keyed merge is then the same as replacing those season partitions, which
    needs no read of the stored table and no staging (``staging`` is kept for
    callers that merge partial seasons).
    """
    seasons = presentation.join(batch_races.select("race_id").distinct(), "race_id", "left_semi") \
        .select("race_year").distinct()
    affected = presentation.join(seasons, "race_year", "left_semi")
    T.overwrite_partitions(standings(affected, group, label), path, ["race_year"])


def driver_standings_rows(presentation: DataFrame) -> DataFrame:
    return standings(presentation, ["driver_id"], ["driver_name"]).select(
        "race_year", "driver_id", "driver_name", "total_points", "number_wins", "rank")


def team_standings_rows(presentation: DataFrame) -> DataFrame:
    return standings(presentation, ["team"]).select("race_year", "team", "total_points", "number_wins", "rank")


# --------------------------------------------------------------------------- a whole load


class RacingLoad:
    """Processed layer of one load, built in a workspace: dimensions from the
    latest dimension drop, facts from all drops of the feeds.

    With ``materialize`` (the ingest jobs) each processed table is written and
    read back; without it (jobs downstream of the processed layer) the same
    rows are computed in place -- the merge of every drop into an empty table
    is the collapse of the batch -- and only the job's own table is written.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "racing", materialize: bool = True):
        self.spark, self.root, self.materialize = spark, root, materialize
        self.ws = new_workspace(spark, name)
        self._teams_drop = None

    def path(self, name: str) -> str:
        return f"{self.ws}/{name}"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        """A stored table read back with the declared types of ``like`` (the
        partition column's type is declared, not inferred from folder names)."""
        return self.spark.read.schema(like.schema).parquet(self.path(name))

    @property
    def dimension_drop(self) -> str:
        """The drop date stamped on dimension tables: the latest teams drop."""
        if self._teams_drop is None:
            self._teams_drop = latest_drop(self.raw("teams").select("file_date"))
        return self._teams_drop

    def races(self) -> DataFrame:
        if not self.materialize:
            return processed_races(self.raw("races"), self.dimension_drop)
        return ingest_races_job(self.raw("races"), self.path("races"), self.dimension_drop)

    def drivers(self) -> DataFrame:
        rows = processed_drivers(self.raw("racers"), self.dimension_drop)
        return T.overwrite_table(rows, self.path("drivers")) if self.materialize else rows

    def teams(self) -> DataFrame:
        if not self.materialize:
            return processed_teams(self.raw("teams"), self.dimension_drop)
        out = ingest_teams_job(self.raw("teams"), self.path("teams"), self.dimension_drop)
        return out if out is not None else self.spark.read.parquet(self.path("teams"))

    def results(self) -> DataFrame:
        feed = self.raw("race_results")
        if not self.materialize:
            return T.collapse_batch(results_batch(feed), ["result_id", "race_id"],
                                    [("file_date", True), ("driver_id", False)])
        ingest_results_job(feed, self.path("results"), self.path("_staging_results"))
        return self.read("results", results_batch(feed))

    def lap_times(self) -> DataFrame:
        feed = self.raw("lap_times")
        ingest_lap_times_job(feed, self.path("lap_times"), self.path("_staging_laps"))
        return self.read("lap_times", laps_batch(feed))

    def presentation_rows(self) -> DataFrame:
        return presentation_rows(self.results(), self.races(), self.drivers(), self.teams())

    def presentation(self) -> DataFrame:
        rows = self.presentation_rows()
        T.upsert(rows, self.path("race_results"), ["race_id", "driver_id"], ["race_id"],
                 self.path("_staging_presentation"), validate=False)
        return self.read("race_results", rows)


# --------------------------------------------------------------------------- queries


def ingest_races(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the processed races table (partitioned by season)."""
    return RacingLoad(spark, root, "ingest_races").races().select(
        "race_id", "race_year", "round", "circuit_id", "race_name", "race_timestamp", "file_date", "ingestion_date")


def ingest_racers(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the processed drivers table."""
    return RacingLoad(spark, root, "ingest_racers").drivers()


def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the processed constructors table from the latest drop."""
    return RacingLoad(spark, root, "ingest_teams").teams()


RESULT_OUTPUT = [d for _, d, _ in RESULT_COLUMNS] + ["ingestion_date"]


def ingest_results(spark: SparkSession, root: str) -> DataFrame:
    """All results drops merged into the race-partitioned results table."""
    return RacingLoad(spark, root, "ingest_results").results().select(*RESULT_OUTPUT)


def ingest_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """All lap-time drops merged into the race-partitioned lap table."""
    return RacingLoad(spark, root, "ingest_lap_times").lap_times().select(
        *[d for _, d, _ in LAP_COLUMNS], "ingestion_date")


def ingest_circuits(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the processed circuits table from the latest drop."""
    load = RacingLoad(spark, root, "ingest_circuits")
    feed = load.raw("circuits")
    drop = latest_drop(feed.select("file_date"))
    stored = ingest_circuits_job(feed, load.path("circuits"), drop)
    return processed_circuits(feed, drop) if stored is None else stored


def _ingested(spark: SparkSession, root: str, name: str, columns: list, keys: list[str]) -> DataFrame:
    load = RacingLoad(spark, root, f"ingest_{name}")
    feed = load.raw(name)
    ingest_drops_job(feed, columns, keys, load.path(name), load.path(f"_staging_{name}"))
    return load.read(name, renamed_batch(feed, columns)).select(*[d for _, d, _ in columns], "ingestion_date")


def ingest_pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """All pit-stop drops merged into the race-partitioned pit-stop table."""
    return _ingested(spark, root, "pit_stops", PIT_STOP_COLUMNS, PIT_STOP_KEYS)


def ingest_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """All qualifying drops merged into the race-partitioned qualifying table."""
    return _ingested(spark, root, "qualifying", QUALIFYING_COLUMNS, QUALIFYING_KEYS)


def latest_rows(feed: DataFrame, columns: list, keys: list[str]) -> DataFrame:
    """The rows that the merge of all drops leaves, computed in place."""
    return T.collapse_batch(renamed_batch(feed, columns), keys, [("file_date", True), ("driver_id", False)])


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of pit stops and total stop time of each driver in each race."""
    stops = latest_rows(read_table(spark, root, "pit_stops"), PIT_STOP_COLUMNS, PIT_STOP_KEYS)
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("total_milliseconds"))


def _session_milliseconds(column: str) -> Column:
    """Milliseconds of a ``m:ss.SSS`` text; NULL for any other text."""
    part = [F.regexp_extract(column, r"\A([0-9]{1,2}):([0-5][0-9])\.([0-9]{3})\z", i).try_cast("int") for i in (1, 2, 3)]
    return part[0] * 60_000 + part[1] * 1_000 + part[2]


def best_sessions(rows: DataFrame) -> DataFrame:
    """Position and best session time of each driver in each race; an equal time counts for the earlier session."""
    best = F.array_min(F.filter(F.array(*[
        F.struct(_session_milliseconds(f"q{i}").alias("ms"), F.lit(i).alias("session")) for i in (1, 2, 3)]),
        lambda s: s["ms"].isNotNull()))
    found = rows.select("race_id", "driver_id", "position", best.alias("best")).groupBy("race_id", "driver_id").agg(
        F.min("position").alias("position"), F.min("best").alias("best"))
    return found.select("race_id", "driver_id", "position", F.col("best.session").alias("best_session"),
                        F.col("best.ms").cast("bigint").alias("best_milliseconds"))


def qualifying_grid(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying position and best session time of each driver in each race."""
    return best_sessions(latest_rows(read_table(spark, root, "qualifying"), QUALIFYING_COLUMNS, QUALIFYING_KEYS))


PRESENTATION_OUTPUT = ["race_id", "driver_id", "race_year", "race_name", "race_date", "driver_name",
                       "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
                       "points", "position", "file_date", "created_date"]


def race_results_presentation(spark: SparkSession, root: str) -> DataFrame:
    """Presentation table: results joined to race, driver and team."""
    return RacingLoad(spark, root, "race_results", materialize=False).presentation().select(*PRESENTATION_OUTPUT)


def season_grid(presentation: DataFrame) -> DataFrame:
    """Each driver's season: total points, and a map from race name to the points won there."""
    driver = ["race_year", "driver_id"]
    totals = presentation.groupBy(*driver).agg(F.max("driver_name").alias("driver_name"), F.sum("points").alias("total_points"))
    return totals.join(pivot_map(presentation, driver, "race_name", "points", "points_by_race"), driver, "left")


def season_table(grid: DataFrame, season: int) -> DataFrame:
    """The wide table of one season: a column for each race that it held, NULL where a driver has no row."""
    return map_columns(grid.filter(F.col("race_year") == season), "points_by_race")


def season_results_grid(spark: SparkSession, root: str) -> DataFrame:
    """Season table of the championship, whatever races the data holds."""
    return season_grid(RacingLoad(spark, root, "season_grid", materialize=False).presentation_rows())


def stint_rows(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Pace of each driver's stints: the lap of a pit stop is the last one of its stint.

    ``laps`` has one row per race, driver and lap; ``fade`` is the slope of lap times
    over lap numbers, in milliseconds a lap.
    """
    driver = ["race_id", "driver_id"]
    pits = stops.groupBy(*driver).agg(F.collect_set("lap").alias("pits"))
    earlier = F.size(F.filter(F.coalesce("pits", F.array().cast("array<int>")), lambda p: p < F.col("lap")))
    return laps.join(pits, driver, "left").withColumn("stint", earlier + 1).groupBy(*driver, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("laps"),
        F.avg("milliseconds").alias("mean_milliseconds"), F.regr_slope("milliseconds", "lap").alias("fade"))


def race_stint_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace of every stint between pit stops, and how it fades."""
    laps = T.first_by(read_table(spark, root, "lap_times").select("raceId", "driverId", "lap", "milliseconds", "file_date"),
                      ["raceId", "driverId", "lap"], [("file_date", True), ("milliseconds", False)])
    stops = latest_rows(read_table(spark, root, "pit_stops"), PIT_STOP_COLUMNS, PIT_STOP_KEYS)
    return stint_rows(laps.withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"}), stops)


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season standings per driver, merged for the seasons the load touches."""
    load = RacingLoad(spark, root, "driver_standings", materialize=False)
    pres = load.presentation_rows()
    refresh_standings(pres, pres, load.path("driver_standings"), load.path("_staging_ds"),
                      ["driver_id"], ["driver_name"])
    return spark.read.parquet(load.path("driver_standings")).select(
        "race_year", "driver_id", "driver_name", "total_points", "number_wins", "rank")


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Season standings per team name, merged for the seasons the load touches."""
    load = RacingLoad(spark, root, "team_standings", materialize=False)
    pres = load.presentation_rows()
    refresh_standings(pres, pres, load.path("team_standings"), load.path("_staging_ts"), ["team"])
    return spark.read.parquet(load.path("team_standings")).select(
        "race_year", "team", "total_points", "number_wins", "rank")


def calculated_rows(feed: DataFrame, races: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Top-ten finishes of each drop with ``11 - position`` points, joined to the dimensions."""
    b = results_batch(feed).filter(F.col("position") <= 10)
    j = (b.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
         .join(teams.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
         .join(races.select("race_id", "race_year"), "race_id"))
    return j.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                    (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"), "file_date")


def calculated_race_results_job(load: RacingLoad) -> DataFrame:
    src = calculated_rows(load.raw("race_results"), load.races(), load.drivers(), load.teams())
    path = load.path("calculated_race_results")
    target = load.spark.read.parquet(path) if T.table_exists(load.spark, path) else None
    merged = T.merge_audited(target, src, ["driver_id", "race_id"], ["position", "points", "calculated_points"],
                             order="file_date")
    staged = load.path("_staging_calc")
    merged.write.mode("overwrite").parquet(staged)
    out = load.spark.read.parquet(staged)
    out.write.mode("overwrite").parquet(path)
    return load.spark.read.parquet(path).select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
        "calculated_points", "created_date", "updated_date")


def calculated_race_results(spark: SparkSession, root: str) -> DataFrame:
    """Audited merge of top-ten finishes with recomputed points."""
    return calculated_race_results_job(RacingLoad(spark, root, "calculated_race_results", materialize=False))


def dominant(calculated: DataFrame, min_races: int = 50) -> DataFrame:
    """Driver names with at least ``min_races`` top-ten finishes, ranked by mean points."""
    g = (calculated.groupBy("driver_name")
         .agg(F.count(F.lit(1)).alias("total_races"),
              F.sum("calculated_points").cast("bigint").alias("total_points"))
         .filter(F.col("total_races") >= min_races)
         .withColumn("avg_points", F.col("total_points") / F.col("total_races")))
    # ranks the aggregated names only: one row per name
    return g.withColumn("driver_rank", F.rank().over(Window.orderBy(F.col("avg_points").desc())).cast("int")) \
        .select("driver_name", "total_races", "total_points", "avg_points", "driver_rank")


def dominant_by_year(calculated: DataFrame, ranked: DataFrame, top: int = 10) -> DataFrame:
    keep = ranked.filter(F.col("driver_rank") <= top).select("driver_name")
    return (calculated.join(keep, "driver_name", "left_semi")
            .groupBy("race_year", "driver_name")
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points")))


def dominant_drivers(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    """Drivers by name with at least 50 top-ten finishes, ranked by mean calculated points."""
    calc = calculated_race_results_job(RacingLoad(spark, root, "dominant_drivers", materialize=False))
    return dominant(calc, min_races)


def dominant_drivers_by_year(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    """Per-season figures of the ten best-ranked dominant drivers."""
    calc = calculated_race_results_job(RacingLoad(spark, root, "dominant_by_year", materialize=False))
    return dominant_by_year(calc, dominant(calc, min_races))


def driver_season_laps(spark: SparkSession, root: str) -> DataFrame:
    """Furthest lap per race and driver, summed per season and driver."""
    laps = read_table(spark, root, "lap_times")
    races = read_table(spark, root, "races")
    inner = laps.groupBy("raceId", "driverId").agg(F.max("lap").alias("max_lap"))
    j = inner.join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
    return j.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.sum("max_lap").cast("bigint").alias("laps_completed"),
        F.count(F.lit(1)).alias("races"))


def lap_result_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Race and driver pairs labelled by whether they appear in results, laps or both."""
    left = read_table(spark, root, "race_results").select(
        F.col("raceId").alias("l_race"), F.col("driverId").alias("l_driver")).distinct().withColumn("l_in", F.lit(True))
    right = read_table(spark, root, "lap_times").select(
        F.col("raceId").alias("r_race"), F.col("driverId").alias("r_driver")).distinct().withColumn("r_in", F.lit(True))
    j = left.join(right, F.col("l_race").eqNullSafe(F.col("r_race")) & F.col("l_driver").eqNullSafe(F.col("r_driver")),
                  "full_outer")
    side = F.when(F.col("l_in") & F.col("r_in"), "both").when(F.col("l_in"), "left_only").otherwise("right_only")
    return j.select(F.coalesce("l_race", "r_race").alias("race_id"),
                    F.coalesce("l_driver", "r_driver").alias("driver_id"), side.alias("side"))


def drop_windows(feed: DataFrame, hours: int = WEEKLY_WINDOW_HOURS,
                 origin: _dt.datetime = WEEKLY_TRIGGER_ORIGIN) -> DataFrame:
    """Assign rows, timed at their drop date 00:00 UTC, to tumbling windows
    aligned to the trigger origin; count drops and rows per window."""
    size = hours * 3600
    offset = int(origin.timestamp()) % size
    # seconds since the epoch of file_date at 00:00 UTC, independent of the session zone
    secs = F.datediff(F.to_date("file_date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
    rows = feed.filter(F.col("file_date").isNotNull()).select("file_date", F.timestamp_seconds(secs).alias("ts"))
    g = rows.groupBy(F.window("ts", f"{hours} hours", startTime=f"{offset} seconds").alias("w")).agg(
        F.count_distinct("file_date").alias("drops"), F.count(F.lit(1)).alias("result_rows"))
    end_days = F.floor(F.unix_seconds(F.col("w.end")) / 86400).cast("int")
    label = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), end_days), "yyyy-MM-dd")
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    label.alias("window_label"), "drops", "result_rows")


def weekly_drop_windows(spark: SparkSession, root: str) -> DataFrame:
    """Results drops counted per 168-hour window of the weekly trigger."""
    return drop_windows(read_table(spark, root, "race_results").select("file_date"))


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap of each race: driver, lap number and time (ties go to
    the smaller driver id, then the earlier lap), with the race's season and name."""
    laps = read_table(spark, root, "lap_times").filter(F.col("milliseconds").isNotNull())
    best = T.first_by(laps.select("raceId", "driverId", "lap", "milliseconds", "time"), ["raceId"],
                      [("milliseconds", False), ("driverId", False), ("lap", False)])
    races = read_table(spark, root, "races").select("raceId", F.col("year").alias("race_year"),
                                                   F.col("name").alias("race_name"))
    return best.join(races, "raceId", "left").select(
        F.col("raceId").alias("race_id"), "race_year", "race_name", F.col("driverId").alias("driver_id"), "lap",
        "milliseconds", F.col("time").alias("lap_time"))


# --------------------------------------------------------------------------- streaming forms


def stream_lap_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lap-time files ingested once each, as they arrive, into a Parquet sink."""
    load = RacingLoad(spark, root, "stream_lap_arrivals")
    laps = load.raw("lap_times")
    landing = load.path("landing/lap_times")
    land_feed(laps, landing, ["file_date"])
    sink = load.path("raw/lap_times")

    def rename(s: DataFrame) -> DataFrame:
        return s.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in LAP_COLUMNS], "ingestion_date")

    stream_file_arrivals(spark, landing, laps.schema, sink, load.path("_checkpoints/lap_times"), rename)
    return spark.read.parquet(sink).select(*[d for _, d, _ in LAP_COLUMNS], "ingestion_date")


def results_stream_handler(load: RacingLoad, races: DataFrame, drivers: DataFrame, teams: DataFrame):
    """The per-batch work of the streaming results load: merge the batch's
    drops into the results table, then recompute the standings of every season
    the batch touches from all merged results of that season and merge them
    into the season-partitioned standings table.

    The merged results are also kept by season, in few files: a season's races
    are as many folders of the results table, too many to read for each batch.
    """

    race_years = races.select("race_id", "race_year", F.lit(True).alias("known")).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        # kept in few parts: a batch is small
        rows = results_batch(batch).coalesce(load.spark.sparkContext.defaultParallelism).persist()
        try:
            # one row for each race of the batch: which folders and seasons all later steps touch
            touched = rows.select("race_id").distinct().join(race_years, "race_id", "left").collect()
            if touched:
                _merge_batch(rows, [r.race_id for r in touched], list({r.race_year for r in touched if r.known}))
        finally:
            rows.unpersist()

    def _merge_batch(rows: DataFrame, race_ids: list, seasons: list) -> None:
        upsert_drops(rows, load.path("results"), ["result_id", "race_id"],
                     load.path("_staging_results"), [("driver_id", False)], race_ids)
        if not seasons:  # no race of the batch is known
            return
        by_season = load.path("results_by_season")
        # the first batch takes over all results merged so far
        merged = rows if T.has_match(load.spark, f"{by_season}/race_year=*") else load.read("results", rows)
        latest = T.collapse_batch(merged, ["result_id", "race_id"], [("file_date", True), ("driver_id", False)])
        seasonal = latest.join(race_years.drop("known"), "race_id")
        T.upsert(seasonal, by_season, ["result_id", "race_id", "race_year"], ["race_year"],
                 load.path("_staging_by_season"), version="file_date", validate=False, touched=seasons)
        season = F.col("race_year").isin(*seasons)
        results = load.read("results_by_season", seasonal).filter(season).drop("race_year")
        # whole seasons are recomputed, so replacing their partitions is the keyed merge
        T.overwrite_partitions(driver_standings_rows(presentation_rows(results, races.filter(season), drivers, teams)),
                               load.path("driver_standings"), ["race_year"])

    return handle


def land_drops(feed: DataFrame, landing: str, mode: str = "overwrite") -> None:
    """Land dated drops as files, then one marker file for each drop.

    A drop may be split over several files.  A stream of the markers still sees it
    as one arrival, and only once all its files are there.  Markers are written
    about in the order of their dates, so that a batch of them touches few seasons.
    """
    (T.spread(feed, ["file_date"], [F.xxhash64(*feed.columns)])
     .write.mode(mode).partitionBy("file_date").parquet(f"{landing}/drops"))
    dates = feed.select("file_date", F.lit(True).alias("landed")).distinct()
    # tasks start in the order of their ranges: with few markers in each, those of one time are of near dates
    (dates.repartitionByRange(dates.count() // 8 + 1, "file_date").sortWithinPartitions("file_date")
     .write.mode(mode).option("maxRecordsPerFile", 1).parquet(f"{landing}/markers"))


def _drop_folder(file_date: str) -> str:
    """The folder of a drop; signs that a partition's folder can't have are written as hexadecimal numbers."""
    return "file_date=" + re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", file_date)


def whole_drops(landing: str, schema: StructType, handle):
    """A batch handler for markers: ``handle`` gets all rows of the marked drops, and only their folders are read."""
    def run(markers: DataFrame, batch_id: int) -> None:
        spark = markers.sparkSession
        drops = [r.file_date for r in markers.select("file_date").distinct().collect()]  # as many as a batch has files
        folders = [f"{landing}/drops/{_drop_folder(d)}" for d in drops if d is not None]
        folders = [f for f in folders if T.path_exists(spark, f)]
        if folders:
            handle(spark.read.schema(schema).option("basePath", f"{landing}/drops").parquet(*folders), batch_id)

    return run


def stream_results_job(load: RacingLoad, drops_per_batch: int = 1, checkpoint: str | None = None) -> DataFrame:
    spark = load.spark
    races, drivers, teams = load.races(), load.drivers(), load.teams()
    feed = load.raw("race_results")
    landing = load.path("landing/race_results")
    if not T.path_exists(spark, landing):
        land_drops(feed, landing)
    stream_upsert(spark, f"{landing}/markers", StructType().add("landed", "boolean").add("file_date", "string"),
                  checkpoint or load.path("_checkpoints/results"),
                  whole_drops(landing, feed.schema, results_stream_handler(load, races, drivers, teams)), max_files=drops_per_batch)
    return spark.read.parquet(load.path("driver_standings")).select(
        "race_year", "driver_id", "driver_name", "total_points", "number_wins", "rank")


def stream_results_upsert(spark: SparkSession, root: str, drops_per_batch: int = 64) -> DataFrame:
    """Results drops merged as a stream, driver standings refreshed per batch.

    Each micro-batch takes whole drops, however many files hold one; because the merge
    is version-aware, batches of several drops, or drops arriving out of
    order, end in the same tables as one drop at a time in date order.
    """
    return stream_results_job(RacingLoad(spark, root, "stream_results"), drops_per_batch)


# --------------------------------------------------------------------------- DuckDB statements of the same results

RACE_STINT_PACE_SQL = """
WITH laps AS (
  SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC, milliseconds) AS k
    FROM lap_times) WHERE k = 1),
stops AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS k FROM pit_stops)
  WHERE k = 1),
stints AS (
  SELECT l.*, 1 + (SELECT count(*) FROM stops s WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS stint
  FROM laps l)
SELECT race_id, driver_id, CAST(stint AS INT) AS stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_milliseconds, CASE WHEN count(*) > 1 THEN regr_slope(milliseconds, lap) END AS fade
FROM stints GROUP BY 1, 2, 3
"""

PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_milliseconds
FROM (SELECT *, row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS k FROM pit_stops)
WHERE k = 1 GROUP BY 1, 2
"""

QUALIFYING_GRID_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qualifyId, raceId ORDER BY file_date DESC, driverId) AS k
                 FROM qualifying) WHERE k = 1),
times AS (
  SELECT raceId, driverId, position, session, CASE WHEN regexp_full_match(t, '[0-9]{1,2}:[0-5][0-9]\\.[0-9]{3}')
           THEN CAST(split_part(t, ':', 1) AS INT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS INT) END AS ms
  FROM (SELECT raceId, driverId, position, unnest([q1, q2, q3]) AS t, unnest([1, 2, 3]) AS session FROM latest))
SELECT raceId AS race_id, driverId AS driver_id, min(position) AS position,
       arg_min(session, ms * 4 + session) AS best_session, CAST(min(ms) AS BIGINT) AS best_milliseconds
FROM times GROUP BY 1, 2
"""

DRIVER_SEASON_LAPS_SQL = """
WITH m AS (SELECT raceId, driverId, max(lap) AS max_lap FROM lap_times GROUP BY 1, 2)
SELECT r.year AS race_year, m.driverId AS driver_id, CAST(sum(max_lap) AS BIGINT) AS laps_completed,
       count(*) AS races
FROM m JOIN races r ON r.raceId = m.raceId GROUP BY 1, 2
"""

LAP_RESULT_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId FROM race_results),
     r AS (SELECT DISTINCT raceId, driverId FROM lap_times)
SELECT coalesce(l.raceId, r.raceId) AS race_id, coalesce(l.driverId, r.driverId) AS driver_id,
       CASE WHEN l.raceId IS NOT NULL OR l.driverId IS NOT NULL THEN
            CASE WHEN r.raceId IS NOT NULL OR r.driverId IS NOT NULL THEN 'both' ELSE 'left_only' END
            ELSE 'right_only' END AS side
FROM (SELECT *, true AS li FROM l) l FULL OUTER JOIN (SELECT *, true AS ri FROM r) r
  ON l.raceId IS NOT DISTINCT FROM r.raceId AND l.driverId IS NOT DISTINCT FROM r.driverId
"""

_RESULTS_DEDUPED = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS rn
    FROM race_results) WHERE rn = 1
"""

_PRESENTATION = f"""
WITH dd AS ({_RESULTS_DEDUPED}),
res AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC, driverId) AS rk FROM dd)
  WHERE rk = 1),
pres AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY file_date DESC, resultId DESC) AS rk2
    FROM res) WHERE rk2 = 1),
lt AS (SELECT max(file_date) AS p FROM teams),
tm AS (SELECT DISTINCT ON (constructorId) constructorId, name FROM teams WHERE file_date = (SELECT p FROM lt)
       ORDER BY constructorId, constructorRef, name, nationality),
j AS (
  SELECT ra.year AS race_year, pres.driverId AS driver_id,
         CASE WHEN d.name.forename IS NULL OR d.name.surname IS NULL THEN NULL
              ELSE d.name.forename || ' ' || d.name.surname END AS driver_name,
         tm.name AS team, pres.points, pres.position
  FROM pres JOIN races ra ON ra.raceId = pres.raceId JOIN racers d ON d.driverId = pres.driverId
       JOIN tm ON tm.constructorId = pres.constructorId)
"""

DRIVER_STANDINGS_SQL = _PRESENTATION + """
, s AS (SELECT race_year, driver_id, max(driver_name) AS driver_name, sum(points) AS total_points,
        count(*) FILTER (WHERE position = 1) AS number_wins FROM j GROUP BY 1, 2)
SELECT race_year, driver_id, driver_name, total_points, number_wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, number_wins) AS INT) AS rank
FROM s
"""

TEAM_STANDINGS_SQL = _PRESENTATION + """
, s AS (SELECT race_year, team, sum(points) AS total_points,
        count(*) FILTER (WHERE position = 1) AS number_wins FROM j GROUP BY 1, 2)
SELECT race_year, team, total_points, number_wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, number_wins) AS INT) AS rank
FROM s
"""

_CALCULATED = f"""
WITH dd AS ({_RESULTS_DEDUPED}),
lt AS (SELECT max(file_date) AS p FROM teams),
tm AS (SELECT DISTINCT ON (constructorId) constructorId, name FROM teams WHERE file_date = (SELECT p FROM lt)
       ORDER BY constructorId, constructorRef, name, nationality),
c AS (
  SELECT ra.year AS race_year, tm.name AS team_name, dd.driverId AS driver_id,
         CASE WHEN d.name.forename IS NULL OR d.name.surname IS NULL THEN NULL
              ELSE d.name.forename || ' ' || d.name.surname END AS driver_name,
         dd.raceId AS race_id, dd.position, dd.points, CAST(11 - dd.position AS INT) AS calculated_points, dd.file_date
  FROM dd JOIN racers d ON d.driverId = dd.driverId JOIN tm ON tm.constructorId = dd.constructorId
       JOIN races ra ON ra.raceId = dd.raceId
  WHERE dd.position <= 10),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS r1,
                            count(*) OVER (PARTITION BY driver_id, race_id) AS n FROM c) WHERE r1 = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS r2
                     FROM c) WHERE r2 = 1),
calc AS (
  SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
         l.calculated_points, f.n > 1 AS was_updated
  FROM f JOIN l ON f.driver_id = l.driver_id AND f.race_id = l.race_id)
"""

CALCULATED_RACE_RESULTS_SQL = _CALCULATED + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points, was_updated
FROM calc
"""


def dominant_drivers_sql(min_races: int = 50) -> str:
    return _CALCULATED + f"""
, g AS (SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points
        FROM calc GROUP BY 1 HAVING count(*) >= {min_races})
SELECT driver_name, total_races, total_points, total_points / total_races AS avg_points,
       CAST(rank() OVER (ORDER BY total_points / total_races DESC) AS INT) AS driver_rank
FROM g
"""


def dominant_drivers_by_year_sql(min_races: int = 50) -> str:
    return _CALCULATED + f"""
, g AS (SELECT driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points
        FROM calc GROUP BY 1 HAVING count(*) >= {min_races}),
rk AS (SELECT driver_name, rank() OVER (ORDER BY total_points / total_races DESC) AS driver_rank FROM g)
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points
FROM calc WHERE driver_name IN (SELECT driver_name FROM rk WHERE driver_rank <= 10)
GROUP BY 1, 2
"""


DOMINANT_DRIVERS_SQL = dominant_drivers_sql(50)
DOMINANT_DRIVERS_BY_YEAR_SQL = dominant_drivers_by_year_sql(50)

WEEKLY_DROP_WINDOWS_SQL = """
WITH t AS (SELECT file_date, epoch(CAST(file_date AS DATE)) AS s FROM race_results WHERE file_date IS NOT NULL),
o AS (SELECT epoch(TIMESTAMP '2021-03-14 20:14:00') AS origin, 604800 AS w),
b AS (SELECT t.*, o.origin + floor((t.s - o.origin) / o.w) * o.w AS start_s, o.w FROM t, o)
SELECT make_timestamp(CAST(start_s * 1000000 AS BIGINT)) AS window_start,
       make_timestamp(CAST((start_s + w) * 1000000 AS BIGINT)) AS window_end,
       strftime(make_timestamp(CAST((start_s + w) * 1000000 AS BIGINT)), '%Y-%m-%d') AS window_label,
       count(DISTINCT file_date) AS drops, count(*) AS result_rows
FROM b GROUP BY start_s, w
"""

FASTEST_LAP_PER_RACE_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY milliseconds, driverId, lap) AS rn
                          FROM lap_times WHERE milliseconds IS NOT NULL) WHERE rn = 1)
SELECT b.raceId AS race_id, r.year AS race_year, r.name AS race_name, b.driverId AS driver_id, b.lap,
       b.milliseconds, b.time AS lap_time
FROM b LEFT JOIN races r ON r.raceId = b.raceId
"""

# The processed tables without their load-time columns.
_DIMENSION_DROP = "(SELECT max(file_date) FROM teams)"

INGEST_RACES_SQL = f"""
SELECT CAST(raceId AS BIGINT) AS race_id, year AS race_year, round, circuitId AS circuit_id, name AS race_name,
       CASE WHEN regexp_matches(time, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                 AND CAST(substr(time, 1, 2) AS INT) < 24 AND CAST(substr(time, 4, 2) AS INT) < 60
                 AND CAST(substr(time, 7, 2) AS INT) < 60
            THEN CAST(date AS TIMESTAMP) + CAST(time AS INTERVAL) END AS race_timestamp,
       {_DIMENSION_DROP} AS file_date
FROM races
"""

INGEST_RACERS_SQL = f"""
SELECT driverId AS driver_id, driverRef AS driver_ref, nullif(number, '\\N') AS number, nullif(code, '\\N') AS code,
       CASE WHEN name.forename IS NULL OR name.surname IS NULL THEN NULL
            ELSE name.forename || ' ' || name.surname END AS name,
       dob, nationality, {_DIMENSION_DROP} AS file_date
FROM racers
"""

INGEST_TEAMS_SQL = f"""
SELECT DISTINCT ON (constructorId) constructorId AS constructor_id, constructorRef AS constructor_ref, name,
       nationality, file_date
FROM teams WHERE file_date = {_DIMENSION_DROP}
ORDER BY constructorId, constructorRef NULLS LAST, name NULLS LAST, nationality NULLS LAST
"""

INGEST_RESULTS_SQL = f"""
WITH dd AS ({_RESULTS_DEDUPED}),
res AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY resultId, raceId ORDER BY file_date DESC, driverId) AS rk FROM dd)
  WHERE rk = 1)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, grid,
       position, positionText AS position_text, positionOrder AS position_order, points, laps,
       nullif(time, '\\N') AS time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM res
"""

INGEST_LAP_TIMES_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date FROM (
  SELECT *, row_number() OVER (PARTITION BY raceId, driverId, lap
                               ORDER BY file_date DESC, position, milliseconds, time DESC) AS rk
  FROM lap_times) WHERE rk = 1
"""

RACE_RESULTS_PRESENTATION_SQL = _PRESENTATION.replace(
    "SELECT ra.year AS race_year, pres.driverId AS driver_id,",
    "SELECT pres.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, pres.driverId AS driver_id, "
    "pres.grid, pres.fastestLap AS fastest_lap, nullif(pres.time, '\\N') AS race_time, pres.file_date, "
    "nullif(d.number, '\\N') AS driver_number, d.nationality AS driver_nationality, "
    "CASE WHEN regexp_matches(ra.time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$') AND CAST(substr(ra.time, 1, 2) AS INT) < 24 "
    "AND CAST(substr(ra.time, 4, 2) AS INT) < 60 AND CAST(substr(ra.time, 7, 2) AS INT) < 60 "
    "THEN CAST(ra.date AS TIMESTAMP) + CAST(ra.time AS INTERVAL) END AS race_date,") + """
SELECT race_id, driver_id, race_year, race_name, race_date, driver_name, driver_number, driver_nationality, team,
       grid, fastest_lap, race_time, points, position, file_date
FROM j
"""
