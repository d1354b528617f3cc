"""Football match events: half, occurrence number, home flag, team id and
fixture label, and per-team event totals.

Input events carry ``event_id, match_id, team`` (the side the row is filed
under), ``event_team`` (the side that made the event), ``event_time`` (match
minute) and ``event_type``.  Each match's home side is the ``team`` of its
rows marked home in ``sides`` (``match_id, team, side`` with side ``home`` or
``away``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.features import bucketize
from quarry.operators.ranges import numbered
from quarry.operators.relational import build_dimension, natural_join

# Right-closed halves of a match in minutes: (0, 45] and (45, 130]; minute 0 is in neither.
HALF_EDGES = [0, 45, 130]
HALF_LABELS = ["first_half", "second_half"]


def enrich(events: DataFrame, sides: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Add half, occurrence number, home flag, team id and fixture label.

    ``abbreviations`` holds ``team, abbreviation``.  A match without both a
    home and an away side has no fixture and is dropped by the fixture join.
    """
    e = events.withColumn("half", bucketize(F.col("event_time"), HALF_EDGES, HALF_LABELS))
    e = numbered(e, ["match_id", "event_team", "event_type"],
                 [F.col("event_time").asc_nulls_last(), F.col("event_id").asc()], "occurrence")
    dim = build_dimension(abbreviations.select("team"), "team", "team_id")
    e = e.join(dim.select(F.col("team").alias("event_team"), "team_id"), "event_team", "left")
    s = natural_join(sides, abbreviations)
    home = s.filter(F.col("side") == "home").select("match_id", F.col("team").alias("home_team"),
                                                   F.col("abbreviation").alias("home_abbr"))
    away = s.filter(F.col("side") == "away").select("match_id", F.col("team").alias("away_team"),
                                                   F.col("abbreviation").alias("away_abbr"))
    fixtures = home.join(away, "match_id").withColumn("fixture", F.concat_ws(" - ", "home_abbr", "away_abbr"))
    j = e.join(fixtures.select("match_id", "home_team", "fixture"), "match_id", "inner")
    return j.withColumn("is_home", (F.col("event_team") == F.col("home_team")).cast("int")).drop("home_team")


def team_event_totals(enriched: DataFrame) -> DataFrame:
    """Events per team and type: highest occurrence per match, summed over matches."""
    per_match = enriched.groupBy("match_id", "event_team", "event_type").agg(F.max("occurrence").alias("n"))
    return per_match.groupBy(F.col("event_team").alias("team"), "event_type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("matches"))
