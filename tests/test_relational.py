"""Projections, lookups and group helpers on small frames, nulls and repeated keys included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import relational as R


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_projections(spark):
    df = spark.createDataFrame([(1, "a", 2.5)], "raceId int, Full_Name string, score double")
    assert R.project(df, ["score", "raceId"], {"raceId": "race"}, ["score"]).columns == ["race"]
    assert R.rename_by_rule(df).columns == ["race_id", "full_name", "score"]
    with pytest.raises(ValueError):
        R.rename_by_rule(df, pattern=".*", to="x")
    assert R.select_by_type(df).columns == ["raceId", "score"]
    assert R.select_by_type(df, ["string"]).columns == ["Full_Name"]


def test_case_when(spark):
    df = spark.range(3)
    branches = [(F.col("id") == 0, "none"), (F.col("id") < 2, F.col("id").cast("string"))]
    assert [r[0] for r in df.select(R.case_when(branches)).collect()] == ["none", "1", None]
    assert [r[0] for r in df.select(R.case_when(branches, "many")).collect()] == ["none", "1", "many"]


def test_lookups_keep_the_rows(spark):
    facts = spark.createDataFrame([(1, None), (1, "own"), (2, None), (None, None)], "k int, v string")
    dim = spark.createDataFrame([(1, "b"), (1, "a"), (None, "z")], "k int, v string")
    assert _rows(R.lookup_one(facts, dim, "k", "k", [F.col("v")], "d_").select(facts.k, facts.v, "d_v")) == sorted(
        [(1, None, "a"), (1, "own", "a"), (2, None, None), (None, None, None)], key=str)
    one = dim.filter("v <> 'b'")
    assert _rows(R.fill_from_lookup(facts, one, "k", "v")) == sorted([(1, "a"), (1, "own"), (2, None), (None, None)], key=str)
    assert _rows(R.affected_groups(facts, dim, ["k"])) == sorted([(1, None), (1, "own")], key=str)


def test_groups_and_unions(spark):
    df = spark.createDataFrame([("x", 3), ("x", 1), ("x", 2), ("y", 5)], "g string, n int")
    assert _rows(R.top_n_per_group(df, ["g"], [F.col("n").desc()], 2)) == [("x", 2, 2), ("x", 3, 1), ("y", 5, 1)]
    assert _rows(R.union_distinct(df, df)) == _rows(df)
    lists = spark.createDataFrame([(["a", "a", "b"],), (["a"],), (None,)], "items array<string>")
    assert _rows(R.token_counts(lists, "items")) == [("a", 2), ("b", 1)]
    assert _rows(R.token_counts(lists, "items", once_per_row=False)) == [("a", 3), ("b", 1)]


def test_star_and_calendar(spark):
    facts = spark.createDataFrame([(1, 1, "2024-05-06 23:59:00"), (1, 2, "2024-05-07 00:00:00")], "a int, b int, at string")
    dims = [(spark.createDataFrame([(1, "one")], "a int, a_name string"), "a"), (spark.createDataFrame([(2, "two")], "b int, b_name string"), ["b"])]
    assert _rows(R.star_join(facts, dims).select("a_name", "b_name")) == [("one", "two")]
    days = spark.sql("SELECT DATE'2024-05-06' AS date, 'Monday' AS day")
    assert _rows(R.join_calendar(facts, days, "at").select("b", "day")) == [(1, "Monday")]
