"""Numbering and quantiles over sorted ranges, encodings without a limit of levels, and maps of columns found in the data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import features as C
from quarry.operators import relational as R
from quarry.operators.ranges import numbered
from quarry.operators.stats import exact_quantiles


@pytest.fixture(autouse=True)
def small_ranges(spark):
    """Keeps ranges apart that would be put together for their size, so that groups are cut."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_group_is_numbered_by_several_tasks(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id") % 500).alias("k"), F.hash("id").alias("v"), "id")
    got = numbered(rows, ["k"], [F.col("v").desc(), F.col("id").asc()]).toPandas()
    want = rows.toPandas().sort_values(["v", "id"], ascending=[False, True])
    want["number"] = want.groupby("k", dropna=False).cumcount() + 1
    both = got.merge(want[["id", "number"]], on="id")
    assert len(both) == 30_000 and (both.number_x == both.number_y).all()


def test_quantiles_equal_numpy(spark):
    rows = spark.range(5_000).select((F.col("id") % 4).alias("k"), F.when(F.col("id") % 7 > 0, F.round(F.sin("id") * 50, 1)).alias("v"))
    pdf, probs = rows.toPandas().dropna(), [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]
    for r in exact_quantiles(rows, "v", probs, ["k"]).collect():
        own = pdf[pdf.k == r.k].v
        assert r.n == len(own) and np.allclose(r.q, np.quantile(own, probs))
    whole = exact_quantiles(rows, "v", probs).first()
    assert whole.n == len(pdf) and np.allclose(whole.q, np.quantile(pdf.v, probs))
    assert exact_quantiles(rows.filter("v > 1000"), "v", probs).isEmpty()


def test_one_hot_of_twenty_thousand_levels(spark):
    rows = spark.range(20_001).select("id", F.when(F.col("id") < 20_000, F.format_string("level %05d", "id")).alias("c"))
    got = {r.id: (r.x.size, list(r.x.indices)) for r in C.one_hot_sparse(rows, "c", "x").collect()}
    assert got == {i: (20_000, [i] if i < 20_000 else []) for i in range(20_001)}


def test_columns_found_in_the_data(spark):
    rows = spark.createDataFrame([(1, "a.b", 1.0), (1, "A.b", 2.0), (1, "a.b", 4.0), (2, "k", 0.0), (2, None, 9.0), (2, "a b", None)], "k int, name string, v double")
    maps = R.pivot_map(rows, ["k"], "name", "v", "cells")
    assert {r.k: r.cells for r in maps.collect()} == {1: {"a.b": 5.0, "A.b": 2.0}, 2: {"k": 0.0, "a b": None}}
    wide = R.map_columns(maps, "cells")
    assert wide.columns == ["k", "A.b", "a b", "a.b_2", "k_2"]
    assert sorted(map(tuple, wide.collect())) == [(1, 2.0, None, 5.0, None), (2, None, None, None, 0.0)]
