"""A key holding a third of all rows: writes split it, survivor selection combines it map-side."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.session import new_workspace
from quarry.sources import tables as T


def _skewed(spark, n=30000):
    # a third of the rows share race 1; the rest spread over 200 races
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 200 + 2).cast("bigint").alias("race_id"),
        F.col("id").alias("result_id"), (F.col("id") % 7).cast("double").alias("points"),
        F.lit("2021-03-21").alias("file_date"))


def test_hot_partition_is_split_over_files(spark):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        path = f"{new_workspace(spark, 't_skew')}/results"
        T.write_partitioned(_skewed(spark), path, ["race_id"])
        hot = [f for f in os.listdir(f"{path}/race_id=1") if f.endswith(".parquet")]
        cold = [f for f in os.listdir(f"{path}/race_id=5") if f.endswith(".parquet")]
        assert len(hot) > len(cold) >= 1
        assert spark.read.parquet(path).count() == 30000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)


def test_hot_key_survivor_selection_is_map_side(spark):
    df = _skewed(spark).withColumn("copy", F.col("result_id") % 5)
    picked = T.first_by(df, ["race_id"], [("points", True), ("result_id", False)])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan or "partial_min_by" in plan
    got = {r.race_id: (r.points, r.result_id) for r in picked.collect()}
    assert got[1] == (6.0, 6)  # the first id with the highest points in the hot race
    assert len(got) == 201
