"""Dealing rows out in the order of a key, so that neighbours meet in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in a range, about, and the most ranges; beyond that, ranges grow.
RANGE_ROWS, MOST_RANGES = 4_096, 4_096


def _range_of(key: str, bounds: list) -> Column:
    """The number of bounds that the key reaches, by binary search."""
    steps = len(bounds).bit_length()
    padded = F.array(*[F.lit(b) for b in bounds], *[F.lit(None)] * (2**steps - len(bounds)))
    return F.aggregate(
        F.array(*[F.lit(2**s) for s in reversed(range(steps))]), F.lit(0),
        lambda at, step: F.when(F.col(key) >= F.get(padded, at + step - 1), at + step).otherwise(at)) if bounds else F.lit(0)


def in_order_with_successor(df: DataFrame, key: str, tie: str) -> DataFrame:
    """Deals the rows into ranges of the integer ``key``, in order; each range ends with a copy of the row after it.

    Adds ``range`` and ``successor`` (true for that copy; the first row follows
    the last).  Only the ranges' bounds and first keys pass through the driver.
    Equal keys are ordered by ``tie``; rows without a key are left out.
    """
    df = df.filter(F.col(key).isNotNull())
    ranges = min(MOST_RANGES, -(-df.count() // RANGE_ROWS))
    bounds = sorted(set(df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    placed = df.withColumn("range", _range_of(key, [int(b) for b in bounds]).cast("int"))
    first = {r.range: r.first for r in placed.groupBy("range").agg(F.min(key).alias("first")).collect()}
    used = sorted(first)
    if not used:
        return placed.withColumn("successor", F.lit(False))
    before = F.create_map(*[F.lit(x) for i, r in enumerate(used) for x in (first[r], used[i - 1])])
    own = F.struct(F.col("range"), F.lit(False).alias("successor"))
    copy = F.struct(before[F.col(key)].alias("range"), F.lit(True).alias("successor"))
    dealt = placed.withColumn("to", F.explode(F.when(before[F.col(key)].isNotNull(), F.array(own, copy)).otherwise(F.array(own))))
    return (dealt.withColumns({"range": F.col("to.range"), "successor": F.col("to.successor")}).drop("to")
            .repartitionById(len(bounds) + 1, "range").sortWithinPartitions("range", "successor", key, tie))
