"""Running totals, row numbers and exact quantiles of groups of any size.

A window function puts a whole group in one task.  Here rows are dealt into sorted
ranges, which may cut a group; each range adds up its own part, and the totals of
the ranges before it are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_workspace


def running_total(df: DataFrame, by: Sequence[str], order: Sequence[Column], amount: Column | None = None,
                  out: str = "before") -> DataFrame:
    """Adds the sum of ``amount`` over the rows before each row of its group, in ``order``.

    Without ``amount`` it counts those rows.  NULL keys form a group.  ``order``
    should leave no ties, whose rows can't be told apart.  The sorted rows are
    stored in the work folder, so a lost task reads the same ranges again.
    """
    path = f"{new_workspace(df.sparkSession, 'ranges')}/rows"
    value = F.lit(1).cast("bigint") if amount is None else amount
    df.withColumn("__amount", value).repartitionByRange(*[F.col(c).asc_nulls_first() for c in by], *order) \
        .withColumn("__range", F.spark_partition_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("__range", *by).agg(F.sum("__amount").alias("__total"))
    one = [F.lit(0)] if not by else []
    offset = F.sum("__total").over(Window.partitionBy(*by, *one).orderBy("__range").rowsBetween(*earlier))
    # only a group that a range takes over from the one before it has an offset: at most one for each range
    offsets = totals.withColumn("__offset", offset).filter("__offset IS NOT NULL").select(
        F.col("__range").alias("__r"), *[F.col(c).alias(f"__k_{c}") for c in by], "__offset")
    same = F.col("__range") == F.col("__r")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
    own = F.sum("__amount").over(Window.partitionBy("__range", *by).orderBy(*order).rowsBetween(*earlier))
    found = rows.withColumn("__own", own).join(offsets, same, "left")
    return found.select(*df.columns, (F.coalesce("__own", F.lit(0)) + F.coalesce("__offset", F.lit(0))).alias(out))


def numbered(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str = "number") -> DataFrame:
    """Numbers the rows of each group from 1, in ``order``."""
    return running_total(df, by, order, out=out).withColumn(out, (F.col(out) + 1).cast("int"))


def picked_quantiles(freq: DataFrame, value: str, count: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles of values with their counts: ``*by, n, q``.

    The value at each wanted position is picked where the running total of the
    counts passes it; no task holds the values of a group.
    """
    by = list(by)
    asked = F.array(*[F.lit(float(p)) for p in probs])

    def places(side: int, whole) -> Column:
        return F.transform(asked, lambda p, i: F.struct(i.alias("i"), F.lit(side).alias("side"), whole((F.col("__n") - 1) * p).cast("bigint").alias("at")))

    wanted = F.concat(places(0, F.floor), places(1, F.ceil))
    sizes = freq.groupBy(*by).agg(F.sum(count).alias("__n")).withColumn("__wanted", wanted)
    sizes = sizes.select(*[F.col(c).alias(f"__g_{c}") for c in by], "__n", "__wanted")
    rows = running_total(freq, by, [F.col(value).asc()], F.col(count), "__before")
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__g_{c}"))
    if by:
        rows = rows.join(sizes, same)
    else:  # one row for the whole table
        rows = rows.withColumn("__one", F.lit(1)).join(F.broadcast(sizes.withColumn("__one", F.lit(1))), "__one")
    covers = F.filter("__wanted", lambda w: (w["at"] >= F.col("__before")) & (w["at"] < F.col("__before") + F.col(count)))
    picked = rows.select(*by, F.col(value).cast("double").alias("__v"), "__n", F.inline(covers))
    ends = picked.groupBy(*by, "__n", "i").agg(*[F.max(F.when(F.col("side") == s, F.col("__v"))).alias(f"__v{s}") for s in (0, 1)])
    at = (F.col("__n") - 1) * F.element_at(asked, F.col("i") + 1)
    between = (F.ceil(at) - at) * F.col("__v0") + (at - F.floor(at)) * F.col("__v1")
    q = F.when(F.col("__v0") == F.col("__v1"), F.col("__v0")).otherwise(between)
    listed = ends.groupBy(*by, F.col("__n").alias("n")).agg(F.array_sort(F.collect_list(F.struct("i", q.alias("q")))).alias("q"))
    return listed.select(*by, "n", F.transform("q", lambda x: x["q"]).alias("q"))
