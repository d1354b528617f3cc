"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import staged


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Labels each node of the links ``(a, b)`` with the least node that it reaches: ``(node, component)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node that it knows.  The
    number of steps grows with the logarithm of the longest chain.  Neighbours are
    never gathered in one place; a node with very many is joined like any other.
    """
    edges = staged(links.filter("a <> b").select("a", "b").distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(smaller.union(least.select("a", "m")).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after further links ``(a, b)``: only the components that these links touch are worked on.

    A node without a label is a component of its own.
    """
    end = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    touched = links.join(end("a"), "a", "left").join(end("b"), "b", "left").select(
        F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    merged = staged(components(touched), "merged")
    moved = labels.join(merged.select(F.col("node").alias("component"), F.col("component").alias("to")), "component", "left")
    return (moved.select("node", F.coalesce("to", "component").alias("component"))
            .union(merged.join(labels, "node", "left_anti").select("node", "component")))
