"""URL filtering by host and path rules, and exact key lists held as a cascade of Bloom filters.

A Bloom filter answers "listed" for some keys that aren't.  Over a known universe
of keys these can be found and put into a second filter, the keys wrongly in that
one into a third, and so on until none is left.  The first level that doesn't hold
a key then decides exactly.  The cascade takes a few bits for each listed key.
All of it is column expressions and joins with the small filter table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import staged
from quarry.session import read_table

#: Host, path and verdict of the rules that apply to all pages.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Hash functions of a filter, its bits for each key, and the keys of one shard (which bounds a shard's filters).
HASHES, BITS_PER_KEY, SHARD_KEYS = 4, 8, 4_096


def host_of(url: Column) -> Column:
    """The part between the first ``://`` and the path, query or fragment, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.call_function("translate", host, F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.lit("abcdefghijklmnopqrstuvwxyz")), F.lit(""))


def path_of(url: Column) -> Column:
    """The part from the end of the host up to the query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule (``rule``, ``verdict``) whose host is the url's or a parent domain and whose path starts the url's; else null."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return reduce(lambda found, rule: F.when(rule[0], rule[1]).otherwise(found), reversed(fits), F.lit(None))


def _places(key: Column, level: int, bits: Column) -> list[Column]:
    """The bits of a key in the filter of a level."""
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), bits) for i in range(HASHES)]


def _holds(key: Column, level: int, words: Column) -> Column:
    """Whether the level's filter, an array of 64-bit words, has all bits of the key; an empty one holds nothing."""
    bits = F.size(words).cast("long") * 64
    hit = [F.expr("1L").bitwiseAND(F.call_function("shiftright", F.get(words, (p / 64).cast("int")), (p % 64).cast("int"))) == 1
           for p in _places(key, level, bits)]
    return F.when(F.size(words) > 0, reduce(lambda a, b: a & b, hit)).otherwise(False)


def _filters(keys: DataFrame, level: int) -> DataFrame:
    """One filter for each shard: ``shard`` and its ``words``."""
    sizes = keys.groupBy("shard").agg(F.ceil(F.count("*") * BITS_PER_KEY / 64).cast("long").alias("n"))
    bits = (keys.join(sizes, "shard").select("shard", "n", F.explode(F.array(*_places(F.col("key"), level, F.col("n") * 64))).alias("bit"))
            .groupBy("shard", "n", (F.col("bit") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("value")))
    # a shard has a bounded number of words
    found = bits.groupBy("shard", "n").agg(F.map_from_entries(F.collect_list(F.struct("word", "value"))).alias("by_word"))
    return found.select("shard", F.transform(F.sequence(F.lit(0), (F.col("n") - 1).cast("int")), lambda i: F.coalesce(F.get(F.array(F.col("by_word")[i]), F.lit(0)), F.lit(0).cast("long"))).alias("words"))


class KeyCascade:
    """Exact membership of listed keys among all keys of a universe."""

    def __init__(self, table: DataFrame, shards: int, levels: int):
        self.table, self.shards, self.levels = table, shards, levels

    def shard_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.shards))

    def mark(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Adds a boolean column: whether ``key``, a column of keys of the universe, is listed.

        The filters are looked up by shard; Spark broadcasts their table if it is small.
        """
        levels = [f"_level{i}" for i in range(self.levels)]
        filters = self.table.select(F.col("shard").alias("_shard"), *[F.col(f"level{i}").alias(n) for i, n in enumerate(levels)])
        joined = df.withColumn("_shard", self.shard_of(F.col(key))).join(filters, "_shard", "left")
        # the first level without the key decides: an even one says no, an odd one yes
        listed = F.lit(self.levels % 2 == 1)
        for i in reversed(range(self.levels)):
            listed = F.when(_holds(F.col(key), i, F.coalesce(levels[i], F.array().cast("array<long>"))), listed).otherwise(F.lit(i % 2 == 1))
        return joined.withColumn(name, listed).drop("_shard", *levels)


def build_cascade(keys: DataFrame, key: str = "key", listed: str = "listed") -> KeyCascade:
    """Builds the cascade from the distinct keys of the universe, each marked as listed or not.

    Keys are dealt into shards by hash, so a filter's size is bounded whatever the
    number of keys.  Every level is built from the keys that the one before has
    wrong; they become fewer by a constant factor until none is left.
    """
    keys = keys.select(F.col(key).alias("key"), F.col(listed).alias("listed")).filter("key is not null")
    shards = max(1, -(-keys.count() // SHARD_KEYS))
    keys = staged(keys.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))), "keys")
    table = keys.select("shard").distinct()
    inside, outside, level = keys.filter("listed"), keys.filter("not listed"), 0
    while not inside.isEmpty():
        filters = staged(_filters(inside, level), "filters")
        table = table.join(filters.withColumnRenamed("words", f"level{level}"), "shard", "left")
        wrong = (outside.join(filters, "shard").filter(_holds(F.col("key"), level, F.col("words"))).drop("words"))
        inside, outside, level = staged(wrong, "wrong"), inside, level + 1
    return KeyCascade(staged(table, "cascade"), shards, level)


def filter_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules=RULES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each url.

    The longest fitting rule decides.  For all other urls the verdict comes from a
    block list of site sections (a host and the first part of the path): those where
    the rules block some page and allow none.  The list is held as a cascade over all
    sections of the table.  A null url, or one without ``://``, has an empty host and
    path and is allowed.  Each row gives one row.
    """
    parts = pages.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("found.verdict") == "block"
    judged = judged.withColumn("section", F.concat("host", F.regexp_extract("path", "^/[^/]*+", 0)))
    sections = judged.groupBy("section").agg(F.coalesce(F.bool_and(blocked), F.lit(False)).alias("listed"))
    marked = build_cascade(sections, "section").mark(judged, "section", "listed")
    return marked.select(key, "host", "path", "found.rule", F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed or blocked, and by which rule."""
    return filter_urls(read_table(spark, root, "pages"))
