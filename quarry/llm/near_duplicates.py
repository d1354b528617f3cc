"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidate links.

1. Each text becomes a set of word shingles and a 128-value signature.  Equal
   sets form a class, held by its least document from here on.
2. Classes that agree in one of 32 bands of 4 values share a bucket.  Each bucket
   links its members to one of them only, so links grow with the members.
3. Candidate links that set sizes and parities rule out are dropped before any
   join; the others are confirmed on the full shingle sets.
4. Buckets whose members still lie in different components try again with other
   centres, until a round finds no new link.
5. What is still mixed then is searched in full: two sets that are alike enough
   share one of their rarest shingles, so members that do are compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components, joined
from quarry.llm.frames import by_batch, key_type, staged
from quarry.llm.ragged import mix
from quarry.llm.shingles import band_keys, shingle_sets, signatures
from quarry.session import read_table

#: Centres that a bucket with members of several components tries in one round.
CENTRES = 4
#: Sets in which shingles are counted to order them by rarity, and the count from which one is common.
COUNTED, COMMON = 20_000, 20
#: 64-bit words of the parities that stand for a set.
PARITY_WORDS = 4


def _digests(sets) -> tuple[list[int], list[int]]:
    """Two sums over each set: equal for equal sets, and as good as never for others."""
    with np.errstate(over="ignore"):
        return tuple([int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
                     for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F))


def _parities(sets) -> list[list[int]]:
    """For each set, whether an odd number of its hashes falls into each of ``64 * PARITY_WORDS`` cells, as bits."""
    cells = 64 * PARITY_WORDS
    return [np.packbits(np.bincount((s % np.uint64(cells)).astype(np.int64), minlength=cells) % 2 == 1).view(np.int64).tolist() for s in sets]


def _may_link(n: Column, parity: Column, other_n: Column, other_parity: Column, percent: int) -> Column:
    """False only for sets that can't be alike enough.

    Each cell of unequal parity holds at least one shingle that only one of the
    sets has, so their number is never more than the sets' real difference.
    """
    unequal = sum(F.bit_count(parity[i].bitwiseXOR(other_parity[i])) for i in range(PARITY_WORDS))
    return ((100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))
            & ((100 + percent) * unequal <= (100 - percent) * (n + other_n)))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs whose full sets are alike enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b"))

    def work(a, b, left, right):
        keep = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(left, right)):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            x, y = (x, y) if len(x) >= len(y) else (y, x)
            shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
            keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
        return {"a": np.array(a)[keep], "b": np.array(b)[keep]}

    return by_batch(both, ["a", "b", "sa", "sb"], "a long, b long", work)


def _remaining(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of members (``node``, ``n``, ``parity``, ``component``) of different components that may be alike enough.

    In any order of all shingles, the first one that two such sets share is among the
    first ``n - percent / 100 * n + 1`` of each.  Common shingles come last.  If the
    first shared one is common, all shared ones are, so both sets need enough of those.
    """
    own = sets.join(members.select("node"), "node", "left_semi")
    share = min(1.0, COUNTED / max(1, members.count()))
    counted = by_batch(own.filter(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) <= share * 1_000_003), ["shingles"], "shingle long",
                       lambda found: {"shingle": np.concatenate([np.frombuffer(x, np.int64) for x in found])})
    common = counted.groupBy("shingle").count().filter(F.col("count") >= COMMON).orderBy(F.desc("count")).limit(1 << 20).toArrow()
    shingle, count = (common.column(c).to_numpy() for c in ("shingle", "count"))
    order = np.argsort(shingle)
    shared = members.sparkSession.sparkContext.broadcast((shingle[order], count[order]))

    def first(nodes, found):
        known, times = shared.value
        keys, owners, most = [], [], []
        for node, x in zip(nodes, found):
            x = np.frombuffer(x, np.int64)
            seen = np.zeros(len(x), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, x), len(known) - 1)
                seen = np.where(known[at] == x, times[at], 0)
            best = np.lexsort((x, seen))[: len(x) - -(-percent * len(x) // 100) + 1]
            n_common = int((seen > 0).sum())
            limit = np.where(seen[best] > 0, n_common, len(x))
            able = 100 * limit >= percent * len(x)
            keys.append(x[best][able])
            most.append(limit[able])
            owners.append(np.full(int(able.sum()), node))
        return {"shingle": np.concatenate(keys), "node": np.concatenate(owners), "most": np.concatenate(most)}

    rows = staged(by_batch(own, ["node", "shingles"], "shingle long, node long, most long", first).join(members, "node"), "rarest")
    other = rows.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "parity", "component", "most")])
    # of two sets that share only common shingles, one at least has enough for a partner like itself
    leading = rows.filter((100 + percent) * F.col("most") >= 2 * percent * F.col("n"))
    return (leading.join(other, "shingle")
            .filter((F.col("component") != F.col("other_component"))
                    & ((100 + percent) * F.least("most", "other_most") >= percent * (F.col("n") + F.col("other_n")))
                    & _may_link(F.col("n"), F.col("parity"), F.col("other_n"), F.col("other_parity"), percent))
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """The component of each document under links of near-equal texts.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` hundredths of their union; the buckets are made for 75 and
    more.  Returns ``key`` (an integer), ``n_shingles``, ``component_id`` (the least
    key reachable) and ``kept`` (true for that document).  A text that is null or
    has no words is linked with nothing.  Rows with a null key are linked with
    nothing, have no component, and are kept.  Keys should be unique: of repeated
    rows each comes back, all with the same result.
    """
    def sign(keys, texts):
        sets = shingle_sets(texts, words)
        d1, d2 = _digests(sets)
        return {"id": keys, "n": [len(s) for s in sets], "d1": d1, "d2": d2, "parity": _parities(sets), "bands": list(band_keys(signatures(sets)))}

    whole = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = staged(by_batch(whole, ["id", "text"], "id long, n long, d1 long, d2 long, parity array<long>, bands array<long>", sign), "signatures")
    full = signed.filter("n > 0 and id is not null")
    classes = full.groupBy("d1", "d2", "n").agg(F.min("id").alias("node"))
    members = staged(full.join(classes, ["d1", "d2", "n"])
                     .select("id", "n", "node", *[F.when(F.col("id") == F.col("node"), F.col(c)).alias(c) for c in ("parity", "bands")]), "members")

    classes = members.filter("bands is not null")
    sizes = classes.select(F.col("node").alias("centre"), F.col("n").alias("centre_n"), F.col("parity").alias("centre_parity"))
    entries = classes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last")).filter("centre < last")
    entries = staged(entries.join(shared.select("bucket", "centre"), "bucket").join(classes.select("node", "parity").distinct(), "node"), "buckets")

    def gather(nodes, texts):
        sets = shingle_sets(texts, words)
        return {"node": nodes, "shingles": [s.tobytes() for s in sets]}

    wanted = entries.select(F.col("node").alias("id")).distinct()
    sets = staged(by_batch(whole.join(wanted, "id", "left_semi"), ["id", "text"], "node long, shingles binary", gather)
                  .dropDuplicates(["node"]), "shingles")

    possible = _may_link(F.col("n"), F.col("parity"), F.col("centre_n"), F.col("centre_parity"), percent)
    tested = staged(entries.filter("node <> centre").select("centre", "node", "n", "parity").distinct().join(sizes, "centre").filter(possible)
                    .select(F.col("centre").alias("a"), F.col("node").alias("b")), "pairs")
    labels = staged(components(_confirmed(tested, sets, percent)), "labels")
    turn = 0
    while True:
        turn += 1
        placed = entries.select("bucket", "node", "n", "parity").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        centres = [F.min_by("node", F.xxhash64("node", "bucket", F.lit(turn * CENTRES + i))) for i in range(CENTRES)]
        mixed = (placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.array(*centres).alias("centres"))
                 .filter("lo < hi").select("bucket", F.explode(F.array_distinct("centres")).alias("centre")))
        own = labels.toDF("centre", "centre_component")
        mixed = (mixed.join(own, "centre", "left").join(sizes, "centre").groupBy("bucket")
                 .agg(F.collect_list(F.struct("centre", F.coalesce("centre_component", "centre").alias("component"), F.col("centre_n").alias("n"),
                                         F.col("centre_parity").alias("parity"))).alias("centres")))
        # a node has at most one bucket for each band, so its centres are few; each is taken once
        others = F.filter("centres", lambda c: (c["component"] != F.col("component"))
                          & _may_link(F.col("n"), F.col("parity"), c["n"], c["parity"], percent))
        pairs = (placed.join(mixed, "bucket").select("node", F.transform(others, lambda c: c["centre"]).alias("centres")).filter(F.size("centres") > 0)
                 .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres"))
                 .select("node", F.explode("centres").alias("centre"))
                 .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
        pairs = staged(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        more = staged(_confirmed(pairs, sets, percent), "confirmed")
        if more.isEmpty():
            unsettled = placed.join(mixed.select("bucket"), "bucket", "left_semi").select("node", "n", "parity", "component").distinct()
            pairs = _remaining(staged(unsettled, "unsettled"), sets, percent).join(tested.union(pairs), ["a", "b"], "left_anti")
            labels = staged(joined(labels, staged(_confirmed(pairs, sets, percent), "confirmed")), "labels")
            break
        tested = tested.union(pairs)
        labels = staged(joined(labels, more), "labels")

    found = members.join(labels, "node", "left").select("id", "n", F.coalesce("component", "node").alias("component_id"))
    alone = signed.filter("n = 0 or id is null").select("id", "n", F.col("id").alias("component_id"))
    return found.union(alone).select(
        F.col("id").cast(key_type(docs, key)).alias(key), F.col("n").alias("n_shingles"), "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates of another, with all their columns; of repeated rows one stays."""
    gone = staged(near_duplicates(docs, key, text).filter("not kept").select(key).distinct(), "duplicates")
    left = docs.join(gone, key, "left_anti").select(docs.columns)
    repeated = staged(docs.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key), "repeated")
    if repeated.isEmpty():
        return left
    return (left.join(repeated, key, "left_anti").select(docs.columns)
            .unionByName(left.join(repeated, key, "left_semi").select(docs.columns).dropDuplicates([key, text])))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal documents, and the one document of each group to keep."""
    return near_duplicates(read_table(spark, root, "documents"))
