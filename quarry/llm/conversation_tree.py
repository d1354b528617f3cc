"""The tree of all beginnings that conversations share.

A node stands for a sequence of turns; a conversation is a member of every node
that it starts with.  Conversations are sorted by their turns, so the members of a
node lie side by side.  Each run of neighbours is peeled from its deepest turn on:
conversations that end at a depth join the nodes left over from below, the last turn
is taken off, and what is then equal becomes one node.  Nodes at the edges of a run
may go on in the next one.  They come out as partial nodes, far fewer than the
conversations, and are peeled again in the same way.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import staged
from quarry.llm.ragged import offsets, spread
from quarry.session import ship_package

#: A turn as two 64-bit hashes and the UTF-8 bytes of its text.
_TURNS = "array<struct<h:long,i:long,bytes:long>>"
_ITEM = f"turns {_TURNS}, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Rows that one task peels alone at the end, and turns held by a task at a time.
LAST_ROWS, HELD_TURNS = 10_000, 2_000_000


def turn_lists(turns: DataFrame, without_turns: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its turns in order, hashed, so that texts stay where they are read."""
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turn = F.struct("turn", F.col("role"), F.xxhash64(*text).alias("h"), F.xxhash64(F.lit(1), *text).alias("i"), F.octet_length(text[1]).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if without_turns is not None:
        rows = rows.unionByName(without_turns.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(t["h"].alias("h"), t["i"].alias("i"), t["bytes"].alias("bytes")))
    return rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("turns"))


class _Run:
    """Neighbouring rows, sorted by turns and then by conversation."""

    def __init__(self, table: pa.Table):
        lists = table["turns"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        self.at = lists.offsets.to_numpy().astype(np.int64)
        flat = lists.values
        self.turns = flat
        h, i, self.bytes = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        self.depth = np.diff(self.at)
        #: Turns that each row shares with the one before it.
        self.shared = np.zeros(len(lists), np.int64)
        if len(lists) > 1:
            least = np.minimum(self.depth[1:], self.depth[:-1])
            left, right = spread(self.at[:-2], least), spread(self.at[1:-1], least)
            step = spread(np.zeros(len(least), np.int64), least)
            other = np.flatnonzero((h[left] != h[right]) | (i[left] != i[right]))
            row = np.repeat(np.arange(len(least)), least)[other]
            first = np.append(True, row[1:] != row[:-1])[: len(row)]
            self.shared[1:] = least
            self.shared[1 + row[first]] = step[other][first]

    def edge(self) -> np.ndarray:
        """The turns that each row shares with the first or the last row of the run; deeper nodes end inside it."""
        first = np.minimum.accumulate(np.append(self.depth[:1], self.shared[1:]))
        last = np.minimum.accumulate(np.append(self.depth[-1:], self.shared[:0:-1]))[::-1]
        return np.maximum(first, last)

    def beginnings(self, rows: np.ndarray, depth: int, known: np.ndarray) -> pa.Array:
        """The first ``depth`` turns of the rows that are ``known``, else null."""
        at = offsets(np.where(known, depth, 0))
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), self.turns.take(pa.array(spread(self.at[rows], np.diff(at)))), mask=pa.array(~known))


_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = f"{_ITEM}, depth int, partial boolean, ended string, ends_sha256 string, parent {_TURNS}, parent_conv_id long"


def _peel(table: pa.Table, alone: bool, first_pass: bool):
    """The nodes of one run, a batch for each depth; without ``alone``, nodes at its edges are partial.

    A partial node holds what ended at it and its whole nodes below; other partial
    nodes below count for themselves.
    """
    run = _Run(table)
    items = {k: table[k].to_numpy() for k in ("conv_id", *_SUMS)}
    edge = np.full(len(run.depth), -1) if alone else run.edge()
    by_depth = np.argsort(-run.depth, kind="stable")
    deepest = int(run.depth.max())
    cut = [np.searchsorted(-run.depth[by_depth], -np.arange(deepest + 1), side).tolist() for side in ("left", "right")]
    row, left, below = np.zeros(0, np.int64), {k: np.zeros(0, np.int64) for k in items}, None
    for depth in range(deepest, -1, -1):
        ended = np.sort(by_depth[cut[0][depth] : cut[1][depth]])
        order = np.argsort(both := np.concatenate([row, ended]), kind="stable")
        both, own = both[order], np.repeat([False, True], [len(row), len(ended)])[order]
        start = np.flatnonzero(np.append(True, run.shared[both[1:]] < depth)[: len(both)])
        merged = {k: np.concatenate([left[k], items[k][ended]])[order] for k in items}
        merged["n_children"] = np.where(own, merged["n_children"], 1)
        node = {k: np.add.reduceat(merged[k], start) for k in _SUMS} if len(start) else {k: merged[k] for k in _SUMS}
        node["conv_id"] = np.minimum.reduceat(merged["conv_id"], start) if len(start) else merged["conv_id"]
        first = both[start]
        partial = edge[first] >= depth
        if depth:
            node["saved_tokens"] = node["saved_tokens"] + np.where(partial, 0, (node["n_convs"] - 1) * run.bytes[run.at[first] + depth - 1])
        node["n_leaves"] = np.where(partial | (node["n_children"] > 0), node["n_leaves"], 1)
        texts: list[str | None] = [None] * len(first)
        if first_pass:
            group = np.searchsorted(start, np.flatnonzero(own), "right") - 1
            at = np.searchsorted(group, np.arange(len(first) + 1)).tolist()
            ids = list(map(str, items["conv_id"][ended].tolist()))
            texts = [",".join(ids[a:b]) for a, b in zip(at, at[1:])]
        made = (depth, first, partial, node, texts)
        if below:
            yield _batch(run, *below, first_pass, made)
        below, row, left = made, first[~partial], {k: v[~partial] for k, v in node.items()}
    yield _batch(run, *below, first_pass, None)


def _batch(run: _Run, depth: int, first: np.ndarray, partial: np.ndarray, node: dict, texts: list, first_pass: bool, above: tuple | None):
    """The nodes of one depth as a record batch; ``above`` are the nodes one turn shorter."""
    apart, parents, unknown = np.zeros(len(first), bool), np.zeros(len(first), np.int64), np.ones(len(first), bool)
    if above and len(first):
        at = np.maximum(np.searchsorted(above[1], first, "right") - 1, 0)
        apart = above[2][at] & ~partial if len(above[1]) else apart
        parents, unknown = (above[3]["conv_id"][at] if len(above[1]) else parents), partial | apart
    whole = [None if p or not first_pass else hashlib.sha256(t.encode()).hexdigest() for p, t in zip(partial.tolist(), texts)]
    return pa.RecordBatch.from_pydict({
        "turns": run.beginnings(first, depth, partial | (not first_pass)), **node,
        "depth": pa.array(np.full(len(first), depth), pa.int32()), "partial": partial,
        "ended": pa.array([t if p and t else None for p, t in zip(partial.tolist(), texts)], pa.string()),
        "ends_sha256": pa.array(whole, pa.string()),
        "parent": run.beginnings(first, max(depth - 1, 0), apart), "parent_conv_id": pa.array(parents, mask=unknown)})


def _peeled(items: DataFrame, alone: bool, first_pass: bool) -> DataFrame:
    """Sorts the items into runs of neighbours and peels each."""
    dealt = items.coalesce(1) if alone else items.repartitionByRange("turns", "conv_id")
    ship_package(items.sparkSession)
    names = [x.split(" ")[0] for x in ("turns", "conv_id", *_SUMS, "depth", "partial", "ended", "ends_sha256", "parent", "parent_conv_id")]

    def work(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows + len(batch.column(0).flatten())
            if size > HELD_TURNS and not alone:
                yield from (b.select(names) for b in _peel(pa.Table.from_batches(held), alone, first_pass))
                held, size = [], 0
        if held and size:
            yield from (b.select(names) for b in _peel(pa.Table.from_batches(held), alone, first_pass))

    return dealt.sortWithinPartitions("turns", "conv_id").mapInArrow(work, _NODE)


def _digests(nodes: DataFrame) -> DataFrame:
    """One checksum for each partial node, over the conversations that ended at it in all runs, in order."""
    parts = nodes.filter("ended IS NOT NULL").select("turns", "ended", F.substring_index("ended", ",", 1).cast("long").alias("from"))

    def work(batches):
        turns = digest = None
        done: list = []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or key != turns:
                    done += [(turns, digest.hexdigest())] if digest else []
                    turns, digest = key, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
        done += [(turns, digest.hexdigest())] if digest else []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in done], batch.schema.field("turns").type), pa.array([d for _, d in done])], ["turns", "ends_sha256"])

    return parts.repartition("turns").sortWithinPartitions("turns", "from").mapInArrow(work, f"turns {_TURNS}, ends_sha256 string")


def conversation_tree(turns: DataFrame, without_turns: DataFrame | None = None, last_rows: int = LAST_ROWS) -> DataFrame:
    """The nodes of the tree of conversations, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct sequence of first turns is a node; the root has none.  Returned
    are ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``, null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes of the subtree, itself included), ``saved_tokens`` (over the
    subtree, the bytes of each node's last text for every member but one) and
    ``ends_sha256`` (of the ids of the conversations that end there, ascending).

    ``without_turns`` names further conversations by ``conv_id``; those that have no
    turn end at the root.  Turns are ordered by ``turn``, null first, then by role and
    a hash of the text.  A null role or text counts as empty, rows without a
    ``conv_id`` are left out, and other columns aren't read.  Repeated rows are turns of
    their own.  Without conversations there is no node.
    """
    lists = turn_lists(turns, without_turns).select("turns", "conv_id", F.lit(1).cast("long").alias("n_convs"), *[F.lit(0).cast("long").alias(k) for k in _SUMS[1:]])
    items, levels, before = staged(lists, "turn-lists"), [], None
    while True:
        rows = items.count()
        # the last pass takes what little is left, or what lies along a few very deep paths and won't get less
        alone = rows <= last_rows or (before is not None and rows > before / 2)
        levels.append(staged(_peeled(items, alone, not levels), "conversation-nodes"))
        if alone:
            break
        items, before = levels[-1].filter("partial").select(items.columns), rows
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    if len(levels) == 1:
        return levels[0].select(columns)
    later = levels[1]
    for level in levels[2:]:
        later = later.unionByName(level)
    later = later.filter("NOT partial").drop("ends_sha256").join(_digests(levels[0]), "turns", "left").fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()})
    later = staged(later, "shared-nodes")
    every = levels[0].filter("NOT partial").unionByName(later)
    found = later.select(F.col("turns").alias("parent"), F.col("conv_id").alias("found"))
    apart = every.filter("parent IS NOT NULL").join(found, "parent").withColumn("parent_conv_id", F.col("found"))
    return every.filter("parent IS NULL").select(columns).unionByName(apart.select(columns))
