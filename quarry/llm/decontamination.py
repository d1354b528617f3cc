"""Finds passages of benchmark items in documents, small edits included.

Texts are compared by their letters and digits in lower case.  Items are cut
into overlapping windows: long ones, which may hold more edits, and short ones a
few letters apart, so that a copied part of an item holds one too.  A window with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its q-grams with the document, all on diagonals at most
``k`` apart.  So the shared q-grams are counted in overlapping bands of diagonals;
bands that reach the bound are aligned, within the band, to confirm the edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import LETTER, NUMBER, _classes
from quarry.llm.frames import by_batch, key_type, rows_where
from quarry.llm.ragged import WINDOW, SpanHash, code_points, offsets, spread
from quarry.session import read_table

Q = 8
#: Letters of a long window of an item, and from one to the next.  A shorter item is one window.
WINDOW_LETTERS, WINDOW_STEP = 96, 48
#: The same for short windows: any part of an item with 43 letters, about ten words, holds a whole one.
PART_LETTERS, PART_STEP = 40, 4
#: Edits allowed for each letter, and the fewest q-grams that a window must still share after them, if it has as many.
EDIT_SHARE, LEAST_SHARED = 0.1, 9
#: Characters of benchmark text that one pass over the documents looks for; more items take more passes.
BLOCK_CHARS = 500_000
_FILTER_BITS = 22


@lru_cache(1)
def _lower() -> np.ndarray:
    """The lower-case form of every code point, where that is one code point."""
    return np.fromiter((ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


def _letters(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of the pieces in lower case, their places, and where each piece's letters start."""
    codes, at = code_points(pieces)
    kind = _classes()[codes]
    kept = np.flatnonzero((kind == LETTER) | (kind == NUMBER))
    return _lower()[codes[kept]], kept, np.searchsorted(kept, at)


class _Windows:
    """The q-grams of all windows of one length in a block of benchmark items."""

    def __init__(self, letters: np.ndarray, at: np.ndarray, length: int, step: int, least: int):
        starts, owners = [], []
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if b - a >= Q:
                last = max(a, b - length)
                own = sorted({*range(a, last, step), last})
                starts += own
                owners += [i] * len(own)
        self.letters, self.length = letters, length
        self.owner, self.start = np.array(owners, np.int64), np.array(starts, np.int64)
        self.size = np.minimum(length, at[self.owner + 1] - self.start) if len(owners) else np.zeros(0, np.int64)
        self.budget = np.minimum((EDIT_SHARE * self.size).astype(np.int64), np.maximum(0, self.size - Q + 1 - least) // Q)
        self.bound = self.size - Q + 1 - self.budget * Q
        grams = self.size - Q + 1
        place = spread(self.start, grams)
        h = SpanHash(letters).rolling(Q)[place]
        order = np.argsort(h, kind="stable")
        self.gram, first = np.unique(h[order], return_index=True)
        self.posting = np.append(first, len(h))
        self.window = np.repeat(np.arange(len(grams), dtype=np.int32), grams)[order]
        self.place = (place - np.repeat(self.start, grams)).astype(np.int32)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.gram >> np.uint64(64 - _FILTER_BITS)] = True
        self.step = int(self.budget.max(initial=0)) + 1

    def candidates(self, letters: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, window and first diagonal of the bands that share enough q-grams."""
        none = np.zeros(0, np.int64)
        if len(letters) < Q or not len(self.gram):
            return none, none, none
        h = SpanHash(letters).rolling(Q)
        where = np.flatnonzero(self.maybe[h >> np.uint64(64 - _FILTER_BITS)])
        i = np.minimum(np.searchsorted(self.gram, h[where]), len(self.gram) - 1)
        same = self.gram[i] == h[where]
        where, i = where[same], i[same]
        count = self.posting[i + 1] - self.posting[i]
        entry = spread(self.posting[i], count)
        where = np.repeat(where, count)
        band = (where - self.place[entry] + self.length) // self.step
        piece = np.searchsorted(at, where, "right") - 1
        bands = (len(letters) + 2 * self.length) // self.step + 2
        key = (piece * len(self.size) + self.window[entry]) * bands + band
        key, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)  # each band and the one before overlap by half
        window = key // bands % len(self.size)
        enough = shared >= self.bound[window]
        key, window = key[enough], window[enough]
        return key // bands // len(self.size), window, key % bands * self.step - self.length

    def confirmed(self, letters, at, piece, window, diagonal) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Least edits of each candidate, and the letters where its alignment starts and ends."""
        width, big = 4 * self.step, np.int64(1) << 32
        slide = np.arange(width) * big
        first = diagonal - self.step
        cost = np.tile(np.arange(width, dtype=np.int64), (len(piece), 1))  # edits above, the diagonal of the start below
        edits, start, end = (np.zeros(len(piece), np.int64) for _ in range(3))
        for i in range(int(self.size[window].max(initial=0))):
            place = first[:, None] + i + np.arange(width)
            inside = (place >= at[piece][:, None]) & (place < at[piece + 1][:, None])
            text = letters[np.clip(place, 0, len(letters) - 1)]
            own = self.letters[np.minimum(self.start[window] + i, len(self.letters) - 1)]
            both = cost + np.where(inside & (text == own[:, None]), 0, big)
            both[:, :-1] = np.minimum(both[:, :-1], cost[:, 1:] + big)
            cost = np.minimum.accumulate(both - slide, axis=1) + slide
            if len(done := np.flatnonzero(self.size[window] == i + 1)):
                best = cost[done].argmin(axis=1)
                edits[done], start[done] = np.divmod(cost[done, best], big)
                start[done] += first[done]
                end[done] = first[done] + i + 1 + best
        return edits, start, end


class PassageIndex:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, items: Sequence, texts: Sequence[str | None]):
        letters, _, at = _letters([t or "" for t in texts])
        self.items = list(items)
        self.windows = [_Windows(letters, at, WINDOW_LETTERS, WINDOW_STEP, 1), _Windows(letters, at, PART_LETTERS, PART_STEP, LEAST_SHARED)]

    def passages(self, texts: Sequence[str | None]) -> list[tuple[int, int, int, int, int, int]]:
        """Text, item, start, end (code points of the text), edits and length of every confirmed window."""
        out = []
        for pieces, owners, begins in _overlapping(texts):
            letters, places, at = _letters(pieces)
            shift = begins - offsets(np.fromiter(map(len, pieces), np.int64))[:-1]
            for index in self.windows:
                piece, window, diagonal = index.candidates(letters, at)
                for c in range(0, len(piece), 4096):
                    p, w = piece[c : c + 4096], window[c : c + 4096]
                    edits, start, end = index.confirmed(letters, at, p, w, diagonal[c : c + 4096])
                    good = edits <= index.budget[w]
                    p, w, edits = p[good], w[good], edits[good]
                    start, end = np.maximum(start[good], at[p]), np.minimum(end[good], at[p + 1])
                    out += zip(owners[p].tolist(), index.owner[w].tolist(), (places[start] + shift[p]).tolist(),
                               (places[end - 1] + 1 + shift[p]).tolist(), edits.tolist(), [index.length] * len(p))
        return out


def _overlapping(texts: Sequence[str | None]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Pieces of the texts with their text and start; those of one long text overlap, so no passage is cut in all of them."""
    pieces, owners, begins, held = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), WINDOW):
            pieces.append(text[at : at + WINDOW + 16 * WINDOW_LETTERS])
            owners.append(i)
            begins.append(at)
            held += len(pieces[-1])
            if held >= WINDOW:
                yield pieces, np.array(owners), np.array(begins)
                pieces, owners, begins, held = [], [], [], 0
    if pieces:
        yield pieces, np.array(owners), np.array(begins)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[PassageIndex]:
    """The items, a bounded block of their text at a time."""
    items, texts, held = [], [], 0
    for row in benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).toLocalIterator():
        items.append(row[0])
        texts.append(row[1])
        held += len(row[1] or "")
        if held >= BLOCK_CHARS:
            yield PassageIndex(items, texts)
            items, texts, held = [], [], 0
    yield PassageIndex(items, texts)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item: a row for each document and item.

    A passage is a window of 96 letters or a whole shorter item, with at most one
    edit in ten letters, or a window of 40 letters with at most three edits.  Returns ``key``, ``item``, the span of the document that
    the matches cover (``start``, ``end``, in code points), the number of matching
    windows and the fewest edits of a long one, or of a short one if no long one matches.  Null and empty texts match nothing, nor do
    items of fewer than eight letters.  Repeated rows give one row.
    """
    names = f"`{key}` {key_type(docs, key)}, `{item}` {key_type(benchmark, item)}"

    def search(index: PassageIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def work(keys, texts):
            found = shared.value.passages(texts)
            owner, which, start, end, edits, length = zip(*found) if found else ([],) * 6
            return {key: [keys[i] for i in owner], item: [shared.value.items[i] for i in which], "start": start, "end": end, "edits": edits, "length": length}

        return by_batch(docs, [key, text], f"{names}, start long, end long, edits long, length long", work)

    found = None
    for index in _blocks(benchmark, item, item_text):
        found = search(index) if found is None else found.union(search(index))
    return found.groupBy(key, item).agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                        F.count_distinct("start").alias("windows"), F.min(F.struct(-F.col("length"), "edits"))["edits"].alias("edits"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    def clean(shared):
        def keep(texts):
            found = np.ones(len(texts), bool)
            found[[p[0] for p in shared.value.passages(texts)]] = False
            return found
        return keep

    for index in _blocks(benchmark, item_text, item_text):
        docs = rows_where(docs, text, clean(docs.sparkSession.sparkContext.broadcast(index)))
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with the items."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
