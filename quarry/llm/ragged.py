"""Texts of a batch as flat numpy arrays: code points, spans and 64-bit span hashes.

Python loops over words are the slow part of text work in a task.  These helpers
lay the texts of a batch end to end, so that splitting, hashing and counting are
array operations over all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Code points worked on at a time; bounds the memory of a task whatever the batch holds.
WINDOW = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_WORD_END = re.compile(r"\S\s")


def windows(texts: Sequence[str | None], size: int = WINDOW, cut: re.Pattern = _WORD_END) -> Iterator[tuple[list[str], np.ndarray]]:
    """Pieces of the texts, about ``size`` code points at a time, with the index of each piece's text.

    A text longer than ``size`` is cut where white space follows a word, or after
    the first character of a match of ``cut``, so no word is cut.  A null text counts as empty; every text has at least one piece.
    """
    pieces: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        text, at = text or "", 0
        while True:
            end = len(text)
            if end - at > size and (m := cut.search(text, at + size)):
                end = m.start() + 1
            pieces.append(text[at:end])
            owners.append(i)
            held += end - at
            at = end
            if held >= size:
                yield pieces, np.array(owners)
                pieces, owners, held = [], [], 0
            if at >= len(text):
                break
    if pieces:
        yield pieces, np.array(owners)


def code_points(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points end to end, and where each piece starts (one more entry than pieces)."""
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, offsets(np.fromiter(map(len, pieces), np.int64, len(pieces)))


def offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all items of the spans, span after span."""
    at = offsets(lengths)
    return np.repeat(starts - at[:-1], lengths) + np.arange(at[-1])


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; one-to-one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, WINDOW + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


class SpanHash:
    """64-bit hashes of any spans of a code sequence, from one pass over it."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


    def rolling(self, length: int) -> np.ndarray:
        """Hashes of the spans of one length from every place, in order; only their upper bits are well mixed."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:n]) * self.down[:n] * np.uint64(0xD6E8FEB86659FD93)


def true_spans(mask: np.ndarray, piece_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true values that don't cross pieces: starts, ends, and each run's piece."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[piece_at] = True
    before = np.concatenate([[False], mask[:-1]])
    after = np.concatenate([mask[1:], [False]])
    starts = np.flatnonzero(mask & (~before | edge[:-1]))
    ends = np.flatnonzero(mask & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(piece_at, starts, "right") - 1


def white_space_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, A-Z in lower case, and the number of words of each text."""
    counts, hashes = np.zeros(len(texts), np.int64), []
    for pieces, owners in windows(texts):
        codes, at = code_points(pieces)
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
        starts, ends, piece = true_spans(~((codes == 32) | ((codes >= 9) & (codes <= 13))), at)
        hashes.append(SpanHash(codes).of(starts, ends))
        np.add.at(counts, owners, np.bincount(piece, minlength=len(pieces)))
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts
