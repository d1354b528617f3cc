"""Byte-pair encoding of whole batches by rank-synchronous merging of arrays.

The texts of a batch are split into pre-tokens with array operations.  Distinct
pre-tokens are held as one ragged array of symbols; in each step every
pre-token applies its own lowest-ranked pair at all its places at once, until
no pair of the merge list is left.  The surviving symbols are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from quarry.llm.ragged import SpanHash, code_points, offsets, spread, windows

LETTER, NUMBER, SPACE = 1, 2, 3
_NONE = np.int32(2**31 - 1)
_SLOT_BITS = 20
#: Symbols of distinct pre-tokens kept by a worker before it starts afresh (4 bytes each).
_POOL = 1 << 23


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file's text; by default the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    import regex

    table = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[m.start():m.end()] = kind
    return table


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def pre_token_starts(codes: np.ndarray, piece_at: np.ndarray) -> np.ndarray:
    """Mask of the places where a pre-token starts.

    Runs of letters, of numbers and of other signs, each with one space before
    it; the rest of the white space by itself; English contractions apart.
    """
    n = len(codes)
    kind = _classes()[codes]
    edge = np.zeros(n + 4, bool)
    edge[piece_at] = True
    start = edge.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n])
    start[last] = True
    start[last + 1] = codes[last] != 32

    mark = np.flatnonzero((codes[:-1] == 39) & start[: n - 1] & (kind[1:] == LETTER) & ~edge[1:n])
    if len(mark):
        one, two = codes[mark + 1], codes[np.minimum(mark + 2, n - 1)]
        two = np.where(edge[mark + 2] | (mark + 2 >= n), 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
        start[mark[short | long] + 1] = False
        start[mark[short] + 2] = True
        start[mark[long] + 3] = True
    return start[:n]


class BatchTokenizer:
    """Tokens of many texts at once, equal to those of the ``tokenizers`` library.

    ``vocabulary`` is the text of a byte-level BPE file (``tokenizers`` JSON).
    Special strings inside a text become their own token, as is that library's
    default; nothing is added before or after a text.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = _byte_letters()
        self.byte_id = np.zeros(256, np.int32)
        for letter, b in letters.items():
            self.byte_id[b] = vocab[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        key = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(key)
        self.pair, self.rank = key[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        """Starts the worker's memory of distinct pre-tokens afresh: a table of hashes, each with its span of the pool."""
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.at = np.zeros(1 << _SLOT_BITS, np.int64)
        self.size = np.zeros(1 << _SLOT_BITS, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.int32), 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        i = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[i] == key, self.rank[i], _NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Applies the merge list to each sequence: the surviving symbols, end to end, and their number for each."""
        left = np.arange(len(lengths))
        sizes = np.zeros(len(lengths), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.append(self._ranks(symbols[:-1], symbols[1:]), _NONE)[: len(symbols)]
        rank[offsets(lengths)[1:] - 1] = _NONE
        while len(left):
            starts = offsets(lengths)[:-1]
            best = np.minimum.reduceat(rank, starts)
            if (over := best == _NONE).any():
                sizes[left[over]] = lengths[over]
                done.append((left[over], symbols[spread(starts[over], lengths[over])]))
                keep = np.repeat(~over, lengths)
                symbols, rank, left, lengths, best = symbols[keep], rank[keep], left[~over], lengths[~over], best[~over]
                if not len(left):
                    break
            hit = rank == np.repeat(best, lengths)
            places = np.flatnonzero(hit)
            follows = np.diff(places, prepend=-2) == 1
            if follows.any():  # a run of one symbol: every second place, from the left
                run = np.maximum.accumulate(np.where(follows, 0, np.arange(len(places))))
                places = places[(np.arange(len(places)) - run) % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            rank[places] = rank[places + 1]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            lengths = lengths - np.bincount(np.searchsorted(offsets(lengths), places, "right") - 1, minlength=len(lengths))
            moved = places - np.arange(len(places))
            symbols, rank = symbols[keep], rank[keep]
            ends = np.zeros(len(symbols), bool)
            ends[offsets(lengths)[1:] - 1] = True
            stale = np.concatenate([moved, moved[moved > 0] - 1])
            stale = stale[~ends[stale]]
            rank[stale] = self._ranks(symbols[stale], symbols[stale + 1])
            rank[ends] = _NONE
        out = np.zeros(sizes.sum(), np.int32)
        at = offsets(sizes)
        for which, kept in done:
            out[spread(at[which], sizes[which])] = kept
        return out, sizes

    def _spans(self, pieces: list[str], special: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pre-token of the pieces: its span of the pool, and the number of pre-tokens of each piece."""
        codes, piece_at = code_points(pieces)
        if not len(codes):
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(pieces), np.int64)
        mask = pre_token_starts(codes, piece_at[:-1]) if len(codes) > 1 else np.ones(1, bool)
        for i in special:
            mask[piece_at[i] + 1 : piece_at[i + 1]] = False
        starts = np.flatnonzero(mask)
        ends = np.append(starts[1:], len(codes))
        h = SpanHash(codes).of(starts, ends)
        slot = (h >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        at, size = self.at[slot], self.size[slot].astype(np.int64)
        if len(new := np.flatnonzero(self.keys[slot] != h)):
            _, first, same = np.unique(h[new], return_index=True, return_inverse=True)
            first = new[first]
            lengths = ends[first] - starts[first]
            chars = codes[spread(starts[first], lengths)]
            width = 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000)
            raw = np.frombuffer(chars.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
            symbols, sizes = self.merge(self.byte_id[raw], np.add.reduceat(width, offsets(lengths)[:-1]))
            if len(special):
                symbols, sizes = self._put_special(pieces, special, piece_at, starts[first], symbols, sizes)
            if self.used + len(symbols) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.zeros(max(len(self.pool), len(symbols)), np.int32)])
            self.pool[self.used : self.used + len(symbols)] = symbols
            begins = self.used + offsets(sizes)[:-1]
            self.used += len(symbols)
            at[new], size[new] = begins[same], sizes[same]
            self.keys[slot[first]], self.at[slot[first]], self.size[slot[first]] = h[first], begins, sizes
        return at, size, np.bincount(np.searchsorted(piece_at, starts, "right") - 1, minlength=len(pieces))

    def _put_special(self, pieces, special, piece_at, starts, symbols, sizes):
        """Replaces the symbols of special strings by the one token that they stand for."""
        where = {int(piece_at[i]): self.special[pieces[i]] for i in special}
        parts = np.split(symbols, np.cumsum(sizes)[:-1])
        for k, s in enumerate(starts.tolist()):
            if s in where:
                parts[k] = np.array([where[s]], np.int32)
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def _each_window(self, texts: Sequence[str | None]):
        for pieces, owners in windows(texts):
            special = np.zeros(0, np.int64)
            if self.split and any(s in p for s in self.special for p in pieces):
                cut = [(x, o) for p, o in zip(pieces, owners.tolist()) for x in self.split.split(p)]
                pieces, owners = [x for x, _ in cut], np.array([o for _, o in cut])
                special = np.array([i for i, p in enumerate(pieces) if p in self.special])
            if self.used > _POOL:
                self._forget()
            at, size, counts = self._spans(pieces, special)
            yield at, size, np.repeat(owners, counts)

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        total = np.zeros(len(texts), np.int64)
        for _, size, owner in self._each_window(texts):
            total += np.bincount(owner, size, minlength=len(texts)).astype(np.int64)
        return total

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts, end to end, and where each text's tokens start (one more entry than texts)."""
        total, ids = np.zeros(len(texts), np.int64), []
        for at, size, owner in self._each_window(texts):
            ids.append(self.pool[spread(at, size)])
            total += np.bincount(owner, size, minlength=len(texts)).astype(np.int64)
        return np.concatenate(ids) if ids else np.zeros(0, np.int32), offsets(total)


_LOADED: dict[int, BatchTokenizer] = {}


def tokenizer(vocabulary: str) -> BatchTokenizer:
    """The tokenizer of a vocabulary, made once for each Python worker."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BatchTokenizer(vocabulary)
    return _LOADED[key]
