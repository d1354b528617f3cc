"""Sets of word shingles, and their one-permutation signatures, for the texts of a batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from quarry.llm.ragged import mix, offsets, white_space_words

_ODD = 0x9E3779B97F4A7C15


def shingle_sets(texts: Sequence[str | None], words: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words lie between ASCII white space, A-Z in lower case.  A text with fewer
    words has its whole sequence as the one shingle; one without words has none.
    """
    h, counts = white_space_words(texts)
    at = offsets(counts)
    joined = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for k in range(words):
        joined = mix(joined * np.uint64(_ODD) + h[k : k + len(joined)])
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            one = np.uint64(b - a)
            for x in h[a:b]:
                one = mix(np.array([int(one) * _ODD + int(x) & 0xFFFFFFFFFFFFFFFF], np.uint64))[0]
            sets.append(np.array([one], np.uint64))
        else:
            sets.append(h[:0])
    return sets


def signatures(sets: Sequence[np.ndarray], bins: int = 128) -> np.ndarray:
    """One-permutation MinHash: the least value in each of ``bins`` ranges of the hashes (a power of two).

    Empty bins borrow by optimal densification: each tries bins picked by a hash
    of its own number and the attempt, and takes the first one that isn't empty.
    Equal bins then collide with the sets' Jaccard similarity.  Empty sets give zeros.
    """
    shift = np.uint64(64 - bins.bit_length() + 1)
    bounds = np.arange(bins, dtype=np.uint64) << shift
    out = np.zeros((len(sets), bins), np.uint64)
    full = np.zeros((len(sets), bins), bool)
    for i, s in enumerate(sets):
        if len(s):
            first = np.searchsorted(s, bounds)
            full[i, :-1], full[i, -1] = first[1:] > first[:-1], first[-1] < len(s)
            out[i] = s[np.minimum(first, len(s) - 1)]
    row, bin_ = np.nonzero(~full & full.any(axis=1, keepdims=True))
    attempt = 0
    while len(row):
        attempt += 1
        pick = (mix((bin_ * 2**32 + attempt).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        found = full[row, pick]
        out[row[found], bin_[found]] = out[row[found], pick[found]]
        row, bin_ = row[~found], bin_[~found]
    return out


def band_keys(signature: np.ndarray, rows: int = 4) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` signature values; bands never share keys by design."""
    n, bins = signature.shape
    bands = signature.reshape(n, bins // rows, rows)
    key = np.broadcast_to(np.arange(1, bins // rows + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(rows):
        key = mix(key * np.uint64(_ODD) + bands[:, :, k])
    return key.view(np.int64)
