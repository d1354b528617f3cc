"""Document fingerprints whose likeness estimates how much of their weighted words two texts share.

Consistent weighted sampling: for each of the samples, every word of a text
draws gamma variables fixed by the word's hash, and its weight (its count in the
text) turns them into a score; the word with the least score is the sample.  Two
texts draw the same sample with a probability equal to the generalised Jaccard
similarity of their word counts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import by_batch, key_type
from quarry.llm.ordering import in_order_with_successor
from quarry.llm.ragged import mix, offsets, white_space_words
from quarry.session import read_table, ship_package

SAMPLES = 128
#: Words whose draws are worked out together (so that they stay in the processor's cache), and words compared together.
_DRAWN, _COMPARED = 256, 8_192
_SLOT_BITS = 17
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SALTS = mix(np.arange(1, 3, dtype=np.uint64) * _ODD)


def _gamma(uniform: np.ndarray, samples: int) -> np.ndarray:
    """Gamma(2, 1) variables, each from two of the uniform ones."""
    return np.maximum(-np.log(uniform[:, :samples] * uniform[:, samples:]), np.float32(1e-6))


class WeightedSampler:
    """Samples of whole texts; scores of words met before are kept in a table of fixed size."""

    def __init__(self, samples: int = SAMPLES):
        self.samples = samples
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.scores = np.zeros((1 << _SLOT_BITS, samples), np.float32)
        self.codes = np.zeros((1 << _SLOT_BITS, samples), np.uint16)

    def _draw(self, words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each word in each sample, and a 16-bit code of the word and its quantised weight."""
        n = self.samples
        scores, codes = np.empty((len(words), n), np.float32), np.empty((len(words), n), np.uint16)
        steps, logs = np.arange(1, n + 1, dtype=np.uint64) * _ODD, np.log(weights).astype(np.float32)[:, None]
        for a in range(0, len(words), _DRAWN):
            b = a + _DRAWN
            first = mix(mix(words[a:b])[:, None] + steps)
            second = mix(first + _SALTS[0])
            third = mix(second + _SALTS[1]).view(np.uint32)  # each 64-bit value holds two random numbers
            r, c = (_gamma((x.view(np.uint32).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-32), n) for x in (first, second))
            beta = third[:, :n].astype(np.float32) * np.float32(2.0**-32)
            t = np.floor(logs[a:b] / r + beta)
            scores[a:b] = np.log(c) - r * (t - beta) - r
            codes[a:b] = ((third[:, n:] ^ t.astype(np.uint32) * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA6B)) >> np.uint32(16)
        return scores, codes

    def _least(self, words: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least score in each sample, and its code."""
        keys = mix(words + weights.astype(np.uint64) * _ODD)
        slots = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        scores, every = self.scores[slots], np.arange(self.samples)
        new = np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            scores[new], codes = self._draw(words[new], weights[new])
        best = scores.argmin(axis=0)
        found = self.codes[slots[best], every]
        if len(new):
            at = np.minimum(np.searchsorted(new, best), len(new) - 1)
            found = np.where(new[at] == best, codes[at, every], found)
            _, last = np.unique(slots[new][::-1], return_index=True)  # one word for each slot
            kept = len(new) - 1 - last
            slot = slots[new[kept]]
            self.keys[slot], self.scores[slot], self.codes[slot] = keys[new[kept]], scores[new[kept]], codes[kept]
        return scores[best, every], found

    def sample(self, texts) -> np.ndarray:
        """One row of codes for each text; a text without words has zeros."""
        h, counts = white_space_words(texts)
        out = np.zeros((len(texts), self.samples), np.uint16)
        if not len(h):
            return out
        owner = np.repeat(np.arange(len(texts)), counts)
        order = np.lexsort((h, owner))
        h, owner = h[order], owner[order]
        new = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])))
        words, weights = h[new], np.diff(np.append(new, len(h)))
        bounds = offsets(np.bincount(owner[new], minlength=len(texts))).tolist()
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            least = np.full(self.samples, np.inf, np.float32)
            for start in range(a, b, _COMPARED):
                end = min(b, start + _COMPARED)
                scores, codes = self._least(words[start:end], weights[start:end])
                out[i] = np.where(scores < least, codes, out[i])
                least = np.minimum(scores, least)
        return out


_SAMPLERS: dict[int, WeightedSampler] = {}


def _sampler(samples: int) -> WeightedSampler:
    return _SAMPLERS.setdefault(samples, WeightedSampler(samples))


def as_text(codes: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, four digits for each sample."""
    return [row.tobytes().hex() for row in codes.astype(">u2")]


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``key`` and ``fingerprint`` of each whole text; one row for each input row.

    The share of equal four-digit groups of two fingerprints estimates the
    generalised Jaccard similarity of the texts' word counts (words between
    white space, A-Z in lower case).  Equal texts have equal fingerprints; a text
    that is null or has no words has zeros.
    """
    def work(keys, texts):
        return {key: keys, "fingerprint": as_text(_sampler(samples).sample(texts))}

    return by_batch(docs, [key, text], f"`{key}` {key_type(docs, key)}, fingerprint string", work)


def edited(text: str, donor: str) -> str:
    """The text with its last quarter replaced by as many code points from the start of another."""
    n = len(text) // 4
    return text[: len(text) - n] + donor[:n]


def fingerprints_of_edits(docs: DataFrame, key: str = "doc_id", text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    The edited text of a document has its last quarter replaced from the start of
    the next document by ``key`` (the first follows the last).  Returns the
    fingerprints of both texts, and their likeness to each other and to the next
    document.  A null text counts as empty.  Rows without a key are left out.
    """
    ship_package(docs.sparkSession)
    rows = in_order_with_successor(docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")), "id", "text")
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def run(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held = batch.slice(len(batch) - 1).to_batches()[0]
            ids, texts, ranges, copies = (c.to_pylist() for c in batch.columns)
            own = [i for i in range(len(ids) - 1) if not copies[i]]
            if not own:
                continue
            changed = [edited(texts[i], texts[i + 1]) for i in own]
            codes, after = _sampler(samples).sample(texts), _sampler(samples).sample(changed)
            at = np.array(own)
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in own]), pa.array([len(texts[i]) for i in own]),
                pa.array([hashlib.sha256(x.encode("utf-8")).hexdigest() for x in changed]),
                pa.array(as_text(codes[at])), pa.array(as_text(after)),
                pa.array((codes[at] == after).mean(axis=1)), pa.array((codes[at] == codes[at + 1]).mean(axis=1)),
            ], ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return rows.select("id", "text", "range", "successor").mapInArrow(run, schema).withColumnRenamed("id", key)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return fingerprints_of_edits(read_table(spark, root, "documents"))
