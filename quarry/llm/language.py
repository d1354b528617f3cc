"""Language identification with a character model for each language.

Every language gets an interpolated Kneser-Ney model over the characters of its
words.  The n-grams of all orders lie in sorted arrays of hashes, with one column
of probabilities for each language.  A text has the language whose model gives
the lowest cross-entropy per character; a text that is unlikely even there,
against the texts that the models were fitted on, is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import LETTER, _classes
from quarry.llm.frames import by_batch, job_memory, key_type, rows_where, staged
from quarry.llm.ragged import SpanHash, code_points, offsets, spread, true_spans, windows
from quarry.session import read_table

ORDER = 5
#: Characters of each language that the models are fitted on, about; all of them if there are fewer.
SAMPLE = 5_000_000
UNKNOWN = "und"
_PAD = ord(" ")
_UNSEEN = 1e-3
_SLOT_BITS = 18


def _padded(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with blanks around them, end to end; the places to predict, and the word of each."""
    at = offsets(lengths + ORDER)
    out = np.full(at[-1], _PAD, np.uint32)
    out[spread(at[:-1] + ORDER - 1, lengths)] = codes[spread(starts, lengths)]
    return out, spread(at[:-1] + ORDER - 1, lengths + 1), np.repeat(np.arange(len(lengths)), lengths + 1)


@dataclass
class LanguageModels:
    """The fitted models; ``grams[k]`` and ``contexts[k]`` are sorted hashes for n-grams of k + 1 characters."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    seen: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    #: Cross-entropy of the languages' own texts: mean, and deviation of a single word.
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    sharpness: float = 1.0

    @staticmethod
    def of(languages: list[str], table: pa.Table) -> LanguageModels:
        """From the rows of ``_probabilities``: each value goes to the place of its hash and the column of its language."""
        models = LanguageModels(languages)
        number = np.array([languages.index(x) for x in table["label"].combine_chunks().dictionary_encode().dictionary.to_pylist()] or [0])
        label = number[table["label"].combine_chunks().dictionary_encode().indices.to_numpy()]
        order, whole, h, value = (table[c].to_numpy() for c in ("order", "whole", "hash", "value"))
        for k in range(1, ORDER + 1):
            for keys, values, own, none in ((models.grams, models.seen, whole, 0), (models.contexts, models.backoff, ~whole, 1)):
                rows = np.flatnonzero((order == k) & own)
                found, which = np.unique(h[rows].view(np.uint64), return_inverse=True)
                columns = np.full((len(found), len(languages)), none, np.float32)
                columns[which, label[rows]] = value[rows]
                keys.append(found)
                values.append(columns)
        return models

    def word_costs(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Negative log probability of each word (rows) in each language (columns)."""
        codes, places, word = _padded(codes, starts, lengths)
        hashes = SpanHash(codes)
        p = np.full((len(places), len(self.languages)), _UNSEEN, np.float32)
        for order in range(1, ORDER + 1):
            for keys, values, end, none in ((self.contexts, self.backoff, 0, 1), (self.grams, self.seen, 1, 0)):
                keys, values = keys[order - 1], values[order - 1]
                h = hashes.of(places - order + 1, places + end)
                i = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                found = np.where((keys[i] == h)[:, None], values[i], np.float32(none))
                p = p + found if end else p * found
        return np.add.reduceat(-np.log(p), np.flatnonzero(np.diff(word, prepend=-1)), axis=0)


class Scorer:
    """Costs of whole texts, remembering those of words met before in a table of fixed size."""

    def __init__(self, models: LanguageModels):
        self.models = models
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.costs = np.zeros((1 << _SLOT_BITS, len(models.languages)), np.float32)

    def costs_of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the summed costs in each language, its letters and word ends, and its words."""
        width = len(self.models.languages)
        cost, chars, words = np.zeros((len(texts), width)), np.zeros(len(texts)), np.zeros(len(texts))
        for pieces, owners in windows([(t or "").lower() for t in texts]):
            codes, at = code_points(pieces)
            starts, ends, piece = true_spans(_classes()[codes] == LETTER, at)
            if not len(starts):
                continue
            h = SpanHash(codes).of(starts, ends)
            slot = (h >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            own = self.costs[slot]
            if len(new := np.flatnonzero(self.keys[slot] != h)):
                _, first, same = np.unique(h[new], return_index=True, return_inverse=True)
                first = new[first]
                made = self.models.word_costs(codes, starts[first], ends[first] - starts[first])
                own[new] = made[same]
                self.keys[slot[first]], self.costs[slot[first]] = h[first], made
            owner = owners[piece]
            for k in range(width):
                cost[:, k] += np.bincount(owner, own[:, k], len(texts))
            chars += np.bincount(owner, ends - starts + 1, len(texts))
            words += np.bincount(owner, minlength=len(texts))
        return cost, chars, words

    def judge(self, texts: list[str | None]) -> dict:
        """Language, confidence and rejection of each text."""
        if not self.models.languages:
            n = len(texts)
            return {"lang_pred": [UNKNOWN] * n, "score": np.zeros(n), "cross_entropy": np.zeros(n), "rejected": np.ones(n, bool)}
        cost, chars, words = self.costs_of(texts)
        entropy = cost / np.maximum(chars, 1)[:, None]
        best = entropy.argmin(axis=1)
        odds = np.exp(-self.models.sharpness * (cost - cost.min(axis=1, keepdims=True)))
        some = chars > 0
        limit = 1.5 * self.models.usual[best] + 6 * self.models.spread[best] / np.sqrt(np.maximum(words, 1))
        return {"lang_pred": [self.models.languages[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist())],
                "score": np.where(some, 1 / odds.sum(axis=1), 0.0),
                "cross_entropy": np.where(some, entropy.min(axis=1), 0.0),
                "rejected": ~some | (entropy.min(axis=1) > limit)}


_SCORERS: dict[str, Scorer] = job_memory()


def _scorer(shared) -> Scorer:
    if shared.id not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[shared.id] = Scorer(shared.value)
    return _SCORERS[shared.id]


class _Shared:
    """A broadcast value with an id that tells workers whether they know it already."""

    def __init__(self, spark: SparkSession, value):
        self.broadcast = spark.sparkContext.broadcast(value)
        self.id = uuid4().hex

    @property
    def value(self):
        return self.broadcast.value


def _top_grams(labels: list[str], texts: list[str]) -> dict:
    """The distinct n-grams of the highest order in the words of each label, with their numbers."""
    out: dict[str, list] = {"label": [], "gram": [], "n": []}
    for label in set(labels):
        for pieces, _ in windows([t.lower() for t, x in zip(texts, labels) if x == label]):
            codes, at = code_points(pieces)
            starts, ends, _ = true_spans(_classes()[codes] == LETTER, at)
            if not len(starts):
                continue
            codes, places, _ = _padded(codes, starts, ends - starts)
            _, first, n = np.unique(SpanHash(codes).of(places - ORDER + 1, places + 1), return_index=True, return_counts=True)
            text = codes[spread(places[first] - ORDER + 1, np.full(len(first), ORDER))].tobytes().decode("utf-32-le")
            out["label"] += [label] * len(first)
            out["gram"] += [text[i : i + ORDER] for i in range(0, len(text), ORDER)]
            out["n"] += n.tolist()
    return out


def _probabilities(top: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney values of all orders: the discounted share of each n-gram (``whole``), and the rest left to each context."""
    counts = top.groupBy("label", "gram").agg(F.sum("n").alias("n"))
    levels = counts.withColumn("order", F.lit(ORDER))
    for order in range(ORDER - 1, 0, -1):
        # below the highest order, an n-gram counts once for each character seen before it
        counts = counts.groupBy("label", F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n"))
        levels = levels.unionByName(counts.withColumn("order", F.lit(order)))
    levels = staged(levels.withColumn("context", F.expr("left(gram, order - 1)")), "character-counts")
    once, twice = (F.count_if(F.col("n") == k) for k in (1, 2))
    discount = levels.groupBy("label", "order").agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
    contexts = levels.groupBy("label", "order", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).join(discount, ["label", "order"])
    shares = levels.join(contexts, ["label", "order", "context"]).select("label", "order", F.col("gram").alias("text"), F.lit(True).alias("whole"), (F.greatest(F.col("n") - F.col("discount"), F.lit(0)) / F.col("total")).alias("value"))
    rest = contexts.select("label", "order", F.col("context").alias("text"), F.lit(False).alias("whole"), (F.col("discount") * F.col("kinds") / F.col("total")).alias("value"))

    def hashed(label, order, text, whole, value):
        codes, at = code_points(text)
        return {"label": label, "order": order, "whole": whole, "value": value, "hash": SpanHash(codes).of(at[:-1], at[1:]).view(np.int64)}

    return by_batch(shares.unionByName(rest), ["label", "order", "text", "whole", "value"], "label string, order int, whole boolean, value float, hash long", hashed)


def fit_languages(labelled: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> LanguageModels:
    """Fits a model for each language of the labelled texts.

    Whole documents with about ``sample`` characters in all are used for each
    language, picked by a hash of their key; this bounds the models, whatever the
    size of the table.  N-grams are counted in Spark, and only the finished values
    come to the driver.  Rows without a label or a letter are left out; if none is
    left, the models know no language.  A fifth of the sample is kept from the counts
    and tells how unlikely the languages' own texts usually are.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"), F.xxhash64(key).alias("h")).filter(F.col("text").rlike(r"\p{L}") & F.col("label").isNotNull())
    sizes = {r.label: r for r in rows.groupBy("label").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([])
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample / sizes[k].chars))])
    picked = rows.filter(F.pmod("h", F.lit(1_000_003)) < share[F.col("label")] * 1_000_003)
    aside = (F.pmod(F.shiftright("h", 20), F.lit(5)) == 0) & F.col("label").isin([k for k in languages if sizes[k].n >= 50])
    number = {k: i for i, k in enumerate(languages)}
    top = by_batch(picked.filter(~aside), ["label", "text"], "label string, gram string, n long", _top_grams)
    models = LanguageModels.of(languages, _probabilities(top).toArrow())
    models.usual = models.spread = np.zeros(len(languages))
    shared = _Shared(spark, models)

    def work(labels, texts):
        cost, chars, n = _scorer(shared).costs_of(texts)
        return {"label": labels, "cost": list(cost), "chars": chars, "words": n}

    seen = by_batch(picked.filter(aside), ["label", "text"], "label string, cost array<double>, chars double, words double", work).toArrow()
    usual, wide = np.full(len(languages), 3.0), np.full(len(languages), 2.0)
    if seen.num_rows:
        truth = np.array([number[x] for x in seen["label"].to_pylist()])
        cost, chars, n = np.array(seen["cost"].to_pylist()), seen["chars"].to_numpy(), seen["words"].to_numpy()
        entropy = cost[np.arange(len(truth)), truth] / chars
        for k in np.unique(truth):
            own = truth == k
            usual[k] = np.average(entropy[own], weights=chars[own])
            wide[k] = np.sqrt(np.mean((entropy[own] - usual[k]) ** 2 * n[own]))
        gap = cost - cost[np.arange(len(truth)), truth][:, None]
        tried = [2.0**-p for p in range(12)]
        losses = [np.log(np.exp(np.minimum(-t * gap, 500)).sum(axis=1)).mean() for t in tried]
        models.sharpness = tried[int(np.argmin(losses))]
    models.usual, models.spread = usual, wide
    return models


def identify_languages(docs: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of each whole text.

    Returns ``key``, ``lang_pred``, ``score`` (probability of that language among
    those known), ``cross_entropy`` (nats per character) and ``rejected``.  A text
    that is null or has no letter gets ``und``, a score of 0, and is rejected.
    Every input row gives one row; columns other than key and text aren't read.
    """
    shared = _Shared(docs.sparkSession, models)

    def work(keys, texts):
        return {key: keys, **_scorer(shared).judge(texts)}

    return by_batch(docs, [key, text], f"`{key}` {key_type(docs, key)}, lang_pred string, score double, cross_entropy double, rejected boolean", work)


def in_known_language(docs: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """The documents whose text isn't rejected, with all their columns."""
    shared = _Shared(docs.sparkSession, models)
    return rows_where(docs, text, lambda texts: ~_scorer(shared).judge(texts)["rejected"])


def held_out(key: str = "doc_id"):
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by models fitted on the three quarters that aren't held out."""
    docs = read_table(spark, root, "documents")
    models = fit_languages(docs.filter(~F.coalesce(held_out(), F.lit(False))))
    found = identify_languages(docs, models)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
