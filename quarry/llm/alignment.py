"""Which tokens of one vocabulary stand for which tokens of another, in every document.

Both tokenizers encode the whole text.  Where tokens of both end at one byte and
both go on with a token that starts with a space, the text is cut into windows of
token ids.  Windows are mostly single words, so each distinct one is aligned once
and remembered by a hash of its ids.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import BatchTokenizer, _byte_letters, vocabulary_text
from quarry.llm.frames import PORTION, by_arrow, key_type, staged
from quarry.llm.pieces import MARK, PieceTokenizer, piece_model
from quarry.llm.ragged import SpanHash, mix, offsets, spread
from quarry.session import read_table

#: Distinct linked id pairs whose counts are sent to the tasks (16 bytes each); larger tables are joined instead.
SENT_PAIRS = 4_000_000
#: Windows remembered by a worker before it starts afresh, and their pairs.
_WINDOWS, _POOL = 200_000, 1 << 21
_MANY_LINKS = 4_096
#: A pair of ids is one number: A's id above this many bits, which hold B's.
_B_BITS = 20


class _Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: dict[int, bytes]):
        self.size = max(tokens) + 1
        self.length = np.zeros(self.size, np.int64)
        self.length[list(tokens)] = [len(t) for t in tokens.values()]
        self.at = offsets(self.length)[:-1]
        self.letters = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.spaced = np.array([tokens.get(i, b"")[:1] == b" " for i in range(self.size)])

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.letters[spread(self.at[ids], self.length[ids])]


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) with the pieces of a SentencePiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        special = {t["content"] for t in spec.pop("added_tokens", [])}
        self.a = BatchTokenizer(json.dumps(spec))  # without special strings, those in a text are plain text
        self.b = PieceTokenizer(model)
        library = self.b.library
        self.spelling = (
            _Spelling({i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}),
            _Spelling({i: bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace(MARK, " ").encode()
                       for i in range(library.get_piece_size()) for p in [library.id_to_piece(i)]}))
        most = max(s.size for s in self.spelling)
        #: Ids in decimals, followed by a comma, by a bar at the end of A's side, and by a semicolon at the end of a group.
        self.written = np.array([f"{i}{sign}" for sign in ",|;" for i in range(most)], object)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.texts: list[str] = []
        self.figures = np.zeros((3, 0), np.int64)  # groups, where the window's pairs lie in the pool, and their number
        self.pool, self.used = np.zeros((2, 1 << 16), np.int64), 0

    def _learn(self, ids: tuple[np.ndarray, np.ndarray], at: list[np.ndarray], first: np.ndarray, groups: np.ndarray) -> None:
        """Adds windows of ``groups`` groups from group ``first`` on; group ``g`` holds the ids from ``at[side][g]`` to the next."""
        which, window = spread(first, groups), np.repeat(np.arange(len(first)), groups)
        begin, size = [x[which] for x in at], [np.diff(x)[which] for x in at]

        # ids of both sides in the order of the text, each with the sign that follows it
        part = np.repeat(np.arange(len(which)), size[0] + size[1])
        step = spread(np.zeros(len(which), np.int64), size[0] + size[1])
        right = step >= size[0][part]
        token = np.where(right, ids[1][np.where(right, begin[1][part] + step - size[0][part], 0)], ids[0][np.where(right, 0, begin[0][part] + step)])
        sign = (step == size[0][part] - 1) + 2 * (step == (size[0] + size[1])[part] - 1)
        words = self.written[token + sign * len(self.written) // 3].tolist()
        ends = np.searchsorted(window[part], np.arange(len(first) + 1)).tolist()
        self.texts += ["".join(words[a:b]) for a, b in zip(ends, ends[1:])]

        # every link of a group; groups with very many list each pair once, with its number of links
        links = size[0] * size[1]
        large = np.flatnonzero(links > _MANY_LINKS)
        links[large] = 0
        part, step = np.repeat(np.arange(len(which)), links), spread(np.zeros(len(which), np.int64), links)
        over = size[1][part]
        pairs = ids[0][begin[0][part] + step // over].astype(np.int64) << _B_BITS | ids[1][begin[1][part] + step % over]
        found = [(window[part], pairs, np.ones(len(pairs), np.int64))]
        for g in large.tolist():
            (x, n), (y, m) = (np.unique(i[b[g] : b[g] + s[g]], return_counts=True) for i, b, s in zip(ids, begin, size))
            pairs = (x.astype(np.int64)[:, None] << _B_BITS | y).ravel()
            found.append((np.full(len(pairs), window[g]), pairs, np.outer(n, m).ravel()))
        owner, pairs, times = (np.concatenate(x) for x in zip(*found))
        if len(large):
            order = np.argsort(owner, kind="stable")
            owner, pairs, times = owner[order], pairs[order], times[order]
        if self.used + len(pairs) > self.pool.shape[1]:
            self.pool = np.concatenate([self.pool[:, : self.used], np.zeros((2, max(self.pool.shape[1], len(pairs))), np.int64)], axis=1)
        self.pool[:, self.used : self.used + len(pairs)] = pairs, times
        number = np.bincount(owner, minlength=len(first))
        self.figures = np.concatenate([self.figures, [groups, self.used + offsets(number)[:-1], number]], axis=1)
        self.used += len(pairs)

    def align(self, texts: Sequence[str | None]) -> dict[str, np.ndarray | list]:
        """Figures, groups and linked pairs of each text; texts that a side doesn't spell in full have no tokens."""
        n = len(texts)
        out = {k: np.zeros(n, np.int64) for k in ("n_a", "n_b", "n_groups", "n_links")} | {"groups": [""] * n}
        none = np.zeros(0, np.int64)
        raw = [(" " + t).encode() if t else b"" for t in texts]
        (ids_a, at_a), (ids_b, at_b) = self.a.encode([" " + t if t else None for t in texts]), self.b.encode(texts)
        spelt = [s.joined(x).tobytes() for s, x in zip(self.spelling, (ids_a, ids_b))]
        byte_at = [offsets(s.length[x])[at] for s, x, at in zip(self.spelling, (ids_a, ids_b), (at_a, at_b))]
        whole = np.array([bool(r) and all(r == s[p[i] : p[i + 1]] for s, p in zip(spelt, byte_at)) for i, r in enumerate(raw)], bool)
        if not whole.any():
            return out | {"pairs": none, "links": none, "at": np.zeros(n + 1, np.int64)}
        if len(self.known) > _WINDOWS or self.used > _POOL:
            self._forget()
        counts = [np.where(whole, np.diff(at), 0) for at in (at_a, at_b)]
        ids_a, ids_b = (x[np.repeat(whole, np.diff(at))] for x, at in ((ids_a, at_a), (ids_b, at_b)))

        # ends that both sides share, and those of them with a space-marked token after them on either side
        ends = [np.cumsum(s.length[x]) for s, x in zip(self.spelling, (ids_a, ids_b))]
        is_end = np.zeros(ends[0][-1] + 1, np.uint8)
        is_end[ends[0]] = 1
        is_end[ends[1]] += 1
        anchor = np.ones(int((is_end[ends[0]] == 2).sum()), bool)
        places = [np.flatnonzero(is_end[e] == 2) + 1 for e in ends]
        for s, x, p in zip(self.spelling, (ids_a, ids_b), places):
            anchor &= np.append(s.spaced[x], True)[p]
        anchor |= np.isin(places[0], np.cumsum(counts[0]))
        at = [np.concatenate([[0], p]) for p in places]
        cut = np.concatenate([[0], np.flatnonzero(anchor) + 1])
        cut_a, cut_b = (x[cut] for x in at)

        h = mix(SpanHash(ids_a).of(cut_a[:-1], cut_a[1:]) * np.uint64(3) + SpanHash(ids_b).of(cut_b[:-1], cut_b[1:]))
        keys, first, same = np.unique(h, return_index=True, return_inverse=True)
        new = np.array([k not in self.known for k in keys.tolist()])
        if new.any():
            self.known.update(zip(keys[new].tolist(), range(len(self.texts), len(self.texts) + int(new.sum()))))
            self._learn((ids_a, ids_b), at, cut[first[new]], np.diff(cut)[first[new]])
        number = np.array([self.known[k] for k in keys.tolist()])[same]

        owner = np.searchsorted(np.cumsum(counts[0]), cut_a[:-1], "right")
        groups, begin, size = self.figures[:, number]
        spots = spread(begin, size)
        keys, which = np.unique(np.repeat(owner, size) << 2 * _B_BITS | self.pool[0, spots], return_inverse=True)
        links = np.bincount(which, self.pool[1, spots]).astype(np.int64)
        row = keys >> 2 * _B_BITS
        strings = np.array(self.texts, object)[number].tolist()
        window_at = np.searchsorted(owner, np.arange(n + 1)).tolist()
        return {"n_a": counts[0], "n_b": counts[1],
                "n_groups": np.bincount(owner, groups, minlength=n).astype(np.int64),
                "n_links": np.bincount(row, links, minlength=n).astype(np.int64),
                "groups": ["".join(strings[a:b])[:-1] for a, b in zip(window_at, window_at[1:])],
                "pairs": keys & (1 << 2 * _B_BITS) - 1, "links": links, "at": np.searchsorted(row, np.arange(n + 1))}


_LOADED: dict[int, Aligner] = {}


def _aligner(vocabulary: str, model: bytes) -> Aligner:
    key = hash((vocabulary, model))
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Aligner(vocabulary, model)
    return _LOADED[key]


def align_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                 model: str | None = None) -> DataFrame:
    """Aligns two tokenizers on each whole text, with a space put before it.

    ``vocabulary`` is the path of a byte-level BPE file (A), ``model`` that of a
    SentencePiece model (B).  Places where tokens of both end cut them into groups;
    ``groups`` lists them as ``a1,a2|b1;a3|b2``.  Every A token is linked with every
    B token of its group: ``pairs`` holds the distinct id pairs of the text, as
    ``a * 2^20 + b``, and ``links`` how often each occurs.

    One row comes back per input row, repeated rows included.  A null or empty text
    has no tokens, as has one that either side changes while encoding.  A null key
    stays null, and other columns are left out.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary_text(vocabulary), piece_model(model)))

    def work(keys, texts):
        made = _aligner(*shared.value).align(texts.to_pylist())
        at = pa.array(made.pop("at"), pa.int32())
        return made | {key: keys, "pairs": pa.ListArray.from_arrays(at, pa.array(made["pairs"])),
                       "links": pa.ListArray.from_arrays(at, pa.array(made["links"], pa.int32()))}

    return by_arrow(docs, [key, text], f"`{key}` {key_type(docs, key)}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<int>", work, PORTION // 2)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked id pair, the documents that hold it (``n``), and whether no other pair of its A id has more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = staged(counts, "pair-counts").withColumn("a", F.shiftright("pair", _B_BITS))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Adds to each stored row of ``align_tokens`` how its links fare in the corpus.

    ``n_best`` links are the commonest of their A id, and ``count_sum`` adds up the
    counts of all links.  Up to ``sent_pairs`` counts are sent to the tasks; a larger
    table is joined with the pairs of the documents.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "links")]
    if counts.count() <= sent_pairs:
        table = counts.toArrow().sort_by("pair")
        shared = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

        def work(pairs, links, *others):
            known, n, best = shared.value
            i = np.searchsorted(known, pairs.flatten().to_numpy())
            times = links.flatten().to_numpy()
            row = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy()))
            total = [np.bincount(row, w, len(pairs)).astype(np.int64) for w in (times * best[i], times * n[i])]
            return dict(zip(kept, others)) | {"n_best": total[0], "count_sum": total[1]}

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(kept).schema)
        return by_arrow(aligned, ["pairs", "links", *kept], f"{schema}, n_best long, count_sum long", work)
    apart = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", "x.*").withColumnRenamed("pairs", "pair")
    sums = apart.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    return aligned.select(kept).join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of the 50k byte-level vocabulary and of the 32k pieces line up in every document."""
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(read_table(spark, root, "documents")).withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()})
    aligned = staged(aligned.drop("groups"), "token-alignment")
    return score_links(aligned, pair_counts(aligned)).drop("row")
