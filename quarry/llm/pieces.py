"""SentencePiece encoding that knows the source bytes of every piece, and decoding.

A text is first normalised: at each place the longest entry of the model's
compiled character map is replaced, and every character made keeps the place that
it comes from.  The normalised text falls into words, since no piece goes on
after a word; the library cuts each distinct word into pieces once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quarry.llm.frames import PORTION, by_arrow, by_batch, key_type
from quarry.llm.ragged import SpanHash, code_points, offsets, spread, windows
from quarry.session import read_table

MARK = "▁"
_WORD_END = re.compile(f"[^{MARK}]{MARK}")
_SLOT_BITS = 21
#: Pieces of distinct words kept by a worker before it starts afresh (8 bytes each).
_POOL = 1 << 23


def piece_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default the 32k model in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class CharacterMap:
    """The compiled map of a model: source strings with their replacements, held in a double-array trie."""

    def __init__(self, compiled: bytes, kept: Sequence[str] = ()):
        self.to = self._entries(compiled) if compiled else {}
        self.to |= {k: k for k in kept}  # symbols that stay as they are, also where a part of them would be replaced
        self.longest = max(map(len, self.to), default=0)
        alone = {k for k, v in self.to.items() if len(k) == 1 and k != v}
        long = [k for k in self.to if len(k) > 1]
        kinds = [f"[{''.join(map(re.escape, sorted(x)))}]" if x else "(?!)" for x in (alone, {k[0] for k in long}, {k[1] for k in long})]
        self.may_start = re.compile(f"{kinds[0]}|{kinds[1]}(?={kinds[2]})") if self.to else None

    @staticmethod
    def _entries(compiled: bytes) -> dict[str, str]:
        """All entries, by a walk through the trie; each unit holds a byte's label, and the offset of the next units or a value."""
        size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64)
        texts, found = compiled[4 + size :], {}
        following = (units >> 10) << ((units & 0x200) >> 6)
        every = np.arange(1, 256)
        open_ = [(int(following[0]), b"")]
        while open_:
            at, source = open_.pop()
            for byte in every[units[at ^ every] & 0x800000FF == every].tolist():
                unit = at ^ byte
                child = unit ^ int(following[unit])
                if units[unit] >> 8 & 1:
                    start = int(units[child] & 0x7FFFFFFF)
                    found[(source + bytes([byte])).decode()] = texts[start : texts.index(0, start)].decode()
                open_.append((child, source + bytes([byte])))
        return found

    def apply(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text after replacements, and the source place of each character; none if all stay in place."""
        out, origin, at = [], [], 0
        for m in self.may_start.finditer(text) if self.to else ():
            start = m.start()
            if start < at:
                continue
            source = next((s for n in range(self.longest, 0, -1) if (s := text[start : start + n]) in self.to), None)
            if source is not None:
                made = self.to[source]
                out += [text[at:start], made]
                origin += [np.arange(at, start), np.full(len(made), start)]
                at = start + len(source)
        if not out:
            return text, None
        return "".join([*out, text[at:]]), np.concatenate([*origin, np.arange(at, len(text))])


class PieceTokenizer:
    """Pieces of many texts at once, equal to those of the ``sentencepiece`` library."""

    def __init__(self, model: bytes):
        spec = ModelProto.FromString(model)
        if spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark white space after a word aren't supported")
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap, [p.piece for p in spec.pieces if p.type == p.USER_DEFINED])
        self.prefix, self.squeeze, self.escape = int(rules.add_dummy_prefix), rules.remove_extra_whitespaces, rules.escape_whitespaces
        self.by_word = self.escape and not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces)
        self.width = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces], np.int32)
        #: Source bytes of each piece where nothing is replaced; of byte pieces only those that are a whole character.
        self.plain_width = np.array([0 if p.type in (p.UNKNOWN, p.CONTROL) or p.type == p.BYTE and int(p.piece[3:5], 16) > 127
                                     else 1 if p.type == p.BYTE else len(p.piece.replace(MARK, " ").encode()) for p in spec.pieces])
        self.library = SentencePieceProcessor(model_proto=model)
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = b"", False, False, False
        self.cutter = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.at = np.zeros(1 << _SLOT_BITS, np.int64)
        self.size = np.zeros(1 << _SLOT_BITS, np.int32)
        self.pool, self.used = np.zeros((2, 1 << 16), np.int32), 0

    def normalise(self, text: str | None) -> tuple[str, np.ndarray | None]:
        """The normalised text, and for each of its characters and its end the place in the source.

        Without an array, characters stay in place, behind the mark put before a text.
        """
        if not text:
            return "", None
        out, origin = self.map.apply(text)
        space = MARK if self.escape else " "
        if not self.squeeze:
            out = self.prefix * space + (out.replace(" ", MARK) if self.escape else out)
            return out, None if origin is None else np.concatenate([np.zeros(self.prefix, np.int64), origin, [len(text)]])
        origin = np.append(np.arange(len(text)) if origin is None else origin, len(text))
        blank = np.array([c == " " for c in out], bool)
        keep = np.flatnonzero(~(blank & np.append(True, blank[:-1])))
        end = origin[-1]
        while len(keep) and out[keep[-1]] in (" ", space):
            keep, end = keep[:-1], origin[keep[-1]]
        if not len(keep):
            return "", None
        kept = "".join(out[i] for i in keep.tolist()).replace(" ", space)
        return self.prefix * space + kept, np.concatenate([origin[keep[:1]][: self.prefix], origin[keep], [end]])

    def _words(self, normalised: list[str]):
        """Where each word's pieces lie in the pool, their number, and the text of each word, a window of texts at a time."""
        for parts, owners in windows(normalised, cut=_WORD_END if self.by_word else re.compile("(?!)")):
            codes, at = code_points(parts)
            if not len(codes):
                continue
            if self.used > _POOL:
                self._forget()
            edge = np.zeros(len(codes) + 1, bool)
            edge[at] = True
            if self.by_word:
                mark = codes == ord(MARK)
                edge[1:-1] |= mark[1:] & ~mark[:-1]
            starts = np.flatnonzero(edge[:-1])
            ends = np.append(starts[1:], len(codes))
            h = SpanHash(codes).of(starts, ends)
            slot = (h >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            place, size = self.at[slot], self.size[slot].astype(np.int64)
            if len(new := np.flatnonzero(self.keys[slot] != h)):
                _, first, same = np.unique(h[new], return_index=True, return_inverse=True)
                first, whole = new[first], "".join(parts)
                begins, sizes = self._cut([whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
                place[new], size[new] = begins[same], sizes[same]
                self.keys[slot[first]], self.at[slot[first]], self.size[slot[first]] = h[first], begins, sizes
            yield place, size, owners[np.searchsorted(at, starts, "right") - 1]

    def _cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Puts the pieces of new words, with their UTF-8 lengths, into the pool."""
        ids = self.cutter.encode(words, num_threads=1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        width = self.width[flat]
        for at in np.flatnonzero(flat == self.cutter.unk_id()).tolist():  # an unknown piece has the length of what it stands for
            word = int(np.searchsorted(offsets(sizes), at, "right")) - 1
            width[at] = len(self.cutter.encode(words[word], out_type=str)[at - int(offsets(sizes)[word])].encode())
        if self.used + len(flat) > self.pool.shape[1]:
            self.pool = np.concatenate([self.pool[:, : self.used], np.zeros((2, max(self.pool.shape[1], len(flat))), np.int32)], axis=1)
        self.pool[:, self.used : self.used + len(flat)] = flat, width
        begins = self.used + offsets(sizes)[:-1]
        self.used += len(flat)
        return begins, sizes

    def _encode(self, normalised: list[str]) -> tuple[np.ndarray, np.ndarray]:
        total, found = np.zeros(len(normalised), np.int64), [np.zeros((2, 0), np.int32)]
        for place, size, owner in self._words(normalised):
            found.append(self.pool[:, spread(place, size)])
            total += np.bincount(owner, size, minlength=len(normalised)).astype(np.int64)
        return np.concatenate(found, axis=1), offsets(total)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, end to end, and where each text's ids start (one more entry than texts)."""
        (ids, _), at = self._encode([self.normalise(t)[0] for t in texts])
        return ids, at

    def encode_with_places(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, with the first source byte of each piece and the byte after its last.

        A character that is written as several byte pieces belongs to the last of them.
        """
        made = [self.normalise(t) for t in texts]
        (ids, width), at = self._encode([x for x, _ in made])
        width_here = self.plain_width[ids]
        ends = np.cumsum(width_here)
        begins = ends - width_here
        before = np.append(begins, 0)[at[:-1]]
        # only the mark put before a text has no source
        shift = np.repeat(before + self.prefix, np.diff(at))
        begins, ends = np.maximum(begins - shift, 0).astype(np.int32), (ends - shift).astype(np.int32)
        odd = np.bincount(np.searchsorted(at, np.flatnonzero(width_here == 0), "right") - 1, minlength=len(texts))
        for i, (text, (normalised, origin)) in enumerate(zip(texts, made)):
            a, b = at[i], at[i + 1]
            if a == b or not (odd[i] or origin is not None or MARK in text):
                continue
            source = offsets(_utf8_widths(text))
            if origin is None:
                source = np.concatenate([source[: self.prefix], source])
            else:
                source = source[origin]
            byte = np.append(np.repeat(source[:-1], _utf8_widths(normalised)), source[-1])
            cut = offsets(width[a:b])
            begins[a:b], ends[a:b] = byte[cut[:-1]], byte[cut[1:]]
        return ids, at, begins, ends

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids)


def _utf8_widths(text: str) -> np.ndarray:
    codes, _ = code_points([text])
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000).astype(np.int64)


_LOADED: dict[int, PieceTokenizer] = {}


def piece_tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model, made once for each Python worker."""
    key = hash(model)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = PieceTokenizer(model)
    return _LOADED[key]


def encode_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", model: str | None = None, decoded: bool = False) -> DataFrame:
    """The pieces of each whole text: ``ids``, and for each the source bytes from ``begins`` up to ``ends``.

    ``model`` is the path of a ``sentencepiece`` model.  Nothing is added before or
    after a text.  ``decoded`` adds the text that the ids stand for, which differs
    from the source where the model normalises.  One row comes back per input row,
    repeated rows included; a null text counts as empty and has no pieces, a null key
    stays null, and other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_model(model))

    def work(keys, texts):
        tokens = piece_tokenizer(shared.value)
        ids, at, begins, ends = tokens.encode_with_places(texts.to_pylist())
        back = tokens.decode([ids[a:b].tolist() for a, b in zip(at, at[1:])]) if decoded else None
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for x in (ids, begins, ends)]
        return {key: keys, "ids": lists[0], "begins": lists[1], "ends": lists[2], "decoded": back}

    return by_arrow(docs, [key, text], f"`{key}` {key_type(docs, key)}, ids array<int>, begins array<int>, ends array<int>" + ", decoded string" * decoded, work, PORTION)


def decode_pieces(encoded: DataFrame, key: str = "doc_id", ids: str = "ids", model: str | None = None) -> DataFrame:
    """The text that each row's stored piece ids stand for; a null list counts as empty."""
    shared = encoded.sparkSession.sparkContext.broadcast(piece_model(model))

    def work(keys, lists):
        return {key: keys, "decoded": piece_tokenizer(shared.value).decode([x or [] for x in lists])}

    return by_batch(encoded, [key, ids], f"`{key}` {key_type(encoded, key)}, decoded string", work)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text decoded from them, to compare encoders by."""
    encoded = encode_pieces(read_table(spark, root, "documents"), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          F.coalesce(F.get("ends", F.size("ids") - 1), F.lit(0)).cast("long").alias("source_bytes"))
