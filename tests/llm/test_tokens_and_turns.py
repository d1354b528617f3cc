"""Pieces, token alignment and the conversation tree against the libraries and brute force, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from quarry.llm import alignment, conversation_tree, language, pieces
from quarry.llm.bpe import _byte_letters, vocabulary_text
from quarry.llm.frames import staged

# made-up parts of texts: accents apart from their letters, ligatures, wide signs, marks of the models themselves
SIGNS = ["'", "s", "re", " ", "  ", "\n", "\t", "A", "é", "é", "12", "²", "ﬁ", "ｶﾞ", "中", "😀", "　", "▁", "<s>", "<0x41>",
         "<|endoftext|>", "¨", "​", "\x00", "ö", "x" * 40, "the river ", "hello", "don't", "½", "한"]


def odd_texts(n: int) -> list[str | None]:
    pick = random.Random(4)
    return ["".join(pick.choices(SIGNS, k=pick.randint(0, 14))) for _ in range(n)] + [None, "", " ", "x" * 5_000, "a b " * 4_000, "same", "same"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with columns named like the operators' own, and a row without a key."""
    rows = [(i, t, 1, "x") for i, t in enumerate(odd_texts(300))] + [(None, "no key", 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a int, ids string").repartition(3)


@pytest.mark.parametrize("rule", [None, "identity", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_pieces_and_their_source_bytes_equal_the_library(rule, squeeze):
    model = ModelProto.FromString(pieces.piece_model())
    if rule:
        model.normalizer_spec.CopyFrom(ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).normalizer_spec)
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = odd_texts(600)
    ids, at, begins, ends = pieces.PieceTokenizer(model.SerializeToString()).encode_with_places(texts)
    for i, t in enumerate(texts):
        own = slice(at[i], at[i + 1])
        assert [(p.id, p.begin, p.end) for p in library.encode(t or "", return_type="proto").pieces] == list(zip(ids[own], begins[own], ends[own])), t


def test_encoded_and_decoded_documents(docs):
    library = SentencePieceProcessor(model_proto=pieces.piece_model())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = pieces.encode_pieces(docs, decoded=True)
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id]) and r.decoded == library.decode(r.ids)
    assert {r.doc_id: r.decoded for r in pieces.decode_pieces(encoded.drop("decoded")).collect()} == {r.doc_id: r.decoded for r in rows}
    assert pieces.encode_pieces(docs.limit(0)).isEmpty()


def groups_by_force(text: str | None, a, b, spelling_a: dict, spelling_b: dict):
    """Tokens of both sides, cut wherever the spelled texts end together; none if a side changes the text."""
    if not text:
        return [], [], []
    left, right = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    whole = (" " + text).encode()
    if any(b"".join(s[i] for i in ids) != whole for s, ids in ((spelling_a, left), (spelling_b, right))):
        return [], [], []
    ends = [np.cumsum([len(s[i]) for i in ids]).tolist() for s, ids in ((spelling_a, left), (spelling_b, right))]
    found, i, j = [], 0, 0
    for e in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(e) + 1, ends[1].index(e) + 1
        found.append((left[i:p], right[j:q]))
        i, j = p, q
    return left, right, found


def test_alignment_equals_brute_force(docs):
    from tokenizers import Tokenizer

    a = Tokenizer.from_str(vocabulary_text())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=pieces.piece_model())
    letters = _byte_letters()
    spelling_a = {i: bytes(letters[c] for c in t) for t, i in a.get_vocab().items() if t != "<|endoftext|>"}
    spelling_b = {i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())}
    texts = {r.doc_id: r.text for r in docs.collect()}
    wanted = {k: groups_by_force(t, a, b, spelling_a, spelling_b) for k, t in texts.items()}
    links = {k: Counter((x, y) for left, right in g for x in left for y in right) for k, (_, _, g) in wanted.items()}
    held = Counter(pair for found in links.values() for pair in found)
    most: dict[int, int] = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))

    aligned = staged(alignment.align_tokens(docs).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = alignment.pair_counts(aligned)
    for sent in (alignment.SENT_PAIRS, 0):  # counts sent to the tasks, and joined
        rows = alignment.score_links(aligned, counts, sent).collect()
        assert len(rows) == len(texts)
        for r in rows:
            left, right, groups = wanted[r.doc_id]
            own = links[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(left), len(right), len(groups), sum(own.values()))
            assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            assert r.n_best == sum(n for p, n in own.items() if held[p] == most[p[0]])
            assert r.count_sum == sum(n * held[p] for p, n in own.items())
    assert alignment.align_tokens(docs.limit(0)).isEmpty()


def tree_by_force(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        parents = {n[:-1] for n in members if n}
        ended = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), sum(n not in parents for n in below),
                  sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ended.encode()).hexdigest()))
    return rows


def test_conversation_tree_equals_brute_force(spark):
    # made-up chat turns; conversations share beginnings, some are copies or a part of another, one is deep, one has no turn
    pick = random.Random(8)
    made = {c: [(pick.choice(["user", "assistant"]), pick.choice(["", "é", "yes", "no"])) for _ in range(pick.randint(1, 5))] for c in range(150)}
    made |= {200 + c: [("user", "same"), ("assistant", "answer")] for c in range(40)} | {300: [("user", "on")] * 60, 301: [("user", "on")] * 45, 400: []}
    rows = [(c, None if t == 0 else t, role or None, text or None, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(4)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    for last in (10_000, 20):  # in one pass, and in several over sorted runs
        found = conversation_tree.conversation_tree(turns, every, last).select(columns).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == tree_by_force(made)
    assert conversation_tree.conversation_tree(turns.limit(0)).isEmpty()


def test_languages_without_labelled_text(docs):
    models = language.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify_languages(docs, models).collect()} == {"und"}
    assert language.in_known_language(docs, models).isEmpty()


def test_workers_never_mistake_one_model_for_another(spark):
    shared = [language._Shared(spark, k) for k in range(3)]
    ids = {s.id for s in shared}
    del shared  # Python may give the next objects the same addresses
    assert not ids & {language._Shared(spark, k).id for k in range(50)} and len(ids) == 3
