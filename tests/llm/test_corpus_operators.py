"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (decontamination, fingerprints, language, near_duplicates, packing, personal_data, secrets,
                        spans, token_counts, training_order, url_filter)
from quarry.llm.bpe import BatchTokenizer, vocabulary_text
from quarry.session import new_workspace, read_table

WORDS = "river stone cloud market window garden letter winter copper signal harbour planet silver engine forest mirror".split()


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ed", "ing"]) for _ in range(n))


# made-up texts for these tests: copies, edits, blanks, one very long word
ODD = [None, "", "   ", "a", sentence(1, 60), sentence(1, 60), sentence(1, 59) + " changed", sentence(2, 3), "x" * 30_000,
       "<|endoftext|> in a text", "naïve 日本語 😀 it's we'll", sentence(3, 3_000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(ODD)], "doc_id long, text string, n string, component long").repartition(3)


@pytest.fixture(scope="module")
def none(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary_text())


def test_tokens_equal_the_library(library):
    pick = random.Random(5)
    signs = ["'", "s", "re", "ll", " ", "\n", "\t", "A", "é", "12", "²", "-", "中", "😀", "\u3000", "<|endoftext|>"]
    texts = [t or "" for t in ODD] + ["".join(pick.choices(signs, k=pick.randint(1, 14))) for _ in range(3_000)]
    ids, at = BatchTokenizer(vocabulary_text()).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_token_counts(odd, none, library):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(odd).collect()}
    for i, t in enumerate(ODD):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 512)
    assert token_counts.token_counts(none).isEmpty()


def test_packing_holds_every_token_once(odd, none, library):
    rows = packing.pack_documents(odd, capacity=64).collect()
    for i, t in enumerate(ODD):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist() and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
        assert len(own) == 1 or all(r.length == 64 for r in own[1:])
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(n for _, n in places) <= 64
    assert len(by) <= -(-sum(r.length for r in rows) // 64) + 2
    assert packing.pack_documents(none).isEmpty()


def test_training_order_round_trip(spark, odd, none, library):
    for size in (1, 2, 5, 1000):
        assert sorted(training_order.permuted(np.arange(size), size, 9).tolist()) == list(range(size))
    source = f"{new_workspace(spark, 'order')}/docs"
    odd.write.parquet(source)
    rows = training_order.write_training_order(spark.read.parquet(source), f"{new_workspace(spark, 'order')}/out", seed=3, length=50, shard_rows=16).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows))) and all(r.shard == r.slot // 16 and len(r.ids) == 100 for r in rows)
    stored = Counter(x for r in rows for x in np.frombuffer(r.ids, "<u2")[:r.n_tokens].tolist())
    assert stored == Counter(x for t in ODD for x in [*library.encode(t or "", add_special_tokens=False).ids, 2])
    assert {d for r in rows for d in r.doc_ids} == set(range(len(ODD)))
    assert training_order.write_training_order(none, f"{new_workspace(spark, 'order')}/none").isEmpty()


def test_near_duplicates_equal_brute_force(spark, odd, none):
    texts = dict(enumerate(ODD))
    for i in range(40):  # groups of edited copies, and chains of them
        words = sentence(100 + i // 8, 80).split()
        for k in range(i % 8):
            words[k * 9] = f"other{i % 8 - i % 2}"
        texts[100 + i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    sets = {}
    for i, t in texts.items():
        w = [x for x in re.split(r"[ \t-\r]+", (t or "").lower()) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    least = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), least[i], least[i] == i) for i in texts}
    kept = near_duplicates.one_of_each(odd.union(odd))
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 2
    assert near_duplicates.near_duplicates(none).isEmpty()


def test_near_duplicates_under_a_long_template(spark):
    template, texts = " ".join(f"t{i}" for i in range(126)), []
    for i in range(1_500):  # the first 150 pairs share four more words than the template
        pair = i // 2 if i < 300 else i
        texts.append((i, " ".join([template, *(f"p{pair}x{k}" for k in range(4)), *(f"d{i}x{k}" for k in range(20))])))
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 if i < 300 else i for i in range(1_500)}


def test_fingerprints_estimate_weighted_similarity(odd, none):
    rows = {r.doc_id: r for r in fingerprints.fingerprints_of_edits(odd).collect()}
    assert rows[4].fingerprint == rows[5].fingerprint and rows[0].fingerprint == rows[1].fingerprint and rows[4].near_next == 1
    assert len(rows) == len(ODD) and rows[11].near_edited > 0.5
    a, b = (Counter(t.split()) for t in (sentence(7, 400), sentence(8, 300)))
    sample = fingerprints.WeightedSampler(1024).sample([sentence(7, 400), sentence(8, 300)])
    assert abs((sample[0] == sample[1]).mean() - (a & b).total() / (a | b).total()) < 0.06
    assert fingerprints.fingerprints(none).isEmpty() and fingerprints.fingerprints_of_edits(none).isEmpty()


def test_benchmark_passages_with_edits(spark, odd, none):
    item = sentence(50, 25)
    edited = item.replace("s", "z", 3).upper()
    docs = spark.createDataFrame([(1, sentence(51, 200) + " " + item + " " + sentence(52, 50)), (2, f"{sentence(53, 40)}\n{edited}."), (3, sentence(54, 300)), (4, None), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "tiny")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, bench)
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in found.collect()} == {(1, 7, False), (2, 7, True)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, bench).collect()} == {3, 4, 5}
    assert decontamination.benchmark_passages(none, bench).isEmpty() and decontamination.benchmark_passages(docs, bench.limit(0)).isEmpty()


def test_parts_of_benchmark_items_are_found():
    items = [sentence(60 + i, 50) for i in range(8)]
    index = decontamination.PassageIndex(range(8), items)
    for n in (13, 20, 25):
        parts = [(i, " ".join(t.split()[k:k + n])) for i, t in enumerate(items) for k in range(0, 50 - n, 6)]
        found = {p[:2] for p in index.passages([f"{sentence(90, 30)} {part}, {sentence(91, 30)}" for _, part in parts])}
        assert {(k, i) for k, (i, _) in enumerate(parts)} <= found
    assert not index.passages([sentence(1_000 + i, 200) for i in range(20)])


def test_secrets(spark, none):
    # made-up credentials for this test
    known, token = "a1b2c3d4" * 4, "Zk3vQ9xT1mB7pL0wR5yH8nC2dF6gJ4sU"
    docs = spark.createDataFrame([(1, f"😀 Api_Key = '{known}' end"), (2, f"use {token} or not"), (3, "/usr/Local/share/doc2/packages/Readme"), (4, None), (5, "token=abc")], "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.find_secrets(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1].known] == [("assign", 2, 45), ("hex", 13, 45)] and not found[1].added
    assert [(s.start, s.end) for s in found[2].added] == [(4, 36)] and not any(found[i].known or found[i].added for i in (3, 4, 5))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean[1] == "😀 [ASSIGN]' end" and clean[2] == "use [RANDOM] or not" and clean[4] is None and clean[5] == "token=abc"
    assert secrets.find_secrets(none).isEmpty()


def test_random_tokens_of_every_alphabet(spark):
    # made-up tokens and names for this test
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    kinds = {"base36": lower + digits, "BASE36": lower.upper() + digits, "base32": lower + "234567", "BASE32": lower.upper() + "234567",
             "letters": lower + lower.upper(), "hex": digits + "ABCDEF", "base64": lower + lower.upper() + digits + "+/"}
    pick = random.Random(11)
    names = ["donaudampfschifffahrtsgesellschaft", "rechtsschutzversicherungen", "internationalization", "anticonstitutionnellement", "electroencefalografista",
             "getElementsByClassName", "MAXIMUM_RETRY_COUNT_PER_HOST", "src/main/resources/templates", "well-known-configuration", "12345678901234567890123",
             "COUNTERREVOLUTIONARIES", "kraftfahrzeughaftpflicht", "summer2024collectionwomen", "otorhinolaryngologist"]
    rows = [(kind, "".join(pick.choices(symbols, k=32))) for kind, symbols in kinds.items() for _ in range(40)] + [("name", x) for x in names] * 100  # as in real texts, most long tokens are names
    docs = spark.createDataFrame([(k, f"use {t} here") for k, t in rows], "kind string, text string")
    found = secrets.find_secrets(docs).filter(F.size(F.concat("known", "added")) > 0).collect()
    counts = Counter(r.kind for r in found)
    assert all(counts[kind] >= 36 for kind in kinds), counts
    assert len({r.text for r in found if r.kind == "name"}) <= 1


def test_personal_data(spark, none):
    # made-up addresses and numbers for this test
    text = "a.b@c.example.com, 10.0.0.255 999.1.1.1; 4539 1488 0343 6467 and +1 (555) 010-9999 then " + "7" * 9_000
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start:s.end]) for s in found[0].known] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-9999")]
    assert found[1].known == [] and personal_data.find_personal_data(none).isEmpty()


def test_candidates_are_searched_once_and_only_where_they_can_be(spark):
    # made-up texts for this test
    pick = random.Random(8)
    bits = ["a.b@c.de", "x [at] y [dot] z", "x(at)y(dot)z", "at)", "10.0.0.1", "010.1.2.3.4", "+49 30 1234567", "1234567", "8", "12-34-56-7", " ", "(", ".", "-", "é", "@", "+"]
    texts = [None, ""] + ["".join(pick.choices(bits, k=pick.randrange(12))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("text", F.coalesce("text", F.lit("")))
    everywhere = F.concat(*[spans.matches(F.col("text"), p, k, 4 + i) for i, (k, p) in enumerate(personal_data.CANDIDATES.items())])
    ips = spans.matches(F.col("text"), personal_data.IP.removeprefix("(?=[0-9])"), "ip", 1)
    rows = docs.select(personal_data._candidates(F.col("text")).alias("found"), everywhere.alias("all"),
                       spans.matches(F.col("text"), personal_data.IP, "ip", 1).alias("ip"), ips.alias("ips")).collect()
    assert all(r.found == r["all"] and r.ip == r.ips for r in rows) and sum(map(len, (r.found for r in rows))) > 100
    assert str(personal_data._proposed(F.col("text"), F.col("known"))).count("regexp_extract_all") == len(personal_data.CANDIDATES)


def test_spans_equal_the_regular_expressions(spark):
    # made-up texts for this test
    pick = random.Random(5)
    bits = ["a.b@c.de", "x@y", "10.0.0.1", "+49 30 1234567", "token=abcdefg", "secret: x", "AKIA" + "B" * 17, "0af9" * 7, "😀", "é", " ", "\n", "-", "@", "7"]
    texts = ["".join(pick.choices(bits, k=pick.randrange(40))) for _ in range(400)] + [" ".join(f"u{i}@mail.example" for i in range(40_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    patterns = {"email": personal_data.EMAIL.replace(r"|\G", ""), "access": secrets.ACCESS, "hex": secrets.HEX}
    whole = F.col("text")
    found = docs.select("id", *[spans.matches(whole, p, k, 0).alias(k) for k, p in patterns.items()],
                        spans.replaced(whole, F.concat(*[spans.matches(whole, p, k, 0) for k, p in patterns.items()])).alias("clean")).collect()
    for r in found:
        places = []
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, texts[r.id])]
            assert [(s.start, s.end) for s in r[kind]] == expected
            places += [(*place, kind) for place in expected]
        clean, at = "", 0
        for start, end, kind in sorted(places, key=lambda p: (p[0], p[1])):
            clean += "" if start < at else texts[r.id][at:start] + f"[{kind.upper()}]"
            at = max(at, end)
        assert r.clean == clean + texts[r.id][at:]


def test_spans_apart_from_others(spark):
    pick = random.Random(6)
    some = lambda: [(a, 0, a + pick.randrange(1, 9), "x") for a in pick.sample(range(60), pick.randrange(6))]
    rows = [(i, some(), some()) for i in range(300)]
    docs = spark.createDataFrame(rows, f"id int, a array<{spans.SPAN}>, b array<{spans.SPAN}>")
    for r in docs.select("id", spans.apart(F.col("a"), F.col("b")).alias("left")).collect():
        _, a, b = rows[r.id]
        assert sorted(tuple(s) for s in r.left) == sorted(s for s in a if not any(s[0] < o[2] and o[0] < s[2] for o in b))


def test_loose_personal_data_is_found(spark):
    # made-up names and numbers for this test
    pick = random.Random(8)
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    name = lambda: pick.choice(WORDS) + pick.choice(WORDS)
    strict = [lambda: f"call +{pick.randrange(1, 99)} {number(3)} {number(3)} {number(4)}", lambda: f"write to {name()}@{name()}.com"]
    other = [lambda: f"order {number(10)}", lambda: f"page {number(8)}", lambda: f"on 2024-0{pick.randrange(1, 9)}-11 12", lambda: f"part x{number(12)}y"]
    loose = [lambda: f"call {pick.randrange(1, 99)} {number(3)} {number(3)} {number(4)}", lambda: f"write to {name()} [at] {name()} [dot] com"]
    rows = [(kind, f"{sentence(pick.random(), 8)} {make()} {sentence(pick.random(), 8)}")
            for kind, makes, n in (("strict", strict, 600), ("other", other, 600), ("loose", loose, 100)) for _ in range(n) for make in makes]
    docs = spark.createDataFrame(rows, "kind string, text string")
    found = {r.kind: r.share for r in personal_data.find_personal_data(docs).groupBy("kind").agg(F.avg((F.size("added") > 0).cast("int")).alias("share")).collect()}
    assert found["loose"] >= 0.9 and found["other"] <= 0.05 and found["strict"] <= 0.05, found
    clean = personal_data.redact_personal_data(docs.withColumn("_known", F.lit(1))).filter("kind = 'loose'").first()
    assert clean._known == 1 and ("[NUMBER]" in clean.text or "[ADDRESS]" in clean.text or "[DIGITS]" in clean.text)


def test_rare_personal_data_is_learned_from_among_many_texts(spark):
    # made-up numbers for this test
    number = lambda i, n: str(i * 7_919_977 + 10 ** 9)[-n:]
    rows = [(f"{WORDS[i % 9]} call +{10 + i} {number(i, 3)} {number(i + 1, 3)} {number(i + 2, 4)} {WORDS[i % 7]}",) for i in range(60)]
    rows += [(f"{WORDS[i % 9]} order {number(i, 10)} {WORDS[i % 7]}",) for i in range(60)]
    some = spark.createDataFrame(rows, "text string")
    many = some.union(spark.range(400_000).select(F.lit("plain words").alias("text")))
    alone, among = personal_data.fit_candidates(some), personal_data.fit_candidates(many)
    assert alone is not None and among is not None and among.threshold == pytest.approx(alone.threshold)


def test_url_filter_and_cascade(spark):
    urls = ["https://WWW.Example.com/en/x?q", "http://a.example.com/en/", "http://b.net/fr/1", "http://b.net/de/1", "no scheme", None, "x://host"]
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert got == [("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
                   ("b.net", "/fr/1", "net/fr/", "block"), ("b.net", "/de/1", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("host", "", None, "allow")]
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert cascade.shards > 1 and cascade.mark(keys, "key", "found").filter("found <> listed").isEmpty()


def test_languages_of_held_out_documents(spark, odd, none):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    models = language.fit_languages(docs.filter(~language.held_out()))
    found = language.identify_languages(docs.filter(language.held_out()), models).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count() and found.filter("rejected").count() == 0
    strange = {r.doc_id: r for r in language.identify_languages(odd, models).collect()}
    assert all(strange[i].lang_pred == "und" and strange[i].rejected and strange[i].score == 0 for i in (0, 1, 2))
    assert language.identify_languages(none, models).isEmpty()
    assert language.in_known_language(docs, models).columns == docs.columns


def test_parities_never_rule_out_a_link():
    rng = np.random.default_rng(3)
    for n in (1, 7, 60, 400, 5_000):
        for changed in (0, n // 10, n // 4, n):
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            b = np.unique(np.concatenate([a[changed:], rng.integers(0, 2**63, changed).astype(np.uint64)]))
            p, q = near_duplicates._parities([a, b])
            unequal = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(p, q))
            assert unequal <= len(np.setxor1d(a, b))
