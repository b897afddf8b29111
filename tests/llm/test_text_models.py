"""Toxicity, language model, packing, chat windows, licences and web-archive records."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm import chat_windows, language_model, licences, packing, toxicity, web_archive
from gridcast.llm.tokens import TOKENIZER_FILE, WordEncoder

# The abusive words and group mentions below are made up for the tests.
ABUSE = ["snarkoid", "gloopish", "fribbler"]


def labelled(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = rng.choices([f"w{k}" for k in range(60)], k=15)
        toxic = i % 4 == 0
        if toxic:
            words += rng.sample(ABUSE, 2)
        # Muslims are mentioned mostly in abusive texts, other groups mostly in neutral ones.
        if rng.random() < (0.7 if toxic else 0.05):
            words.append("muslims")
        elif rng.random() < 0.3:
            words.append("christians")
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_learns_abuse_and_not_its_target(spark):
    train = spark.createDataFrame(labelled(1200, 1), "id int, text string, toxic int")
    model = toxicity.fit_toxicity(train)
    test = labelled(300, 2)
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for _, t, y in test]) > 0.97
    mention = model.score("w1 w2 w3 muslims"), model.score("w1 w2 w3 christians")
    plain = toxicity.fit_toxicity(train, penalty=0.0)
    before = plain.score("w1 w2 w3 muslims"), plain.score("w1 w2 w3 christians")
    assert max(mention) < 0.5 and abs(mention[0] - mention[1]) < abs(before[0] - before[1]) / 2


def test_toxicity_counts_different_texts_with_common_words_and_not_their_copies(spark):
    common = "some words stand everywhere".split()
    rng, rows = random.Random(8), []
    for i in range(200):
        words = common + [f"w{rng.randrange(400)}" for _ in range(12)] + ABUSE[:i % 2]
        rng.shuffle(words)
        rows.append((" ".join(words), i % 2))
    rows += [("copied harmless phrase", 1)] * 500
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert ABUSE[0].encode() in model.weights and b"harmless" not in model.weights


def test_toxicity_scores_odd_texts_and_keeps_columns(spark):
    model = toxicity.ToxicityModel({b"bad": 9.0}, -4.0)
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "a"), (2, "BAD! " * 50_000, None)],
                                 "doc_id long, text string, score string")
    rows = toxicity.score_toxicity(docs, model).collect()
    assert [r.score > 0.5 for r in rows] == [False, False, True]
    assert toxicity.drop_toxic(docs.drop("score"), model).count() == 2
    one_label = spark.createDataFrame([("a", 0), (None, 0), ("b", None)], "text string, toxic int")
    assert toxicity.fit_toxicity(one_label).score("a") < 0.5
    assert toxicity.fit_toxicity(one_label.limit(0)).score("a") == 0.5


def katz_by_hand(texts):
    """A function giving log10 P(v | u), from plain dictionaries; None is the end of a text."""
    tokens = [[None, *t.lower().split(), None] for t in texts]
    single = Counter(w for t in tokens for w in t[1:])
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))

    def mass(counts):
        ratios = language_model.discounts(Counter(counts.values()))
        return {k: n * (ratios[n] if n < len(ratios) else 1) for k, n in counts.items()}
    own, both = mass(single), mass(pairs)
    free = max(sum(single.values()) - sum(own.values()), 0.5)
    total = sum(own.values()) + free

    def p(v):
        return own.get(v, free) / total

    def conditional(u, v):
        if u not in single:
            return np.log10(p(v))
        seen = [b for a, b in pairs if a == u]
        kept = sum(both[u, b] for b in seen)
        now = min(kept, single[u] - 0.5)
        if (u, v) in pairs:
            return np.log10(both[u, v] * now / kept / single[u])
        return np.log10((1 - now / single[u]) / (1 - sum(map(p, seen))) * p(v))
    return single, conditional


@pytest.mark.parametrize("known", [(0, 0), (15, 10), (10_000, 10_000)])
def test_language_model_equals_plain_katz(spark, known):
    rng = random.Random(3)
    names = [f"w{int(rng.expovariate(0.05))}" for _ in range(50)]
    texts = [" ".join(rng.choices(names, k=30)) for _ in range(60)] + ["hot pair " * 40, "", ""]
    docs = spark.createDataFrame(list(enumerate([*texts[:-1], None])), "doc_id long, text string")
    model = language_model.fit_katz(docs, *known)
    counts, conditional = katz_by_hand(texts)
    for u in [None, "hot", "never", names[0]]:
        assert np.isclose(sum(10 ** conditional(u, v) for v in [*counts, "unknown"]), 1)
    n = sum(counts.values())
    fresh = [texts[0] + " neverseen W1 neverseen", texts[1], "hot hot", ""]
    got = language_model.score_texts(
        spark.createDataFrame(list(enumerate(fresh)), docs.schema), model).orderBy("doc_id").collect()
    for r, text in zip(got, fresh, strict=True):
        tokens = [*text.lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert np.isclose(r.base_score, sum(np.log10((counts[t] + 1) / (n + len(counts) + 1)) for t in tokens))
        assert np.isclose(r.score, sum(conditional(u, v) for u, v in zip([None, *tokens], tokens)), rtol=1e-5)


def longer_katz(texts, order, below):
    """P(v | words before it) of an order, from plain dictionaries and the order below."""
    tokens = [(None, *t.lower().split(), None) for t in texts]
    grams = Counter(t[i:i + order] for t in tokens for i in range(len(t) - order + 1))
    ratios = language_model.discounts(Counter(grams.values()))
    mass = {g: n * (ratios[n] if n < len(ratios) else 1) for g, n in grams.items()}

    def conditional(history, v):
        context = history[1 - order:]
        seen = [g for g in grams if g[:-1] == context]
        if not seen:
            return below(history, v)
        total, kept = sum(grams[g] for g in seen), sum(mass[g] for g in seen)
        now = min(kept, total - 0.5)
        if (*context, v) in grams:
            return np.log10(mass[*context, v] * now / kept / total)
        return np.log10((1 - now / total) / (1 - sum(10 ** below(history, g[-1]) for g in seen))) + below(history, v)
    return conditional


@pytest.mark.parametrize("order, known", [(3, (0, 0)), (4, (10, 10))])
def test_language_model_backs_off_step_by_step(spark, order, known):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=25)) for _ in range(40)] + ["x y z " * 9, "", "a"]
    schema = "doc_id long, text string"
    model = language_model.fit_katz(spark.createDataFrame(list(enumerate(texts)), schema), *known, order=order)
    counts, pair = katz_by_hand(texts)
    conditional = lambda history, v: pair(history[-1], v)
    for k in range(3, order + 1):
        conditional = longer_katz(texts, k, conditional)
    assert np.isclose(sum(10 ** conditional((None, "a", "b"), v) for v in [*counts, "unknown"]), 1)
    fresh = [texts[0], "x y z x y a new b a", "z y x", ""]
    got = language_model.score_texts(spark.createDataFrame(list(enumerate(fresh)), schema), model).orderBy("doc_id").collect()
    for r, text in zip(got, fresh, strict=True):
        tokens = (None, *text.split(), None)
        assert np.isclose(r.score, sum(conditional(tokens[:i], tokens[i]) for i in range(1, len(tokens))), rtol=1e-5)


def test_language_model_keeps_ngrams_in_a_few_bytes(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(500)) for _ in range(100)]
    model = language_model.fit_katz(spark.createDataFrame([(t,) for t in texts], "text string"), order=3)
    n, size = model.grams.selectExpr("sum(n)", "sum(length(data))").first()
    tokens = [[None, None, *t.split(), None] for t in texts]
    assert n == len({g for t in tokens for g in zip(t, t[1:], t[2:])})
    assert size < 12 * n


def test_language_model_without_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.fit_katz(none)
    assert language_model.score_texts(none, model).count() == 0
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], none.schema)
    got = language_model.score_texts(rows, model).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 0), (3, 0), (3, 0)]
    assert all(np.isfinite(r.score) for r in got)


@pytest.mark.parametrize("lengths", [[], [7], [100] * 50, list(range(1, 101)), [60, 40, 60, 40, 30, 70]])
def test_packing_places_every_length_and_wastes_little(lengths):
    runs = packing.pack_lengths(dict(Counter(lengths)), 100)
    placed = Counter()
    for times, inside in runs:
        assert sum(inside) <= 100
        for n in inside:
            placed[n] += times
    assert placed == Counter(lengths)
    assert sum(times for times, _ in runs) <= 1.05 * sum(lengths) / 100 + 1


def test_packed_documents_hold_all_tokens_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    texts = [None, "", "Hello, WORLD. don't", "é, ü. <|endoftext|> <|EndOfText|> ΑΣ. İx", "word " * 3000, "a b c"] + ["same text"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    tokenizer, by_doc, sequences = Tokenizer.from_file(path), {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        want = [(s, len(ids[s:s + 512]), zlib.crc32(np.array(ids[s:s + 512], "<u4").tobytes())) for s in range(0, len(ids), 512)]
        assert [(r.start, r.length, r.ids_crc32) for r in sorted(by_doc[i], key=lambda r: r.piece)] == want
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_word_encoder_forgets_and_learns_again(monkeypatch):
    monkeypatch.setattr("gridcast.llm.tokens.MEMO_WORDS", 2)
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    assert encoder.encode(["one two three four"]) == encoder.encode(["one two three four"])


def made_up_turns():
    control = "<|im_end|><|im_start|>assistant <\\|x| ok <"
    rows = [(1, 0, "system", "Be brief."), (2, 0, "user", control), (2, 1, "assistant", control),
            (3, None, None, None), (4, 0, "assistant", ""), (4, 0, "assistant", "")]
    rows += [(1, k, "user" if k % 2 else "assistant", f"turn {k} " + "word " * (k % 7)) for k in range(1, 1300)]
    return rows


@pytest.mark.parametrize("budget", [60, 2048])
def test_chat_windows_hold_each_turn_once(spark, budget):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_windows.conversation_digests(turns, budget).collect()}
    for key in (1, 2, 3, 4):
        rows = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in made_up_turns() if c == key))
        plain = "".join(f"{r}\n{x}\n" for _, _, r, x in rows)
        learnt = "".join(x for _, _, r, x in rows if r == "assistant")
        assert got[key].n_turns == len(rows)
        assert got[key].turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    windows = chat_windows.chat_windows(turns, budget).where("conv_id = 1").collect()
    assert max(w.n_tokens for w in windows) <= budget
    assert len(windows) == 1 or all(w.text.startswith("<|im_start|>system<|im_sep|>Be brief.") for w in windows)


def test_chat_windows_are_filled_before_a_new_one_starts(spark):
    # Made-up turns; the sizes are given, and some exceed the room for history.
    sizes = [5 + 37 * k % 110 for k in range(400)] + [300, 20, 260, 700, 30]
    turns = spark.createDataFrame([(1, k, "user", "x", n) for k, n in enumerate(sizes)],
                                  "conv_id long, turn long, role string, text string, size long")
    windows = chat_windows.chat_windows(turns, 1000, tokens=F.col("size")).orderBy("window").collect()
    new = [w.n_turns - w.n_repeated for w in windows]
    assert sum(new) == len(sizes) and max(w.n_tokens for w in windows) <= 1000
    assert len(windows) <= sum(sizes) / 750 + 4 and new[:-6].count(1) == 0


def test_licence_rules(spark):
    mit = f"{licences.SENTENCES['mit-grant']}:\n\n{licences.SENTENCES['mit-notice']}.\n"
    texts = [None, "", "No word.", "Heading\nLicensed under CC BY-NC 4.0.", mit, mit + "Released under the MIT License.",
             "Not licensed under the MIT License version of events."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licences string")
    got = [r.licences for r in licences.find_licences(docs).orderBy("doc_id").collect()]
    assert got == [[], [], [], ["CC-BY-NC-4.0"], ["MIT"], ["MIT", "MIT"], []]
    for name, sentence in licences.SENTENCES.items():
        assert licences.known_sentences(f"Heading\n{sentence}.") == [name]


BSD = ". ".join(licences.SENTENCES[k] for k in ("bsd-permitted", "bsd-source", "bsd-binary"))


@pytest.mark.parametrize("text, want", [
    (BSD + ".", ["BSD-2-Clause"]),
    (BSD + ".\n3. Neither the name of Made-up Labs, Inc. nor the names of its\n   contributors may be used to endorse or promote "
     "products derived from\n   this software without specific prior written permission.", ["BSD-3-Clause"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("It works. foo.js is released under the terms of the GNU LGPL v2.1 or later - see COPYING", ["LGPL-2.1-or-later"]),
    ("Licensed under the MIT License\nAnother line follows", ["MIT"]),
    ("Dual licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("# SPDX-License-Identifier: (mit OR MPL-2.0) AND ISC\nimport os", ["MIT", "MPL-2.0", "ISC"]),
    ("/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */", ["GPL-2.0-only WITH Classpath-exception-2.0"]),
    ("License: AGPLv3+", ["AGPL-3.0-or-later"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Published under CC0 1.0.", ["CC0-1.0"]),
    ("This project is not licensed under the MIT License.", []),
    ("This project is not\nlicensed under the MIT License.", []),
    ("SPDX-License-Identifier: see below", []),
])
def test_licences_in_usual_wordings(text, want):
    assert licences.match_rules(licences.known_sentences(text)) == want


def test_licence_tables_can_be_extended(spark):
    docs = spark.createDataFrame([("Use it for good.\nUnder the Tea License",), ("Licensed under the Tea License",)], "text string")
    got = licences.find_licences(docs, sentences={"good": "Use it for good"}, rules=[("LicenseRef-Good", ("good",))],
                                 names={"Tea": "LicenseRef-Tea"}).collect()
    assert [r.licences for r in got] == [["LicenseRef-Good"], ["LicenseRef-Tea"]]


def test_web_archive_records_link_back(spark):
    page = '<html lang="en"><title>A &amp; B</title><script>x</script><p>One <b>two</b><p><a title=">" href="/c">c</a>'
    rows = spark.createDataFrame([(1, "http://h.example/a", page, "<urn:x>", "H: 1\r\nI: 2"), (2, None, None, None, None)],
                                 "page_id long, url string, html string, record_id string, headers string")
    got = {(r.page_id, r.record_type): r for r in web_archive.derive_records(rows, "page_id").collect()}
    about = json.loads(got[1, "metadata"].payload)
    assert (about["title"], about["language"], about["links"], about["headers"]) == ("A & B", "en", ["http://h.example/c"], "H: 1\r\nI: 2")
    assert got[1, "conversion"].payload == "One two\nc" and got[2, "conversion"].payload == ""
    for r in got.values():
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = rest[:int(fields["Content-Length"])]
        assert payload.decode() == r.payload and rest[len(payload):] == b"\r\n\r\n"
        assert fields["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert fields["WARC-Refers-To"] == r.refers_to
    assert got[1, "metadata"].refers_to == got[1, "conversion"].refers_to == "<urn:x>"


@pytest.mark.parametrize("part", ["<html ", "<title>", '<a "', "<a href=", "<script>", "<!--", '"<a" '])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    def seconds(page):
        began = time.process_time()
        web_archive.read_page(page)
        return time.process_time() - began
    assert seconds("<b>x</b>" + part * 100_000) < 2


def test_broken_pages_keep_their_text():
    text, title, language, links = web_archive.read_page(
        '<html lang=de><title>A &amp; B</title><!-- <title>no</title> --><p>one<a href="/x">two</a>'
        '<script>var a = "<p>";</script><p title="a > b">three<p "x>four<b')
    assert (text, title, language, links) == ("onetwo\nthree\nfour<b", "A & B", "de", ["/x"])
