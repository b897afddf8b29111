"""Cross-parsing against plain string search, and the languages of held-out texts."""

from __future__ import annotations

import random

import numpy as np

from gridcast.llm import language_id as li

SCHEMA = "doc_id string, text string, lang string, score string, id int"


def plain_phrases(sample: bytes, text: bytes) -> int:
    n = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        n, at = n + 1, end
    return n


def test_phrases_equal_plain_search():
    rng = random.Random(2)
    sample = bytes(rng.choice(b"abc ") for _ in range(400)) + b"\xc3\xa9"
    texts = [b"", b"a", b"zzz"] + [bytes(rng.choice(b"abcd \xc3\xa9") for _ in range(rng.randrange(200))) for _ in range(80)]
    known = li.samples_of({"x": sample})
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths)
    starts = np.cumsum(lengths) - lengths
    data = known.symbols[np.frombuffer(b"".join(texts), np.uint8)]
    got = li.count_phrases(known.automata[0], data, starts[order], lengths[order])
    assert got.tolist() == [plain_phrases(sample, texts[i]) for i in order]


def test_letters_and_blanks():
    data, sizes = li.letters_of([b"a1, b", b"", b"  c", "é".encode(), b"!?"])
    assert (data.tobytes(), sizes.tolist()) == (b" a b  c" + " é ".encode(), [4, 1, 2, 3, 1])


def made_up_languages(n):
    """Texts of made-up words from three small syllable sets."""
    rng = random.Random(7)
    sets = {"aa": "the ing and ou er st", "bb": "ée que eau les ré ou", "cc": "sch ung ein zu er st"}
    out = []
    for i in range(n):
        lang = rng.choice(list(sets))
        words = ["".join(rng.choices(sets[lang].split(), k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))]
        text = " ".join(words)
        out.append((str(i), text.upper() if i % 9 == 0 else text, lang, "s", 1))
    return out


def test_held_out_texts_and_odd_rows(spark):
    rows = made_up_languages(300)
    known = li.learn_languages(spark.createDataFrame(rows[:200], SCHEMA).select("text", "lang"), 3000)
    assert known.names == ["aa", "bb", "cc"] and max(known.lengths) <= 3000
    odd = [("n", None, "aa", "", 0), ("e", "", None, "", 0), ("d", "12 !", None, "", 0), ("s", "\U0001f600", None, "", 0),
           ("l", "the and " * 50_000, None, "", 0), ("l", "the and " * 50_000, None, "", 0), (None, "schung", "", "", 0)]
    docs = spark.createDataFrame(rows[200:] + odd, SCHEMA)
    got = [tuple(r) for r in li.identify_languages(docs, known).collect()]
    assert all(0 <= score <= 1 for _, _, score in got)
    found = {i: lang for i, lang, _ in got}
    assert sum(found[r[0]] == r[2] for r in rows[200:]) >= 98
    assert [found[i] for i in ("n", "e", "d", "s", "l", None)] == ["und"] * 4 + ["aa", "cc"]
    assert len(got) == len(rows[200:]) + len(odd)


def test_nothing_learned_and_no_texts(spark):
    known = li.learn_languages(spark.createDataFrame([("a", None), (None, "aa")], "text string, lang string"))
    docs = spark.createDataFrame(made_up_languages(3), SCHEMA)
    assert {tuple(r)[1:] for r in li.identify_languages(docs, known).collect()} == {("und", 0.0)}
    assert li.identify_languages(docs.limit(0), li.samples_of({"aa": b"a"})).count() == 0
    assert {tuple(r)[1:] for r in li.identify_languages(docs, li.samples_of({"aa": b"a"})).collect()} == {("aa", 1.0)}
