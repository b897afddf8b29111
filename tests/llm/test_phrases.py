"""Phrase mining against counting everything in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from gridcast.llm import phrases as ph

SCHEMA = "doc_id long, text string, lang string, phrase string, n string, size int"


def plain_phrases(rows, top=2000):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                own.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        hidden = {p for longer, n in candidates.items() if len(longer) == 3
                  for p in (longer[:2], longer[1:]) if 100 * n >= 50 * f[p]}
        found = []
        for p, a in candidates.items():
            if p in hidden:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total, -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_texts(seed, n=400):
    rng = random.Random(seed)
    words = ["the", "The", "old", "new", "york", "city", "é", "z z", "\U0001f600", "a", "b", "x\x1fy"]
    ends = [" ", " ", " ", " ", "\t ", ". ", "\n", ", "]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(40))),
             rng.choice(["en", "en", "en", "de", None])) for _ in range(n)]
    return rows + [(None, "en"), ("", None), (". , !", "fr")] + [("New York City is old", "en")] * 60


@pytest.mark.parametrize("limits", [ph.Limits(), ph.Limits(3, 40, 100)])
def test_phrases_equal_plain_counts(spark, limits):
    """With tiny limits the containers burst, the trie spills and texts are cut all the time."""
    rows = made_up_texts(3)
    frame = spark.createDataFrame([(i, t, lang, "p", "n", 1) for i, (t, lang) in enumerate(rows)], SCHEMA)
    expected = plain_phrases(rows)
    assert len(expected) > 100
    assert sorted(tuple(r) for r in ph.find_phrases(frame, limits=limits).collect()) == expected
    assert sorted(tuple(r) for r in ph.find_phrases(frame, top=7).collect()) == plain_phrases(rows, 7)


def test_nothing_and_one_very_long_text(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ph.find_phrases(empty).count() == 0
    rows = [("big cat " * 400_000, "en")]
    frame = spark.createDataFrame([(0, *rows[0], None, None, None)], SCHEMA)
    assert sorted(tuple(r) for r in ph.find_phrases(frame).collect()) == plain_phrases(rows)


def test_trie_holds_what_was_added():
    rng, trie, expected, taken = np.random.default_rng(1), ph.PhraseTrie(4, burst_at=4), Counter(), Counter()

    def take():
        for row, n in zip(*trie.take()):
            taken[tuple(row.tolist())] += int(n)

    for _ in range(50):
        rows, counts = np.unique(rng.integers(0, 6, (200, 4)), axis=0, return_counts=True)
        trie.add(rows, counts.tolist())
        expected.update(dict(zip(map(tuple, rows.tolist()), counts.tolist())))
        if trie.size > 300:
            take()
    take()
    assert trie.size == 0 and taken == expected
