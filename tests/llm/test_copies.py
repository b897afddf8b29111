"""Exact copies, near copies, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridcast.llm import benchmark_overlap, components, near_copies, repeated_passages
from gridcast.llm.components import connected_components
from gridcast.llm.exact_copies import drop_exact_copies, label_exact_copies

SCHEMA = "doc_id long, text string, bucket string, bits string, score string"
LONG = "long text " * 20_000


def frame(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "b", "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_exact_copies_equal_grouping(spark):
    texts = ["a", "a", "b", None, "", "é", "e", LONG, LONG + "x", LONG, "a "] + ["same"] * 40
    got = {r.doc_id: tuple(r)[1:] for r in label_exact_copies(frame(spark, texts)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    kept = drop_exact_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "bucket", "bits", "score"]
    assert {r.doc_id for r in kept.collect()} == {max(g) for g in groups.values()}


def test_exact_copies_of_nothing_and_of_repeated_rows(spark):
    assert label_exact_copies(frame(spark, [])).count() == 0
    twice = frame(spark, ["a"]).unionByName(frame(spark, ["a"]))
    assert [(r.keep_id, r.group_size, r.kept) for r in label_exact_copies(twice).collect()] == [(0, 2, True)] * 2


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


def test_fingerprints_follow_their_definition(spark):
    texts = [None, "", " \t", "one", "One two", "a b c d A b c", "é ö ü ß", LONG]
    got = [r.fingerprint % 2 ** 64 for r in near_copies.fingerprints(frame(spark, texts)).orderBy("id").collect()]
    assert got == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowded", [256, 3])
def test_links_connect_all_close_fingerprints(spark, crowded):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(5):
            v ^= 1 << rng.randrange(64)
            values.add(v ^ (1 << rng.randrange(64)))
    values = sorted(values)
    nodes = spark.createDataFrame([(i, v - (v >> 63 << 64)) for i, v in enumerate(values)],
                                  "node long, fingerprint long")
    links = [(r.a, r.b) for r in near_copies.link_fingerprints(nodes, 2, crowded).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
    close = [(a, b) for a, b in combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 2]
    assert close and roots(len(values), links) == roots(len(values), close)


def test_near_copies_join_equal_and_blank_texts(spark):
    rows = near_copies.label_near_copies(frame(spark, ["x y z", None, "x y z", "", "other words here"])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4}
    assert near_copies.label_near_copies(frame(spark, [])).count() == 0


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    found = connected_components(spark.createDataFrame([(b, a) for a, b in links], "a long, b long"))
    want = {i: 0 for i in range(31)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in range(200, 203)}
    assert sorted(map(tuple, found.collect())) == sorted(want.items())


def without_repeats(texts):
    """Sizes and remaining bytes, from a table of all strings of 200 bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in raw for i in range(len(t) - 199))
    out = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        out.append((len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("shard_bytes", [repeated_passages.SHARD_BYTES, 3000])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    rng = random.Random(1)
    p = "".join(rng.choices("abc ", k=400))
    texts = ["", None, p, p, "x" + p[:200] + "y", p[:199], "z" * 1000, "é" * 300, p[100:399] + "q",
             "".join(rng.choices("ab", k=3000)) * 2, "ü" + p[7:207]]
    texts += [p[:rng.randrange(200, 400)] + "".join(rng.choices("de", k=300)) for _ in range(20)]
    got = repeated_passages.remove_repeated(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in got] == without_repeats(texts)


def test_passage_in_many_surroundings_never_fills_a_task(spark, monkeypatch):
    limit, sort_shards = 3000, repeated_passages._sort_shards

    def bounded(batches):
        sizes = {}
        for batch in batches:
            for anchor, text in zip(batch.column("anchor").to_pylist(), batch.column("text").to_pylist()):
                sizes[anchor] = sizes.get(anchor, 0) + len(text)
            assert max(sizes.values(), default=0) <= limit
            yield from sort_shards([batch])
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeated_passages, "_sort_shards", bounded)
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(500)
    texts = [letters(300) + passage + letters(300) for _ in range(60)]
    got = repeated_passages.remove_repeated(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in got] == without_repeats(texts)


def test_repeated_passages_of_nothing(spark):
    assert repeated_passages.remove_repeated(frame(spark, [])).count() == 0


def test_benchmark_passages_equal_plain_search(spark):
    rng = random.Random(2)
    words = ["ab", "cd", "é", "x1", "of", "the"]
    items = [" ".join(rng.choices(words, k=k)) for k in (14, 10, 3, 1, 0)] + [None, "The, Of!the of THE of the of the of the"]
    texts = [None, "", "---", *(" ".join(rng.choices(words, k=60)) for _ in range(30)), "x " * 500 + items[0]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    low = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    patterns = defaultdict(set)
    for i, t in enumerate(items):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        m = min(10, len(w))
        for s in range(len(w) - m + 1 if m else 0):
            patterns[tuple(w[s:s + m])].add(i)
    for block_bytes in (8_000_000, 60):
        rows = benchmark_overlap.find_benchmark_passages(frame(spark, texts), bench, block_bytes=block_bytes)
        for r, w in zip(rows.orderBy("doc_id").collect(), low, strict=True):
            hit, found = set(), set()
            for p, ids in patterns.items():
                for s in range(len(w) - len(p) + 1):
                    if tuple(w[s:s + len(p)]) == p:
                        hit |= set(range(s, s + len(p)))
                        found |= ids
            covered = {i for a, b in zip(r.hit_starts, r.hit_ends) for i in range(a, b)}
            assert (r.n_words, covered, r.hit_items) == (len(w), hit, sorted(found))
    kept = benchmark_overlap.drop_contaminated(frame(spark, texts), bench.limit(0))
    assert kept.count() == len(texts)


def test_near_copy_links_are_not_gathered_on_the_driver(spark):
    nodes = spark.range(50).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint"))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (
        near_copies.link_fingerprints(nodes), components._neighbour_minimum(nodes.toDF("a", "b")))]
    for plan in plans:
        assert "SortMergeJoin" in plan and "Inner, Build" not in plan
