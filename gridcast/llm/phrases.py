"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are counted one length after the other. A phrase can only reach the
least count if both phrases that are one word shorter do, so each pass skips
what the pass before has ruled out; a table of bits tells which that is.

Within a task the counts are held in a HAT-trie over word ids: hash containers
under a shallow trie, where a container that grows too large bursts into one for
each next word. When the trie is full, its subtrees leave as a sorted run. Spark
deals the runs out by the first words of the phrases and merges them there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import LOWER, stored, table

FILTER_BITS = 2 ** 27
BREAK = b"\xff"  # stands between pieces; no UTF-8 text contains it
PIECES = bytes(BREAK[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else c for b, c in enumerate(LOWER))
RUN_ROWS = 50_000  # rows of a sorted run that leave a task at once
TOP_PARTS = 64  # parts of a language that are ranked on their own first
COUNTED = "lang string, phrase string, n long"


class Limits(NamedTuple):
    """What a task holds; the limits change memory and speed, never a result."""

    container: int = 4096     # entries of a container before it bursts
    trie: int = 300_000       # entries of the trie before its subtrees leave
    stretch: int = 2 << 20    # bytes of text counted at once


def packed(ids: np.ndarray) -> list[bytes]:
    """Each row of word ids as bytes, 4 for a word."""
    return np.ascontiguousarray(ids, ">u4").view(f"V{4 * ids.shape[1]}").ravel().tolist()


class Branch(dict):
    """A trie node: the subtree or container below each next word."""


class PhraseTrie:
    """Counts of rows of word ids, in hash containers below at most ``depth`` levels of branches.

    A container maps the packed rest of a row to its count.
    """

    def __init__(self, width: int, burst_at: int, depth: int = 3):
        self.top, self.size, self.width, self.burst_at, self.depth = Branch(), 0, width, burst_at, depth

    def add(self, rows: np.ndarray, counts: list[int]) -> None:
        """Add distinct rows; those with equal beginnings stand together."""
        rests = {}

        def below(branch: Branch, level: int, first: int, last: int) -> None:
            if level not in rests:
                rests[level] = packed(rows[:, level + 1:])
            column, rest = rows[first:last, level], rests[level]
            edges = (np.flatnonzero(column[1:] != column[:-1]) + first + 1).tolist()
            for word, start, end in zip(packed(rows[[first, *edges], level:level + 1]), [first, *edges], [*edges, last]):
                node = branch.get(word)
                if node is None:
                    node = branch[word] = {}
                if type(node) is Branch:
                    below(node, level + 1, start, end)
                    continue
                before = len(node)
                for key, n in zip(rest[start:end], counts[start:end]):
                    node[key] = node.get(key, 0) + n
                self.size += len(node) - before
                if len(node) > self.burst_at and level + 1 < min(self.depth, self.width - 1):
                    branch[word] = self._burst(node)

        if len(rows):
            below(self.top, 0, 0, len(rows))

    def _burst(self, container: dict[bytes, int]) -> Branch:
        out = Branch()
        for key, n in container.items():
            out.setdefault(key[:4], {})[key[4:]] = n
        return out

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove all subtrees; their rows and counts."""
        open_branches, keys, counts = [(self.top, b"")], [], []
        while open_branches:
            branch, path = open_branches.pop()
            for word, node in branch.items():
                if type(node) is Branch:
                    open_branches.append((node, path + word))
                else:
                    before = path + word
                    keys += [before + rest for rest in node]
                    counts += node.values()
        self.top, self.size = Branch(), 0
        return np.frombuffer(b"".join(keys), ">u4").reshape(-1, self.width).astype(np.int64), np.array(counts, np.int64)


def stretches(texts: list[bytes], size: int, n_bytes: int) -> Iterator[list[bytes]]:
    """The words of the texts with ``BREAK`` between pieces, in lists of bounded length.

    Each list starts with the last ``size - 1`` words of the one before, so that every
    phrase of ``size`` words stands in exactly one.
    """
    data = BREAK.join(texts).translate(PIECES).replace(BREAK, b" " + BREAK + b" ")
    start, tail = 0, []
    while start < len(data):
        end = data.find(b" ", start + n_bytes)
        words = tail + data[start:end if end >= 0 else len(data)].split()
        yield words
        start, tail = (end if end >= 0 else len(data)), words[len(words) - size + 1:] if size > 1 else []


def _equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the values, and where each distinct one starts in it."""
    order = np.argsort(values)
    ranked = values[order]
    return order, np.flatnonzero(np.concatenate([ranked[:1] == ranked[:1], ranked[1:] != ranked[:-1]]))


def count_stretch(words: list[bytes], size: int, lang: str, frequent: np.ndarray | None):
    """Distinct phrases of ``size`` words as rows of word numbers, their counts, and the words.

    Phrases with equal beginnings stand together.
    """
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros((0, size), np.int64), [], names
    word = np.array([name != BREAK for name in names])[codes]
    wanted = np.logical_and.reduce([word[j:j + n] for j in range(size)])
    if frequent is not None:
        hashes = np.fromiter((xxhash.xxh64_intdigest(name, 42) for name in names), np.uint64, len(names))[codes]
        key = np.full(n + 1, xxhash.xxh64_intdigest(lang.encode(), 42), np.uint64)
        for j in range(size - 1):
            key = (key << np.uint64(1)) ^ hashes[j:j + n + 1]
        bit = (key & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        passed = (frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        wanted &= passed[:-1] & passed[1:]
    at = np.flatnonzero(wanted)
    number = codes[at]
    for j in range(1, size):
        if j > 1:  # number the distinct beginnings, so that they fit beside one more word
            order, starts = _equal_runs(number)
            number[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
        number = number * len(names) + codes[at + j]
    order, starts = _equal_runs(number)
    return codes[at[order[starts]][:, None] + np.arange(size)], np.diff(starts, append=len(order)).tolist(), names


def phrase_counts(docs: DataFrame, size: int, frequent: np.ndarray | None = None,
                  limits: Limits = Limits()) -> DataFrame:
    """``lang, phrase, n`` for the phrases of ``size`` words in ``docs(lang, text)``.

    With ``frequent``, a table of bits, only phrases whose two shorter parts it holds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        trie, ids, words = PhraseTrie(size + 1, limits.container), {}, []

        def sorted_run() -> pa.Table:
            rows, counts = trie.take()
            known = pa.array(words, pa.binary()).cast(pa.string())
            lang, *phrase = (known.take(pa.array(column)) for column in rows.T)
            out = pa.table({"lang": lang, "phrase": pc.binary_join_element_wise(*phrase, " "), "n": counts})
            return out.sort_by([("lang", "ascending"), ("phrase", "ascending")])

        def number(word: bytes) -> int:
            if (i := ids.get(word)) is None:
                i = ids[word] = len(words)
                words.append(word)
            return i

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang in sorted(set(langs)):
                for some in stretches([t for t, of in zip(texts, langs) if of == lang], size, limits.stretch):
                    rows, counts, names = count_stretch(some, size, lang, shared.value)
                    used = np.flatnonzero(np.bincount(rows.ravel(), minlength=len(names)))
                    own = np.zeros(len(names), np.int64)
                    own[used] = [number(names[i]) for i in used.tolist()]
                    of = np.full((len(rows), 1), number(lang.encode()))
                    trie.add(np.hstack([of, own[rows]]), counts)
                    if trie.size > limits.trie:
                        yield from sorted_run().to_batches(RUN_ROWS)
                        ids, words = {}, []
        yield from sorted_run().to_batches(RUN_ROWS)

    prefix = F.substring_index("phrase", " ", 2)
    return (docs.select("lang", "text").mapInArrow(run, COUNTED).withColumn("prefix", prefix)
            .repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n")).drop("prefix"))


def _bits(phrases: DataFrame) -> np.ndarray:
    """Table of ``FILTER_BITS`` bits with those of ``phrases(lang, phrase)`` set."""
    key = F.aggregate(F.split("phrase", " "), F.xxhash64("lang"),
                      lambda key, word: F.shiftleft(key, 1).bitwiseXOR(F.xxhash64(word)))
    bit = key.bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = phrases.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def _joined(words: Column, start, length) -> Column:
    return F.concat_ws(" ", F.slice(words, start, length))


def _inside_longer(phrases: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of phrases that a longer one contains and that mostly occur there."""
    words = F.split("phrase", " ")
    parts = (phrases.where("size > 2").select("lang", "n", "size", words.alias("words"))
             .select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
             .select("lang", _joined(F.col("words"), F.col("start"), F.col("length")).alias("phrase"), "n"))
    return (parts.groupBy("lang", "phrase").agg(F.max("n").alias("longer")).join(phrases, ["lang", "phrase"])
            .where(F.col("longer") * 100 >= F.col("n") * percent).select("lang", "phrase"))


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 3,
                 min_count: int = 10, inside_percent: int = 50, top: int = 2000,
                 limits: Limits = Limits()) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z count as a-z. Texts are split into pieces at ``. , ; : ! ?`` and line ends,
    and pieces into words at blanks and tabs. A phrase has 2 to ``max_words`` words and
    occurs ``a`` times, ``min_count`` at least. Cut after one of its words, its parts
    occur ``l`` and ``r`` times in the language, and the score is a²/(l·r) in millionths,
    rounded down; the cut with the lowest score counts, of equal ones the first. ``n`` is the
    number of words in the language. Phrases inside a longer one that occurs at least
    ``inside_percent`` as often are left out. Equal scores are ordered by ``a``, then by phrase.

    Repeated rows count as often as they occur. Rows without a language form the
    language ``und``, null texts are empty, and other columns are ignored. Without any
    phrase the result is empty. Counts below 10^15 give exact scores.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = stored(phrase_counts(docs, 1, limits=limits), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    lengths, size = [words.where(F.col("n") >= min_count).withColumn("size", F.lit(1))], 1
    while size < max_words:
        size += 1
        counted = phrase_counts(docs, size, _bits(lengths[-1]), limits)
        lengths.append(stored(counted.where(F.col("n") >= min_count), "phrases").withColumn("size", F.lit(size)))
    parts = lengths[0]
    for more in lengths[1:]:
        parts = parts.unionByName(more)
    phrases = parts.where("size > 1")

    kept = phrases.join(_inside_longer(phrases, inside_percent), ["lang", "phrase"], "left_anti")
    cut = F.col("cut")
    cuts = (kept.select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"),
                        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _joined(F.col("words"), F.lit(1), cut).alias("left"),
                    _joined(F.col("words"), cut + 1, F.col("size") - cut).alias("right"))
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000BD * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = lowest.select("lang", "phrase", "a", "best.*").withColumn(
        "part", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)))
    for keys in (["lang", "part"], ["lang"]):  # a language may hold almost all phrases
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of all ``documents``."""
    return find_phrases(table(spark, tables_dir, "documents"))
