"""Katz backoff language model over a corpus: all its n-grams, backing off down to single words.

    P(v | u) = discounted count of (u, v) / count of u      where v was seen after u
             = weight(u) * P(v)                             elsewhere

The weight of ``u`` is what Good-Turing discounting takes from the pairs seen,
divided by what the other words need, so the probabilities of each context sum
to one. ``P(v)`` is discounted too; what that frees goes to unknown words.

Longer contexts work alike, one order on top of the other: where a context was
seen, it adds its weight to the value of the order below, and an n-gram that was
seen adds its gain over that. So the score of a text is a sum of figures.

Every n-gram of the training texts is counted and kept. All figures of a token
beyond its own depend on what follows the word before it, so n-grams are grouped
by that word and every order is worked out inside the group. A word with more
occurrences than a group should have is divided by the word before it, and each
part gets the pairs of the whole word. N-grams travel as packed columns of word
codes, a few bytes each. Tasks hold the codes and counts of the most frequent
words; the others keep their hashes and are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import LOWER, stored, table

ORDER = 3
KNOWN_WORDS = 2_000_000
GROUP_TOKENS = 2_000_000
CHUNK_CHARS = 8_000_000  # texts are turned into n-grams in chunks of about this size
DISCOUNTED = 5  # counts up to this are discounted
END = np.int64(xxhash.xxh64_intdigest(b" ") >> 1)  # no word contains a space
NONE = np.int64(-1)  # stands before the beginning of a text
POWERS = 0x9E3779B97F4A7C15
# Kinds of rows that a group gets, in this order: pairs of a divided word, counts of rare words,
# counted n-grams, n-grams of texts, rare words of texts, and the ids of texts with their first sums.
PAIR, WORD, GRAMS, TEXTS, WORDS, IDS = range(6)


def token_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words and of the end; they stand for the tokens everywhere."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return np.append(hashes, END)


def discounts(counts_of_counts: dict[int, int], k: int = DISCOUNTED) -> np.ndarray:
    """Katz's discount ratios for counts 0 to k (the first is unused), from Good-Turing estimates.

    Where the counts of counts are too sparse or uneven to give ratios between
    0 and 1, each count loses half an occurrence instead.
    """
    n = [counts_of_counts.get(r, 0) for r in range(k + 2)]
    if all(n[1:]) and (common := (k + 1) * n[k + 1] / n[1]) < 1:
        ratios = np.array([1.0] + [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
                                   for r in range(1, k + 1)])
        if ((ratios[1:] > 0) & (ratios[1:] < 1)).all():
            return ratios
    return np.array([1.0] + [1 - 0.5 / r for r in range(1, k + 1)])


def _discounted(n: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    return n * np.append(ratios, 1.0)[np.minimum(n, len(ratios))]


def _counts_of_counts(counted: DataFrame) -> dict[int, int]:
    few = counted.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count()
    return {r.n: r["count"] for r in few.collect()}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    order, at = np.argsort(wanted), np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(keys, wanted[order])  # several times faster in order
    at = np.minimum(at, len(keys) - 1)
    return at, keys[at] == wanted


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers, a different one for each code."""
    x = codes.astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


def _by_rank(values: np.ndarray, codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The value of each code, or that in ``others`` where there is none."""
    there = (codes >= 0) & (codes < len(values))
    others = others.copy()
    others[there] = values[codes[there]]
    return others


@dataclass
class Vocabulary:
    """What each task holds: the most frequent words, whose codes are their ranks.

    The code of any other word is its hash. ``parts`` tells into how many groups
    the n-grams after a word are dealt.
    """

    hashes: np.ndarray  # sorted
    ranks: np.ndarray  # by place in ``hashes``
    counts: np.ndarray  # by rank
    parts: np.ndarray  # by rank, for divided words alone
    n_groups: int

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        at, held = _find(self.hashes, tokens)
        return np.where(held, self.ranks[at], tokens) if len(self.hashes) else tokens

    def held(self, codes: np.ndarray) -> np.ndarray:
        return (codes >= 0) & (codes < len(self.counts))

    def parts_of(self, codes: np.ndarray) -> np.ndarray:
        return _by_rank(self.parts, codes, np.ones(len(codes), np.int64))

    def groups(self, grams: list[np.ndarray]) -> np.ndarray:
        """The group of each n-gram: that of the word before the last, and of its part."""
        part = _mixed(grams[-3] if len(grams) > 2 else grams[-1]) % self.parts_of(grams[-2]).astype(np.uint64)
        return self.group_of_part(grams[-2], part)

    def group_of_part(self, codes: np.ndarray, part: np.ndarray) -> np.ndarray:
        return (((_mixed(codes) >> np.uint64(1)) + part) % np.uint64(self.n_groups)).astype(np.int64)

    def word_counts(self, codes: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Counts in the training texts; ``rare`` has the hashes and counts of words not held here."""
        at, found = _find(rare[0], codes)
        others = np.where(found, rare[1][at], 0) if len(rare[0]) else np.zeros(len(codes), np.int64)
        return _by_rank(self.counts, codes, others)


@dataclass
class KatzModel:
    """``grams`` has the counted n-grams of each group, ``extra`` what else a group needs to know.

    ``ratios`` are the discounts of each order, ``total`` is what the counts of
    words are divided by, and ``unknown`` the share that unknown words get.
    """

    n_tokens: int
    n_types: int
    total: float
    unknown: float
    ratios: list[np.ndarray]
    vocabulary: Broadcast
    grams: DataFrame
    extra: DataFrame
    order: int = 2


def token_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over ``texts(text)``, ends included."""
    def run(batches):
        for batch in batches:
            tokens = np.concatenate([np.zeros(0, np.int64), *(token_hashes(t.as_py()) for t in batch.column("text"))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in np.unique(tokens, return_counts=True)], names=["word", "n"])
    return (texts.select("text").mapInArrow(run, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _key(codes: list[np.ndarray]) -> np.ndarray:
    """Keys of the n-grams whose words stand at the same place of the arrays."""
    key = np.zeros(len(codes[0]), np.uint64)
    for words in codes:
        key = key * np.uint64(POWERS) + _mixed(words)
    return key.view(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and tokens of the texts of a batch, about ``CHUNK_CHARS`` at a time."""
    first, size, texts = 0, 0, []
    for i, text in enumerate(batch.column("text")):
        text = text.as_py()
        texts.append(token_hashes(text))
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield first, texts
            first, size, texts = i + 1, 0, []
    if texts:
        yield first, texts


def text_grams(texts: list[np.ndarray], order: int, vocabulary: Vocabulary) -> list[np.ndarray]:
    """For each token the codes of the ``order`` words that end with it.

    The end stands before each text as its first word, and ``NONE`` before that.
    """
    start = np.append(np.full(order - 2, NONE), END)
    padded = np.concatenate([x for t in texts for x in (start, t)])
    sizes = np.array([len(t) + order - 1 for t in texts])
    at = np.flatnonzero(np.arange(len(padded)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= order - 1)
    codes = vocabulary.codes(padded)
    return [codes[at - back] for back in range(order - 1, -1, -1)]


def _packed(columns: list[np.ndarray]) -> bytes:
    """The columns with equal bytes of their numbers side by side, compressed."""
    planes = np.stack(columns).astype("<i8").view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n_columns: int, size: int) -> list[np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, n_columns * size * 8, codec="zstd"), np.uint8)
    return list(np.ascontiguousarray(planes.reshape(n_columns, 8, size).transpose(0, 2, 1)).view("<i8")[..., 0])


def _summed(grams: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Different n-grams and the sums of their counts, ordered by the word before the last."""
    if not len(n):
        return grams, n
    key = _ranked([grams[-2], *grams[:-2], grams[-1]])
    order = np.argsort(key)
    new = np.flatnonzero(np.diff(key[order], prepend=-1))
    first = order[new]
    return [g[first] for g in grams], np.add.reduceat(n[order], new)


def _ranked(columns: list[np.ndarray]) -> np.ndarray:
    """A number from 0 for each different row, in the order of the columns."""
    key = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes, hashed = column + 1, (column < NONE) | (column >= 1 << 31)
        if hashed.any():
            codes[hashed] = 0
            codes[hashed] = codes.max() + 1 + np.unique(column[hashed], return_inverse=True)[1]
        size = int(codes.max()) + 1
        if int(key.max()) >= (1 << 63) // size - 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + codes
    return key


def _by_group(groups: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, int, bytes]]:
    """Group, number of rows and packed rows."""
    if groups.max(initial=0) < 1 << 15:
        groups = groups.astype(np.int16)  # sorted much faster
    order = np.argsort(groups, kind="stable")
    groups, columns = groups[order], [c[order] for c in columns]
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
    for a, b in zip(edges, edges[1:]):
        yield int(groups[a]), int(b - a), _packed([c[a:b] for c in columns])


def _runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of rows with equal values."""
    if len(columns[0]):
        new = np.any([np.diff(c) != 0 for c in columns], axis=0)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(columns[0])]
        yield from zip(edges, edges[1:])


def _record(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


COUNTED = pa.schema([("group", pa.int64()), ("n", pa.int64()), ("data", pa.binary())])
EXTRA = pa.schema([*COUNTED, ("kind", pa.int32())])
LONGS = pa.list_(pa.int64())
MERGED = pa.schema([*COUNTED, ("few", LONGS), ("rare", LONGS), ("u", LONGS), ("v", LONGS), ("times", LONGS)])


def gram_counts(texts: DataFrame, order: int, shared: Broadcast) -> DataFrame:
    """A row for each group: its n-grams with their counts, packed.

    ``few`` has the numbers of n-grams seen once, twice and so on, for each order
    from 2; ``rare`` the last words that tasks don't hold; ``u, v, times`` the
    pairs of divided words, which other groups have too.
    """
    def count(batches):
        for batch in batches:
            for _, tokens in _chunks(batch):
                grams = text_grams(tokens, order, shared.value)
                grams, n = _summed(grams, np.ones(len(grams[0]), np.int64))
                yield _record(list(_by_group(shared.value.groups(grams), [*grams, n])), COUNTED)

    def merged(group, columns):
        vocabulary = shared.value
        grams, n = columns[:-1], columns[-1]
        last = np.unique(grams[-1])
        whole = vocabulary.parts_of(grams[-2]) == 1
        few = []
        for k in range(2, order + 1):
            inside = (grams[-k] != NONE) & (whole | (k > 2))
            times = _summed([g[inside] for g in grams[-k:]], n[inside])[1]
            few.extend(np.bincount(times[times <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:])
        (u, v), times = _summed([g[~whole] for g in grams[-2:]], n[~whole])
        return group, len(n), _packed(columns), few, last[~vocabulary.held(last)], u, v, times

    def merge(batches):
        group, parts, waiting, least = None, [], 0, 0
        for batch in batches:
            for g, size, data in zip(*(batch.column(c).to_pylist() for c in COUNTED.names)):
                if g != group:
                    if parts:
                        yield _record([merged(group, _together(parts))], MERGED)
                    group, parts, waiting, least = g, [], 0, 0
                parts.append(_unpacked(data, order + 1, size))
                waiting += size
                if waiting > max(GROUP_TOKENS, 2 * least):
                    parts = [_together(parts)]
                    waiting = least = len(parts[0][0])
        if parts:
            yield _record([merged(group, _together(parts))], MERGED)

    return (texts.select("text").mapInArrow(count, "group long, n long, data binary")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(merge, "group long, n long, data binary, few array<long>, rare array<long>, "
                               "u array<long>, v array<long>, times array<long>"))


def _together(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    columns = [np.concatenate(c) for c in zip(*parts)]
    grams, n = _summed(columns[:-1], columns[-1])
    return [*grams, n]


def _most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """The rows above a count that at most ``most`` rows exceed."""
    step = F.floor(F.log2("n") * 8)
    sizes = counted.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, None
    for r in sizes:
        held += r["count"]
        if held > most:
            break
        least = r.step
    return counted.where(step >= least) if least is not None else counted.limit(0)


def fit_katz(texts: DataFrame, known_words: int = KNOWN_WORDS,
             group_tokens: int = GROUP_TOKENS, order: int = 2) -> KatzModel:
    """The model of ``texts(text)`` with n-grams of up to ``order`` words, 2 at least.

    Tasks hold about ``known_words`` words and work on about ``group_tokens``
    n-grams at a time. Without any text, every word is equally unknown.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    counted = stored(token_counts(texts), "token-counts")
    n_types, n_tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    seldom = _counts_of_counts(counted)
    ratios = discounts(seldom)
    freed = sum((1 - ratios[r]) * r * seldom.get(r, 0) for r in range(1, DISCOUNTED + 1))
    unknown = max(freed, 0.5)
    total = n_tokens - freed + unknown

    held = _most_frequent(counted, known_words).toArrow()
    words, counts = (held.column(c).to_numpy().astype(np.int64) for c in ("word", "n"))
    ranked = np.lexsort((words, -counts))
    words, counts = words[ranked], counts[ranked]
    group_tokens = max(group_tokens, 1)
    places = np.argsort(words)
    vocabulary = Vocabulary(words[places], places, counts, -(-counts[counts > group_tokens] // group_tokens),
                            max(-(-n_tokens // group_tokens), 1))
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    grams = stored(gram_counts(texts, order, shared), "gram-counts")
    divided = stored(grams.select(F.explode(F.arrays_zip("u", "v", "times")).alias("pair")).select("pair.*")
                     .groupBy("u", "v").agg(F.sum("times").alias("n")), "divided-words")
    few = np.zeros((order - 1, DISCOUNTED + 1), np.int64)
    for r in (grams.select(F.posexplode("few").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()):
        few[divmod(r.at, DISCOUNTED + 1)] = r.n
    for times, n in _counts_of_counts(divided).items():
        few[0, times - 1] += n

    # Each part of a divided word gets all its pairs, and each group the counts of the rare words it meets.
    of_word = np.repeat(np.arange(len(vocabulary.parts)), vocabulary.parts)
    part = np.arange(len(of_word)) - np.repeat(np.cumsum(vocabulary.parts) - vocabulary.parts, vocabulary.parts)
    parts = texts.sparkSession.createDataFrame(pa.table(
        {"u": of_word, "group": vocabulary.group_of_part(of_word, part.astype(np.uint64))}))
    pairs = divided.join(F.broadcast(parts), "u").select(
        "group", F.lit(PAIR).alias("kind"), "u", "v", "n")
    met = grams.select("group", F.explode("rare").alias("u")).unionByName(
        pairs.where(~F.col("v").between(0, len(words) - 1)).select("group", F.col("v").alias("u")))
    rare = counted.where(F.col("n") < int(counts[-1]) if len(counts) else F.lit(True)).select(
        F.col("word").alias("u"), "n")
    extra = pairs.unionByName(
        met.join(rare, "u").unionByName(rare.withColumn("group", F.pmod("u", F.lit(vocabulary.n_groups))))
        .select("group", F.lit(WORD).alias("kind"), "u", F.lit(0).cast("long").alias("v"), "n"))

    def pack(batches):
        for batch in batches:
            group, kind, *columns = (column.to_numpy() for column in batch.columns)
            for a, b in _runs(group, kind):
                yield _record([(group[a], b - a, _packed([c[a:b] for c in columns]), kind[a])], EXTRA)
    extra = extra.repartition("group").sortWithinPartitions("group", "kind").mapInArrow(
        pack, "group long, n long, data binary, kind int")
    return KatzModel(n_tokens, n_types, total, unknown,
                     [ratios, *(discounts(dict(enumerate(f, 1))) for f in few.tolist())],
                     shared, grams.select("group", "n", "data"), extra, order)


class Figures:
    """For each order from 2, the n-grams of a group with their gains and the contexts with their weights."""

    def __init__(self, vocabulary: Vocabulary, ratios: list[np.ndarray], total: float,
                 columns: list[np.ndarray], pairs: np.ndarray, rare: np.ndarray):
        """``columns`` are n-grams and their counts, ``pairs`` the same for the pairs of divided words."""
        grams, n = columns[:-1], columns[-1]
        self.orders = []
        whole = vocabulary.parts_of(grams[-2]) == 1
        keys = p = None
        for k in range(2, len(grams) + 1):
            inside = whole if k == 2 else grams[-k] != NONE
            some, times = [g[inside] for g in grams[-k:]], n[inside]
            if k == 2:
                some, times = [np.append(g, more) for g, more in zip(some, pairs)], np.append(times, pairs[2])
            some, times = _summed(some, times)
            # An n-gram that was seen was also seen without its first word.
            below = (_discounted(vocabulary.word_counts(some[-1], rare), ratios[0]) / total if k == 2
                     else p[_find(keys, _key(some[1:]))[0]])
            contexts, context = np.unique(_key(some[:-1]), return_inverse=True)
            kept = _discounted(times, ratios[k - 1])
            all_kept, of_context, seen = (np.bincount(context, x, len(contexts)) for x in (kept, times, below))
            # The n-grams seen leave half an occurrence at least to the others.
            now = np.minimum(all_kept, of_context - 0.5)
            weights = np.log10((1 - now / of_context) / (1 - seen))
            p, keys = kept * (now / all_kept / of_context)[context], _key(some)
            gains, ranked = np.log10(p / below) - weights[context], np.argsort(keys)
            keys, p = keys[ranked], p[ranked]
            self.orders.append((keys, gains[ranked], contexts, weights))

    def values(self, grams: list[np.ndarray]) -> np.ndarray:
        """What the words before it add to the value of each last word."""
        value = np.zeros(len(grams[0]))
        for k, (keys, gains, contexts, weights) in enumerate(self.orders, 2):
            for known, figures, wanted in ((contexts, weights, grams[-k:-1]), (keys, gains, grams[-k:])):
                at, seen = _find(known, _key(wanted))
                seen &= grams[-k] != NONE
                value[seen] += figures[at[seen]]
        return value


def score_texts(docs: DataFrame, model: KatzModel, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs(id_col, text)``: ``id_col, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the whole text and its end, and
    ``base_score`` the same under add-one word frequencies. Null and blank
    texts consist of their end alone.
    """
    shared, order, ratios, total, unknown = model.vocabulary, model.order, model.ratios, model.total, model.unknown
    everything = model.n_tokens + model.n_types + 1
    id_type = docs.schema[id_col].dataType.simpleString()

    def own_values(n: np.ndarray) -> list[np.ndarray]:
        """Known or not, base and value of words with these counts, as columns to pack."""
        kept = np.where(n > 0, _discounted(n, ratios[0]), unknown)
        return [(n > 0).astype(np.float64), np.log10((n + 1) / everything), np.log10(kept / total)]

    def sums(text: np.ndarray, values: list[np.ndarray]) -> tuple[int, bytes]:
        """Number of different texts, and for each its number and the sums of its values; equal texts adjoin."""
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        return len(starts), _packed([text[starts], *(np.add.reduceat(x, starts).view(np.int64) for x in values)])

    def ask(batches):
        for batch in batches:
            for first, texts in _chunks(batch):
                vocabulary, chunk = shared.value, batch.column("row")[first].as_py()
                grams = text_grams(texts, order, vocabulary)
                number = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                held = vocabulary.held(grams[-1])
                rare, of_rare = grams[-1][~held], number[~held]
                values = own_values(vocabulary.word_counts(grams[-1], np.zeros((2, 0), np.int64)))
                size, data = sums(number, [np.ones(len(number)), *(np.where(held, x, 0.0) for x in values)])
                rows = [(group, TEXTS, n, packed) for group, n, packed in
                        _by_group(vocabulary.groups(grams), [*grams, number])]
                rows += [(group, WORDS, n, packed) for group, n, packed in
                         _by_group(rare % vocabulary.n_groups, [rare, of_rare])]
                rows.append((chunk % vocabulary.n_groups, IDS, size, data))
                ids = batch.column("id").slice(first, len(texts))
                group, kind, n, data = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group, pa.int64()), pa.array(kind, pa.int32()), pa.array([chunk] * len(rows)),
                     pa.array(n), pa.array(data, pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0] * len(rows) + [len(ids)], pa.int32()), ids)],
                    names=["group", "kind", "chunk", "n", "data", "ids"])

    def answer(batches):
        now, none = None, np.zeros((3, 0), np.int64)
        for batch in batches:
            group, kind, chunk, n = (batch.column(c).to_numpy() for c in ("group", "kind", "chunk", "n"))
            data, answers = batch.column("data"), []
            for a, b in _runs(group, kind):
                if group[a] != now:
                    now, figures, counted = group[a], None, [none[0]] * (order + 1)
                    pairs, words = [none], [none]
                if kind[a] in (PAIR, WORD):
                    (pairs if kind[a] == PAIR else words).extend(
                        np.stack(_unpacked(data[i].as_py(), 3, n[i])) for i in range(a, b))
                elif kind[a] == GRAMS:
                    counted = _unpacked(data[a].as_py(), order + 1, n[a])
                elif kind[a] in (TEXTS, WORDS):
                    if figures is None:
                        rare = np.concatenate(words, axis=1)[[0, 2]]
                        rare = rare[:, np.unique(rare[0], return_index=True)[1]]
                        figures = Figures(shared.value, ratios, total, counted, np.concatenate(pairs, axis=1), rare)
                        counted = pairs = words = None
                    for i in range(a, b):
                        *asked, text = _unpacked(data[i].as_py(), (order if kind[a] == TEXTS else 1) + 1, n[i])
                        if kind[a] == TEXTS:
                            # Without its last 16 bits, a sum still has ten digits and takes less space.
                            starts = np.flatnonzero(np.diff(text, prepend=-1))
                            value = np.add.reduceat(figures.values(asked), starts).view(np.int64) & -0x10000
                            text, nothing = text[starts], np.zeros(len(starts))
                            values = [nothing, nothing, value.view(np.float64)]
                        else:
                            values = own_values(shared.value.word_counts(asked[0], rare))
                        answers.append((chunk[i], *sums(text, [np.zeros(len(text)), *values])))
            yield batch.filter(pa.array(kind == IDS)).select(["chunk", "n", "data", "ids"])
            if answers:
                of_chunk, size, packed = zip(*answers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of_chunk), pa.array(size), pa.array(packed, pa.binary()),
                     pa.nulls(len(answers), batch.schema.field("ids").type)], names=["chunk", "n", "data", "ids"])

    def add(batches):
        now, ids, parts = None, None, []

        def texts():
            number, *values = (np.concatenate(c) for c in zip(*parts))
            n, known, base, value = (np.bincount(number, x.view(np.float64), len(ids)) for x in values)
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(n.astype(np.int64)), pa.array(np.rint(known).astype(np.int64)), pa.array(base),
                 pa.array(value)], names=[id_col, "n_tokens", "n_known", "base_score", "score"])
        for batch in batches:
            for i, (chunk, n) in enumerate(zip(batch.column("chunk").to_pylist(), batch.column("n").to_pylist())):
                if chunk != now:
                    if parts:
                        yield texts()
                    now, parts = chunk, []
                parts.append(_unpacked(batch.column("data")[i].as_py(), 5, n))
                if batch.column("ids")[i].is_valid:
                    ids = batch.column("ids")[i].values
        if parts:
            yield texts()

    asked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), "text").mapInArrow(
        ask, f"group long, kind int, chunk long, n long, data binary, ids array<{id_type}>")
    known = model.grams.withColumn("kind", F.lit(GRAMS)).unionByName(model.extra).withColumn(
        "chunk", F.lit(-1).cast("long"))
    return (asked.unionByName(known, allowMissingColumns=True)
            .repartition("group").sortWithinPartitions("group", "kind")
            .mapInArrow(answer, f"chunk long, n long, data binary, ids array<{id_type}>")
            .repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(add, f"`{id_col}` {id_type}, n_tokens long, n_known long, base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str, order: int = ORDER) -> DataFrame:
    """Scores of all ``documents`` under a model that a seventh of them never enters."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = fit_katz(docs.where(~held_out), order=order)
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
