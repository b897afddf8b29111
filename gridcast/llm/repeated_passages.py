"""Long passages that occur more than once, found with suffix arrays and removed.

A byte is repeated when a string of ``LENGTH`` bytes that covers it also starts
anywhere else. Suffix arrays find such strings inside one shard of text, so the
shards are made such that equal strings always meet:

1. Every string of ``LENGTH`` bytes has an anchor, the short substring with the
   smallest hash in it. Equal strings have equal anchors. Neighbouring strings
   mostly share theirs, and together they form one piece of the text.
2. Anchors that occur once can't lie in a repeated string. Pieces around the
   others go to the shard of their anchor, equal pieces once only.
3. Each shard is sorted by Larsson-Sadakane refinement, and Kasai's common
   prefixes tell which of its strings are equal. Where the pieces of an anchor
   overflow a shard, as at the edges of a passage that stands in very many
   different surroundings, its strings meet by their own hashes instead.
4. The repeated ranges go back to the documents.

Which anchors repeat is passed on as a bit table of fixed size; a bit set by
chance sends a piece to a shard in vain, without any effect on the result.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import stored, table

LENGTH = 200
ANCHOR = 64
BLOCK = 1 << 20
SHARD_BYTES = (1 << 21) - 1024
FILTER_BITS = 1 << 27
RANGES = "anchor long, piece long, starts array<long>, ends array<long>"
MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + LENGTH, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, -1, 1 << 64))


def rolling_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position of at most a block."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + 1) * POWERS[:len(text)], out=sums[1:])
    n = len(text) - length + 1
    mixed = (sums[length:] - sums[:n]) * INVERSES[:n]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def cut_pieces(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes, and the first and last start of the strings that share each one."""
    found = []
    for at in range(0, max(len(text) - LENGTH + 1, 0), BLOCK):
        hashes = rolling_hashes(text[at:at + BLOCK + LENGTH - 1], ANCHOR)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        low = np.uint64(2 * BLOCK - 1)
        best, width, wanted = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        place = (best & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((hashes[place[first]].view(np.int64), first + at, last + at))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of at least their first ``depth`` bytes; ``text`` is under 2 MB."""
    n, bits = len(text), np.uint64(21)
    place = np.arange(n, dtype=np.uint64)
    key, h = np.zeros(n, np.uint64), 5
    for k in range(h):
        key[:n - k] |= text[k:].astype(np.uint64) << np.uint64(8 * (h - 1 - k))
    packed = np.sort((key << bits) | place)
    mask = np.uint64((1 << 21) - 1)
    order, same = (packed & mask).astype(np.int64), packed >> bits
    starts = np.append(True, same[1:] != same[:-1]) if n else np.zeros(0, bool)
    rank = np.zeros(n + 1, np.uint64)
    slots = np.arange(n)
    while True:
        # Within the slots still open, a group's rank is the slot where it starts, plus one.
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))] + 1
        alone = starts & np.append(starts[1:], True) if len(starts) else starts
        slots = slots[~alone]
        if h >= depth or not len(slots):
            return order
        here = order[slots]
        packed = np.sort((rank[here] << (bits + bits)) | (rank[np.minimum(here + h, n)] << bits)
                         | here.astype(np.uint64))
        order[slots], same = (packed & mask).astype(np.int64), packed >> bits
        starts = np.append(True, same[1:] != same[:-1])
        h *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, breaks: np.ndarray, most: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, exact up to ``most``.

    Kasai's rule: where a suffix and its neighbour both move on by one equal byte, their
    common prefix gets one shorter. Only the others, and those at ``breaks`` (at most
    ``most`` apart), are compared byte by byte, eight at a time.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (before[1:] == before[:-1] + 1) & (text[:-1] == text[before[1:] - 1])
    follows[breaks] = False
    at = np.flatnonzero(~follows)
    prefix = np.zeros(n, np.int64)
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    live = at[before[at] >= 0]
    for done in range(0, 2 * most, 8):
        i, j = live + done, before[live] + done
        inside = (i < n) & (j < n)
        live, i, j = live[inside], i[inside], j[inside]
        equal = words[i] == words[j]
        whole = equal.all(axis=1)
        prefix[live] += np.where(whole, 8, np.argmin(equal, axis=1))
        live = live[whole]
        if not len(live):
            break
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return (prefix[last] - (np.arange(n) - last))[order]


def repeated_starts(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Over the joined ``pieces``: which strings of ``LENGTH`` bytes may start, which of
    them occur twice, and where each piece starts."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    heads = np.cumsum(sizes) - sizes
    room = np.repeat(heads + sizes, sizes) - np.arange(len(text))
    whole = room >= LENGTH
    order = suffix_array(text, LENGTH)
    equal = common_prefixes(text, order, heads, 2 * LENGTH) >= LENGTH
    group = np.cumsum(~equal)
    often = np.bincount(group, whole[order]) >= 2
    twice = np.zeros(len(text), bool)
    twice[order] = often[group]
    return whole, twice & whole, heads


def covered(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges covered by strings that begin at the sorted ``starts``."""
    if not len(starts):
        return starts, starts
    new = np.append(True, starts[1:] > starts[:-1] + LENGTH)
    return starts[new], starts[np.append(new[1:], True)] + LENGTH


def _shards(rows):
    """Lists of ``(anchor, piece, text)`` of bounded size that hold all pieces of their anchors."""
    shard, size = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        group = list(group)
        more = sum(len(row[2]) for row in group)
        if shard and size + more > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard += group
        size += more
    if shard:
        yield shard


def _ranges(rows) -> pa.RecordBatch:
    """``anchor, piece, starts, ends`` from ``(anchor, piece, sorted starts)``, without empty ones."""
    columns = list(zip(*((anchor, piece, *covered(at)) for anchor, piece, at in rows if len(at)))) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["anchor", "piece", "starts", "ends"])


def _sort_shards(batches):
    """Repeated ranges of pieces that arrive in order of their anchors."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("anchor", "piece", "text"))))
    for shard in _shards(rows):
        _, twice, heads = repeated_starts([r[2] for r in shard])
        yield _ranges((anchor, piece, np.flatnonzero(twice[head:head + len(text)]))
                      for (anchor, piece, text), head in zip(shard, heads))


def _list_strings(batches):
    """``anchor, piece, at, string``: the hash of each string of ``LENGTH`` bytes of the pieces."""
    for batch in batches:
        hashes = [rolling_hashes(np.frombuffer(t.as_py(), np.uint8), LENGTH).view(np.int64) for t in batch.column("text")]
        sizes = [len(h) for h in hashes]
        columns = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("anchor", "piece")]
        columns += [np.concatenate([np.zeros(0, np.int64), *x]) for x in (map(np.arange, sizes), hashes)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "piece", "at", "string"])


def _join_starts(batches):
    """Repeated ranges from ``anchor, piece, at``, where ``at`` lists the repeated strings of a piece."""
    for batch in batches:
        yield _ranges((anchor, piece, np.sort(np.array(at, np.int64)))
                      for anchor, piece, at in zip(*(c.to_pylist() for c in batch.columns)))


def _crowded_ranges(pieces: DataFrame) -> DataFrame:
    """Repeated ranges of distinct pieces whose anchors fill more than a shard.

    Equal strings meet by anchor and hash of the string, so an anchor's strings
    spread over all tasks. Frequent strings are counted before they are
    shuffled, and the join with the stored counts can be split.
    """
    strings = pieces.select("anchor", "piece", "text").mapInArrow(
        _list_strings, "anchor long, piece long, at long, string long")
    twice = stored(strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n"),
                   "repeated-strings")
    return (strings.join(twice, ["anchor", "string"]).groupBy("anchor", "piece").agg(F.collect_list("at").alias("at"))
            .mapInArrow(_join_starts, RANGES))


def _repeated_bits(anchors: DataFrame) -> np.ndarray:
    """Bit table of the anchors that occur more than once, at most ``FILTER_BITS`` long."""
    bit = F.pmod("anchor", F.lit(FILTER_BITS)) + 1
    parts = (anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
             .groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        out[(row.part - 1) * 4096:row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return out


def find_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Ranges of repeated bytes: ``doc, starts, ends``, for rows that have any.

    ``doc`` is ``xxhash64`` of id and text. A null text is empty, and texts
    under ``LENGTH`` bytes have no repeats. Ranges count UTF-8 bytes; they may
    overlap.
    """
    spark = docs.sparkSession
    texts = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def anchors(batches):
        for batch in batches:
            cut = [cut_pieces(np.frombuffer(t.as_py() or b"", np.uint8))[0] for t in batch.column("text")]
            found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *cut]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["anchor", "n"])

    bits = spark.sparkContext.broadcast(_repeated_bits(texts.mapInArrow(anchors, "anchor long, n long")))

    def pieces(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                raw = text.as_py() or b""
                anchor, first, last = cut_pieces(np.frombuffer(raw, np.uint8))
                bit = anchor % FILTER_BITS
                again = np.flatnonzero(bits.value[bit >> 3] >> (bit & 7) & 1)
                for a, i, j in zip(anchor[again].tolist(), first[again].tolist(), last[again].tolist()):
                    piece = raw[i:j + LENGTH]
                    rows.append((doc, i, a, xxhash.xxh64_intdigest(piece) - (1 << 63), piece))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                names=["doc", "start", "anchor", "piece", "text"])

    found = stored(texts.mapInArrow(pieces, "doc long, start long, anchor long, piece long, text binary"), "pieces")
    once = found.groupBy("anchor", "piece").agg(F.min("text").alias("text"), F.count("*").alias("n"))
    once = stored(once.withColumn("size", F.octet_length("text")), "distinct-pieces")
    # At most one anchor for each ``SHARD_BYTES`` of text.
    crowded = F.broadcast(stored(once.groupBy("anchor").agg(F.sum("size").alias("size"))
                                 .where(F.col("size") > SHARD_BYTES).select("anchor"), "crowded-anchors"))
    ranges = (once.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "piece")
              .select("anchor", "piece", "text").mapInArrow(_sort_shards, RANGES)
              .unionByName(_crowded_ranges(once.join(crowded, "anchor", "left_semi"))))
    copies = once.where("n > 1").select(
        "anchor", "piece", F.array(F.lit(0).cast("long")).alias("starts"),
        F.array(F.col("size").cast("long")).alias("ends"))
    ranges = stored(ranges.join(copies, ["anchor", "piece"], "left_anti").unionByName(copies), "repeated-ranges")
    moved = lambda c: F.transform(c, lambda x: x + F.col("start"))
    return (found.select("doc", "start", "anchor", "piece").join(ranges, ["anchor", "piece"])
            .groupBy("doc").agg(F.flatten(F.collect_list(moved("starts"))).alias("starts"),
                                F.flatten(F.collect_list(moved("ends"))).alias("ends")))


def remove_repeated(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept`` of every row.

    ``kept`` has the bytes that no repeated string covers; all occurrences go,
    the first included. It can cut a character that starts or ends a passage.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("doc"),
                        F.col(text_col).cast("binary").alias("text"))
    # Rows that repeat both id and text have the same ranges, listed once for each of them.
    joined = texts.join(find_repeated(docs, text_col, id_col), "doc", "left").drop("doc")

    def run(batches):
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                text = text or b""
                step = np.zeros(len(text) + 1, np.int64)
                np.add.at(step, np.array(starts or [], np.int64), 1)
                np.add.at(step, np.array(ends or [], np.int64), -1)
                gone = np.cumsum(step[:-1]) > 0
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(text) else 0)
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])
    return joined.mapInArrow(run, f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every text of ``documents`` without repeated passages."""
    found = remove_repeated(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
