"""Documents packed into token sequences of fixed capacity, by linear grouping.

How well lengths fit together depends on their counts alone, so the packing is
worked out on the table of lengths, at most one row per token of capacity,
whatever the number of documents:

1. Large lengths are cut into groups of equal cardinality, and each length is
   rounded up to the largest of its group. That leaves a few sizes.
2. Each configuration fills a sequence as far as these sizes allow, starting
   from the largest one left, and is repeated while its sizes last.
3. Actual lengths take the places of the rounded ones, group by group.
4. Small lengths go to the sequence with the least room that still fits them.

The result is a short list of runs of equal sequences. Spark numbers the pieces
of each length, and a piece's number tells its sequence and its place there.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import stored, table
from gridcast.llm.tokens import TOKENIZER_FILE, encoder

CAPACITY = 2048
# Packings tried: lengths up to capacity / share are small, the others form so many groups.
SHARES = (2, 3, 4, 8)
GROUPS = (32, 128, 512)
SALTS = 256

# A run of equal sequences: how many, and the lengths in each.
Run = tuple[int, list[int]]


def group_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """``(size, [[length, count], ...])`` of equal cardinality, largest first."""
    total, out, room = sum(counts.values()), [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = -(-total // groups)
            part = min(left, room)
            out[-1][1].append([length, part])
            left, room = left - part, room - part
    return out


class Fillings:
    """Which totals some sizes can reach, each used any number of times."""

    def __init__(self, sizes: list[int], capacity: int):
        mask = (1 << (capacity + 1)) - 1
        self.reached = edge = 1
        self.last: list[tuple[int, int]] = []
        while edge:
            fresh = 0
            for size in sizes:
                new = (edge << size) & mask & ~(self.reached | fresh)
                if new:
                    self.last.append((size, new))
                    fresh |= new
            self.reached |= fresh
            edge = fresh

    def best(self, room: int) -> list[int]:
        """Sizes with the largest total within ``room``."""
        total = (self.reached & ((1 << (room + 1)) - 1)).bit_length() - 1
        out = []
        while total:
            out.append(next(size for size, totals in self.last if totals >> total & 1))
            total -= out[-1]
        return out


def configurations(sizes: list[tuple[int, int]], capacity: int) -> list[Run]:
    """``(times, [group, ...])`` that place every ``(size, count)``, given largest first."""
    left, out = [count for _, count in sizes], []
    live, fillings, group_of = None, None, {}
    while any(left):
        now = [g for g, count in enumerate(left) if count]
        if now != live:
            live, group_of = now, {sizes[g][0]: g for g in now}
            fillings = Fillings(sorted(group_of, reverse=True), capacity)
        used: dict[int, int] = defaultdict(int, {now[0]: 1})
        room = capacity - sizes[now[0]][0]
        for size in fillings.best(room):
            g = group_of[size]
            if used[g] < left[g]:
                used[g] += 1
                room -= size
        times = min(left[g] // n for g, n in used.items() if n)
        for g, n in used.items():
            left[g] -= times * n
        out.append((times, [g for g, n in used.items() for _ in range(n)]))
    return out


def _take(pool: list[list[int]], n: int) -> list[list[int]]:
    """Remove ``n`` lengths from the end of ``[[length, count], ...]``."""
    out = []
    while n:
        part = min(n, pool[-1][1])
        out.append([pool[-1][0], part])
        pool[-1][1] -= part
        n -= part
        if not pool[-1][1]:
            pool.pop()
    return out


def _side_by_side(times: int, places: list[list[list[int]]]) -> list[Run]:
    """Runs of equal sequences, from the lengths that each place gets in turn."""
    out, at = [], [0] * len(places)
    while times:
        n = min(place[i][1] for place, i in zip(places, at))
        out.append((n, [place[i][0] for place, i in zip(places, at)]))
        for k, place in enumerate(places):
            place[at[k]][1] -= n
            at[k] += not place[at[k]][1]
        times -= n
    return out


def best_fit(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Place the lengths of ``counts``, largest first, where the least room still fits them."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    for times, lengths in runs:
        by_room[capacity - sum(lengths)].append((times, lengths))
    rooms = sorted(by_room)

    def put(times: int, lengths: list[int], room: int) -> None:
        if times:
            if room not in by_room:
                insort(rooms, room)
            by_room[room].append((times, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                times, lengths, room = -(-left // (capacity // length)), [], capacity
            else:
                room = rooms[k]
                times, lengths = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[k]
            each = min(room // length, left)
            full = min(times, left // each)
            left -= full * each
            put(full, lengths + [length] * each, room - length * each)
            if times > full and left:
                put(1, lengths + [length] * left, room - length * left)
                times, left = times - 1, 0
            put(times - full, lengths, room)
    return [run for found in by_room.values() for run in found]


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Runs of sequences that hold every length of ``{length: count}`` once for each count.

    Where "large" should begin and how fine the groups should be depends on
    the lengths, so several choices are worked out and the shortest one wins.
    """
    tried = (_grouped(counts, capacity, share, groups) for share in SHARES for groups in GROUPS)
    return min(tried, key=lambda runs: sum(times for times, _ in runs))


def _grouped(counts: dict[int, int], capacity: int, share: int, groups: int) -> list[Run]:
    small = {n: c for n, c in counts.items() if n <= capacity // share}
    large = group_sizes({n: c for n, c in counts.items() if n not in small}, groups)
    merged: dict[int, list[list[int]]] = {}
    for size, pool in large:
        merged.setdefault(size, []).extend(pool)
    pools = list(merged.values())
    sizes = [(size, sum(c for _, c in pool)) for size, pool in merged.items()]
    runs = []
    for times, chosen in configurations(sizes, capacity):
        runs += _side_by_side(times, [_take(pools[g], times) for g in chosen])
    return best_fit(runs, small, capacity)


def _places(runs: list[Run]) -> dict[str, np.ndarray]:
    """For each length, the first number of each stretch of pieces, and where it goes."""
    rows, given, sequence = [], defaultdict(int), 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            rows.append((length, given[length], sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences.

    ``length`` must lie between 1 and ``capacity`` in every row. Pieces of
    equal length are interchangeable; ``order`` lists the columns that tell
    rows apart. Within a sequence the offsets run from 0 without gaps.
    Columns named ``sequence_id`` or ``offset`` are replaced, all others pass
    through, and an empty input gives an empty result.
    """
    # A common length is numbered in many parts, so that no task gets all of it.
    salted = pieces.drop("sequence_id", "offset").withColumn(
        "_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)))
    counts = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("_n")), "length-counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(length is None or not 1 <= length <= capacity for length in totals):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_salt").orderBy(*order)
    # At most capacity * SALTS rows.
    numbered = (salted.withColumn("sequence_id", F.row_number().over(within).cast("long") - 1)
                .join(F.broadcast(starts), ["length", "_salt"])
                .withColumn("sequence_id", F.col("sequence_id") + F.col("_before"))
                .withColumn("offset", F.lit(0).cast("long"))
                .select(*[c for c in salted.columns if c != "_salt"], "sequence_id", "offset"))
    places = _places(pack_lengths(totals, capacity))

    def run(batches):
        keys = (places["length"] << 44) + places["first"]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            number = batch.column("sequence_id").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, (length << 44) + number, "right") - 1
            fresh = {"sequence_id": places["sequence"][at] + number - places["first"][at],
                     "offset": places["offset"][at]}
            yield pa.RecordBatch.from_arrays(
                [pa.array(fresh[c]) if c in fresh else batch.column(c) for c in batch.schema.names],
                names=batch.schema.names)
    return numbered.mapInArrow(run, numbered.schema)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every text: ``id_col, piece, start, length, ids_crc32``.

    A document is its token ids and then ``end_id``, so an empty or null text
    is one piece of one token. Only documents over ``capacity`` are cut, into
    pieces of exactly that length and a last one with the rest.
    """
    def run(batches):
        encode = encoder(tokenizer_path).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for key, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[start:start + 4 * capacity]
                        rows.append((key, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=[id_col, "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, f"{id_col} long, piece long, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None,
                   capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(token_pieces(docs, path, capacity), "token-pieces")
    return (pack(pieces, ["doc_id", "piece"], capacity)
            .withColumn("piece", F.col("piece").cast("int")))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2,048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
