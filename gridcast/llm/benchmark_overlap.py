"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

A pattern is a run of ``window`` consecutive words of a benchmark item, or a
whole shorter item. A shift table over blocks of two words tells how far the
search may jump; where it allows no jump, the block's bucket holds the
patterns that end in it, and a direct comparison decides. Most words of a
document are never looked at.

The benchmark is cut into blocks of bounded size that are searched one after
another in the same stage, so documents are neither shuffled nor grouped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import WORD_BYTES, table

WINDOW = 10
BLOCK_BYTES = 8_000_000


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass
class PatternTable:
    """Patterns of one length: ``shift`` by block of words, ``buckets`` by final block."""

    length: int
    shift: dict = field(default_factory=dict)
    buckets: dict = field(default_factory=dict)

    @property
    def block(self) -> int:
        return min(2, self.length)

    def add(self, pattern: tuple[bytes, ...], item: int) -> None:
        m, b = self.length, self.block
        for end in range(b, m + 1):
            key = pattern[end - b:end]
            self.shift[key] = min(self.shift.get(key, m), m - end)
        self.buckets.setdefault(pattern[-b:], {}).setdefault(pattern, set()).add(item)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(end position, items) of every occurrence."""
        m, b = self.length, self.block
        shift, buckets, jump = self.shift.get, self.buckets, self.length - self.block + 1
        at, n = m, len(words)
        while at <= n:
            key = tuple(words[at - b:at])
            step = shift(key, jump)
            if step == 0:
                items = buckets[key].get(tuple(words[at - m:at]))
                if items:
                    yield at, items
                step = 1
            at += step


def pattern_tables(items: list[tuple[int, str | None]], window: int) -> list[PatternTable]:
    """One table for each pattern length that occurs."""
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = tuple(words_of(text))
        m = min(window, len(words))
        if m:
            found = tables.setdefault(m, PatternTable(m))
            for i in range(len(words) - m + 1):
                found.add(words[i:i + m], item)
    return list(tables.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


HITS = "n_words long, hit_starts array<long>, hit_ends array<long>, hit_items array<long>"


def _search(spec, text_col: str):
    def run(batches):
        tables = spec.value
        for batch in batches:
            known = {c: batch.column(c).to_pylist() for c in ("hit_starts", "hit_ends", "hit_items")}
            counts, starts, ends, items = [], [], [], []
            for i, text in enumerate(batch.column(text_col)):
                words = words_of(text.as_py())
                spans = list(zip(known["hit_starts"][i], known["hit_ends"][i]))
                seen = set(known["hit_items"][i])
                for t in tables:
                    for end, found in t.occurrences(words):
                        spans.append((end - t.length, end))
                        seen |= found
                spans = merged(spans)
                counts.append(len(words))
                starts.append([s for s, _ in spans])
                ends.append([e for _, e in spans])
                items.append(sorted(seen))
            fresh = {"n_words": pa.array(counts, pa.int64())} | {
                k: pa.array(v, pa.list_(pa.int64()))
                for k, v in (("hit_starts", starts), ("hit_ends", ends), ("hit_items", items))}
            yield pa.RecordBatch.from_arrays(
                [fresh.get(c, batch.column(i)) for i, c in enumerate(batch.schema.names)],
                names=batch.schema.names)
    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words`` and the benchmark passages found in each text.

    ``hit_starts`` and ``hit_ends`` are disjoint word ranges covered by any
    occurrence; ``hit_items`` are the ids of the items they come from. Null
    and empty texts have no words and no hits, items without words match
    nothing, and items with a null id are ignored. Columns of ``docs`` with
    the names of the results are replaced; all others pass through.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item"),
                             F.col(item_text).alias("text")).where("item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(2 * size / block_bytes))
    # n_words stands in for a null text too, so every block can start from it.
    empty = F.array().cast("array<long>")
    out = docs.drop("n_words", "hit_starts", "hit_ends", "hit_items").withColumns(
        {"n_words": F.lit(0).cast("long"), "hit_starts": empty, "hit_ends": empty,
         "hit_items": empty})
    schema = out.schema
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        tables = pattern_tables([tuple(r) for r in block.toLocalIterator()], window)
        out = out.mapInArrow(_search(spark.sparkContext.broadcast(tables), text_col), schema)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    found = find_benchmark_passages(docs, benchmark, window=window)
    return found.where(F.size("hit_items") == 0).select(docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every text of ``documents``."""
    found = find_benchmark_passages(
        table(spark, tables_dir, "documents").select("doc_id", "text"),
        table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate(F.arrays_zip("hit_starts", "hit_ends"), F.lit(0).cast("long"),
                        lambda n, s: n + s["hit_ends"] - s["hit_starts"])
    names = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
