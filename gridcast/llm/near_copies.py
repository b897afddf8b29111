"""Near-duplicate texts: SimHash fingerprints linked by multi-index hashing.

A fingerprint is cut into two 32-bit segments. Two fingerprints that differ in
at most r bits agree, up to a few bits, in at least one segment. So each one
is looked up under every value in a small Hamming ball around its segment, and
the full distance decides on the fingerprints found there.

Texts with equal fingerprints are joined before that, and a segment value that
very many fingerprints share is not searched pair by pair: its fingerprints
meet at the values half-way between them, which gives the same components
with a number of rows proportional to the fingerprints.

Each fingerprint is looked up under dozens of values, which the size of its file
doesn't show. The joins are therefore told to sort and merge: a broadcast would
gather all those rows on the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import LOWER, stored, table
from gridcast.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENT_BITS = 32
CROWDED = 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash; a bit is set when over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    counts, n = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, runs)), np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        counts += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8),
                                axis=1).sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of every row; null and blank texts get zero."""
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["id", "fingerprint"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
        run, "id long, fingerprint long")


def ball(bits: int, radius: int) -> list[int]:
    """All masks with at most ``radius`` of ``bits`` bits set, as signed 64-bit numbers."""
    masks = [sum(1 << i for i in on) for r in range(radius + 1) for on in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _around(value: Column, masks: list[int]) -> Column:
    return F.explode(F.transform(F.array(*(F.lit(m).cast("long") for m in masks)),
                                 lambda m: value.bitwiseXOR(m)))


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS,
                      crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that join all of ``nodes(node, fingerprint)`` within ``max_bits`` bits.

    Fingerprints are distinct. Every link is a true one. In segments with at
    most ``crowded`` entries each close pair is returned; in fuller ones the
    links returned keep every close pair connected. ``max_bits`` is even.
    """
    if max_bits % 2 or not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be 0, 2, 4 or 6")
    low = F.col("fingerprint").bitwiseAND(F.lit(2 ** SEGMENT_BITS - 1))
    segments = [F.shiftrightunsigned("fingerprint", SEGMENT_BITS), low]
    # With r = 2a bits over two segments, either the first differs in at most
    # a bits or the second in at most a - 1.
    radius = [max_bits // 2, max_bits // 2 - 1]
    used = [(k, segments[k], radius[k]) for k in (0, 1) if radius[k] >= 0]
    entries, probes = [], []
    for k, value, r in used:
        key = nodes.withColumn("segment", F.lit(k))
        entries.append(key.withColumn("value", value))
        probes.append(key.withColumn("value", _around(value, ball(SEGMENT_BITS, r))))
    entry, probe = entries[0], probes[0]
    for e, p in zip(entries[1:], probes[1:]):
        entry, probe = entry.unionByName(e), probe.unionByName(p)

    full = stored(entry.groupBy("segment", "value").count().where(F.col("count") > crowded)
                  .drop("count"), "crowded-segments")
    match = ["segment", "value"]
    pairs = (probe.join(full, match, "left_anti")
             .join(entry.select(*match, F.col("node").alias("b"), F.col("fingerprint").alias("other"))
                   .hint("merge"), match)
             .where(F.col("fingerprint") < F.col("other"))
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits)
             .select(F.col("node").alias("a"), "b"))

    met = (probe.join(full, match, "left_semi").select("node", "fingerprint").distinct()
           .withColumn("middle", _around(F.col("fingerprint"), ball(64, max_bits // 2))))
    hubs = stored(met.groupBy("middle").agg(F.min("node").alias("b"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"), "fingerprint-hubs")
    return pairs.unionByName(met.join(hubs.hint("merge"), "middle").select(F.col("node").alias("a"), "b"))


def label_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is a signed 64-bit number and ``component_id`` the smallest
    id reachable over links of at most ``max_bits`` differing bits. Null and
    blank texts have fingerprint zero and are linked like any others. Rows
    with a null id never give a component its name.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "fingerprint-nodes")
    found = connected_components(link_fingerprints(nodes.where("node is not null"), max_bits))
    named = stored(nodes.join(found.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")), "near-copies")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each group of near copies."""
    dropped = (label_near_copies(docs, id_col, text_col)
               .where(F.col(id_col) != F.col("component_id")).select(id_col))
    return docs.join(dropped, id_col, "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every text of ``documents``."""
    found = label_near_copies(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
