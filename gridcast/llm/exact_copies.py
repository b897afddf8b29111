"""Exact duplicate texts by progressive refinement: length, then prefix hash, then full hash.

Most texts are told apart by their length and a hash of their first
characters. Only rows whose (length, prefix) occurs more than once are read in
full. Which ones those are is passed to the second scan as a bit table of
fixed size (16 MB at most), so no text is ever shuffled: a bit set by chance
costs one needless hash, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.common import stored, table

PREFIX_CHARS = 256
FILTER_BITS = 2 ** 27


def _bit(n_bytes: str, prefix_hash: str):
    return F.pmod(F.xxhash64(n_bytes, prefix_hash), F.lit(FILTER_BITS)) + 1


def label_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept``.

    Rows are copies when their texts are identical; a null text equals an
    empty one. The largest id of a group is kept. Rows that repeat an id are
    counted like any others, and each of them that carries the kept id is
    marked as kept. Other columns are ignored. An empty input gives an empty
    result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).alias("n_bytes"),
                       F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix_hash"),
                       text.alias("text"))
    outline = stored(rows.drop("text"), "text-outline")

    lengths = outline.groupBy("n_bytes").count().where("count > 1").select("n_bytes")
    prefixes = (outline.join(lengths, "n_bytes", "left_semi")
                .groupBy("n_bytes", "prefix_hash").count().where("count > 1"))
    bit = _bit("n_bytes", "prefix_hash")
    suspects = (prefixes.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))

    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    suspected = F.getbit(F.coalesce(byte.cast("long"), F.lit(0)), (position % 8).cast("int")) == 1
    hashed = stored(
        rows.withColumn("bucket", F.bitmap_bucket_number(bit))
        .join(F.broadcast(suspects), "bucket", "left")
        .select("id", F.when(suspected, F.unhex(F.sha2("text", 256))).alias("full_hash")),
        "text-hashes")

    groups = stored(hashed.where("full_hash is not null").groupBy("full_hash")
                    .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copy-groups")
    alone = hashed.where("full_hash is null").withColumns(
        {"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    met = (hashed.where("full_hash is not null").join(groups, "full_hash", "left")
           .withColumns({"keep_id": F.coalesce("keep_id", "id"),
                         "group_size": F.coalesce("group_size", F.lit(1).cast("long"))}))
    return alone.unionByName(met).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text also stands under a larger id."""
    dropped = label_exact_copies(docs, id_col, text_col).where("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups of ``documents``, with the SHA-256 of every text."""
    docs = table(spark, tables_dir, "documents")
    digests = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return label_exact_copies(docs).join(digests, "doc_id")
