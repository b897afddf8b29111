"""Shared helpers: table reading, tables written to cut lineage, and byte tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import checkpoint_root

# Byte tables for ``bytes.translate``: A-Z become a-z; in WORD_BYTES every
# ASCII byte that is neither a letter nor a digit also becomes a space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WORD_BYTES = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in LOWER)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the folder that all executors share (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the files, so a lost executor never repeats the
    work behind them, and joins on them can be split when a key is hot.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
