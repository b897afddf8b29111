"""Session helpers: a tuned local session, a shared work folder and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every session of this library benefits from: adaptive execution
# re-plans joins and coalesces partitions from runtime sizes, and skewed
# shuffle partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


WIDE_ROW_GROUP_BYTES = 16 * 2 ** 20


def local_session(app: str = "gridcast", cores: int = 8, shuffle_partitions: int = 8,
                  time_zone: str = "UTC", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", time_zone))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_wide_plan_settings(spark: SparkSession) -> None:
    """Settings for plans over a few hundred columns (feature and supervised tables).

    Inferring null constraints through a not-null filter over hundreds of
    columns followed by projections grows combinatorially in the optimizer,
    so constraint propagation is switched off for the session; the optimizer
    then skips only the filters it would have inferred from those constraints.

    A Parquet writer keeps a dictionary for each column until a row group is
    full. With hundreds of columns of different numbers these take a gigabyte
    in every task, so row groups are made smaller.
    """
    spark.conf.set("parquet.block.size", str(WIDE_ROW_GROUP_BYTES))
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment. Only a local-mode
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="gridcast-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the side is proven to hold at most ``max_rows`` rows.

    The check runs a bounded count (it stops reading after ``max_rows + 1``
    rows). Beyond the bound the side is returned unchanged and the planner
    keeps a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
