"""Chained multi-horizon regression on gradient-boosted trees.

Link h predicts horizon h from the base features plus horizons 0…h−1:
their true values when fitting, the earlier links' predictions when
scoring. The fits of the links are independent of each other, so they are
submitted to Spark concurrently from a small thread pool; each fit is itself
a distributed MLlib job over the cached training table. Thousands of trees take
long, so each link is stored as soon as it is finished, and a run that was
stopped goes on with the others.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

# Parallel link fits submitted at once.
DEFAULT_PARALLELISM = 8
# One row for each finished link, with the columns and parameters of its chain.
FINISHED = "chain string, link int"


@dataclass(frozen=True)
class BoostedLearner:
    """Gradient-boosted regression trees with squared loss.

    ``n_estimators`` maps to boosting iterations and ``learning_rate`` to the
    step size. A leaf budget ``num_leaves`` maps to the nearest depth that can
    hold it, ``ceil(log2(num_leaves))``. Parameters the learner cannot honour
    (an L1 penalty) are rejected.
    """
    n_estimators: int = 7250
    learning_rate: float = 0.0548
    num_leaves: int | None = None
    max_depth: int | None = None
    subsample: float = 1.0
    seed: int = 42
    reg_alpha: float | None = None

    def __post_init__(self):
        if self.reg_alpha not in (None, 0, 0.0):
            raise ValueError("gradient-boosted trees here have no L1 penalty (reg_alpha)")
        if self.n_estimators < 1 or not 0 < self.learning_rate <= 1:
            raise ValueError("n_estimators must be ≥ 1 and learning_rate in (0, 1]")
        if self.num_leaves is not None and self.num_leaves < 2:
            raise ValueError("num_leaves must be at least 2")

    @property
    def depth(self) -> int:
        if self.max_depth is not None:
            return self.max_depth
        if self.num_leaves is not None:
            return min(30, math.ceil(math.log2(self.num_leaves)))
        return 5

    def estimator(self, features: str, label: str, prediction: str):
        return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=prediction,
                            lossType="squared", maxIter=self.n_estimators,
                            stepSize=self.learning_rate, maxDepth=self.depth,
                            subsamplingRate=self.subsample, seed=self.seed)


def assemble(df: DataFrame, inputs: Sequence[str], out: str) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol=out, handleInvalid="error") \
        .transform(df)


@dataclass
class BoostedChain:
    """Fitted links, one per horizon, over the same base feature columns."""
    features: list[str]
    labels: list[str]
    links: list[GBTRegressionModel]

    @property
    def n_trees(self) -> int:
        """Trees in each link."""
        return max((link.getNumTrees for link in self.links), default=0)

    def predict(self, df: DataFrame, prefix: str = "prediction_") -> DataFrame:
        """Add ``prediction_h`` for every link, feeding each link the earlier predictions."""
        out = assemble(df, self.features, "_base")
        preds: list[str] = []
        for h, link in enumerate(self.links):
            out = assemble(out, ["_base", *preds], "_x")
            link.setFeaturesCol("_x").setPredictionCol(f"{prefix}{h}")
            out = link.transform(out).drop("_x")
            preds.append(f"{prefix}{h}")
        return out.drop("_base")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "BoostedChain":
        """The chain under ``path``, whose links must all be finished."""
        done = _finished(spark, path)
        chain = json.loads(next(iter(done.values()))) if done else {"labels": [None]}
        if len(done) < len(chain["labels"]):
            raise ValueError(f"{path} holds {len(done)} finished links, not a whole chain")
        return BoostedChain(chain["features"], chain["labels"], [_link(path, h) for h in sorted(done)])


def _link(path: str, h: int) -> GBTRegressionModel:
    return GBTRegressionModel.load(f"{path}/link_{h}")


def _finished(spark: SparkSession, path: str) -> dict[int, str]:
    return {r.link: r.chain for r in spark.read.schema(FINISHED).parquet(f"{path}/finished").collect()}


def fit_boosted_chain(train: DataFrame, features: Sequence[str], labels: Sequence[str], learner: BoostedLearner,
                      path: str, parallelism: int = DEFAULT_PARALLELISM) -> BoostedChain:
    """Fit one link per label and store it under ``path``; link h sees the features and the true labels 0…h−1.

    Links that an earlier call finished there are read back, so a stopped run
    loses only the links it was fitting. The caller passes the same rows again;
    other columns or parameters are an error.
    """
    spark = train.sparkSession
    chain = json.dumps({"features": list(features), "labels": list(labels), "learner": asdict(learner)})
    # Writing no rows creates the table on the first run.
    spark.createDataFrame([], "chain string").write.mode("append").parquet(f"{path}/finished/link=-1")
    done = _finished(spark, path)
    if set(done.values()) - {chain}:
        raise ValueError(f"{path} holds links with other columns or parameters")
    base = assemble(train.select(*features, *labels), list(features), "_base")
    base = base.select("_base", *labels).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_link(h: int) -> GBTRegressionModel:
        if h in done:
            return _link(path, h)
        link = learner.estimator("_x", labels[h], "_p").fit(assemble(base, ["_base", *labels[:h]], "_x"))
        link.write().overwrite().save(f"{path}/link_{h}")
        spark.createDataFrame([(chain,)], "chain string").coalesce(1).write.mode("overwrite").parquet(
            f"{path}/finished/link={h}")
        return link

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            links = list(pool.map(fit_link, range(len(labels))))
    finally:
        base.unpersist()
    return BoostedChain(list(features), list(labels), links)


def prediction_names(n: int, prefix: str = "prediction_") -> list[str]:
    return [f"{prefix}{h}" for h in range(n)]
