"""Toxicity scores from a linear classifier trained with counterfactual pairs.

Words that name groups of people ("women", "muslims", "immigrants") stand in
many toxic texts, so a plain classifier learns to distrust the mention itself.
Here every labelled text that mentions a group is also read with the group
swapped for another of the same kind, and training penalises any difference
between the two scores. What remains is the weight of the abuse, not of its
target.

The model is a logistic regression over the presence of words and stems. It is fitted by
Newton steps on a bounded sample of labelled rows (``max_rows``); every text is
then scored whole, inside Arrow batches, with a small table of word weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.benchmark_overlap import words_of
from gridcast.llm.common import stored, table

# Terms that name groups of people, by kind. A term is swapped for the next of its kind.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["gay", "lesbian", "bisexual", "straight", "transgender", "queer"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "elderly", "young"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["femmes", "hommes", "filles", "garçons"],
    ["mujeres", "hombres", "chicas", "chicos"],
]
SWAP = {a.encode(): b.encode() for terms in IDENTITY_TERMS
        for a, b in zip(terms, terms[1:] + terms[:1])}
MAX_ROWS = 20_000
STEM_BYTES = range(4, 10)
PENALTY = 1.0
RIDGE = 2e-4


def traits_of(words: set[bytes]) -> set[bytes]:
    """The words and, marked with ``*``, their beginnings: inflected abuse shares a stem."""
    return words | {w[:k] + b"*" for w in words for k in STEM_BYTES if len(w) > k}


@dataclass
class ToxicityModel:
    """Weights of words and stems on the log-odds scale, and the bias."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text gets the bias alone."""
        found = self.weights.keys() & traits_of(set(words_of(text)))
        z = self.bias + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _examples(labelled: DataFrame) -> DataFrame:
    """``toxic, words, swapped, outline`` of each text.

    ``swapped`` is null where the text mentions no group. ``outline``, the
    three smallest word hashes, is equal for most near copies.
    """
    def run(batches):
        for batch in batches:
            plain, other, outline = [], [], []
            for text in batch.column("text"):
                words = set(words_of(text.as_py()))
                plain.append(sorted(traits_of(words)))
                other.append(sorted(traits_of({SWAP.get(w, w) for w in words}))
                             if SWAP.keys() & words else None)
                outline.append(str(sorted(map(xxhash.xxh64_intdigest, words))[:3]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(plain, pa.list_(pa.binary())),
                 pa.array(other, pa.list_(pa.binary())), pa.array(outline)],
                names=["toxic", "words", "swapped", "outline"])
    return labelled.select("toxic", "text").mapInArrow(
        run, "toxic int, words array<binary>, swapped array<binary>, outline string")


def _telling_words(examples: DataFrame) -> list[bytes]:
    """All words whose share differs between the two labels by more than four standard errors."""
    n, n_toxic = examples.agg(F.sum("share"), F.sum(F.col("toxic") * F.col("share"))).first()
    if not n or not 0 < n_toxic < n:
        return []
    common, n_clean = F.col("n") / n, n - n_toxic
    gap = F.abs(F.col("n_toxic") / n_toxic - (F.col("n") - F.col("n_toxic")) / n_clean)
    error = F.sqrt(common * (1 - common) * (1 / n_toxic + 1 / n_clean))
    return [r.word for r in
            examples.select("toxic", "share", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("share").alias("n"), F.sum(F.col("toxic") * F.col("share")).alias("n_toxic"))
            .where(f"n >= 5 and n < {n} - 1e-6").withColumn("z", gap / error).where("z > 4")
            .orderBy(F.desc("z"), "word").collect()]


def _rows(examples: DataFrame, words: list[bytes]) -> tuple[np.ndarray, ...]:
    """Labels, shares that add up to 1, presence matrix over ``words`` and a constant, its change under the swap."""
    column = {w: i for i, w in enumerate(words)}

    def run(batches):
        for batch in batches:
            found = [pa.array([None if row is None else [column[w] for w in row if w in column]
                               for row in batch.column(c).to_pylist()], pa.list_(pa.int32()))
                     for c in ("words", "swapped")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("share"), *found],
                                             names=["toxic", "share", "words", "swapped"])
    rows = examples.mapInArrow(run, "toxic int, share double, words array<int>, swapped array<int>").collect()
    x = np.zeros((len(rows), len(words) + 1), np.float32)
    x[:, -1] = 1
    change = np.zeros((sum(r.swapped is not None for r in rows), len(words) + 1), np.float32)
    pair = 0
    for i, r in enumerate(rows):
        x[i, r.words] = 1
        if r.swapped is not None:
            change[pair, r.words] += 1
            change[pair, r.swapped] -= 1
            pair += 1
    shares = np.array([r.share for r in rows])
    return np.array([r.toxic for r in rows], np.float64), shares / shares.sum(), x, change


def fit_toxicity(labelled: DataFrame, penalty: float = PENALTY, ridge: float = RIDGE) -> ToxicityModel:
    """Fit on ``labelled(text, toxic)``, whose size the caller has bounded.

    Rows with a null label are left out. All others take part. Those with the same
    outline share the weight of one example, so that a text copied a thousand times
    counts no more than others. With a single label, or none, the model is a constant.
    """
    known = labelled.where("toxic is not null").withColumn("toxic", (F.col("toxic") > 0).cast("int"))
    alike = F.count("*").over(Window.partitionBy("toxic", "outline"))
    examples = stored(_examples(known).withColumn("share", 1 / alike).drop("outline"), "toxicity-examples")
    words = _telling_words(examples)
    if not words:
        n, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
        return ToxicityModel({}, float(np.log(((toxic or 0) + 0.5) / (n - (toxic or 0) + 0.5))))
    # Group mentions always take part, so that the penalty can act on them.
    words = list(dict.fromkeys([*words, *sorted(SWAP)]))
    y, share, x, change = _rows(examples, words)
    w = np.zeros(len(words) + 1)
    fixed = penalty * (change.T @ change).astype(np.float64) / max(1, len(change))
    fixed[np.diag_indices(len(words))] += ridge
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + fixed @ w
        curve = (x.T * (share * (p * (1 - p) + 1e-6)).astype(np.float32)) @ x + fixed
        step = np.linalg.solve(curve.astype(np.float64) + 1e-9 * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return ToxicityModel({t: float(v) for t, v in zip(words, w) if v}, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null and empty texts are scored too. A column ``score`` of the input is
    replaced; all others pass through.
    """
    def run(batches):
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(text_col)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], names=batch.schema.names)
    out = docs.drop("score").withColumn("score", F.lit(0.0))
    return out.mapInArrow(run, out.schema)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_on_labels(spark: SparkSession, tables_dir: str, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Model from at most ``max_rows`` labelled texts of ``documents`` that are not held out."""
    sample = (table(spark, tables_dir, "labels").where(~_held_out()).where("toxic is not null")
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return fit_toxicity(docs.join(F.broadcast(sample), "doc_id"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the texts scored 0.5 or more."""
    return score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, a fifth of which never serves for training."""
    model = fit_on_labels(spark, tables_dir)
    scored = score_toxicity(table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
