"""Language of a text by cross-parsing: the language whose sample explains it in the fewest phrases wins.

A sample of labelled text is kept per language, as a suffix automaton that
accepts exactly the strings inside the sample. A text is then cut, from left to
right, into the longest matches with the sample. The more a language resembles
the text, the longer the matches and the fewer the phrases. Each phrase costs as
much as naming a place in the sample, the logarithm of its length.

The automata are tables of next states. Tasks parse many stretches of text side
by side, one byte of each at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import WORD_BYTES, table

SAMPLE_BYTES = 40_000   # of one language at most
ALL_SAMPLES = 400_000   # of all languages together
EXCERPT = 300           # characters taken from one labelled text
STRETCH = 1024          # bytes parsed as one
UNKNOWN = "und"
LETTERS = np.frombuffer(WORD_BYTES.translate(bytes(32 if 48 <= b <= 57 else b for b in range(256))), np.uint8)


def letters_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after the other with each run of digits and ASCII signs as one blank, and their lengths.

    Each text starts with a blank.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    data = LETTERS[np.frombuffer(b"".join(x for t in texts for x in (b" ", t)), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    kept = data != 32
    kept[1:] |= data[:-1] != 32
    kept[starts] = True
    return data[kept], np.add.reduceat(kept.astype(np.int64), starts) if len(texts) else sizes


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Next state by byte for each state; state 1 is the start, and nothing leads to or from state 0.

    The bytes that lead somewhere from the start on are the strings inside ``sample``.
    """
    steps, link, length, last = [{}, {}], [0, 0], [0, 0], 1

    def add_state(to: dict[int, int], linked: int, longest: int) -> int:
        steps.append(to)
        link.append(linked)
        length.append(longest)
        return len(steps) - 1

    for byte in sample:
        new, at = add_state({}, 1, length[last] + 1), last
        while at and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at:
            known = steps[at][byte]
            if length[known] > length[at] + 1:  # its longer strings don't end here: part them
                shorter = add_state(dict(steps[known]), link[known], length[at] + 1)
                while at and steps[at].get(byte) == known:
                    steps[at][byte] = shorter
                    at = link[at]
                link[known] = known = shorter
            link[new] = known
        last = new
    return steps


@dataclass
class LanguageSamples:
    """Per language a table of next states by symbol, 0 for none, and the length of its sample.

    ``symbols`` numbers the bytes that occur in any sample; the others have the symbol 0.
    """

    names: list[str]
    automata: list[np.ndarray]
    lengths: list[int]
    symbols: np.ndarray


def samples_of(texts: dict[str, bytes]) -> LanguageSamples:
    """Automata of one sample per language."""
    texts = {name: texts[name] for name in sorted(texts) if texts[name]}
    symbols = np.zeros(256, np.int64)
    seen = sorted(set(b"".join(texts.values())))
    symbols[seen] = np.arange(1, len(seen) + 1)
    automata = []
    for text in texts.values():
        steps = suffix_automaton(text)
        automata.append(np.zeros((len(steps), len(seen) + 1), np.int32))
        for state, following in enumerate(steps):
            automata[-1][state, symbols[list(following)]] = list(following.values())
    return LanguageSamples(list(texts), automata, [len(t) for t in texts.values()], symbols)


def count_phrases(automaton: np.ndarray, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases of each stretch of ``symbols``; the stretches are in falling order of length.

    A phrase is the longest match with the sample from where the last one ended, or a
    single byte that the sample lacks.
    """
    steps, width, first = automaton.ravel(), automaton.shape[1], automaton[1]
    # Nothing leads on from state 0, so the next byte starts a phrase.
    state, phrases = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for place in range(lengths.max(initial=0)):
        n = np.searchsorted(-lengths, -place)
        now = symbols[starts[:n] + place]
        following = steps[state[:n] * width + now]
        ended = following == 0
        phrases[:n] += ended
        state[:n] = np.where(ended, first[now], following)
    return phrases


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES,
                    all_samples: int = ALL_SAMPLES) -> LanguageSamples:
    """Samples from ``labelled(text, lang)``, made of excerpts from texts drawn by their hash.

    A language's sample has at most ``sample_bytes`` bytes, and all samples together have at
    most ``all_samples``. Copies of a text count once. Texts without language or letters don't count.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter("text")).select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    drawn = (rows.select("lang", "hash").distinct().withColumn("rank", rank)
             .where(F.col("rank") <= 2 * sample_bytes // EXCERPT))
    start = F.pmod("hash", F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1) + 1
    excerpts = (rows.join(drawn, ["lang", "hash"]).groupBy("lang", "rank")
                .agg(F.min(F.lower(F.substring("text", start.cast("int"), F.lit(EXCERPT)))).alias("excerpt"))
                .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "excerpt"))).alias("excerpts"))).collect()
    most = min(sample_bytes, all_samples // max(1, len(excerpts)))
    return samples_of({r.lang: letters_of([e.excerpt.encode("utf-8", "replace") for e in r.excerpts])[0][:most].tobytes()
                       for r in excerpts})


def identify_languages(docs: DataFrame, samples: LanguageSamples, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, lang_pred, score``.

    ``lang_pred`` is the language with the lowest cost, of equal ones the first by name.
    ``score`` is the share of the runner-up's cost that it saves, and 1 if only one
    language is known. A text that is null or has no letter gets ``und`` and 0, and so
    does every text if no language is known. Whole texts are parsed, in stretches of
    1024 bytes. Repeated rows are scored alike, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def run(batches):
        known = shared.value
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if batch.num_rows and known.names:
                data, sizes = letters_of(batch.column("text").cast(pa.binary()).to_pylist())
                parts = -(-sizes // STRETCH)
                of = np.repeat(np.arange(len(sizes)), parts)
                place = (np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
                lengths = np.minimum(sizes[of] - place, STRETCH)
                order = np.argsort(-lengths, kind="stable")
                starts, symbols = ((np.cumsum(sizes) - sizes)[of] + place)[order], known.symbols[data]
                costs = np.array([np.log2(n + 1) * np.bincount(
                    of[order], count_phrases(automaton, symbols, starts, lengths[order]), len(sizes))
                    for automaton, n in zip(known.automata, known.lengths)])
                best, lowest = costs.argmin(axis=0), np.sort(costs, axis=0)
                score = 1 - lowest[0] / lowest[1] if len(costs) > 1 else np.ones(len(sizes))
            found = batch.column("letters").to_numpy(zero_copy_only=False) & bool(known.names)
            names = np.array([*known.names, UNKNOWN], object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names[np.where(found, best, len(known.names))], pa.string()),
                 pa.array(np.where(found, score, 0.0))], names=["id", "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.lower(text_col), F.lit("")).alias("text"),
                        has_letter(text_col).alias("letters"))
            .mapInArrow(run, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents``, by samples that a third of them never enters."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    samples = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
