"""Toxicity scores from class-conditional Kneser-Ney language models.

Two letter models, one of toxic and one of ordinary texts, are counted over
all labelled documents. Both back off to the same lower-order continuation
counts, so letters seen too rarely to tell the classes apart say nothing.

What makes a text toxic is an expression or two, so the models are compared
word by word: each word's log-likelihood ratio is normalised by its length,
and a document counts as toxic as its strongest words. A part of the labelled
documents is kept out of the counts to turn that figure into a chance.

Letters are mapped to 32 symbols, so a model of four of them is a table of
fixed size whatever the corpus: it can be sent to every executor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import stored, texts

ORDER, SYMBOLS, SPACE = 4, 32, 26
_STRONGEST = 3
_SLOTS = 1 << 23


def _symbols() -> np.ndarray:
    """Symbol of each byte: a-z in either case, white space, digit, sign, and three for other alphabets."""
    table = np.full(256, 28, np.int32)
    for i in range(26):
        table[[97 + i, 65 + i]] = i
    table[[9, 10, 11, 12, 13, 32]] = SPACE
    table[48:58] = 27
    table[128:] = 29 + np.arange(128, 256) % 3
    return table


_TABLE = _symbols()


def _grams(text: bytes) -> np.ndarray:
    """The number of each run of ORDER symbols of the text, with white space at either end."""
    s = _TABLE[np.frombuffer(b" " + text + b" ", np.uint8)]
    size = max(len(s) - ORDER + 1, 0)
    gram = np.zeros(size, np.int32)
    for k in range(ORDER):
        gram = gram * SYMBOLS + s[k : k + size]
    return gram


def _interpolate(counts: np.ndarray, lower: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """Chance of each last symbol given those before, with the discounted mass spread as in ``lower``."""
    counts = counts.reshape(-1, SYMBOLS).astype(float)
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    cut = np.minimum(counts, discount)
    backoff = np.tile(lower.reshape(-1, SYMBOLS), (len(counts) * SYMBOLS // lower.size, 1))
    spread = np.where(counts.sum(1, keepdims=True) > 0, cut.sum(1, keepdims=True) / total, 1.0)
    return ((counts - cut) / total + spread * backoff).reshape(-1)


def likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Per run of symbols: log chance of its last one in toxic texts less that in ordinary ones.

    ``counts`` has the runs' counts in ordinary and in toxic texts.
    """
    seen = counts.sum(0).reshape((SYMBOLS,) * ORDER) > 0
    continuations = []
    while seen.ndim > 1:
        distinct = seen.sum(0)  # how many symbols come before each shorter run
        continuations.append(distinct)
        seen = distinct > 0
    shared = np.full(SYMBOLS, 1 / SYMBOLS)
    for distinct in reversed(continuations):
        shared = _interpolate(distinct, shared)
    ordinary, toxic = (np.log(_interpolate(c, shared)) for c in counts)
    return (toxic - ordinary).astype(np.float32)


def _strength(ratios: np.ndarray, text: bytes) -> float:
    """Mean of the strongest words' length-normalised log-likelihood ratios; 0 for no words."""
    gram = _grams(text)
    if not len(gram):
        return 0.0
    starts = np.r_[0, np.flatnonzero(gram % SYMBOLS == SPACE) + 1]
    starts = starts[starts < len(gram)]
    length = np.diff(np.r_[starts, len(gram)])
    words = np.add.reduceat(ratios[gram], starts) / (length + 3)
    return float(np.sort(words)[-_STRONGEST:].mean())


def _fold(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5, F.lit(0))


def _count(training: DataFrame) -> np.ndarray:
    """Counts of all runs of symbols in ordinary and toxic texts of ``training`` (text, toxic)."""
    size = SYMBOLS**ORDER

    def count(batches):
        total = np.zeros((2, size), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic")):
                np.add.at(total[toxic.as_py()], _grams(text.as_py()), 1)
        found = np.flatnonzero(total.any(0))
        columns = [pa.array(found, pa.int64()), *(pa.array(c[found], pa.int64()) for c in total)]
        yield pa.RecordBatch.from_arrays(columns, names=["gram", "ordinary", "toxic"])

    sums = training.mapInArrow(count, "gram long, ordinary long, toxic long").groupBy("gram").agg(F.sum("ordinary"), F.sum("toxic"))
    gram, *columns = (c.to_numpy() for c in sums.toArrow().columns)  # at most a row for each run of symbols
    counts = np.zeros((2, size), np.int64)
    for row, column in zip(counts, columns):
        row[gram] = column
    return counts


def _likely_in(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without nearly all rows whose id is not in ``ids``.

    The ids are kept as bits of a map of fixed size, so that a join needs to
    move only the texts it is for. The fuller the map, the less it leaves out; no wanted row goes.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    used = np.zeros((_SLOTS // 32768, 4096), np.uint8)
    for row in parts.collect():
        used[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)

    def choose(batches):
        known = np.unpackbits(used.reshape(-1), bitorder="little").view(bool)
        for batch in batches:
            yield batch.filter(pa.array(known[batch.column("slot").to_numpy() - 1])).select(["doc_id", "text"])

    return documents.withColumn("slot", slot).mapInArrow(choose, documents.schema)


def _calibrate(strength: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn ``strength`` into log odds, from ``toxic`` over its histogram."""
    step = 0.01
    bins = strength.groupBy(F.round(F.col("strength") / step).cast("int").alias("bin"), "toxic").count().collect()
    bins = [r for r in bins if r["bin"] is not None]
    if len({r["toxic"] for r in bins}) < 2:
        return 10.0, -5.0
    x, y, n = (np.array([r[k] for r in bins], float) for k in ("bin", "toxic", "count"))
    x, n = x * step, n / n.sum()
    mean, width = (x * n).sum(), max(np.sqrt((n * (x - (x * n).sum()) ** 2).sum()), 1e-6)
    a, b, z = 1.0, 0.0, (x - mean) / width
    for _ in range(50):  # Newton steps; the small ridge keeps classes that can be told apart finite
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        v = n * p * (1 - p)
        grad = np.array([(n * (p - y) * z).sum() + 1e-3 * a, (n * (p - y)).sum()])
        hess = np.array([[(v * z * z).sum() + 1e-3, (v * z).sum()], [(v * z).sum(), v.sum() + 1e-6]])
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(hess, grad), -2, 2)
    return a / width, b - a * mean / width


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for each row of ``documents``.

    ``labels`` (doc_id, toxic) marks some documents; rows with null in either are left out,
    and of repeated ones the toxic one counts. A document's fold is crc32 of its
    id's text modulo 5. Fold 0 is held out: its labels are never read.
    Fold 1 sets the threshold, the others are counted. Scores depend on the
    text alone; null and empty texts are scored as texts without words.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where(_fold(F.col("doc_id")) != 0)
    counted = known.where(_fold(F.col("doc_id")) > 1)
    training = _likely_in(texts(documents), counted).join(counted, "doc_id").select("text", "toxic")
    ratios = likelihood_ratios(_count(training))

    def score(batches):
        for batch in batches:
            found = [_strength(ratios, text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "strength"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(texts(documents).mapInArrow(score, f"doc_id {id_type}, strength double"), "toxicity-strength")
    slope, offset = _calibrate(scored.join(known.where(_fold(F.col("doc_id")) == 1), "doc_id"))
    chance = 1 / (1 + F.exp(-(F.col("strength") * float(slope) + float(offset))))
    return scored.select("doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), chance.alias("score"), (chance >= 0.5).cast("int").alias("predicted"))
