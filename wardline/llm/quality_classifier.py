"""A quality classifier trained without hand labels.

1. Heuristic labellers look at each document and vote good, bad or abstain.
   They overlap and are wrong at unknown rates.
2. Expectation-maximisation over the counts of vote patterns (at most
   3 ** labellers, however many documents) estimates how far to trust each
   vote, and so the chance that a document with a given pattern is good.
3. These chances train a linear scorer over hashed features on a bounded
   sample; the scorer then judges every document.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.quality_rules import Measures
from wardline.llm.tables import stored, texts

GOOD, BAD, ABSTAIN = 0, 1, 2
BUCKETS = 1 << 15
FALSE_ALARMS = 0.01


_SIGNS = re.compile(rb"[^\sA-Za-z0-9\x80-\xff.,;:!?'\"()-]")

_NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def _votes(m: Measures) -> tuple[int, ...]:
    """A vote of each labeller; short texts give most of them too little to go by.

    Each kind of defect (stray signs, shouting, repetition) is looked at by more than one labeller.
    """
    n = max(m.n_words, 1)
    signs = len(_SIGNS.findall(m.text))
    letters = len(m.text.translate(None, _NO_LETTERS)) / max(len(b"".join(m.words)), 1)
    symbols, repeated, lines = m.n_symbols / n, m.n_repeat_words / n, m.n_dup_lines / max(len(m.lines), 1)
    distinct = m.n_distinct / n

    def vote(good: bool, bad: bool) -> int:
        return BAD if bad else GOOD if good else ABSTAIN

    return (
        vote(symbols < 0.02, symbols > 0.1),
        vote(letters > 0.93, n >= 5 and letters < 0.85),
        vote(signs < 0.01 * m.word_chars, signs > 0.04 * m.word_chars),
        vote(m.upper_share < 0.2, n >= 5 and m.upper_share > 0.4),
        vote(repeated < 0.2, n >= 20 and repeated > 0.6),
        vote(distinct > 0.4, n >= 20 and distinct < 0.25),
        vote(lines == 0 and len(m.lines) > 1, len(m.lines) > 4 and lines > 0.5),
    )


def _kinds() -> np.ndarray:
    """Kind of each byte: small letter (other alphabets too), capital, digit, space, line end, or one of 27 for signs."""
    table = np.zeros(256, np.int32)
    signs = [b for b in range(128) if not chr(b).isalnum()]
    table[signs] = 5 + np.arange(len(signs)) % 27
    table[65:91], table[48:58], table[[9, 11, 12, 13, 32]], table[10] = 1, 2, 3, 4
    return table


_KINDS = _kinds()


def _features(m: Measures) -> np.ndarray:
    """Features in BUCKETS: each run of three kinds of characters, then one for the level of each measure."""
    kind = _KINDS[np.frombuffer(b"  " + m.text, np.uint8)]
    runs = (kind[:-2] * 32 + kind[1:-1]) * 32 + kind[2:]
    n = max(m.n_words, 1)
    levels = (m.n_symbols / n, m.upper_share, m.n_repeat_words / n, m.n_dup_lines / max(len(m.lines), 1), m.n_distinct / n)
    marks = [zlib.crc32(b"level %d %d" % (i, min(int(v * 10), 10))) % BUCKETS for i, v in enumerate(levels)]
    return np.concatenate([runs, np.array(marks, np.int32)], dtype=np.int32)


LEVELS = 5
_SHARE = np.dtype([("bucket", np.int32), ("share", np.float64)])


def _score(weights: np.ndarray, features: np.ndarray) -> float:
    """Log odds of good: the mean over the text, the sum over levels, and the last weight as bias."""
    values = weights[features]
    runs = values[:-LEVELS]
    return float((runs.mean() if len(runs) else 0.0) + values[-LEVELS:].sum() + weights[-1])


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each vote pattern marks a good document, by expectation-maximisation.

    Each labeller is written to flag one kind of defect, so it may miss most bad
    documents but seldom flags a good one. The prior says so: good documents count as
    if many more of them had been seen, FALSE_ALARMS of them flagged.
    """
    good = (patterns == GOOD).sum(1) + 0.5
    chance = good / (good + (patterns == BAD).sum(1) * 2 + 0.5)
    onehot = np.eye(3)[patterns]
    for _ in range(rounds):
        logs = []
        for weight, prior in ((chance * counts, [1 - FALSE_ALARMS, FALSE_ALARMS, 0]), ((1 - chance) * counts, [0.0] * 3)):
            table = np.einsum("p,plv->lv", weight, onehot) + 0.1 + 5 * counts.sum() * np.array(prior)
            # Whether a labeller abstains depends on the text's length, not its quality: only its votes count.
            table = table[:, :2] / table[:, :2].sum(1, keepdims=True)
            share = np.log((weight.sum() + 1) / (counts.sum() + 2))
            logs.append(share + np.einsum("lv,plv->p", np.log(table), onehot[:, :, :2]))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def _packed(features: np.ndarray) -> bytes:
    """Each bucket once, with its share of the score: all that training needs of a document."""
    share = np.r_[np.full(len(features) - LEVELS, 1 / max(len(features) - LEVELS, 1)), np.ones(LEVELS)]
    buckets, place = np.unique(features, return_inverse=True)
    return np.rec.fromarrays([buckets, np.bincount(place, share)], dtype=_SHARE).tobytes()


def _fit(rows: list[np.ndarray], target: np.ndarray, rounds: int = 300, rate: float = 4.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression of ``target`` on packed ``rows`` by gradient steps with per-bucket scaling."""
    weights, scale = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    parts = [(r["bucket"], np.full(len(r), i), r["share"]) for i, r in enumerate(rows)]
    at, doc, part = (np.concatenate(c) for c in zip(*parts))
    for _ in range(rounds):
        odds = np.bincount(doc, weights[at] * part, len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        step = np.bincount(at, error[doc] * part, BUCKETS + 1)
        step[-1] = error.sum()
        step = step / len(rows) + decay * weights
        scale += step**2
        weights -= rate * 0.1 * step / np.sqrt(scale)
    return weights


def train_scorer(documents: DataFrame, sample_docs: int = 4000) -> np.ndarray:
    """Weights of the linear scorer.

    Votes are counted over all of ``documents`` (doc_id, text); about ``sample_docs`` of
    them, chosen by a hash of the id, train the weights. An empty table gives zeros.
    """
    total = documents.count()
    part = min(1.0, sample_docs / max(total, 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(part * (1 << 30))
    # Small tables are used whole, whatever their hashes.
    sampled = texts(documents).withColumn("chosen", F.lit(True) if part == 1 else F.coalesce(chosen, F.lit(False)))

    def vote(batches):
        for batch in batches:
            votes, features = [], []
            for text, use in zip(batch.column("text"), batch.column("chosen")):
                m = Measures(text.as_py())
                votes.append(int("".join(map(str, _votes(m))), 3))
                features.append(_packed(_features(m)) if use.as_py() else None)
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.int32()), pa.array(features, pa.binary())], names=["votes", "features"])

    voted = stored(sampled.mapInArrow(vote, "votes int, features binary"), "quality-votes")
    counted = voted.groupBy("votes").count().collect()
    if not counted:
        weights = np.zeros(BUCKETS + 1)
    else:
        labellers = len(_votes(Measures(b"")))
        codes = np.array([r["votes"] for r in counted])
        patterns = codes[:, None] // 3 ** np.arange(labellers)[::-1] % 3
        chance = dict(zip(codes.tolist(), estimate_labels(patterns, np.array([r["count"] for r in counted], float))))
        sample = voted.where("features IS NOT NULL").orderBy("votes", "features").collect()
        rows = [np.frombuffer(r["features"], _SHARE) for r in sample]
        weights = _fit(rows, np.array([chance[r["votes"]] for r in sample])) if rows else np.zeros(BUCKETS + 1)
    return weights


def _odds(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    return np.array([_score(weights, _features(Measures(text.as_py() or b""))) for text in texts], float)


def classify_quality(documents: DataFrame, sample_docs: int = 4000) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, the chance that the document is good) and ``kept`` for each row.

    Texts are judged whole. Null and empty texts are all alike: nothing in them is
    bad, so they are kept. Repeated rows get equal scores. An empty table gives an empty result.
    """
    weights = train_scorer(documents, sample_docs)

    def judge(batches):
        for batch in batches:
            score = 1 / (1 + np.exp(-np.clip(_odds(weights, batch.column("text")), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score, pa.float64()), pa.array(score >= 0.5, pa.bool_())],
                names=["doc_id", "score", "kept"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts(documents).mapInArrow(judge, f"doc_id {id_type}, score double, kept boolean")


def good_documents(documents: DataFrame, sample_docs: int = 4000) -> DataFrame:
    """The rows of ``documents``, as they are, that :func:`classify_quality` keeps."""
    weights = train_scorer(documents, sample_docs)

    def choose(batches):
        for batch in batches:
            yield batch.filter(pa.array(_odds(weights, batch.column("text").cast(pa.binary())) >= 0, pa.bool_()))

    return documents.mapInArrow(choose, documents.schema)
