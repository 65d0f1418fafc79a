"""Find stretches of text that repeat with a period, such as looped generations, and cut the repeats.

A run is a stretch of words with a smallest period ``p`` that no neighbouring word
extends. Each run of two periods or more holds a Lyndon word of length ``p`` (a word
smaller than all its proper suffixes) that is the longest one to start at its
place, under the order of words or its reverse. So :func:`lyndon_lengths` finds the
longest Lyndon word at every position under both orders, by grouping suffixes as the
first phase of linear suffix sorting does; each is then extended to both sides by
comparing the text with itself, shifted by ``p``.

Each text is searched whole, in the task that holds it; nothing is shuffled. Only stretches where
every word lies in three words that occur at least three times are grouped: all of a run does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import texts

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(documents: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Each document's ``runs``, by start and period, and its words without their repeats (``collapsed``).

    ``documents`` has doc_id and text; other columns are left out and rows may share ids. Words are separated by ASCII white space and
    numbered from 0; the collapsed text joins the kept words by one space. Runs have at least ``min_words`` words and ``min_periods``
    (4 or more) periods; of each, the first period is kept unless another run drops it. Null and empty texts have no runs and collapse to an empty text.
    """
    if min_periods < 4 or min_words < 6:
        raise ValueError("runs of fewer than 6 words or 4 periods are not found")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_collapse(text.as_py(), min_words, min_periods) for text in batch["text"]]
            runs = pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found], pa.list_(_RUN))
            kept = pa.array([text for _, text in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], runs, kept], ["doc_id", "runs", "collapsed"])

    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    cut = texts(documents).mapInArrow(collapse, f"{doc_id}, runs {_RUNS}, collapsed binary")
    return cut.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Runs with equally many periods rank by start and then period. The digest of runs covers one line
    ``start,length,period`` for each.
    """
    ranked = F.transform("runs", lambda r: F.struct((-r.length / r.period).alias("rank"), r.start, r.period, r.length))
    best = F.array_min(ranked)
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    lines = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapsed.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _collapse(text: bytes, min_words: int, min_periods: int) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text and its words without their repeats."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    runs = []
    for start, stop in _repetitive_stretches(ids):
        if stop - start >= min_words:
            runs += [(start + i, n, p) for i, n, p in _find_runs(ids[start:stop]) if n >= max(min_words, min_periods * p)]
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(change.cumsum()[:-1] == 0)]
    return sorted(runs, key=lambda run: (run[0], run[2])), b" ".join(words)


def _repetitive_stretches(ids: np.ndarray) -> np.ndarray:
    """Where words lie in sequences of three that occur at least three times, as rows of (start, stop).

    Different sequences may look alike here, which only makes stretches longer.
    """
    if len(ids) < 6:
        return np.empty((0, 2), np.int64)
    with np.errstate(over="ignore"):
        threes = (ids[:-2] * 0x1F123BB5 + ids[1:-1]) * 0x2545F491 + ids[2:]
    ordered = np.sort(threes)
    often = ordered[2:][ordered[2:] == ordered[:-2]]
    if not len(often):
        return np.empty((0, 2), np.int64)
    inside = np.zeros(len(ids) + 2, np.int8)
    starts = np.flatnonzero(np.isin(threes, often)) + 1
    for shift in range(3):
        inside[starts + shift] = 1
    return np.flatnonzero(np.diff(inside)).reshape(-1, 2)


def _find_runs(ids: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of two periods or more."""
    _, ranks = np.unique(ids, return_inverse=True)
    n = len(ranks)
    ahead, back = (ranks[::way].astype(np.int32).tobytes() for way in (1, -1))
    runs = set()
    for order in (ranks, ranks.max() - ranks):
        lengths = lyndon_lengths(order.tolist())
        places, periods = np.arange(n), np.array(lengths)
        right = np.minimum(places + periods, n - 1)
        # A run of two periods repeats its Lyndon word's first word after it, or its last word before it.
        repeats = (places + periods < n) & (ranks == ranks[right])
        repeats[1:] |= ranks[:-1] == ranks[(places + periods - 1)[1:]]
        reached: dict[int, int] = {}
        for i in np.flatnonzero(repeats).tolist():
            period = lengths[i]
            if reached.get(period, 0) >= i + period:
                continue  # lies in the last run of this period
            start = i - _common(back, n - i - period, n - i, i)
            stop = i + period + _common(ahead, i, i + period, n - i - period)
            reached[period] = stop
            if stop - start >= 2 * period:
                runs.add((start, stop - start, period))
    return runs


def _common(words: bytes, a: int, b: int, limit: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, up to ``limit``; words have 4 bytes."""
    same, step = 0, 8
    while same < limit:
        step = min(step, limit - same)
        x, y = 4 * (a + same), 4 * (b + same)
        if words[x : x + 4 * step] == words[y : y + 4 * step]:
            same += step
            step *= 2
        elif step == 1:
            break
        else:
            step //= 2
    return same


def lyndon_lengths(text: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Suffixes are grouped by the Lyndon word known to start them, first its first symbol. Groups are finished
    from the greatest word to the smallest. A finished suffix extends the nearest unfinished one before
    it, which moves to a new group just above its old one; more extensions make a greater word.
    """
    symbols = sorted(set(text))
    number = {symbol: g for g, symbol in enumerate(symbols)}
    group = [number[symbol] for symbol in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [1] * len(symbols)
    below = list(range(-1, len(symbols) - 1))
    above = list(range(1, len(symbols) + 1))
    above[-1] = -1
    lengths, before = [0] * len(text), [-1] * len(text)
    current = len(symbols) - 1
    while current >= 0:
        length = size[current]
        extended: dict[int, int] = {}
        for i in sorted(i for i in members[current] if group[i] == current):
            j = i - 1
            while j >= 0 and lengths[j]:
                j = before[j]
            before[i], lengths[i] = j, length
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            new, moved = len(size), moves[times, old]
            size.append(size[old] + times * length)
            members.append(moved)
            for j in moved:
                group[j] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        current = below[current]
    return lengths
