"""Remove passages that a corpus has seen before, exactly and at any place in a text.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or further up in the same one.

1. Each text is cut into runs of string starts that share the 48 bytes with the
   smallest hash. Equal strings have them in the same place, so they lie in
   runs with the same hash; runs whose hash occurs once are done.
2. The others go to buckets by hash, with their text around them. Of runs that are
   equal as a whole, all but the first are removed without looking inside.
3. Runs that are alike only in part, at the ends of copied passages, go through
   an index family: they come in batches, each batch gets a suffix array, is
   merge-scanned against the arrays of earlier batches, and arrays of like size
   are merged, so there are only logarithmically many.
4. Where a passage that very many documents share begins or ends, each of them has a
   run of its own with the same hash. Such runs are sent string by string, each to the
   bucket of its own hash, so that no bucket holds them all.
5. What is found comes back to the documents, which drop those bytes.

Equal runs met in one task are settled there, so a passage that most documents
share sends one run for each task to its bucket, not one for each document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.llm.shared import corpus_buckets, item_keys, keyed_texts, repeated_items
from wardline.llm.tables import stored

_GRAM = 48
_HIGH = np.uint64(0xFFFFFFFF00000000)
_BATCH = 50_000


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def string_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts of ``length``-byte strings: first start, end (exclusive) and hash of each."""
    starts = len(text) - length + 1
    if starts < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eight = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), 8)).view(np.uint64)[:, 0]
    sixteen = _mix(eight[:-8], eight[8:])
    half = _mix(sixteen[:-16], sixteen[16:])
    gram = _mix(half[:-16], half[16:])
    # The last of equal hashes counts, so a text that repeats itself has a run for each time.
    least = (gram & _HIGH) | np.arange(0xFFFFFFFF, 0xFFFFFFFF - len(gram), -1, dtype=np.uint64)
    window, span = length - _GRAM + 1, 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:starts], least[window - span : window - span + starts])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return first, np.r_[first[1:], starts], gram[(~least[first] & ~_HIGH).astype(np.int64)]


class SuffixFamily:
    """Suffix arrays of logarithmically many sizes, over all strings added so far."""

    def __init__(self, length: int):
        self.length, self.levels = length, []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Which of the batch's ``strings`` (rows of bytes, in order) came before, in it or in an earlier batch."""
        suffixes = np.ascontiguousarray(strings).view(f"V{self.length}")[:, 0]
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        distinct = ordered[new]
        known = np.zeros(len(distinct), bool)
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            known |= level[place] == distinct
        seen = np.zeros(len(strings), bool)
        seen[order] = ~new | known[np.cumsum(new) - 1]
        level = distinct[~known]
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            level = np.sort(np.concatenate([self.levels.pop(), level]), kind="stable")
        if len(level):
            self.levels.append(level)
        return seen


def _repeated_starts(runs: list[tuple[int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """(doc_id, from, to) of string starts in ``runs`` (doc_id, first start, text), in order, that came before."""
    family, found, batch, size = SuffixFamily(length), [], [], 0

    def flush():
        views = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), length) for _, _, t in batch]
        seen, at = family.add(np.concatenate(views)), 0
        for (doc_id, start, _), view in zip(batch, views):
            own = np.r_[False, seen[at : at + len(view)], False]
            at += len(view)
            edges = np.flatnonzero(own[1:] != own[:-1]).tolist()
            found.extend((doc_id, start + a, start + b) for a, b in zip(edges[::2], edges[1::2]))

    for run in runs:
        for cut in range(0, len(run[2]) - length + 1, _BATCH):
            part = run[2][cut : cut + _BATCH + length - 1]
            batch.append((run[0], run[1] + cut, part))
            size += len(part) - length + 1
            if size >= _BATCH:
                flush()
                batch.clear()
                size = 0
    if batch:
        flush()
    return found


def _single_strings(runs: list[tuple[int, int, bytes]], length: int) -> list[tuple]:
    """Rows (hash, doc_id, from, to, text) for ``runs`` (doc_id, first start, text): a string each, or starts that came before."""
    runs = [(*own, text) for own, text in sorted({(doc_id, start): text for doc_id, start, text in runs}.items())]
    before = _repeated_starts(runs, length)
    rows, settled = [(None, *span, None) for span in before], {(d, s) for d, a, b in before for s in range(a, b)}
    for doc_id, start, text in runs:
        for k in range(len(text) - length + 1):
            if (doc_id, start + k) not in settled:
                string = text[k : k + length]
                rows.append((xxhash.xxh3_64_intdigest(string) - (1 << 63), doc_id, start + k, start + k + 1, string))
    return rows


def remove_repeats(documents: DataFrame, *, length: int = 100, keep: tuple[str, ...] = (), often: int = 10_000) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, kept (bytes), n_bytes, n_removed, n_spans and ``keep`` columns.

    ``kept`` is the text's UTF-8 bytes without those in repeated strings of
    ``length`` bytes (64 at least), ``n_spans`` the number of maximal removed stretches. Null
    is an empty text. Strings never cross documents. Rows with a null doc_id come before all others, in an order fixed by their texts. Ids should be
    unique: equal rows are judged as one document, and different texts under one id lose the same stretches.
    Runs whose hash occurs more than ``often`` times are compared string by string; the result is the same.
    """
    # Rows without id take numbers below all ids, by their text.
    least = min(documents.agg(F.min(F.col("doc_id").cast("long"))).first()[0] or 0, 0)
    room = max(least + (1 << 63) - 1, 1)
    unnamed = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(room)) - F.lit(1 << 62) - F.lit(1 << 62)
    documents = documents.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    texts = keyed_texts(documents)
    buckets = corpus_buckets(documents)
    repeats = repeated_items(texts, lambda text: string_runs(text, length)[2], buckets, often)
    repeats = stored(repeats.where("items IS NOT NULL OR doc_id IS NULL"), "passage-repeats")
    # At most one for every ``often`` runs of the corpus.
    frequent = np.sort(repeats.where("doc_id IS NULL").select("hash").toArrow()["hash"].to_numpy())
    per_doc = repeats.where("items IS NOT NULL").groupBy("doc_id").agg(F.collect_list("items").alias("items"))

    def cut(batches):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["hash", "doc_id", "start", "end", "text"]
        for batch in batches:
            rows, met = [], {}
            for doc_id, text, items in zip(*(batch.column(c) for c in ("doc_id", "text", "items"))):
                doc_id, text = doc_id.as_py(), text.as_py()
                again = np.sort(np.frombuffer(b"".join(items.as_py()), np.uint32))
                first, end, least = string_runs(text, length)
                low = least.astype(np.uint32)
                place = np.minimum(np.searchsorted(again, low), len(again) - 1)
                for i in np.flatnonzero(again[place] == low).tolist():
                    a, b = int(first[i]), int(end[i])
                    around = text[a : b + length - 1]
                    own, before = (doc_id, a), met.get(around)
                    # Of equal runs, the earliest goes on; the others are settled.
                    if before is None:
                        met[around] = own, b, int(least[i].view(np.int64))
                    elif own != before[0]:
                        later = max((own, b), before[:2])
                        met[around] = *min((own, b), before[:2]), before[2]
                        rows.append((None, *later[0], later[1], None))
            hashes = np.array([h for _, _, h in met.values()], np.int64).view(np.uint64)
            many = np.isin(item_keys(hashes, buckets), frequent).tolist()
            rows += [(h, *own, b, around) for (around, (own, b, h)), m in zip(met.items(), many) if not m]
            rows += _single_strings([(*own, around) for (around, (own, _, _)), m in zip(met.items(), many) if m], length)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names=names)

    schema = "hash long, doc_id long, start long, end long, text binary"
    runs = texts.join(per_doc, "doc_id").mapInArrow(cut, schema)
    groups = 4 * buckets
    own = F.coalesce(F.pmod(F.shiftrightunsigned("hash", 7), F.lit(groups)), -1 - F.pmod("doc_id", F.lit(groups)))

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            return frame[["doc_id", "start", "end"]]
        frame = frame.sort_values(["doc_id", "start"])
        first, partly, found = {}, {}, []
        for h, doc_id, start, end, text in zip(*(frame[c] for c in ("hash", "doc_id", "start", "end", "text"))):
            before = first.setdefault(text, (doc_id, start))
            if before == (doc_id, start):
                partly.setdefault(h, {})[before] = text
            else:
                found.append((doc_id, start, end))
        alike = [(*at, text) for runs in partly.values() if len(runs) > 1 for at, text in runs.items()]
        found += _repeated_starts(sorted(alike), length)
        return pd.DataFrame(found, columns=["doc_id", "start", "end"])

    found = runs.withColumn("bucket", own).groupBy("bucket").applyInPandas(search, "doc_id long, start long, end long")
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def drop(batches):
        types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                text, doc_id, spans = text.as_py(), doc_id.as_py(), spans.as_py()
                removed = _stretches([(s["start"], min(s["end"] + length - 1, len(text))) for s in spans or () if s["start"] < len(text)])
                edges = [0, *(e for stretch in removed for e in stretch), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((None if doc_id < least else doc_id, kept, len(text), len(text) - len(kept), len(removed)))
            own = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)]
            yield pa.RecordBatch.from_arrays(own + [batch.column(c) for c in keep], names=[*names, *keep])

    schema = StructType.fromDDL("doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    schema = StructType(schema.fields + [documents.schema[c] for c in keep])
    return keyed_texts(documents, *keep).join(spans, "doc_id", "left").mapInArrow(drop, schema)


def _stretches(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` with those that overlap or touch joined."""
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    return [tuple(s) for s in joined]
