"""Find hashed items that occur more than once in a corpus, with little shuffled.

Hashes are dealt into buckets by their high bits and sent as packed 32-bit
numbers, not as rows; each bucket is then searched for repeats on its own. The
number of buckets follows the size of the corpus, so a bucket stays small and
two different items seldom look alike. A false repeat costs its user a
needless check, never a result.

Documents are dealt in chunks. An item that a chunk has more than once is known
to repeat, so its bucket hears of it once from each chunk, however many
documents share it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a null doc_id inside the operators.
NO_ID = -(1 << 63)
_CHUNK = 1_500_000

# What a row of a chunk holds: facts about its documents, their items that repeat within the
# chunk, items that it has once, and how often it has each item that repeats.
_FACTS, _KNOWN, _ONCE, _MANY = range(4)


def keyed_texts(documents: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` as a number, null as NO_ID, the text's UTF-8 bytes, null as empty, and ``more`` columns."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
        *more,
    )


def corpus_buckets(documents: DataFrame, bucket_bytes: int = 24_000_000) -> int:
    """Buckets for a corpus: one for each ``bucket_bytes`` of text, 16 at least."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(16, -(-total // bucket_bytes))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def item_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """What tells items apart here: their bucket and their low 32 bits, as one number."""
    return (bucket_of(hashes, buckets).astype(np.int64) << 32) | hashes.astype(np.uint32)


def dealt_chunk(ids: list[int], found: list[np.ndarray], buckets: int) -> list[tuple[int, int, bytes, bytes, bytes]]:
    """Rows (bucket, kind, ids, counts, items) for a chunk of documents ``ids`` with the hashes ``found``.

    What needs no search goes to a group below 0, of which there are as many as buckets.
    """
    ids, counts = np.array(ids, np.int64), np.array([len(h) for h in found])
    whole = np.array([int(np.bitwise_xor.reduce(h * np.uint64(0x9E3779B97F4A7C15) ^ (h >> np.uint64(31)))) if len(h) else 0 for h in found], np.uint64)
    own = -1 - xxhash.xxh3_64_intdigest(ids.tobytes()) % buckets
    rows = [(own, _FACTS, ids.tobytes(), counts.astype(np.int32).tobytes(), whole.tobytes())]
    every, doc = np.concatenate(found), np.repeat(np.arange(len(ids)), counts)
    if not len(every):
        return rows

    order, starts, times = _equal_items(every)
    again = np.zeros(len(every), bool)
    again[order[np.repeat(times > 1, times)]] = True
    if again.any():
        some, count = np.unique(doc[again], return_counts=True)
        rows.append((own, _KNOWN, ids[some].tobytes(), count.astype(np.int32).tobytes(), every[again].astype(np.uint32).tobytes()))
        repeated, often = every[order[starts[times > 1]]], times[times > 1].astype(np.int32)
        order, parts = _by_bucket(repeated, buckets)
        repeated, often = repeated[order].astype(np.uint32), often[order]
        rows += [(b, _MANY, b"", often[part].tobytes(), repeated[part].tobytes()) for b, part in parts]

    once, doc = every[~again], doc[~again]
    order, parts = _by_bucket(once, buckets)
    low, doc = once[order].astype(np.uint32), doc[order]
    for b, part in parts:
        some, count = np.unique(doc[part], return_counts=True)
        rows.append((b, _ONCE, ids[some].tobytes(), count.astype(np.int32).tobytes(), low[part].tobytes()))
    return rows


def _equal_items(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal ``hashes`` together, where each value starts in it, and how often it occurs.

    Values are sorted with their places in one number, which leaves room for their lower 32 bits at least.
    """
    bits = np.uint64(len(hashes).bit_length())
    ordered = np.sort((hashes.astype(np.uint64) << bits) | np.arange(len(hashes), dtype=np.uint64))
    value = ordered >> bits
    starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    return (ordered & np.uint64((1 << int(bits)) - 1)).astype(np.int64), starts, np.diff(np.r_[starts, len(hashes)])


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of ``hashes`` by bucket, and where in it each bucket that has some lies."""
    bucket = bucket_of(hashes, buckets)
    order = np.argsort(bucket.astype(np.int16) if buckets < 1 << 15 else bucket, kind="stable")
    bucket = bucket[order]
    ends = [*(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)] if len(bucket) else []
    return order, [(int(bucket[a]), slice(a, b)) for a, b in zip([0, *ends], ends)]


def _packed(frame: pd.DataFrame, column: str, kind: int, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(frame[column][frame["kind"] == kind]), dtype)


def repeated_items(texts: DataFrame, hashes: Callable[[bytes], np.ndarray], buckets: int, often: int | None = None) -> DataFrame:
    """Which of each document's hashes occur again, in it or in another document.

    ``hashes`` gives a text's items as unsigned 64-bit hashes; an item that it
    gives twice counts as repeated. Returns rows (doc_id, n, hash, repeats,
    items): one for each document with ``n``, its number of items, and a hash
    of them all; and some for its repeats, each with a number of them and
    their low 32 bits, packed. The columns that a row doesn't use are null.
    With ``often``, each item that occurs more than so many times also has a row,
    with its ``item_keys`` number as ``hash`` and a null doc_id.
    """
    columns = ["doc_id", "n", "hash", "repeats", "items"]

    def deal(batches):
        names = ["bucket", "kind", "ids", "counts", "items"]
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]

        def rows(ids, found):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*dealt_chunk(ids, found, buckets)), types)], names=names)

        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                found.append(hashes(text.as_py()))
                size += len(found[-1])
                if size >= _CHUNK:
                    yield rows(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield rows(ids, found)

    def repeats(ids: np.ndarray, counts: np.ndarray, items: np.ndarray) -> pd.DataFrame:
        ends = np.cumsum(counts)
        packed = [items[b - n : b].tobytes() for n, b in zip(counts, ends) if n]
        return pd.DataFrame({"doc_id": ids[counts > 0], "n": None, "hash": None, "repeats": counts[counts > 0], "items": packed})

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        if key[0] < 0:
            facts = {"doc_id": _packed(frame, "ids", _FACTS, np.int64), "n": _packed(frame, "counts", _FACTS, np.int32)}
            facts = pd.DataFrame({**facts, "hash": _packed(frame, "items", _FACTS, np.int64), "repeats": None, "items": None})
            known = repeats(*(_packed(frame, c, _KNOWN, t) for c, t in (("ids", np.int64), ("counts", np.int32), ("items", np.uint32))))
            return pd.concat([facts.astype(object), known.astype(object)]) if len(known) else facts
        items, many = (_packed(frame, "items", kind, np.uint32) for kind in (_ONCE, _MANY))
        every = np.r_[items, many]
        order, starts, alike = _equal_items(every)
        times = np.add.reduceat(np.r_[np.ones(len(items), np.int64), _packed(frame, "counts", _MANY, np.int32)][order], starts)
        hit = np.empty(len(every), bool)
        hit[order] = np.repeat(times > 1, alike)
        hit = hit[: len(items)]
        ids, counts = _packed(frame, "ids", _ONCE, np.int64), _packed(frame, "counts", _ONCE, np.int32)
        found = np.add.reduceat(hit.astype(np.int32), np.cumsum(counts) - counts) if len(ids) else counts
        result = repeats(ids, found, items[hit])
        frequent = every[order[starts[times > often]]].astype(np.int64) | (int(key[0]) << 32) if often is not None else []
        rows = pd.DataFrame({"doc_id": None, "n": None, "hash": frequent, "repeats": None, "items": None}, columns=columns)
        return pd.concat([result.astype(object), rows.astype(object)]) if len(rows) else result

    dealt = texts.mapInArrow(deal, "bucket int, kind int, ids binary, counts binary, items binary")
    return dealt.groupBy("bucket").applyInPandas(search, "doc_id long, n int, hash long, repeats int, items binary")
