"""Pack tokenised documents into fixed windows by order-preserving dynamic programming.

Documents keep their order and follow each other without gaps. A window may
end after a document (free), after a sentence (a small penalty) or, where
neither is near, at a fixed grid of positions (a large penalty). The plan
minimises padding plus penalties. Its cost up to a cut depends on the best
earlier cut within one window, which a monotone queue keeps at hand, so a plan
takes linear time.

Each input partition is packed where it lies: nothing is shuffled, and at most
the last window of a partition is short.
"""

from __future__ import annotations

import json
from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardline.llm.tables import texts

SENTENCE_PENALTY, GRID_PENALTY = 1, 32
_GRID = 64
#: Tokens that are planned together.
_STRETCH = 1 << 18


def _byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes as the byte-level BPE tokenizer file (JSON) whose text is given, with its special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("a byte-level BPE tokenizer without normaliser is needed")
        symbols = _byte_symbols()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        words = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=words, mergeable_ranks=ranks, special_tokens=special)
        self.sentence_end = np.zeros(max(*ranks.values(), *special.values(), 1) + 1, bool)
        self.sentence_end[[i for token, i in ranks.items() if token.rstrip()[-1:] in (b".", b"!", b"?") or token == b"\n"]] = True

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")


def plan_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indices of the cuts of the cheapest plan from position 0 to the last of ``positions``.

    ``positions`` rise, no more than ``window`` apart and from 0. The cost of a
    plan is its padding plus the penalties of its cuts but the last.
    """
    place, penalty = [0, *positions.tolist()], [0, *penalties.tolist()]
    best, before = [0] * len(place), [0] * len(place)  # best: cost so far plus position
    queue = deque([0])
    for j in range(1, len(place)):
        while place[queue[0]] < place[j] - window:
            queue.popleft()
        before[j] = queue[0]
        best[j] = cost = best[queue[0]] + window + penalty[j]
        while queue and best[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(j - 1)
        j = before[j]
    return cuts[::-1]


class _Packer:
    """Packs a stream of documents; gives back pieces as lists of columns."""

    def __init__(self, tokenizer: ByteTokenizer, window: int, end_id: int):
        self.tokenizer, self.window, self.end = tokenizer, window, np.array([end_id], np.uint32)
        self.parts: list[np.ndarray] = []  # tokens not packed yet
        self.docs: list[tuple] = []  # of their documents: id, tokens before the first one here, all tokens
        self.waiting = self.sequences = 0

    def add(self, doc_id, text: str) -> None:
        tokens = np.concatenate([self.tokenizer.encode(text), self.end])
        self.parts.append(tokens)
        self.docs.append((doc_id, 0, len(tokens)))
        self.waiting += len(tokens)

    def pack(self, last: bool) -> list[tuple]:
        """Pieces (doc_id, start, length, ids, doc_tokens, sequence, offset); unless ``last``, some tokens stay."""
        if not self.parts:
            return []
        tokens = np.concatenate(self.parts)
        ends = np.cumsum([len(p) for p in self.parts])
        penalty = np.full(len(tokens) + 1, -1, np.int32)
        penalty[_GRID::_GRID] = GRID_PENALTY
        penalty[1:][self.tokenizer.sentence_end[np.minimum(tokens, len(self.tokenizer.sentence_end) - 1)]] = SENTENCE_PENALTY
        penalty[ends] = 0
        places = np.flatnonzero(penalty >= 0)
        places = places[places > 0]
        cuts = places[plan_cuts(places, penalty[places], self.window)]
        if not last:
            cuts = cuts[:-1]
        starts = np.r_[0, cuts[:-1]]
        done = int(cuts[-1]) if len(cuts) else 0
        edges = np.unique(np.concatenate([[0], ends[ends < done], cuts]))
        doc = np.searchsorted(ends, edges[:-1], "right")
        sequence = np.searchsorted(starts, edges[:-1], "right") - 1
        first = np.r_[0, ends[:-1]]
        pieces = []
        for a, b, d, s in zip(edges[:-1].tolist(), edges[1:].tolist(), doc.tolist(), sequence.tolist()):
            doc_id, skipped, size = self.docs[d]
            pieces.append((doc_id, skipped + a - int(first[d]), b - a, tokens[a:b].tobytes(), size, self.sequences + s, a - int(starts[s])))
        self.sequences += len(cuts)
        keep = int(np.searchsorted(ends, done, "right"))
        self.docs = self.docs[keep:]
        self.parts = self.parts[keep:]
        if self.parts and done > first[keep]:
            cut = done - int(first[keep])
            doc_id, skipped, size = self.docs[0]
            self.docs[0] = (doc_id, skipped + cut, size)
            self.parts[0] = self.parts[0][cut:]
        self.waiting = len(tokens) - done
        return pieces


def pack_documents(documents: DataFrame, tokenizer: str, *, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Sequences of at most ``window`` tokens from all of ``documents`` (doc_id, text), one row per piece.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read where
    this is called. A document is its tokens, then ``end_id``; null is an
    empty text. Columns: doc_id, start (its tokens before the piece), length,
    ids (the piece's tokens, little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset (tokens before the piece in its sequence). Each
    token lies in exactly one piece. Sequence ids are unique, not gapless.
    Repeated rows are packed each. An empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches):
        packer = _Packer(ByteTokenizer(definition.value), window, end_id)
        base = TaskContext.get().partitionId() << 40
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def rows(pieces):
            columns = list(zip(*pieces))
            columns[5] = [base + s for s in columns[5]]
            types = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        id_arrow = pa.int64()
        for batch in batches:
            id_arrow = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                packer.add(doc_id.as_py(), text.as_py().decode("utf-8", "replace"))
                if packer.waiting >= _STRETCH and (pieces := packer.pack(last=False)):
                    yield rows(pieces)
        if pieces := packer.pack(last=True):
            yield rows(pieces)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return texts(documents).mapInArrow(pack, schema)
