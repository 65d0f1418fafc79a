"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it. Rules cost different amounts of time
and reject different shares, so :func:`order_rules` times them on a sample and
puts first those that reject most per second; the others then see fewer
documents. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm.tables import texts

SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))


class Measures:
    """Measures of one text, each computed when first asked for.

    Words are runs of characters other than ASCII white space, which is what
    ``bytes.split`` gives for UTF-8.
    """

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def _numbers(self) -> dict[bytes, int]:
        """A number for each different word."""
        return {w: i for i, w in enumerate(set(self.words))}

    @property
    def n_distinct(self) -> int:
        """Different words."""
        return len(self._numbers)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines with a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that the text has twice or more."""
        if self.n_words < 4:
            return 0
        base = self.n_distinct
        ids = np.fromiter(map(self._numbers.__getitem__, self.words), np.int64, self.n_words)
        key = ids[:-2] * base + ids[1:-1]
        if base >= 1 << 21:  # three numbers would not fit one
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + ids[2:]
        ordered = np.sort(key)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            return 0
        covered = np.zeros(len(ids), bool)
        first = np.flatnonzero(np.isin(key, again))
        for k in range(3):
            covered[first + k] = True
        return int(covered.sum())

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among ASCII letters."""
        size = len(self.text)
        letters = size - len(self.text.translate(None, _LETTERS))
        return (size - len(self.text.translate(None, _UPPER))) / letters if letters else 0.0


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


#: A text that fails one of these is rejected whatever the others say.
BASE_RULES = (
    Rule("few words", lambda m: m.n_words < 50),
    Rule("repeated passages", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = BASE_RULES + (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
    Rule("capitals", lambda m: m.upper_share > 0.5),
    Rule("word length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
)


def order_rules(sample: Iterable[bytes], rules: Sequence[Rule] = RULES) -> list[Rule]:
    """``rules`` by falling rejections per second on the sample's texts; ties keep their order."""
    sample, worth = list(sample), {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Measures(text)) for text in sample)
        worth[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def filter_quality(documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 200) -> DataFrame:
    """``doc_id`` and ``kept`` for each row of ``documents`` (doc_id, text), with the measures behind it.

    ``base_failed`` tells texts that fail a base rule. The measures n_words,
    word_chars, n_symbols, n_dup_lines and n_repeat_words are those of the
    whole text; null is an empty text, which has no words and is rejected.
    Repeated rows each get their own. ``sample_rows`` texts are
    read to order the rules.
    """
    sample = [bytes(r["text"]) for r in texts(documents).limit(sample_rows).collect()]
    ordered = order_rules(sample, rules)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                m = Measures(text.as_py())
                kept = not any(rule.rejects(m) for rule in ordered)
                failed = not kept and any(rule.rejects(m) for rule in BASE_RULES)
                rows.append([getattr(m, n) for n in names] + [failed, kept])
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", *names, "base_failed", "kept"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean"
    return texts(documents).mapInArrow(judge, schema)
