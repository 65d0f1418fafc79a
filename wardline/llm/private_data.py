"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Rules find the usual spellings. A character tagger (:mod:`wardline.llm.span_tagger`) learns from the spans that the
rules found in the corpus, each shown also in spellings that they miss, such as ``name [at] host [dot] org`` or a phone number without
its country code, and among ordinary numbers such as dates and amounts. It reads overlapping windows of every text; what it finds is
settled over the whole text and added to the rules' spans.

Each kind of span holds a digit or an at-sign, spelled as ``@`` or in brackets, so only windows with one are read.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.span_tagger import WINDOW, SpanTagger, encode, tag_characters

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats keep the time in line with the text's length.
_RULES = {
    IP: re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])++"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"@|[(\[{] ?(?:at|AT) ?[)\]}]"
_CLUE = re.compile(f"[0-9]|{_AT}")
_ADDRESS = re.compile(rf"[A-Za-z0-9] ?(?:{_AT}).*(?:\.|dot|DOT)", re.DOTALL)
#: Characters kept to each side of a clue for training.
_AROUND = WINDOW + WINDOW // 2
_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("learned", pa.bool_())]))


def find_private_data(documents: DataFrame, examples: int = 2000, steps: int = 500) -> DataFrame:
    """Each document's ``spans`` of personal data, by start and kind, as (kind, start, end, learned).

    ``documents`` has doc_id and text; other columns are left out and rows may share ids. Positions count code points; ends are
    exclusive. ``learned`` tells the tagger's spans from the rules'; they overlap none of these. The tagger is trained on at most ``examples``
    different passages with a rule's span, in ``steps`` steps. Without any span found by a rule, nothing is learned.
    Null and empty texts have no spans.
    """
    tagger = train_tagger(documents, examples, steps)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(len(batch))]
            clued = []
            for i, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                if _CLUE.search(text):
                    found[i] = rule_spans(text)
                    clued.append((text, found[i]))
            added = iter(_learned_spans(tagger, clued))
            rows = []
            for i, text in enumerate(batch["text"]):
                more = next(added) if _CLUE.search(text.as_py() or "") else []
                spans = sorted([(*span, False) for span in found[i]] + [(*span, True) for span in more], key=lambda s: (s[0], s[2]))
                rows.append([dict(zip(("start", "end", "kind", "learned"), span)) for span in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, _FOUND)], ["doc_id", "spans"])

    doc_id = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"
    spans = documents.select("doc_id", "text").mapInArrow(
        find, f"{doc_id}, spans array<struct<start: bigint, end: bigint, kind: int, learned: boolean>>"
    )
    names = F.array(*map(F.lit, KINDS))
    named = F.transform("spans", lambda s: F.struct(names[s.kind].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s.learned.alias("learned")))
    return spans.select("doc_id", named.alias("spans"))


def private_data_report(found: DataFrame) -> DataFrame:
    """Per document the number of spans of each kind that rules found, a digest of them, and all spans as ``kind:start:end``."""
    ruled = F.filter("spans", lambda s: ~s.learned)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the rules find, kind by kind; matches that fail their kind's test are dropped."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            spans.append((start, host.end(), EMAIL))
            done = host.end()
        at = text.find("@", host.end() if host else at + 1)
    for kind, rule in _RULES.items():
        spans += [(m.start(), m.end(), kind) for m in rule.finditer(text) if _passes(kind, m.group())]
    return spans


def _passes(kind: int, text: str) -> bool:
    """Whether a span's digits and signs fit its kind; spans of the tagger must pass too."""
    if kind == EMAIL:
        return bool(_ADDRESS.search(text))
    if kind == IP:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in parts)
    digits = [ord(c) - 48 for c in text if "0" <= c <= "9"]
    if kind == PHONE:
        return 10 <= len(digits) <= 15
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def train_tagger(documents: DataFrame, examples: int = 2000, steps: int = 500) -> SpanTagger | None:
    """A tagger fitted to the spans that rules find in ``documents``; None when they find none.

    The sample is fixed by the texts alone, whatever their order, and holds no passage twice.
    """

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for text in batch["text"] for p in _passages(text.as_py() or "") if rule_spans(p)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["passage"])

    sample = documents.select("text").mapInArrow(passages, "passage string").distinct()
    chosen = sample.orderBy(F.xxhash64("passage"), "passage").limit(examples).collect()
    if not chosen:
        return None
    # Passages without a rule's span may hold data that the rules miss, so none is taken for clean.
    labelled = [(row.passage, rule_spans(row.passage)) for row in chosen]
    pool = [(kind, text[start:end]) for text, spans in labelled for start, end, kind in spans]
    rng = random.Random(11)
    lessons = [_lesson(*rng.choice(labelled), pool, rng) for _ in range(4 * examples)]
    tagger = SpanTagger(len(KINDS))
    tagger.fit(np.array([encode(text) for text, _ in lessons]), np.array([tag_characters(spans) for _, spans in lessons]), steps)
    return tagger


def _passages(text: str) -> Iterator[str]:
    """Passages around the clues in a text, none of which overlaps another by much."""
    clue = _CLUE.search(text)
    while clue:
        yield text[max(0, clue.start() - _AROUND) : clue.start() + _AROUND]
        clue = _CLUE.search(text, clue.start() + _AROUND)


def _lesson(text: str, spans: list, pool: list, rng: random.Random) -> tuple[str, list]:
    """A window of a passage and its spans, most of them spelled anew.

    Ordinary numbers and spans from ``pool``, as (kind, text), are strewn in.
    """
    pieces, labels, length, done = [], [], 0, 0

    def add(piece: str, kind: int | None = None) -> None:
        nonlocal length
        if kind is not None:
            labels.append((length, length + len(piece), kind))
        pieces.append(piece)
        length += len(piece)

    for start, end, kind in [*sorted(spans), (len(text), len(text), None)]:
        if start < done:
            continue
        between = text[done:start]
        if rng.random() < 0.5 and " " in between:
            gap = rng.choice([m.start() for m in re.finditer(" ", between)]) + 1
            add(between[:gap])
            if rng.random() < 0.6:
                add(_ordinary_number(rng))
            else:
                other, value = rng.choice(pool)
                add(_respelled(other, value, rng), other)
            between = rng.choice([" ", " ", ", ", ". "]) + between[gap:]
        add(between)
        if kind is not None:
            add(_respelled(kind, text[start:end], rng) if rng.random() < 0.7 else text[start:end], kind)
        done = end
    text = "".join(pieces)
    focus = rng.choice(labels)[0] if labels else rng.randrange(max(1, length))
    first = max(0, min(focus - rng.randrange(WINDOW - 20), length - WINDOW))
    window = text[first : first + WINDOW]
    return window, [(a - first, b - first, kind) for a, b, kind in labels if b > first and a < first + len(window)]


def _respelled(kind: int, text: str, rng: random.Random) -> str:
    """A span as people write it to be read by people only, or without care."""
    digits = re.sub("[^0-9]", "", text)
    if kind == EMAIL:
        name, host = text.split("@")
        at = rng.choice(["@", " @ ", "(at)", " (at) ", "[at]", " [at] ", " {at} "])
        dot = rng.choice([".", ".", " . ", "(dot)", " (dot) ", "[dot]", " [dot] ", " dot "])
        name = rng.choice([name, name.rstrip("0123456789."), name.replace(".", "_")]) or name
        if rng.random() < 0.6:
            label = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 12)))
            host = f"{label}.{rng.choice(['com', 'org', 'net', 'edu', 'de', 'fr', 'es', 'co.uk', 'info', 'io'])}"
        return name + at + host.replace(".", dot)
    if kind == IP:
        return text.replace(".", rng.choice(["[.]", "(.)", " . ", "[dot]", "{.}"]))
    if kind == CARD:
        return rng.choice([".", "/", "_", "  ", " - ", "\t"]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    form = rng.choice(["({}) {}-{}", "({}) {} {}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "{}/{}-{}", "1-{}-{}-{}", "001 {} {} {}", "({}){}-{}"])
    return form.format(area, first, last)


def _ordinary_number(rng: random.Random) -> str:
    """A number that is no personal data: a date, a time, an amount, a version, a code."""
    n = rng.randrange
    return rng.choice(
        [
            f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}",
            f"{n(1, 29)}.{n(1, 13)}.{n(1900, 2100)}",
            f"{n(1, 13)}/{n(1, 29)}/{n(1900, 2100)}",
            f"{n(24)}:{n(60):02}:{n(60):02}",
            f"{n(1900, 2100)}-{n(1900, 2100)}",
            f"{n(1, 999)},{n(1000):03},{n(1000):03}.{n(100):02}",
            f"{n(100)}.{n(1000)}%",
            f"v{n(20)}.{n(20)}.{n(20)}",
            f"978-{n(10)}-{n(10, 100)}-{n(100000, 1000000)}-{n(10)}",
            f"({n(1, 100)})",
            f"@{n(1, 100)}",
            str(n(10 ** n(1, 20))),
            f"{n(1 << 63):x}",
            f"{n(1000)} {n(1000)}",
            f"{n(100)} x {n(100)} x {n(100)}",
        ]
    )


def _learned_spans(tagger: SpanTagger | None, texts: list[tuple[str, list]]) -> Iterator[list]:
    """For each text, the tagger's spans that overlap none of the given ones."""
    if tagger is None:
        yield from ([] for _ in texts)
        return
    step = WINDOW // 2
    places = []
    for i, (text, _) in enumerate(texts):
        near = {clue.start() // step for clue in _CLUE.finditer(text)}
        places += [(i, k * step) for k in sorted(near | {k - 1 for k in near if k})]
    candidates: list[list] = [[] for _ in texts]
    for at in range(0, len(places), 512):
        batch = places[at : at + 512]
        windows = np.array([encode(texts[i][0][first : first + WINDOW]) for i, first in batch])
        for (i, first), spans in zip(batch, tagger.decode(windows)):
            text = texts[i][0]
            for start, end, kind, certainty in spans:
                start, end = start + first, min(end + first, len(text))
                # A span that the window cuts is whole in the next one or the one before.
                cut = (start == first > 0 and not text[start - 1].isspace()) or (
                    end == first + WINDOW < len(text) and not text[end].isspace()
                )
                if not cut and start < end and _passes(kind, text[start:end]):
                    candidates[i].append((start, end, kind, certainty))
    for (_, known), found in zip(texts, candidates):
        yield _settle(found, known)


def _settle(candidates: list, known: list) -> list[tuple[int, int, int]]:
    """The spans that together are most certain, of those that neither overlap each other nor a known one."""
    taken = sorted((start, end) for start, end, _ in known)
    reach = np.maximum.accumulate([end for _, end in taken]).tolist() if taken else []
    starts = [start for start, _ in taken]

    def free(start: int, end: int) -> bool:
        before = bisect_right(starts, end - 1)
        return not before or reach[before - 1] <= start

    spans = sorted({s for s in candidates if free(s[0], s[1])}, key=lambda s: (s[1], s[0], s[2], s[3]))
    ends = [span[1] for span in spans]
    best: list[tuple[float, int, tuple]] = [(0.0, -1, ())]
    for i, (start, end, kind, certainty) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        value = best[before][0] + certainty * (end - start)
        best.append((value, before, (start, end, kind)) if value > best[-1][0] else (best[-1][0], i, ()))
    chosen, i = [], len(spans)
    while i > 0:
        _, before, span = best[i]
        if span:
            chosen.append(span)
        i = before
    return chosen[::-1]
