"""Personal data in texts. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from wardline.llm import private_data, span_tagger

WORDS = "the of stone river and open was green to letter house from night over".split()


def _plain_rules(text):
    """The rules as plain patterns, without care for speed."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            fits = (
                True,
                all(int(part) < 256 for part in re.findall("[0-9]+", m.group())),
                14 <= len(digits) <= 19 and luhn % 10 == 0,
                10 <= len(digits) <= 15,
            )
            if fits[kind]:
                found.append((m.start(), m.end(), kind))
    return found


def test_rules_equal_plain_patterns():
    rng = random.Random(3)
    found = 0
    for _ in range(30_000):
        text = "".join(rng.choices(["a", "b.", "@", "@a.b", "1", "25", ".", "+1", " ", "-", "(", "4539148803436467", "é"], k=rng.randrange(14)))
        spans = private_data.rule_spans(text)
        assert spans == _plain_rules(text), text
        found += len(spans)
    assert found > 5_000


def test_rules_take_time_in_line_with_the_text():
    for text in ("1" * 2_000_000, "a." * 1_000_000, "a@" * 1_000_000, "+1" + " " * 2_000_000, "1." * 1_000_000):
        private_data.rule_spans(text)


def test_slopes_equal_measured_ones(monkeypatch):
    tagger = span_tagger.SpanTagger(2, hidden=3, embedding=4)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 97, (8, 2))
    tags = np.array([span_tagger.tag_characters([(1, 3, 0), (3, 6, 1)], 8), span_tagger.tag_characters([(-2, 3, 1)], 8)]).T

    def loss():
        scores = tagger._scores(symbols)[0]
        follow = np.where(tagger.allowed > 0, tagger.weights["follow"], -1e9)
        total = 0.0
        for n in range(2):
            ways = scores[0, n]
            for t in range(1, 8):
                ways = np.logaddexp.reduce(ways[:, None] + follow, 0) + scores[t, n]
            right = sum(scores[t, n, tags[t, n]] for t in range(8)) + sum(follow[a, b] for a, b in zip(tags[:, n], tags[1:, n]))
            total += np.logaddexp.reduce(ways) - right
        return total / 2

    slopes = tagger._slopes(symbols, tags)
    for name, weights in tagger.weights.items():
        place = (symbols[0, 0], 1) if name == "symbols" else tuple(rng.integers(size) for size in weights.shape)
        before = weights[place]
        around = []
        for change in (1e-5, -1e-5):
            weights[place] = before + change
            around.append(loss())
        weights[place] = before
        assert (around[0] - around[1]) / 2e-5 == pytest.approx(slopes[name][place], abs=1e-6)


def _prose(rng, n=30):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    values = [
        lambda: f"{rng.choice(WORDS)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: "4539 1488 0343 6467",
        lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10_000):04}",
    ]
    rows = [(i, f"{_prose(rng)} {values[i % 4]()} {_prose(rng)}", "web") for i in range(240)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, spans string").persist()


def test_the_tagger_finds_held_out_spellings_and_no_ordinary_numbers(spark, corpus):
    rng = random.Random(8)
    hidden = ["ann.lee [at] example [dot] org", "212-555-0188", "10[.]0[.]3[.]17", "4539/1488/0343/6467", "(415) 555-0133", "bob(at)host.example.com"]
    ordinary = ["2024-03-01", "12:30:11", "1,299.00", "v1.2.3", "1999-2003", "2003345"]
    texts = [f"{_prose(rng)} {value} {_prose(rng)}" for value in (hidden + ordinary) * 5]
    held_out = spark.createDataFrame([(1000 + i, text, "") for i, text in enumerate(texts)], corpus.schema)
    found = {r.doc_id: r.spans for r in private_data.find_private_data(corpus.union(held_out)).collect()}
    caught = marked = 0
    for i, text in enumerate(texts):
        spans = [text[s.start : s.end] for s in found[1000 + i] if s.learned]
        value = (hidden + ordinary)[i % 12]
        caught += value in hidden and value in spans
        marked += value in ordinary and bool(spans)
    assert caught >= 27 and marked <= 1
    for doc_id, text, _ in corpus.collect():
        assert [(s.start, s.end) for s in found[doc_id] if not s.learned] == sorted(s[:2] for s in private_data.rule_spans(text))


def test_odd_rows_have_defined_results(spark):
    rows = [(None, None), (1, ""), (1, "no data here"), (2, "room 12"), (2, "room 12")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    report = private_data.private_data_report(private_data.find_private_data(docs))
    assert sorted((r.doc_id or 0, r.n_email, r.n_phone, r.spans) for r in report.collect()) == [
        (i, 0, 0, "") for i in (0, 1, 1, 2, 2)
    ]
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_the_report_counts_and_lists_spans(spark):
    found = spark.sql(
        "SELECT 1L AS doc_id, array(named_struct('kind', 'ip', 'start', 3L, 'end', 10L, 'learned', false),"
        " named_struct('kind', 'card', 'start', 12L, 'end', 30L, 'learned', true)) AS spans"
    )
    row = private_data.private_data_report(found).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (0, 1, 0, 0)
    assert row.base_sha256 == hashlib.sha256(b"ip:3:10").hexdigest() and row.spans == "ip:3:10,card:12:30"


def test_overlapping_findings_are_settled_over_the_whole_text():
    candidates = [(0, 10, 0, 0.9), (5, 30, 1, 0.9), (28, 40, 2, 0.9), (50, 60, 3, 0.5), (50, 60, 3, 0.8), (70, 80, 3, 0.9)]
    assert private_data._settle(candidates, [(75, 90, 2)]) == [(5, 30, 1), (50, 60, 3)]
