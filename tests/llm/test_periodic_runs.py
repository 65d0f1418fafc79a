"""Periodic runs against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from wardline.llm import periodic_runs


def _longest_lyndon_word(text):
    """Length of the longest prefix that is smaller than all its proper suffixes."""
    return max(n for n in range(1, len(text) + 1) if all(text[:n] < text[k:n] for k in range(1, n)))


def _runs(words, min_periods=4):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            run = words[start : stop + period]
            smallest = all(any(a != b for a, b in zip(run, run[q:])) for q in range(1, period))
            if len(run) >= max(6, min_periods * period) and smallest:
                found.append((start, len(run), period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_lyndon_words_equal_their_definition():
    rng = random.Random(5)
    for _ in range(300):
        text = [rng.randrange(3) for _ in range(rng.randrange(1, 20))]
        assert periodic_runs.lyndon_lengths(text) == [_longest_lyndon_word(text[i:]) for i in range(len(text))]


def test_runs_equal_a_search_of_every_period(spark):
    rng = random.Random(6)
    rows = []
    for doc_id in range(300):
        words = [rng.choice("abcdé") for _ in range(rng.randrange(30))]
        loop = [rng.choice("abß") for _ in range(rng.randrange(1, 6))]
        rows.append((doc_id, "\t".join(words + loop * rng.randrange(9) + words), "web"))
    rows.append((300, " ".join(f"w{i % 7000}" for i in range(40_000)), "web"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    for doc_id, text, _ in rows:
        words = text.split()
        runs = _runs(words) if doc_id < 300 else [(0, 40_000, 7000)]
        assert [tuple(run) for run in found[doc_id].runs] == runs
        assert found[doc_id].collapsed == _collapsed(words, runs)


def test_odd_rows_have_defined_results(spark):
    rows = [(None, None), (1, ""), (1, " \n"), (2, "a b " * 4), (2, "a b " * 4), (3, "no loop here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    report = periodic_runs.run_report(periodic_runs.collapse_runs(docs))
    found = sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in report.collect())
    nothing = (0, None, None, None, None)
    assert found == [(0, *nothing), (1, *nothing), (1, *nothing), (2, 1, 0, 8, 2, 4000), (2, 1, 0, 8, 2, 4000), (3, *nothing)]
    assert periodic_runs.run_report(periodic_runs.collapse_runs(docs.limit(0))).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs, min_periods=2)
