"""Repaired conversations against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import Counter

import pytest
from pyspark.sql import Row

from wardline.llm import turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, source string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _faults(rows):
    seen, faults = set(), []
    for row in rows:
        visible = row.text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (row.role, row.text) in seen else None
        faults.append(fault or (None if visible[-1] in ".!?" else "truncated"))
        seen.add((row.role, row.text))
    return faults


def _cheapest(rows):
    """The cheapest edits, found by searching in order of cost and then of the edits' letters."""
    faults = _faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, written = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(written)
        if (i, last) in done:
            continue
        done.add((i, last))
        options = [("I", 5, i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            queue_delete = (cost + 2, audit + "D", i + 1, last, written)
            heapq.heappush(queue, queue_delete)
            if faults[i] in (None, "truncated"):
                extra = 5 if faults[i] else 0
                options.append(("K", extra, i + 1, rows[i].role, rows[i].text))
                options += [("R", extra + 1, i + 1, role, rows[i].text) for role in ("user", "assistant")]
        for letter, price, ahead, role, text in options:
            if (last, role[:1]) in FOLLOWS:
                heapq.heappush(queue, (cost + price, audit + letter, ahead, role[:1], (*written, (role, text))))


def _conversation(rng, conv_id, length):
    texts = ["Yes.", "No!", "Why", " ", "", "Well, then", "Go on. \n", "é?", "x" * 3000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [Row(conv_id, turn, rng.choice(roles), rng.choice(texts) or f"{turn}.", "web") for turn in range(length)]


@pytest.mark.parametrize("block", [1024, 3])
def test_edits_equal_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    rows = [r for c in range(60) for r in _conversation(rng, c, rng.randrange(1, 14))]
    faults = turn_repair.find_faults(spark.createDataFrame(rows, TURNS)).persist()
    edits = turn_repair.cheapest_edits(faults).persist()
    found = {r.conv_id: (r.cost, r.audit) for r in edits.collect()}
    written = {}
    for r in turn_repair.repair_turns(faults, edits).orderBy("conv_id", "turn").collect():
        written.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv_id in range(60):
        turns = [Row("role", "text")(r[2], r[3]) for r in rows if r[0] == conv_id]
        cost, audit, expected = _cheapest(turns)
        assert found[conv_id] == (cost, audit)
        assert written.get(conv_id, []) == expected


def test_a_long_conversation_keeps_its_good_turns(spark):
    rows = [Row(1, t, "assistant" if t % 2 else "user", f"{t}.", None) for t in range(5000)]
    edits = turn_repair.cheapest_edits(turn_repair.find_faults(spark.createDataFrame(rows, TURNS))).first()
    assert (edits.cost, Counter(edits.audit)) == (0, {"K": 5000})


def test_odd_rows_have_defined_results(spark):
    rows = [
        Row(None, None, None, None, None),
        Row(None, None, "user", "Hi.", None),
        Row(2, 4, "user", "Hi.", None),
        Row(2, 4, "user", "Hi.", None),
        Row(2, 7, "assistant", "Hello.", None),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(None,), (2,), (3,)], "conv_id bigint")
    report = {r.conv_id: r for r in turn_repair.repair_report(turns, ids).collect()}
    assert (report[2].gaps, report[2].duplicate, report[2].illegal, report[2].audit) == (2, 1, 1, "KDK")
    assert (report[None].gaps, report[None].blank, report[None].cost, report[None].audit) == (0, 1, 4, "DD")
    assert (report[3].cost, report[3].audit) == (0, "")
    assert turn_repair.repair_report(turns.limit(0), ids.limit(0)).count() == 0
