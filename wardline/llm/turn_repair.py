"""Repair the turn structure of conversations with the cheapest edits.

A chat model learns from conversations that start with at most one system turn
and then alternate between user and assistant. Logged conversations lose,
repeat and mislabel turns. :func:`find_faults` marks what is wrong with each
turn and :func:`repair_turns` finds the cheapest edits that give the right order:

* ``K`` keep a turn (0, or 5 when its text is cut off),
* ``R`` keep it as user or assistant (1 more than keeping it),
* ``D`` delete it (2; blank and repeated turns must go),
* ``I`` insert an empty user or assistant turn (5).

Edits are paths through a lattice: a node is a number of turns read and the role
written last. Its cheapest paths are found by auction: every node has a price, a
path grows from the start along arcs whose cost equals the fall in price, and
where no such arc is left the node's price rises and the path shrinks. Prices of
later turns are settled first, so work grows in line with the turns. At the end
every cheapest path runs along tight arcs only, and the first of them in the
alphabet is traced.

Long conversations are cut into blocks that are solved apart, for each role before
and after; the blocks then form a lattice of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import stored
from wardline.operators.sequencing import sequence_within

#: Turns solved at once.
BLOCK = 1024
#: Lattice layers whose prices are settled together.
LAYERS = 8
NEVER = 1 << 60
_WAYS = "array<struct<entry: int, exit: int, cost: bigint, edits: string>>"
_STEPS = "array<struct<position: bigint, role: string>>"
#: What was written last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after writing a turn with this role initial; other initials are out of order.
AFTER = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn's ``position`` in its conversation and its ``fault``.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``,
    nulls first; equal numbers by role and text. A null role or text counts as one space. The first fault
    that applies is given: ``blank`` (no visible character), ``duplicate`` (role and
    text were seen earlier in the conversation) or ``truncated`` (the last visible
    character ends no sentence); else null. ``previous_role`` is that of the turn before. Null conversation ids
    form one conversation. A conversation of any length is spread over many tasks.
    """
    plain = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]
    placed = sequence_within(
        plain, ["conv_id"], order, seq="position", lag={"previous_role": "role"}, materialise_input=False
    )
    same = ["conv_id", "role", F.sha2("text", 256).alias("_text")]
    first = placed.groupBy(*same).agg(F.min("position").alias("_first")).select(F.col("conv_id").alias("_conv"), "_first")
    # Every pair of conversation and position is there once, so no text or conversation is hot in this join.
    joined = placed.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_first")), "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return joined.withColumn("fault", fault).drop("_conv", "_first")


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """Per conversation the ``cost`` and the ``audit`` (the edits' letters), from :func:`find_faults`.

    ``steps`` lists the turns to write: their roles (null: the turn's own) and the positions of the turns that
    they come from (null: inserted). Of equally cheap edits, the first in the alphabet are taken.
    """
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), "x")
        .when(F.col("fault") == "truncated", F.translate(kind, "sua-", "SUA_"))
        .otherwise(kind)
    )
    block = F.floor((F.col("position") - 1) / BLOCK)
    coded = F.array_sort(F.collect_list(F.struct("position", code.alias("code"))))
    blocks = faults.groupBy("conv_id", block.alias("block")).agg(F.array_join(coded.getField("code"), "").alias("codes"))
    conv_id = f"conv_id {faults.schema['conv_id'].dataType.simpleString()}"
    solved = blocks.mapInArrow(_solve_blocks, f"{conv_id}, block bigint, ways {_WAYS}")
    ordered = F.array_sort(F.collect_list(F.struct("block", "ways")))
    chains = solved.groupBy("conv_id").agg(ordered.getField("ways").alias("blocks"))
    return chains.mapInArrow(_solve_chains, f"{conv_id}, cost bigint, audit string, steps {_STEPS}")


def repair_turns(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns as (conv_id, turn, role, text), numbered from 0; inserted turns have empty texts."""
    steps = edits.select(F.col("conv_id").alias("_conv"), F.posexplode("steps").alias("turn", "step"))
    source = faults.select("conv_id", "position", F.col("role").alias("_role"), "text")
    match = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("step.position"))
    return steps.join(source, match, "left").select(
        F.col("_conv").alias("conv_id"),
        "turn",
        F.coalesce("step.role", "_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, one row per id in ``conversations``.

    ``gaps`` counts the turn numbers missing between a conversation's first and last, ``illegal`` the neighbours
    whose roles may not follow each other. The digest is the SHA-256 of the repaired ``role:text`` lines.
    Conversations without turns have zeros, an empty audit and the digest of an empty text.
    """
    faults = stored(find_faults(turns), "turn-faults")
    pair = F.concat(F.substring("previous_role", 1, 1), F.substring("role", 1, 1))
    counts = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).cast("long").alias("_span"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(F.col("previous_role").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )
    numbers = faults.select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count("turn").alias("_turns"))
    edits = stored(cheapest_edits(faults), "turn-edits")
    line = F.concat_ws(":", "role", "text")
    lines = F.array_sort(F.collect_list(F.struct("turn", line.alias("line")))).getField("line")
    digests = repair_turns(faults, edits).groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    report = conversations.select("conv_id").distinct()
    for part in (counts, numbers, edits.drop("steps"), digests):
        part = part.withColumnRenamed("conv_id", "_conv")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    zero = F.lit(0).cast("long")
    return report.select(
        "conv_id",
        F.coalesce(F.col("_span") - F.col("_turns"), zero).alias("gaps"),
        *(F.coalesce(name, zero).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


# A lattice is a list of layers; layer[state] lists arcs (label, cost, layers forward, next state), by label.


def _insertions(state: int) -> list[tuple]:
    """The arc of an inserted turn: the only role that may follow."""
    return [("I", 5, 0, AFTER[state, "a" if state == USER else "u"])]


def _block_lattice(codes: str) -> list[list[list[tuple]]]:
    """The edits of a block of turns; inserted turns come before a turn."""
    layers = []
    for code in codes:
        extra = 5 if code in "SUA_" else 0
        layer = []
        for state in STATES:
            arcs = [("D", 2, 1, state), *_insertions(state)]
            if code != "x":
                if (state, code.lower()) in AFTER:
                    arcs.append(("K", extra, 1, AFTER[state, code.lower()]))
                arcs.append(("R", extra + 1, 1, arcs[1][3]))
            layer.append(arcs)
        layers.append(layer)
    return layers


def _settle(layers: list, ends: list[int]) -> list[list[int]]:
    """Prices by which the cheapest way from each state of the first layer to the end costs what its price says.

    ``ends`` are the prices after the last layer; NEVER marks nodes without a way out.
    """
    prices = [[NEVER] * 4 for _ in layers] + [ends]
    for stop in range(len(layers), 0, -LAYERS):
        start = max(0, stop - LAYERS)
        # No cost is negative, so the least price ahead is a fair first price.
        low = min(prices[stop])
        for i in reversed(range(start, stop)):
            for _ in STATES:  # a way out may pass several nodes of one layer
                prices[i] = [
                    low if any(prices[i + forward][q] < NEVER for _, _, forward, q in arcs) else NEVER for arcs in layers[i]
                ]
        for state in STATES:
            if prices[start][state] < NEVER:
                _auction(layers, prices, (start, state), stop)
    return prices


def _auction(layers: list, prices: list, origin: tuple[int, int], stop: int) -> None:
    """Grow a path from ``origin`` to the settled layer ``stop``, raising the price where it can't go on."""
    path = [origin]
    while path[-1][0] < stop:
        i, state = path[-1]
        offer, ahead, target = min((cost + prices[i + forward][q], i + forward, q) for _, cost, forward, q in layers[i][state])
        if prices[i][state] < offer:
            prices[i][state] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append((ahead, target))


def _trace(layers: list, prices: list, state: int) -> tuple[str, int]:
    """Labels of the alphabet's first cheapest path from ``state`` in the first layer, and the state it ends in."""
    path, dead = [((0, state), iter(layers[0][state]), "")], set()
    while path[-1][0][0] < len(layers):
        (i, q), arcs, _ = path[-1]
        for label, cost, forward, target in arcs:
            ahead = (i + forward, target)
            price = prices[ahead[0]][target]
            if ahead not in dead and price < NEVER and prices[i][q] == cost + price:
                path.append((ahead, iter(layers[ahead[0]][target] if ahead[0] < len(layers) else ()), label))
                break
        else:
            dead.add((i, q))
            path.pop()
    return "".join(label for _, _, label in path), path[-1][0][1]


def _block_ways(codes: str, first: bool) -> list[dict]:
    """A block's cheapest edits for each pair of states before and after it."""
    layers = _block_lattice(codes)
    ways = []
    for end in STATES:
        prices = _settle(layers, [0 if q == end else NEVER for q in STATES])
        for entry in STATES[:1] if first else STATES:
            if prices[0][entry] < NEVER:
                edits = _trace(layers, prices, entry)[0]
                ways.append({"entry": entry, "exit": end, "cost": prices[0][entry], "edits": edits})
    return ways


def _chain(blocks: list[list[dict]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from its blocks' ways; turns may be inserted at its end."""
    layers = []
    for ways in blocks:
        ways = sorted(ways, key=lambda way: way["edits"])
        layers.append([[(w["edits"], w["cost"], 1, w["exit"]) for w in ways if w["entry"] == q] for q in STATES])
    layers.append([[("", 0, 1, q)] * (q in (NOTHING, ASSISTANT)) + _insertions(q) for q in STATES])
    prices = _settle(layers, [0] * 4)
    return prices[0][NOTHING], _trace(layers, prices, NOTHING)[0]


def _steps(audit: str) -> list[dict]:
    """Position and new role of each turn that the edits write, null where inserted or kept."""
    steps, position, role = [], 0, "user"
    system = (len(audit) - audit.count("D")) % 2
    for edit in audit:
        position += edit != "I"
        if edit == "D":
            continue
        steps.append({"position": None if edit == "I" else position, "role": None if edit == "K" else role})
        if len(steps) > system:
            role = "assistant" if role == "user" else "user"
    return steps


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    way = pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    known: dict = {}
    for batch in batches:
        ways = []
        for block, codes in zip(batch["block"].to_pylist(), batch["codes"].to_pylist()):
            key = codes, block == 0
            if key not in known:
                if len(known) > 20_000:
                    known.clear()
                known[key] = _block_ways(*key)
            ways.append(known[key])
        columns = [batch["conv_id"], batch["block"], pa.array(ways, pa.list_(way))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "ways"])


def _solve_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    step = pa.struct([("position", pa.int64()), ("role", pa.string())])
    for batch in batches:
        solved = [_chain(blocks) for blocks in batch["blocks"].to_pylist()]
        costs = pa.array([cost for cost, _ in solved], pa.int64())
        audits = pa.array([audit for _, audit in solved], pa.string())
        steps = pa.array([_steps(audit) for _, audit in solved], pa.list_(step))
        yield pa.RecordBatch.from_arrays([batch["conv_id"], costs, audits, steps], ["conv_id", "cost", "audit", "steps"])
