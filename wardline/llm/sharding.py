"""Shards of near-equal size from a k-d tree over document metadata.

A node of the tree is a set of rows that is to fill a number of shards. It is
split at the weighted quantile of its widest metadata dimension that gives
each half its part of the bytes, until every leaf is one shard. Rows that are
close in the metadata therefore share shards, and shards have equal sizes.

The quantiles are found by distributed histograms: one pass finds the
coordinate at which the cut falls, a second pass splits the rows at that
coordinate by a hash of their id, so one value that holds most rows (a large
source) is split as well as any other. Only the tree, one entry per shard,
comes to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import stored

#: Coordinates and tie hashes are whole numbers from 0 to BINS - 1.
BINS = 8192


def category_coordinate(value: Column) -> Column:
    """A coordinate for a text category: equal values share it, null is 0."""
    return F.when(value.isNull(), 0.0).otherwise(F.pmod(F.xxhash64(value), F.lit(BINS)).cast("double"))


def kd_shards(
    rows: DataFrame,
    *,
    row_id: str,
    size: str,
    dimensions: Mapping[str, Column],
    num_shards: int | None = None,
    target_size: int | None = None,
    part_rows: int = 1_000_000,
) -> DataFrame:
    """Deal ``rows`` into shards of near-equal total ``size``.

    Give ``num_shards`` or ``target_size`` (the size a leaf may reach; at least
    one shard). ``dimensions`` are numeric expressions over ``rows``; each is
    scaled to its own range, null and NaN count as its lowest value. Returns the input
    columns with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0
    within the shard, in an order that ``row_id`` fixes; about ``part_rows`` rows are numbered in one task). Null sizes count as 0. Rows with equal
    ids stay separate rows but cannot be split from each other. An empty input
    gives an empty result; an input column called ``shard`` or ``slot`` is replaced.
    """
    names = [f"_kd_{i}" for i in range(len(dimensions))]
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    raw = rows.select(
        *kept,
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_kd_size"),
        F.pmod(F.xxhash64(F.col(row_id)), F.lit(BINS)).cast("int").alias("_kd_tie"),
        *(F.nanvl(d.cast("double"), F.lit(None).cast("double")).alias(n) for n, d in zip(names, dimensions.values())),
    )
    raw = stored(raw, "shard-rows")
    ends = raw.agg(
        F.sum("_kd_size").alias("total"),
        F.count(F.lit(1)).alias("rows"),
        *(f(n).alias(f"{p}{n}") for n in names for p, f in (("lo", F.min), ("hi", F.max))),
    ).first()
    if num_shards is None:
        num_shards = max(1, -(-(ends["total"] or 0) // target_size))

    def scaled(n: str) -> Column:
        lo, hi = ends[f"lo{n}"], ends[f"hi{n}"]
        if lo is None or not hi > lo:
            return F.lit(0)
        return F.coalesce(F.floor((F.col(n) - lo) * ((BINS - 1) / (hi - lo))), F.lit(0)).cast("int")

    placed = raw.select(*kept, "_kd_size", "_kd_tie", F.array(*map(scaled, names)).alias("_kd_at"), F.lit(0).alias("_kd_node"))
    nodes = [(0, num_shards)]  # of each node: its first shard and its number of shards
    while any(count > 1 for _, count in nodes):
        placed, nodes = _split(placed, nodes, len(names))
    first = F.lit([shard for shard, _ in nodes])
    placed = placed.select(*kept, first[F.col("_kd_node")].cast("int").alias("shard"))
    return _numbered(placed, row_id, max(1, -(-ends["rows"] // (num_shards * part_rows))))


def _numbered(placed: DataFrame, row_id: str, parts: int) -> DataFrame:
    """Add ``slot``: each shard is numbered in ``parts`` parts side by side, each from where the one before ends."""
    placed = placed.withColumn("_kd_part", F.pmod(F.xxhash64(F.col(row_id), F.lit("part")), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_kd_part").rowsBetween(Window.unboundedPreceding, -1)
    held = placed.groupBy("shard", "_kd_part").agg(F.count(F.lit(1)).alias("rows"))
    begins = held.select("shard", "_kd_part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_kd_begin"))
    within = F.row_number().over(Window.partitionBy("shard", "_kd_part").orderBy(row_id)).cast("long") - 1
    numbered = placed.withColumn("slot", within).join(begins, ["shard", "_kd_part"])
    return numbered.select(*placed.drop("_kd_part").columns, (F.col("slot") + F.col("_kd_begin")).alias("slot"))


def _split(placed: DataFrame, nodes: list[tuple[int, int]], dims: int) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Split every node of more than one shard; returns rows with new nodes, and these."""
    node, at = F.col("_kd_node"), F.col("_kd_at")
    spread = placed.groupBy("_kd_node").agg(
        F.sum("_kd_size").alias("total"), *(((F.max(at[i]) - F.min(at[i])).alias(f"w{i}")) for i in range(dims))
    )
    widest, want = [0] * len(nodes), [0.0] * len(nodes)
    for r in spread.collect():
        count = nodes[r["_kd_node"]][1]
        widest[r["_kd_node"]] = max(range(dims), key=lambda i: r[f"w{i}"])
        want[r["_kd_node"]] = r["total"] * (count // 2) / count

    value = at[F.lit(widest)[node]]
    placed = placed.withColumn("_kd_value", value)
    cut, before = _crossing(placed, "_kd_value", want)
    tied = placed.where(F.col("_kd_value") == F.lit(cut)[node])
    tie_cut, _ = _crossing(tied, "_kd_tie", [w - b for w, b in zip(want, before)])

    left, new = [], []
    for shard, count in nodes:
        left.append(len(new))
        new += [(shard, count)] if count == 1 else [(shard, count // 2), (shard + count // 2, count - count // 2)]
    single = F.lit([count == 1 for _, count in nodes])[node]
    here = F.lit(cut)[node]
    low = (F.col("_kd_value") < here) | ((F.col("_kd_value") == here) & (F.col("_kd_tie") < F.lit(tie_cut)[node]))
    moved = F.lit(left)[node] + F.when(single | low, 0).otherwise(1)
    return stored(placed.withColumn("_kd_node", moved).drop("_kd_value"), "shard-nodes"), new


def _crossing(rows: DataFrame, column: str, want: list[float]) -> tuple[list[int], list[float]]:
    """Per node: the value of ``column`` at which the running size is nearest ``want``, and the size below it."""
    sums = rows.groupBy("_kd_node", column).agg(F.sum("_kd_size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("_kd_node").orderBy(column))
    wanted = F.lit([float(w) for w in want])[F.col("_kd_node")]
    found = (
        sums.withColumn("upto", upto)
        .where(F.col("upto") >= wanted)
        .groupBy("_kd_node")
        .agg(F.min(F.struct(column, (F.col("upto") - F.col("size")).alias("below"))).alias("at"))
    )
    cut, below = [0] * len(want), [0.0] * len(want)
    for r in found.collect():
        cut[r["_kd_node"]], below[r["_kd_node"]] = r["at"][column], float(r["at"]["below"])
    return cut, below
