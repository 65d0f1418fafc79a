"""Approximate nearest neighbours by inner product, over balanced posting lists.

1. Centroids come from a bounded sample, by k-means that makes full clusters
   look further away, so lists get similar lengths.
2. The centroids form a neighbour graph that fits every executor's memory. A
   best-first walk over it finds the lists near a vector.
3. Every vector joins its nearest list, and a vector near a boundary also the
   lists that are nearly as near. Lists longer than a block are split.
4. A query reads the lists whose distance is within a ratio of the nearest
   one's, all their blocks, and keeps the best of what it finds. The most it reads
   is a share of all lists, as neighbours spread over more lists when there are
   more; the least is what holds many times the vectors it asks for.

The largest inner product is the smallest distance once every vector gets one
more component that lifts it to the length of the longest, and queries a zero.
Of equal vectors, only as many as an answer can hold are indexed: those with
the smallest ids. Equal queries are searched for once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import stored


def balanced_centroids(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """``count`` centroids of ``sample`` whose clusters have similar sizes."""
    centres = sample[np.random.default_rng(seed).choice(len(sample), count, replace=False)].copy()
    penalty = np.zeros(count)
    for _ in range(rounds):
        apart = (centres**2).sum(1) - 2 * sample @ centres.T
        near = (apart + penalty).argmin(1)
        size = np.bincount(near, minlength=count)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
        spread = np.mean((sample - centres[near]) ** 2) * sample.shape[1]
        penalty += 0.1 * spread * (size * count / len(sample) - 1)
    return centres


class CentroidGraph:
    """A neighbour graph over centroids, searched best first for many vectors at once."""

    def __init__(self, centres: np.ndarray, degree: int = 24):
        self.centres, self.squares = centres, (centres**2).sum(1)
        count = len(centres)
        rows = []
        for at in range(0, count, 1024):
            apart = self.squares - 2 * centres[at : at + 1024] @ centres.T
            rows.append(np.argsort(apart, axis=1)[:, 1 : degree + 1])
        # Chords keep far parts of the graph in reach.
        chords = (np.arange(count)[:, None] * 31 + np.arange(1, 5) * (count // 5 + 1)) % count
        self.links = np.concatenate([np.concatenate(rows), chords], axis=1)

    def nearest(self, vectors: np.ndarray, count: int, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Per vector: the ``count`` nearest centroids found, nearest first, and their squared distances.

        For more than ``width`` of them, all are compared, which is quicker than so long a walk.
        """
        n, total = len(vectors), len(self.centres)
        if count > width:
            return self._ranked(self.squares - 2 * vectors @ self.centres.T, vectors, count)
        width = min(width, total)
        apart = np.full((n, total), np.inf, np.float32)
        done = np.zeros((n, total), bool)
        row = np.arange(n)[:, None]

        def visit(nodes: np.ndarray) -> None:
            reach = self.squares[nodes] - 2 * np.einsum("nkd,nd->nk", self.centres[nodes], vectors)
            apart[row, nodes] = reach

        visit(np.broadcast_to(np.arange(0, total, max(total // 16, 1)), (n, len(range(0, total, max(total // 16, 1))))))
        for _ in range(width):
            open_ = np.where(done, np.inf, apart)
            best = open_.argmin(1)
            bound = np.partition(apart, width - 1, axis=1)[:, width - 1]
            if not (open_[row[:, 0], best] <= bound).any() or np.isinf(open_[row[:, 0], best]).all():
                break
            done[row[:, 0], best] = True
            visit(self.links[best])
        return self._ranked(apart, vectors, count)

    @staticmethod
    def _ranked(apart: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(apart, axis=1, kind="stable")[:, :count]
        return order, np.maximum(np.take_along_axis(apart, order, 1) + (vectors**2).sum(1)[:, None], 0)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_by_product(
    vectors: DataFrame,
    *,
    every: int = 20,
    count: int = 20,
    list_size: int = 400,
    sample_rows: int = 20_000,
    most_lists: int = 4096,
    boundary: float = 1.15,
    reach: float = 1.6,
    lists_read: int = 48,
    share_read: float = 0.125,
    block: int = 4_000,
) -> DataFrame:
    """For each vector whose ``vec_id`` is divisible by ``every``: its ``count`` nearest others.

    ``vectors`` has vec_id and embedding. Nearness is the inner product, in
    double precision. Returns query_id, rank (from 1, nearest first, ties to
    the smaller vec_id), vec_id and score. Vectors that are null, zero, or hold
    nulls or non-finite numbers take no part, nor do those whose
    length is not the most common one, or rows without id. Repeated rows are separate candidates.

    All vectors are indexed; centroids, ``most_lists`` at most, are fitted on ``sample_rows`` of them.
    A query reads up to ``lists_read`` lists or ``share_read`` of all, whichever is more.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", numbers.alias("v")).where("vec_id IS NOT NULL").where(finite & F.exists("v", lambda x: x != 0))
    rows = stored(rows.withColumn("same", F.xxhash64("v")), "vectors")
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    dimension = lengths["length"] if lengths else 1
    rows = rows.where(F.size("v") == dimension)

    copies = Window.partitionBy("same", "v").orderBy("vec_id")
    indexed = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1), "vector-index")
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    facts = indexed.agg(F.max(square).alias("longest"), F.count(F.lit(1)).alias("rows")).first()
    longest = facts["longest"] or 0.0
    lists = max(1, min(most_lists, facts["rows"] // list_size))

    def lifted(v: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (v**2).sum(1), 0))
        return np.c_[v, rest].astype(np.float32)

    chosen = indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("v").toArrow()
    sample = lifted(_matrix(chosen["v"].combine_chunks())) if chosen.num_rows else np.zeros((1, dimension + 1), np.float32)
    centres = balanced_centroids(sample, min(lists, len(sample)))
    graph = vectors.sparkSession.sparkContext.broadcast(CentroidGraph(centres))

    def place(batches, width, ratio, lift, held=None, least=0):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                v = _matrix(part.column("v"))
                near, apart = graph.value.nearest(lift(v), min(width, len(graph.value.centres)))
                keep = apart <= ratio**2 * apart[:, :1] + 1e-9
                if held is not None:  # A vector on a centroid has no others within the ratio.
                    keep |= np.cumsum(held[near], axis=1) - held[near] < least
                row, column = np.nonzero(keep)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near[row, column], pa.int32()), part.column("id").take(pa.array(row)), part.column("v").take(pa.array(row))],
                    names=["list", "id", "v"],
                )

    schema = "list int, id long, v array<double>"
    members = indexed.select(F.col("vec_id").alias("id"), "v")
    posted = stored(members.mapInArrow(lambda b: place(b, 4, boundary, lifted), schema), "posting-lists")
    sizes = {r["list"]: r["count"] for r in posted.groupBy("list").count().collect()}  # a row for each centroid
    held_by = np.array([sizes.get(k, 0) for k in range(len(centres))])
    blocks = F.lit([-(-sizes.get(k, 0) // block) for k in range(len(centres))])[F.col("list")]

    asking = rows.where(F.col("vec_id") % every == 0)
    queries = asking.groupBy("same", "v").agg(F.min("vec_id").alias("id"))
    flat = lambda v: np.c_[v, np.zeros(len(v))].astype(np.float32)
    width = max(lists_read, math.ceil(share_read * len(centres)))
    sent = queries.select("id", "v").mapInArrow(lambda b: place(b, width, reach, flat, held_by, 100 * count), schema)
    sent = sent.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).where("block >= 0")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        held_v, held_id = np.stack(held["v"].to_numpy()), held["id"].to_numpy()
        found = []
        for at in range(0, len(asked), 256):
            q = np.stack(asked["v"].iloc[at : at + 256].to_numpy())
            rough = q @ held_v.T
            last = min(count + 1, len(held_v))
            least = -np.partition(-rough, last - 1, axis=1)[:, last - 1]
            # Rounding may reorder equal scores, so near misses are scored again, each in the same order of additions.
            i, j = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
            found.append(pd.DataFrame({"query": asked["id"].to_numpy()[at + i], "vec_id": held_id[j], "score": (q[i] * held_v[j]).sum(1)}))
        return pd.concat(found)

    held = posted.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    pairs = sent.groupBy("list", "block").cogroup(held.groupBy("list", "block"))
    scored = pairs.applyInPandas(search, "query long, vec_id long, score double")
    best = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("away"), "vec_id")))
    answers = scored.groupBy("query").agg(F.slice(best, 1, count + 1).alias("found"))
    named = queries.join(answers, F.col("id") == F.col("query")).select("same", "v", "found")
    own = F.filter("found", lambda f: f["vec_id"] != F.col("vec_id"))
    return (
        asking.join(named, ["same", "v"])
        .select(F.col("vec_id").alias("query_id"), F.posexplode(F.slice(own, 1, count)).alias("at", "f"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"), (-F.col("f.away")).alias("score"))
    )
