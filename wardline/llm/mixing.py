"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

1. Every document goes to a shard by a seeded hash. The documents of one source
   lie on a line, shard after shard and in seeded order within each.
2. Each source's target follows its weight, up to a multiple of what it has;
   what a source cannot take is shared among the others by weight.
3. Blocks of equal numbers of tokens are allocated to the sources by highest quotients
   (Sainte-Laguë: votes / 1, / 3, / 5, ...), once for the whole corpus, which
   gives each source an integer quota, however thinly it is spread over shards.
4. A quota of more blocks than the line has takes the whole line again; the
   rest is a stretch of it from a seeded place on, going round. As the line is
   in seeded order, that is a random choice of documents.

A document takes the tokens that it has in what is taken. Everything is a
plain aggregation, join or bounded window: a large source is spread over all
shards, and the number of shards follows the number of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import stored


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per source: its ``source_size`` and ``target``, for ``share`` times all tokens.

    ``sizes`` has a row (source, source_size) for each source, ``weights`` a
    row (source, weight); a source without weight, or one below 0, gets none. No target
    exceeds ``most`` times the source's size; the excess is shared by weight
    among the rest until none is above. There is one row per source, so the
    running sums over all sources stay small.
    """
    w = F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).cast("double")
    named = sizes.withColumnRenamed("source", "_source")
    table = named.join(weights, F.col("_source").eqNullSafe(F.col("source")), "left").select(
        F.col("_source").alias("source"), "source_size", w.alias("w"), (F.col("source_size") * float(most)).alias("cap")
    )
    # Sources fill up in order of cap / weight. Before each one: what is left, and the weight that shares it.
    fills = F.when(F.col("w") > 0, F.col("cap") / F.col("w"))
    order = Window.orderBy(F.col("fills").asc_nulls_last(), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    active = F.when(F.col("w") > 0, F.col("cap")).otherwise(0.0)
    table = (
        table.withColumn("fills", fills)
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum(active).over(earlier), F.lit(0.0)))
        .withColumn("level", F.when(F.col("w") > 0, F.col("left") / F.sum("w").over(onward)))
    )
    full = F.col("fills") <= F.col("level")
    level = F.min(F.when(~full, F.struct("fills", "level"))).over(everything)["level"]
    return table.select(
        "source",
        "source_size",
        F.when(F.col("w") == 0, 0.0).otherwise(F.least("cap", F.coalesce(F.col("w") * level, F.col("cap")))).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: str = "size",
    share: float = 1.5,
    most: int = 2,
    block_tokens: int = 64,
    shard_tokens: int = 4_000_000,
    seed: int = 7,
) -> DataFrame:
    """How many tokens of each document a mix by ``weights`` takes.

    ``documents`` has ``doc_id``, ``source`` and its number of tokens in
    ``size`` (null: 0). Returns doc_id, source, size, source_size, target (of
    the source) and ``taken``: the tokens the mix takes, repeats counted, at
    most ``most`` times the size. Null is a source like any other. Equal
    inputs and seeds give equal mixes. Repeated doc_ids stay separate rows.
    """
    docs = documents.select("doc_id", "source", F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
    docs = stored(docs, "mix-sizes")
    per_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(per_source, weights, share, most), "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, -(-total // shard_tokens))

    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)).cast("int"))
    lines = dealt.groupBy("shard", "source").agg(F.sum("size").alias("line"))
    corpus = per_source.select(F.lit(0).alias("shard"), "source", F.col("source_size").alias("line"))
    quotas = _quotas(corpus, targets, block_tokens).drop("shard").withColumnRenamed("source", "_named")
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.select("shard", "source", F.coalesce(F.sum("line").over(before), F.lit(0)).alias("begin"))
    quotas = parts.join(F.broadcast(quotas), F.col("source").eqNullSafe(F.col("_named"))).drop("_named")

    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))).select(
        "doc_id", "size", F.col("source").alias("_source"), F.col("shard").alias("_shard"), "end"
    )
    same = (F.col("_shard") == F.col("shard")) & F.col("_source").eqNullSafe(F.col("source"))
    end = F.col("begin") + F.col("end")
    taken = _taken(end - F.col("size"), end, block_tokens, most, seed)
    return placed.join(quotas, same).select(
        "doc_id", "source", "size", "source_size", "target", F.when(F.col("size") == 0, 0).otherwise(taken).cast("long").alias("taken")
    )


def _quotas(lines: DataFrame, targets: DataFrame, block_tokens: int) -> DataFrame:
    """Per shard and source: the number of blocks that Sainte-Laguë gives it."""
    t = targets.withColumnRenamed("source", "_source")
    part = F.when(F.col("source_size") > 0, F.col("target") * F.col("line") / F.col("source_size")).otherwise(0.0)
    votes = lines.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("votes", part / block_tokens)
    shard = Window.partitionBy("shard")
    votes = votes.withColumn("seats", F.round(F.sum("votes").over(shard)).cast("long")).withColumn(
        "sources", F.count(F.lit(1)).over(shard)
    )
    # No source gets further from its exact part than this, so only the seats in between are contested.
    slack = F.ceil(F.col("votes") * F.col("sources") / (2 * F.greatest("seats", F.lit(1)))) + 1
    sure = F.greatest(F.floor("votes") - slack, F.lit(0)).cast("long")
    votes = votes.withColumn("sure", sure).withColumn("upto", (F.ceil("votes") + slack).cast("long"))
    seats = votes.withColumn("open", F.col("seats") - F.sum("sure").over(shard)).withColumn(
        "seat", F.explode(F.sequence("sure", "upto"))
    )
    quotient = F.col("votes") / (2 * F.col("seat") + 1)
    ranked = seats.withColumn("rank", F.row_number().over(shard.orderBy(quotient.desc(), F.col("source").asc_nulls_last())))
    won = F.count(F.when((F.col("rank") <= F.col("open")) & (F.col("votes") > 0), 1))
    return ranked.groupBy("shard", "source", "line", "source_size", "target").agg((F.first("sure") + won).alias("quota"))


def _taken(start: Column, end: Column, block: int, most: int, seed: int) -> Column:
    """Tokens from ``start`` to ``end`` of a line that its quota of blocks takes, repeats counted."""
    line = F.greatest("line", F.lit(1))
    quota = F.least(F.col("quota") * block, line * most)
    rest = quota % line
    rounds = ((quota - rest) / line).cast("long")
    first = F.pmod(F.xxhash64("source", F.lit(seed)), line)

    def overlap(a: Column, b: Column) -> Column:
        return F.greatest(F.least(end, b) - F.greatest(start, a), F.lit(0))

    # What goes past the end of the line comes from its front.
    once = overlap(first, F.least(first + rest, line)) + overlap(F.lit(0), F.greatest(first + rest - line, F.lit(0)))
    return rounds * (end - start) + once


def rank_weights(sources: DataFrame, pattern: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights for the distinct ``source`` values: ``pattern``, repeating, by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.lit(list(pattern))[place % len(pattern)].alias("weight"))


def mixed_documents(documents: DataFrame, taken: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them.

    A document of which the mix takes a part is kept whole, with that part as
    its chance, so each source's expected tokens stay as they are. Documents without
    tokens cost nothing and stay.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + chance)).cast("int")
    per_doc = taken.groupBy("doc_id").agg(F.max(copies).alias("_copies")).withColumnRenamed("doc_id", "_doc_id")
    joined = documents.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies")))).where("_copy > 0").select(*documents.columns)
