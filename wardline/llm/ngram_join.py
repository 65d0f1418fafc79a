"""Near-duplicate documents by a grouped prefix join on word n-grams.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold. Ordered by how many documents have an n-gram,
rarest first, linked sets must share one near the front (the prefix), so only
those are compared:

1. A document most of whose n-grams occur nowhere else cannot be linked; what
   is left is small.
2. Equal sets are one class, represented by its smallest id.
3. Representatives with equal size and prefix form a group. Groups that share
   a prefix n-gram, and are near enough in size and position, are candidates.
4. Each n-gram's groups are first checked against one leader, the set with the
   fewest rarer n-grams. That joins most copies without pairing them all; then
   candidate pairs of groups that are still apart are expanded to their members, which are checked.
5. Links are joined to components.

A check compares whole sets of 64-bit hashes.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.shared import corpus_buckets, keyed_texts, repeated_items
from wardline.llm.tables import stored


class _WordHashes(dict):
    """The hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def ngram_hashes(text: bytes, words: int = 3) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased; of the whole text if it has fewer."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    size = max(len(hashed) - words + 1, 1)
    total = np.full(size, min(len(hashed), words), np.uint64)
    for k in range(min(words, len(hashed))):
        total = (total ^ hashed[k : k + size]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for each id in ``edges`` (a, b): the smallest id reachable.

    Each round, every id takes the smallest label among its neighbours, then
    the label of that label, which halves the way to go. Labels are stored every round.
    """
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("jump"))
        moved = closer.join(jump, "next", "left").select(
            "id", F.least("next", "jump").alias("component"), (F.least("next", "jump") < F.col("component")).alias("moved")
        )
        moved = stored(moved, "labels")
        labels = moved.select("id", "component")
        if not moved.where("moved").take(1):
            return labels


def near_duplicates(documents: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_shingles and component_id.

    Documents are linked when 100 * intersection >= ``percent`` * union of their
    sets of ``words``-word n-grams (words are runs without ASCII white space, A-Z lower-cased).
    ``component_id`` is the smallest doc_id reachable by links, itself included. Documents without
    words have no n-grams and no links. Rows that share a doc_id count as one
    document in links; a row with a null id is a document of its own, which joins others but names a
    component only where no row has an id: then ``component_id`` is null.
    """
    # Rows without id take numbers above all ids, by their text: equal texts are linked anyway.
    last = max(documents.agg(F.max(F.col("doc_id").cast("long"))).first()[0] or 0, 0)
    room = max((1 << 63) - 1 - last, 1)
    unnamed = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(room)) + F.lit((1 << 63) - room)
    texts = keyed_texts(documents.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), "text"))
    hashes = partial(ngram_hashes, words=words)
    found = stored(repeated_items(texts, hashes, corpus_buckets(documents)).drop("items"), "ngram-repeats")
    sizes = found.where("n IS NOT NULL").select("doc_id", "n", "hash")
    classes = sizes.where("n > 0").groupBy("n", "hash").agg(F.min("doc_id").alias("rep"))
    classes = stored(classes, "ngram-classes")
    repeats = found.where("repeats IS NOT NULL").groupBy(F.col("doc_id").alias("rep")).agg(F.sum("repeats").alias("repeats"))
    likely = classes.join(repeats, "rep").where(F.col("repeats") * 100 >= F.col("n") * percent)

    def sets(batches):
        for batch in batches:
            values = [hashes(text.as_py()).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n"), pa.array(values, pa.list_(pa.int64()))], names=["id", "n", "ngrams"]
            )

    chosen = texts.join(likely.select(F.col("rep").alias("doc_id"), "n"), "doc_id")
    grams = stored(chosen.mapInArrow(sets, "id long, n int, ngrams array<long>").where(F.size("ngrams") == F.col("n")), "ngram-sets")
    links = _links(grams, percent)
    joined = components(links)

    per_class = classes.join(joined, F.col("rep") == F.col("id"), "left").select(
        "n", "hash", F.coalesce("component", "rep").alias("component_id")
    )
    out = sizes.join(per_class, ["n", "hash"], "left")
    real = lambda c: F.when(F.col(c) <= last, F.col(c))
    return out.select(
        real("doc_id").alias("doc_id"),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce(real("component_id"), real("doc_id")).alias("component_id"),
    )


def _links(grams: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all linked sets of ``grams`` (id, n, ngrams) to the components they form."""
    share = percent / 100
    each = grams.select("id", "n", F.explode("ngrams").alias("gram"))
    common = each.groupBy("gram").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    # Those that no other set has come first; of the rest, only what the prefix still has room for.
    room = F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1 - F.col("alone")
    ranked = (
        each.join(common, "gram")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("docs", "gram"))).alias("grams"))
        .withColumn("alone", F.col("n") - F.size("grams"))
        .withColumn("room", room.cast("int"))
        .where("room > 0")
        .select("id", "n", "alone", F.slice(F.col("grams.gram"), 1, F.col("room")).alias("prefix"))
    )
    ranked = stored(ranked.withColumn("key", F.xxhash64("n", "alone", "prefix")), "ngram-prefixes")
    groups = ranked.groupBy("n", "alone", "key").agg(F.min("id").alias("group"), F.any_value("prefix").alias("prefix"))
    groups = stored(groups, "ngram-groups")
    members = ranked.join(groups.select("key", "n", "alone", "group"), ["key", "n", "alone"]).select("group", "id")
    postings = groups.select("group", "n", "alone", F.posexplode("prefix").alias("at", "gram"))
    postings = postings.select("gram", "group", "n", (F.col("alone") + F.col("at")).alias("place"))

    leaders = postings.groupBy("gram").agg(F.min(F.struct("place", "group", "n")).alias("leader"))
    led = postings.join(leaders, "gram").where(_may_link(F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place"), share))
    led = led.select(F.col("leader.group").alias("a"), "group").distinct().join(members, "group").select("a", F.col("id").alias("b"))
    first = stored(_check(led.union(members.select(F.col("group").alias("a"), F.col("id").alias("b"))), grams, percent), "ngram-links")

    # What is still apart: pairs of groups that may be linked and are not of one component, then their members.
    label = components(first)
    members = members.join(label, "id", "left").select("group", "id", F.coalesce("component", "id").alias("part"))
    members = stored(members, "ngram-members")
    parts = members.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    apart = postings.join(parts, "group")
    mixed = apart.groupBy("gram").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most").select("gram")
    apart = stored(apart.join(mixed, "gram"), "ngram-apart")
    pairs = stored(_group_pairs(apart, share), "ngram-group-pairs")
    other = members.select(*(F.col(c).alias(f"{c}2") for c in members.columns))
    expanded = pairs.join(members, "group").join(other, "group2").where("part <> part2 AND (group <> group2 OR id < id2)")
    rest = _check(expanded.select(F.col("id").alias("a"), F.col("id2").alias("b")), grams, percent)
    return first.union(rest)


def _group_pairs(postings: DataFrame, share: float) -> DataFrame:
    """Pairs (group, group2) of ``postings`` (gram, group, n, place, low, high) that may hold links between components.

    The larger set of a pair asks for the smaller one. How far back their first common n-gram is
    bounds the sizes that either can be linked to, so each asks only for bands of such sizes, and a
    set whose place is too far back for a partner of its own size or more can't be found at all.
    Sets of one template with too much text of their own thus never meet.
    """
    step = max(-math.log(share), 0.01) / 4
    band = lambda size: F.floor(F.log(size) / step).cast("int")
    n, most = F.col("n"), (F.col("n") - F.col("place")) * ((1 + share) / share) - F.col("n") + 1e-6
    least = F.greatest(n * share - 1e-6, F.lit(0.5))
    asking = postings.where(most >= least).withColumn("band", F.explode(F.sequence(band(least), band(F.least(n + 1e-6, most)))))
    found = postings.where(most >= n).select("gram", band(n + 1e-6).alias("band"), *(F.col(c).alias(f"{c}2") for c in ("group", "n", "place", "low", "high")))
    ordered = (F.col("n2") < n) | ((F.col("n2") == n) & (F.col("group2") <= F.col("group")))
    near = _may_link(n, F.col("place"), F.col("n2"), F.col("place2"), share)
    pairs = asking.join(found, ["gram", "band"]).where(ordered & near & (F.least("low", "low2") < F.greatest("high", "high2")))
    return pairs.select("group", "group2").distinct()


def _may_link(n: Column, place: Column, n2: Column, place2: Column, share: float) -> Column:
    """Whether sets of these sizes, whose first common n-gram has these places, can be similar enough."""
    return F.least(n - place, n2 - place2) >= (n + n2) * (share / (1 + share)) - 1e-6


def _check(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets are similar enough."""
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = grams.select(F.col("id").alias("a"), F.col("ngrams").alias("x"))
    right = grams.select(F.col("id").alias("b"), F.col("ngrams").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    similar = both * 100 >= (F.size("x") + F.size("y") - both) * percent
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")
