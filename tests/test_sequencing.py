"""sequence_within against Spark's own window functions on small built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators.sequencing import sequence_within


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A hot key holds about a third of the rows; nulls form their own group.
        key = "hot" if rnd.random() < 0.35 else rnd.choice(["a", "b", "c", None])
        day = rnd.choice([1, 2, 3, None])
        order = rnd.randint(0, 50)
        value = rnd.choice([None, rnd.randint(0, 9)])
        rows.append((i, key, day, order, value))
    return rows


def test_matches_window_functions(spark):
    df = spark.createDataFrame(_rows(3000, 7), "id long, k string, d int, o int, v int")
    got = sequence_within(
        df,
        ["k", "d"],
        [F.col("o").asc(), F.col("id").asc()],
        seq="seq",
        size="size",
        lag={"prev_id": "id", "prev_v": "v"},
        ffill={"fill_v": "v"},
        first={"first_id": "id", "first_v": "v"},
        num_partitions=13,
    )
    w = Window.partitionBy("k", "d").orderBy("o", "id")
    fill_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select(
        "*",
        F.row_number().over(w).alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy("k", "d")).alias("size"),
        F.lag("id").over(w).alias("prev_id"),
        F.lag("v").over(w).alias("prev_v"),
        F.last("v", ignorenulls=True).over(fill_w).alias("fill_v"),
        F.first("id").over(w).alias("first_id"),
        F.first("v").over(w).alias("first_v"),
    )
    cols = ["id", "seq", "size", "prev_id", "prev_v", "fill_v", "first_id", "first_v"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_global_row_number_splits_identical_rows(spark):
    # Many identical rows: the numbering must still be 1..N without gaps.
    df = spark.createDataFrame([("x", 1)] * 500 + [("y", 2)] * 30, "a string, b int")
    got = sequence_within(df, [], [F.col("a").asc(), F.col("b").asc()], seq="rn", size="n", num_partitions=7)
    rows = got.collect()
    assert sorted(r.rn for r in rows) == list(range(1, 531))
    assert {r.n for r in rows} == {530}
    assert max(r.rn for r in rows if r.a == "x") == 500


def test_empty_input(spark):
    df = spark.createDataFrame([], "a string, b int")
    got = sequence_within(df, ["a"], [F.col("b").asc()], seq="rn", lag={"p": "b"})
    assert got.count() == 0
    assert got.columns == ["a", "b", "rn", "p"]


def test_groups_that_span_many_batches(spark):
    # Three rows a batch: every group continues over batches, some over partitions too.
    df = spark.createDataFrame(_rows(400, 3), "id long, k string, d int, o int, v int")
    wanted = dict(seq="seq", size="size", lag={"prev_v": "v"}, ffill={"fill_v": "v"}, num_partitions=3)
    order = [F.col("o").asc(), F.col("id").asc()]
    cols = ["id", "seq", "size", "prev_v", "fill_v"]
    whole = sequence_within(df, ["k"], order, **wanted).select(cols).collect()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "3")
    try:
        small = sequence_within(df, ["k"], order, **wanted).select(cols).collect()
    finally:
        spark.conf.set(setting, before)
    w = Window.partitionBy("k").orderBy("o", "id")
    want = df.select("id", F.row_number().over(w).alias("seq")).collect()
    assert sorted(small) == sorted(whole)
    assert sorted((r.id, r.seq) for r in small) == sorted((r.id, r.seq) for r in want)
