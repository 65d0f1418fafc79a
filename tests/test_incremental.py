"""Incremental silver: batches, replays and late rows give the full-rebuild result."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.fixture_rows import RAW_SCHEMA, ROWS
from wardline.plans.cleaning import CleaningRun
from wardline.plans.incremental import IncrementalSilver
from wardline.sources.vocabulary import load_code_map
from wardline.streaming.ingest import maintain_silver


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_batches_and_replays_equal_full_rebuild(spark, data_dir, scratch_dir):
    vocab = load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA).withColumn("loaded_at", F.current_timestamp())
    full = _bag(CleaningRun(raw, vocab).silver)

    first = spark.createDataFrame(ROWS[:11], RAW_SCHEMA)
    # The second batch holds a late copy of row 1 and rows of earlier days.
    second = spark.createDataFrame(ROWS[11:] + ROWS[:1], RAW_SCHEMA)
    store = IncrementalSilver(spark, os.path.join(scratch_dir, "store"), vocab)
    store.apply(first, "0")
    store.apply(second, "1")
    store.apply(second, "1")  # a replayed batch after a restart
    assert _bag(store.silver()) == full


def test_daily_partials_sum_to_daily_activity(spark, data_dir, scratch_dir):
    vocab = load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))
    store = IncrementalSilver(spark, os.path.join(scratch_dir, "store2"), vocab)
    store.apply(spark.createDataFrame(ROWS[:8], RAW_SCHEMA), "a")
    store.apply(spark.createDataFrame(ROWS[8:], RAW_SCHEMA), "b")
    rows = store.daily_activity().collect()
    assert sum(r.encounters for r in rows) == 14


def test_replacing_a_batch_rebuilds_the_months_it_leaves(spark, data_dir, scratch_dir):
    vocab = load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))
    store = IncrementalSilver(spark, os.path.join(scratch_dir, "store3"), vocab)
    january, february = (spark.createDataFrame([row], RAW_SCHEMA) for row in (ROWS[0], ROWS[2]))
    store.apply(january, "0")
    store.apply(february, "0")
    assert [r.encounter_id for r in store.silver().collect()] == ["e03"]
    assert sum(r.encounters for r in store.daily_activity().collect()) == 1


def test_a_new_stream_keeps_earlier_rows(spark, data_dir, scratch_dir):
    vocab = load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))
    store = IncrementalSilver(spark, os.path.join(scratch_dir, "store4"), vocab)
    for k, row in enumerate((ROWS[0], ROWS[2])):
        landed = os.path.join(scratch_dir, f"landed{k}")
        spark.createDataFrame([row], RAW_SCHEMA).write.parquet(landed)
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(landed)
        maintain_silver(stream, store, os.path.join(scratch_dir, f"stream{k}")).awaitTermination()
    assert sorted(r.encounter_id for r in store.silver().collect()) == ["e01", "e03"]
