"""Edge rules, failure modes and laws of the cleaning flow on small built rows."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixture_rows import RAW_SCHEMA, ROWS
from wardline.functions.dates import parse_dmy
from wardline.functions.numbers import kpi_text, safe_int
from wardline.functions.text import standard_text
from wardline.operators import kpis
from wardline.operators.sequencing import sequence_within
from wardline.plans.cleaning import CleaningRun
from wardline.sources.encounters import MissingColumnError, require_columns
from wardline.sources.vocabulary import VocabularyError, load_code_map, validate


@pytest.fixture(scope="module")
def vocab(spark, data_dir):
    return load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))


def test_missing_column_is_named(spark):
    df = spark.createDataFrame(ROWS, RAW_SCHEMA).drop("department")
    with pytest.raises(MissingColumnError, match="department"):
        require_columns(df)


def test_extra_columns_are_dropped(spark):
    df = spark.createDataFrame(ROWS, RAW_SCHEMA).withColumn("source_system", F.lit("x"))
    assert "source_system" not in require_columns(df).columns


@pytest.mark.parametrize(
    "rows, domain",
    [
        ([("department", "icu", "ICU"), ("department", "icu", "ICU")], "department"),
        ([("severity_level", None, "Low")], "severity_level"),
        ([("encounter_type", " Obs", "Observation")], "encounter_type"),
    ],
)
def test_unusable_vocabulary_names_domain(spark, rows, domain):
    df = spark.createDataFrame(rows, "domain string, raw_value string, canonical_value string")
    with pytest.raises(VocabularyError, match=domain):
        validate(df)


def test_date_texts(spark):
    cases = {
        "7-4-2025": datetime.date(2025, 4, 7),
        "07-04-2025": datetime.date(2025, 4, 7),
        "29-02-2024": datetime.date(2024, 2, 29),
        "29-02-2025": None,
        "31-02-2025": None,
        "15-13-2025": None,
        "0-1-2025": None,
        "2025-04-07": None,
        "01/02/2025": None,
        "TBC": None,
        "1-1-25": datetime.date(25, 1, 1),
        "01-01-10000": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_dmy(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_standard_text_strips_unicode_spaces_only(spark):
    # Made-up values: no-break spaces outside, a tab kept at the end.
    df = spark.createDataFrame([("  In Patient ",), ("obs\t",), ("　",)], "s string")
    got = [r.t for r in df.select(standard_text(F.col("s"), lower=True).alias("t")).collect()]
    assert got == ["in patient", "obs\t", None]


def test_kpi_text_format(spark):
    df = spark.createDataFrame([(0.5,), (5.0,), (0.2142857,), (0.0005,), (0.00000001,), (2.0 / 3.0,)], "x double")
    six = [r.t for r in df.select(kpi_text(F.col("x"), 6).alias("t")).collect()]
    assert six == ["0.5", "5.0", "0.214286", "0.0005", "0.0", "0.666667"]
    three = [r.t for r in df.select(kpi_text(F.col("x"), 3).alias("t")).collect()]
    assert three == ["0.5", "5.0", "0.214", "0.001", "0.0", "0.667"]


def test_safe_int(spark):
    df = spark.createDataFrame([("5",), ("5.0",), ("5.5",), ("-3",), ("1e1",), ("n/a",), (None,)], "s string")
    got = [r.v for r in df.select(safe_int(F.col("s")).alias("v")).collect()]
    assert got == [5, 5, 6, -3, 10, None, None]


def test_empty_input_gives_seven_kpi_rows(spark, vocab):
    run = CleaningRun(spark.createDataFrame([], RAW_SCHEMA), vocab)
    got = {r.kpi_name: r.kpi_value for r in kpis.kpi_results(run.gold).collect()}
    assert got == {f"kpi_{i}": None for i in (2, 3, 4, 5, 6, 10)} | {"kpi_1": "0"}


def test_many_id_less_rows_on_one_patient_day(spark, vocab):
    # 105 distinct ID-less encounters of one made-up patient on one day.
    base = [
        (None, "P9", "03-03-2025", "03-03-2025", "03-03-2025", t, d, g, "Low", False, 0)
        for t in ("Outpatient", "Emergency", "Inpatient")
        for d in ("Surgery", "Cardiology", "ICU", "Paediatrics", "A&E")
        for g in ("Other", "Stroke", "COPD", "Diabetes", "Infection", "Pneumonia", "Chest_Pain")
    ]
    run = CleaningRun(spark.createDataFrame(base, RAW_SCHEMA), vocab)
    ids = Counter(r.encounter_id for r in run.silver.collect())
    assert sum(ids.values()) == 105
    # Sequences 1..9 are padded, 10..99 kept, 100..105 cut to their first two
    # characters, so "10" is held by sequence 10 and the six sequences from 100.
    assert ids["p92025030301"] == 1 and ids["p92025030399"] == 1
    assert ids["p92025030310"] == 7
    assert len(ids) == 99


def test_hot_group_is_split_across_partitions(spark):
    # One key holds 90% of the rows; it must not land in a single partition.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(-1)).alias("k"), F.col("id").alias("o")
    )
    out = sequence_within(df, ["k"], [F.col("o").asc()], seq="n", num_partitions=8)
    parts = out.filter(F.col("k") == -1).select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts >= 4
    got = out.filter(F.col("k") == -1).agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(got) == (1, 18000, 18000)


def test_silver_plan_stays_in_the_jvm(spark, vocab):
    run = CleaningRun(spark.createDataFrame(ROWS, RAW_SCHEMA), vocab)
    plan = run.silver._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "Window" not in plan


def test_order_and_partitioning_do_not_matter(spark, vocab):
    df = spark.createDataFrame(ROWS, RAW_SCHEMA)
    a = Counter(tuple(r) for r in CleaningRun(df, vocab).silver.collect())
    shuffled = df.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(5))
    b = Counter(tuple(r) for r in CleaningRun(shuffled, vocab).silver.collect())
    assert a == b


def test_exact_copies_change_nothing(spark, vocab):
    df = spark.createDataFrame(ROWS, RAW_SCHEMA)
    once = Counter(tuple(r) for r in kpis.kpi_results(CleaningRun(df, vocab).gold).collect())
    twice = Counter(tuple(r) for r in kpis.kpi_results(CleaningRun(df.unionByName(df), vocab).gold).collect())
    assert once == twice


def test_deduplicating_twice_changes_nothing(spark, vocab):
    run = CleaningRun(spark.createDataFrame(ROWS, RAW_SCHEMA), vocab)
    first = run.deduplicated
    again = first.groupBy(*[c for c in first.columns if c != "raw_order"]).agg(F.min("raw_order").alias("raw_order"))
    assert Counter(tuple(r) for r in first.collect()) == Counter(tuple(r) for r in again.collect())


def test_large_group_of_copies_expands_in_many_tasks(spark, monkeypatch):
    from wardline.operators import dedup

    monkeypatch.setattr(dedup, "RANKS_PER_CHUNK", 1000)
    keys = dedup.BUSINESS_KEYS
    cols = [
        F.when(F.col("id") % 3 == 0, F.lit("copy")).otherwise(F.col("id").cast("string")).alias(k)
        if k == "encounter_id"
        else F.lit(None).cast("string").alias(k)
        for k in keys
    ]
    out = dedup.duplicate_flags(spark.range(60000).select(*cols))
    copies = out.filter(F.col("encounter_id") == "copy")
    assert copies.select("rn").distinct().count() == 20000
    assert copies.select(F.spark_partition_id()).distinct().count() >= 4
    assert copies.filter(F.col("duplicate_row_flag") == 0).count() == 1


def test_lookups_are_broadcast_and_nothing_funnels_into_one_partition(spark, vocab):
    run = CleaningRun(spark.createDataFrame(ROWS, RAW_SCHEMA), vocab)
    plan = run.business._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan
    silver_plan = run.silver._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in silver_plan
    assert "CartesianProduct" not in silver_plan and "BroadcastNestedLoopJoin" not in silver_plan
