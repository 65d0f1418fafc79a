"""The merged silver table against a rebuild from all rows so far, batch by batch and at once."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans.cleaning import CleaningRun
from wardline.plans.merged_silver import MergedSilver, arrival_month
from wardline.schema import BUSINESS_KEYS, SILVER_COLUMNS
from wardline.sources.vocabulary import load_code_map


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def vocab(spark, data_dir):
    return load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    """The rows of some patients, the placeholder patient among them, in four slices by arrival."""
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "encounters_raw.parquet"))
    some = rows.filter(F.crc32(F.upper(F.trim(F.coalesce("patient_id", F.lit(""))))) % 5 < 2)
    quarter = F.least(F.lit(3), F.floor(F.months_between("loaded_at", F.lit("2024-10-01")) / 5)).cast("bigint")
    return some.withColumn("slice", quarter).persist()


def _states(raw, vocab):
    """The ID of each business-key group after each slice, from full rebuilds."""
    return [
        {tuple(r[:11]): r[11] for r in CleaningRun(raw.filter(F.col("slice") <= k), vocab).synthetic.select(*BUSINESS_KEYS, "encounter_id_clean").collect()}
        for k in range(4)
    ]


def test_merging_equals_rebuilding(spark, raw, vocab, scratch_dir):
    states = _states(raw, vocab)
    one_by_one = MergedSilver(spark, f"{scratch_dir}/slices", vocab)
    for k in range(4):
        batch = raw.filter(F.col("slice") == k)
        one_by_one.apply(batch, f"slice {k}")
        if k == 1:
            one_by_one.compact()
            one_by_one.apply(batch, "slice 1")  # repeated after a restart
        expected = Counter((state_id, *key[1:]) for key, state_id in states[k].items())
        assert _bag(one_by_one.silver()) == expected
    audit = {r.batch: r for r in one_by_one.audit().collect()}
    for k in range(4):
        before = states[k - 1] if k else {}
        added = [key for key in states[k] if key not in before]
        replaced = [key for key in before if states[k][key] != before[key]]
        months = {key[2] and key[2].replace(day=1) for key in added + replaced}
        row = audit[k + 1]
        assert (row.rows_added, row.rows_replaced, row.months_rebuilt) == (len(added), len(replaced), len(months))
        assert row.raw_rows == raw.filter(F.col("slice") == k).count()

    start = F.to_timestamp(F.lit("2024-10-01"))
    quarters = lambda loaded_at: F.least(F.lit(3), F.floor(F.months_between(loaded_at, start) / 5)).cast("bigint") + 1
    at_once = MergedSilver(spark, f"{scratch_dir}/at-once", vocab)
    at_once.apply(raw, "all", quarters)
    assert _bag(at_once.history()) == _bag(one_by_one.history())
    for k in range(4):
        as_of = at_once.history().filter((F.col("valid_from") <= k + 1) & (F.col("valid_to").isNull() | (F.col("valid_to") > k + 1)))
        assert _bag(as_of.select(*SILVER_COLUMNS)) == Counter((i, *key[1:]) for key, i in states[k].items())


def test_a_late_row_changes_its_own_patient_day_only(spark, raw, vocab, scratch_dir):
    store = MergedSilver(spark, f"{scratch_dir}/late", vocab)
    store.apply(raw, "all")
    day = raw.filter("encounter_id IS NULL AND discharge_date IS NOT NULL AND patient_id IS NOT NULL").limit(1)
    late = day.withColumns({"primary_diagnosis": F.lit("Stroke"), "severity_level": F.lit("Critical"), "discharge_date": F.col("admission_date")})
    store.apply(late, "late")
    changed = store.history().filter("valid_from = 2").select("patient_id", "encounter_date").distinct()
    assert changed.count() == 1
    full = CleaningRun(raw.drop("slice").unionByName(late.drop("slice")), vocab).silver
    assert _bag(store.silver()) == _bag(full)


def test_monthly_merges_add_up(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    audit = jobs.silver_merge_audit(spark, small).agg(F.sum("raw_rows"), F.sum("rows_added")).first()
    silver = jobs.silver_encounters(spark, small)
    assert tuple(audit) == (jobs.read_encounters(spark, small).count(), silver.count())
    current = jobs.silver_version_history(spark, small).filter("valid_to IS NULL").drop("valid_from", "valid_to")
    assert _bag(current) == _bag(silver)
    utc = spark.sql("SELECT timestamp'2025-01-31 23:30:00+00:00' AS t").select(arrival_month(F.col("t"))).first()[0]
    assert utc == 202501
