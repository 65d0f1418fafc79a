"""The cleaning flow and KPIs on hand-worked rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.fixture_rows import EXPECTED_GOLD, EXPECTED_KPIS, RAW_SCHEMA, ROWS
from wardline.operators import kpis
from wardline.plans.cleaning import CleaningRun
from wardline.sources.vocabulary import load_code_map


@pytest.fixture(scope="module")
def run(spark, data_dir):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    vocab = load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))
    return CleaningRun(raw, vocab)


def test_funnel_counts(run):
    assert run.raw.count() == 22
    assert run.valid.count() == 19
    assert run.deduplicated.count() == 17
    assert run.gold.count() == 14


def test_gold_rows(run):
    got = Counter((r.encounter_id, r.length_of_stay_days) for r in run.gold.collect())
    assert got == Counter(EXPECTED_GOLD)


def test_kpis(run):
    got = Counter(tuple(r) for r in kpis.kpi_results(run.gold).collect())
    assert got == Counter(EXPECTED_KPIS)


def test_silver_includes_other_years(run):
    ids = Counter(r.encounter_id for r in run.silver.collect())
    assert ids["e16"] == 1 and ids["e18"] == 1
    assert run.silver.count() == 17


def test_admission_conflicts(run):
    """The source flag against the type: a stay recorded as no admission, visits recorded as one."""
    conflicts = Counter(r.encounter_id for r in run.admission_audit.where("is_admitted_inconsistent_flag = 1").collect())
    assert conflicts == Counter({"e03": 1, None: 2})


def test_discharge_order(run):
    """No discharge, one before admission and one on no real day are rejected; a missing admission passes."""
    assert {r.encounter_id for r in run.rejected.collect()} == {"e12", "e13", "e14"}
    assert "e15" in {r.encounter_id for r in run.valid.collect()}
