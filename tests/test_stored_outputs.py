"""Jobs that store tables: every stage can be queried, and a rerun replaces what readers find."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from wardline import jobs
from wardline.plans.stages import STAGES
from wardline.sources.outputs import OUTPUT_SETTING, stored_table


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def outputs_in(spark, scratch_dir):
    spark.conf.set(OUTPUT_SETTING, scratch_dir)
    yield scratch_dir
    spark.conf.unset(OUTPUT_SETTING)


def test_cleaning_job_registers_stages_and_replaces_tables(spark, data_dir, outputs_in):
    small = os.path.join(data_dir, "sf0.001")
    silver = _bag(jobs.encounter_cleaning_job(spark, small))
    assert silver == _bag(jobs.silver_encounters(spark, small))
    for name in STAGES:
        assert spark.table(name).columns == getattr(jobs, name)(spark, small).columns
        assert spark.table(name).count() > 0
    assert spark.table("duplicate_rows").count() + sum(silver.values()) == spark.table("valid_spells").count()
    assert _bag(stored_table(spark, "cleaning_funnel")) == _bag(jobs.cleaning_funnel(spark, small))
    gold = _bag(jobs.gold_encounters(spark, small))
    jobs.encounter_cleaning_job(spark, small)
    assert _bag(stored_table(spark, "silver_encounters")) == silver
    assert _bag(stored_table(spark, "gold_encounters")) == gold


def test_unknown_table_is_an_error(spark, data_dir, outputs_in):
    jobs.silver_yearly_export(spark, os.path.join(data_dir, "sf0.001"))
    assert stored_table(spark, "silver_by_year").count() > 0
    with pytest.raises(LookupError):
        stored_table(spark, "kpi_results")


def test_layers_are_found_by_name_and_replaced(spark, data_dir, outputs_in):
    small = os.path.join(data_dir, "sf0.001")
    report = [tuple(r) for r in jobs.layer_refresh_job(spark, small).collect()]
    assert [r[0] for r in report] == ["bronze", "silver", "gold", "kpi"]
    assert report == [tuple(r) for r in jobs.layer_refresh_job(spark, small).collect()]
    other = spark.newSession()
    assert [other.table(name).count() for _, name, _ in report] == [rows for _, _, rows in report]
    for name, query in (("silver_encounters_final", jobs.silver_encounters), ("gold_encounters_final", jobs.gold_encounters)):
        assert _bag(other.table(name)) == _bag(query(spark, small))
    assert other.table("encounters_bronze_rowid").count() == jobs.read_encounters(spark, small).count()


def test_kpi_results_can_be_queried_by_name_after_a_rerun(spark, data_dir, outputs_in):
    small = os.path.join(data_dir, "sf0.001")
    first = _bag(jobs.kpi_results_job(spark, small))
    jobs.kpi_results_job(spark, small)
    assert _bag(spark.newSession().sql("SELECT * FROM kpi_results")) == first
    assert _bag(stored_table(spark, "kpi_results")) == first
