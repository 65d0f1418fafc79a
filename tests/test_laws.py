"""Laws that tie queries together, checked on the small table set."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardline import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_chains_account_for_every_readmission(spark, small):
    chains = jobs.readmission_chains(spark, small).agg(F.sum(F.col("stays") - 1)).first()[0] or 0
    readmissions = jobs.readmission_pairs(spark, small).count()
    assert chains == readmissions


def test_bed_nights_equal_cohort_stay_days(spark, small):
    nights = jobs.daily_bed_census(spark, small).agg(F.sum("occupied_beds")).first()[0]
    gold = jobs.gold_encounters(spark, small)
    cohort = gold.filter((F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1))
    assert nights == cohort.agg(F.sum("length_of_stay_days")).first()[0]


def test_funnel_adds_up(spark, small):
    rows = sorted(jobs.cleaning_funnel(spark, small).collect(), key=lambda r: r.step)
    assert [r.stage for r in rows] == ["raw", "valid_dates", "deduplicated", "gold"]
    assert rows[0].change is None
    assert all(r.change <= 0 for r in rows[1:])
    assert sum(r.change for r in rows[1:]) == rows[-1].rows - rows[0].rows


def test_2025_rows_of_yearly_kpis_equal_the_kpi_job(spark, small):
    yearly = jobs.yearly_kpi_results(spark, small).filter(F.col("period_year") == 2025).drop("period_year")
    assert Counter(tuple(r) for r in yearly.collect()) == Counter(
        tuple(r) for r in jobs.kpi_results_job(spark, small).collect()
    )


def test_shares_sum_to_one(spark, small):
    for name in ("department_share", "emergency_weekday_profile"):
        total = getattr(jobs, name)(spark, small).agg(F.sum("share")).first()[0]
        assert abs(total - 1.0) < 1e-9


def test_duplicates_plus_survivors_equal_valid_spells(spark, small):
    valid = jobs.valid_spells(spark, small).count()
    assert jobs.duplicate_rows(spark, small).count() + jobs.deduplicated_encounters(spark, small).count() == valid


def test_valid_and_rejected_hold_every_raw_row_once(spark, small):
    raw = jobs.read_encounters(spark, small).count()
    assert jobs.valid_spells(spark, small).count() + jobs.rejected_spells(spark, small).count() == raw


def test_approximate_answers_stay_within_their_bounds(spark, small):
    gold = jobs.gold_encounters(spark, small)
    exact = gold.filter(F.col("patient_id").isNotNull()).select("patient_id").distinct().count()
    estimate = jobs.approx_distinct_patients(spark, small).first().distinct_patients_estimate
    assert abs(estimate - exact) <= 0.02 * exact
    cohort = sorted(
        r.length_of_stay_days
        for r in gold.filter((F.col("is_admitted") == 1) & (F.col("los_eligible_flag") == 1)).collect()
    )
    n = len(cohort)
    for r in jobs.approx_los_percentiles(spark, small).collect():
        below = sum(1 for v in cohort if v < r.los_days)
        at_most = sum(1 for v in cohort if v <= r.los_days)
        assert below <= r.quantile * n + 0.01 * n and at_most >= r.quantile * n - 0.01 * n


def test_severities_share_out_all_readmissions(spark, small):
    rows = jobs.readmission_rate_by_severity(spark, small).collect()
    flags = jobs.readmission_flags(spark, small).agg(F.count(F.lit(1)), F.sum("is_30d_readmission")).first()
    assert (sum(r.eligible_stays for r in rows), sum(r.readmissions for r in rows)) == tuple(flags)
