"""Flags and reports for data auditors, worked out by hand for the made-up fixture rows."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import pytest

from tests.fixture_rows import RAW_SCHEMA, ROWS
from wardline.operators import identity, profile, reports
from wardline.plans.cleaning import CleaningRun
from wardline.sources.encounters import preview
from wardline.sources.vocabulary import load_code_map


@pytest.fixture(scope="module")
def run(spark, data_dir):
    vocab = load_code_map(spark, os.path.join(data_dir, "sf0.001", "code_map.parquet"))
    return CleaningRun(spark.createDataFrame(ROWS, RAW_SCHEMA), vocab)


def _stage(run, name, *columns):
    return Counter(tuple(r) for r in run.stage(name).select("encounter_id", *columns).collect())


def test_recorded_stay_is_compared_where_both_values_exist(run):
    found = _stage(run, "los_mismatch_flags", "length_of_stay_days_int", "length_of_stay_days_final", "los_mismatch_flag")
    assert found[("e01", 4, 4, 0)] == 1 and found[("e01", 9, 4, 1)] == 1
    assert found[("e04", None, 10, 1)] == 1  # not recorded
    assert found[("e15", 3, None, 0)] == 1  # no admission date to compare with
    assert found[(None, None, None, 1)] == 1  # neither


def test_only_valid_spells_are_eligible(run):
    found = _stage(run, "kpi_eligibility_flags", "is_admitted_final", "los_eligible_flag", "readmission_eligible_flag")
    assert found[("e01", 1, 1, 1)] == 2
    assert found[("e15", 1, 0, 0)] == 1  # admitted, but without admission date
    assert found[("e11", 0, 1, 0)] == 2
    assert found[(None, 0, 0, 0)] == 1


def test_absent_and_unlisted_categories_are_both_missing(run):
    flags = [f"flag_missing_{c}" for c in ("encounter_type", "department", "diagnosis", "severity")]
    found = _stage(run, "missing_category_flags", *flags)
    assert found[("e01", 0, 0, 0, 0)] == 2
    assert found[("e20", 1, 1, 1, 1)] == 1  # all unlisted
    assert found[(None, 0, 1, 0, 0)] == 1  # no department
    assert found[(None, 0, 0, 0, 1)] == 1  # no severity


def test_preview_shows_input_rows(run):
    everything = Counter(tuple(r) for r in run.raw.collect())
    for wanted, shown in ((5, 5), (100, len(ROWS))):
        rows = Counter(tuple(r) for r in preview(run.raw, wanted).collect())
        assert sum(rows.values()) == shown and not rows - everything
    first = preview(run.raw, 2, order_by=["patient_id", "encounter_id"]).collect()
    assert [r.encounter_id for r in first] == ["E01", "E03"]


def test_reports_on_identifiers_and_defects(run):
    assert [tuple(r) for r in identity.id_collisions(run.synthetic).collect()] == [("e11", 2, 0)]
    months = {r.month: (r.rows, r.synthetic_rows) for r in identity.synthetic_id_trend(run.synthetic).collect()}
    assert months[datetime.date(2025, 4, 1)] == (5, 3) and months[None] == (1, 1)
    defects = {r.department: r for r in profile.data_quality_by_department(run.admission_audit).collect()}
    surgery = defects["Surgery"]
    assert (surgery.rows, surgery.los_mismatches, surgery.admission_conflicts, surgery.unmatched_categories) == (4, 1, 0, 0)
    assert surgery.los_mismatches_share == 0.25
    medians = {r.department: (r.stays, r.median_los) for r in reports.approx_median_los_by_department(run.gold).collect()}
    assert medians["Surgery"] == (2, 4)
