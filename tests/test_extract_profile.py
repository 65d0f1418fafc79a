"""The profile of a growing extract against full scans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans.extract_profile import ExtractProfile

RAW = (
    "encounter_id string, patient_id string, encounter_date string, admission_date string, discharge_date string, encounter_type string, "
    "department string, primary_diagnosis string, severity_level string, is_admitted boolean, length_of_stay_days int"
)


def _row(encounter_id, patient_id, department=None):
    return (encounter_id, patient_id, *[None] * 4, department, *[None] * 4)


def test_identifiers_count_once_over_all_batches(spark, scratch_dir):
    profile = ExtractProfile(spark, scratch_dir, buckets=4)
    batches = [
        [_row("E1", "P1", " "), _row("E1", "P2", "ICU"), _row(None, "p1")],
        [_row("E1", "P1"), _row("E2", " "), _row("e2", "P3")],
        [_row(None, None)],
    ]
    for number in (1, 2, 2, 3):  # the second is repeated after a failure
        profile.add(spark.createDataFrame(batches[number - 1], RAW), F.lit(number).cast("bigint"))
    profile.add(spark.createDataFrame([], RAW), F.lit(4).cast("bigint"))
    found = [tuple(r) for r in profile.batches().orderBy("batch").select(
        "batch", "total_rows", "null_encounter_id", "null_department",
        "new_encounter_ids", "new_patient_ids", "known_encounter_ids", "known_patient_ids",
    ).collect()]
    assert found == [(1, 3, 1, 2, 1, 3, 1, 3), (2, 3, 0, 3, 2, 2, 3, 5), (3, 1, 1, 1, 0, 0, 3, 5)]


def test_months_add_up_to_the_whole_profile(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    months = jobs.monthly_extract_profile(spark, small).persist()
    whole = jobs.raw_profile_job(spark, small).first()
    sums = months.agg(*(F.sum(c).alias(c) for c in months.columns if c.startswith(("total", "null", "new")))).first()
    assert all(sums[c] == whole[c] for c in sums.asDict() if c in whole.asDict())
    last = months.orderBy(F.col("load_month").desc()).first()
    assert (last.known_encounter_ids, last.known_patient_ids) == (whole.distinct_encounter_ids, whole.distinct_patient_ids)
    assert (sums.new_encounter_ids, sums.new_patient_ids) == (whole.distinct_encounter_ids, whole.distinct_patient_ids)
