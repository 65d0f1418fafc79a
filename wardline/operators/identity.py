"""Repair missing encounter identifiers after deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.sequencing import sequence_within
from wardline.operators.standardise import RAW_ORDER


def flag_missing_ids(dedup: DataFrame) -> DataFrame:
    """Add ``needs_synth_id_flag``: 1 when the standardised encounter_id is null (blank counts)."""
    return dedup.withColumn("needs_synth_id_flag", F.col("encounter_id").isNull().cast("int"))


def sequence_missing_ids(flagged: DataFrame, without_id: DataFrame | None = None) -> DataFrame:
    """Number the ID-less rows of each patient and encounter date in raw order, and count them.

    Adds ``seq_for_patient_day`` and ``cnt_for_patient_day`` (bigint), both
    null on rows that have an ID. Only ID-less rows are counted. A placeholder
    patient with a burst of ID-less rows on one day is split across tasks.
    ``flagged`` holds all rows, or only those with an ID when the ID-less
    rows are passed separately as ``without_id``.
    """
    if without_id is None:
        without_id = flagged.filter(F.col("needs_synth_id_flag") == 1)
    with_id = flagged.filter(F.col("needs_synth_id_flag") == 0).withColumns(
        {
            "seq_for_patient_day": F.lit(None).cast("bigint"),
            "cnt_for_patient_day": F.lit(None).cast("bigint"),
        }
    )
    without_id = sequence_within(
        without_id,
        ["patient_id", "encounter_date"],
        [F.col(RAW_ORDER).asc()],
        seq="seq_for_patient_day",
        size="cnt_for_patient_day",
    )
    return with_id.unionByName(without_id)


def synthesise_ids(seq: DataFrame) -> DataFrame:
    """Add ``encounter_id_clean`` and ``encounter_id_was_synthetic_flag``.

    An existing ID is kept. Otherwise the ID is the patient, the encounter
    date as yyyyMMdd and, when the patient-day has more than one ID-less row,
    the sequence padded to two characters (a sequence of 100 or more is cut
    to its first two, which may collide). A null patient or date gives null.
    """
    suffix = F.when(F.col("cnt_for_patient_day") > 1, F.lpad(F.col("seq_for_patient_day").cast("string"), 2, "0"))
    synthetic = F.concat(
        F.col("patient_id"),
        F.date_format(F.col("encounter_date"), "yyyyMMdd"),
        F.coalesce(suffix, F.lit("")),
    )
    return seq.withColumns(
        {
            "encounter_id_clean": F.coalesce(F.col("encounter_id"), synthetic),
            "encounter_id_was_synthetic_flag": F.col("needs_synth_id_flag"),
        }
    )


def id_collisions(synthetic: DataFrame) -> DataFrame:
    """Cleaned IDs held by two or more silver rows, with how many were synthesised."""
    return (
        synthetic.filter(F.col("encounter_id_clean").isNotNull())
        .groupBy(F.col("encounter_id_clean").alias("encounter_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("encounter_id_was_synthetic_flag").cast("bigint").alias("synthetic_rows"),
        )
        .filter(F.col("rows") >= 2)
    )


def synthetic_id_trend(synthetic: DataFrame) -> DataFrame:
    """Per month of encounter date (null dates together), silver rows and how many got a synthetic ID."""
    return (
        synthetic.groupBy(F.trunc(F.col("encounter_date"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("encounter_id_was_synthetic_flag").cast("bigint").alias("synthetic_rows"),
        )
        .withColumn("synthetic_share", F.col("synthetic_rows").cast("double") / F.col("rows").cast("double"))
    )
