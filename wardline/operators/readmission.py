"""Thirty-day readmissions over patient histories of admitted stays."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType

from wardline.operators import _arrow_kernels as kernels
from wardline.operators.sequencing import sequence_within
from wardline.schema import READMISSION_DAYS
from wardline.session import materialise

HISTORY_SEQ = "history_seq"

# Order of stays within a patient history.
HISTORY_ORDER = (
    "admission_date",
    "discharge_date",
    "encounter_id",
    "encounter_date",
    "encounter_type",
    "department",
    "primary_diagnosis",
    "severity_level",
)


def eligible_stays(gold: DataFrame) -> DataFrame:
    """Admitted, readmission-eligible gold rows: the stays in patient histories."""
    return gold.filter((F.col("is_admitted") == 1) & (F.col("readmission_eligible_flag") == 1))


def readmission_flags(gold: DataFrame, days: int = READMISSION_DAYS, by: Sequence[str] = ()) -> DataFrame:
    """Flag each eligible stay that began 0..``days`` days after the previous stay's discharge.

    A history is one patient's eligible stays (null patients form one
    history; ``by`` columns split histories further, e.g. per year), ordered
    by admission date, discharge date and encounter ID, nulls last; stays
    equal on those are further ordered by encounter date, type, department,
    diagnosis and severity, so the result is fully determined. Adds
    ``history_seq``, ``previous_discharge_date``, ``previous_encounter_id``,
    ``previous_admission_date``, ``gap_days`` (int) and ``is_30d_readmission``
    (0/1). A first stay or an overlapping one (negative gap) gives 0.
    Histories are sequenced without gathering a patient into one task.
    """
    ordered = sequence_within(
        eligible_stays(gold),
        [*by, "patient_id"],
        [F.col(c).asc_nulls_last() for c in HISTORY_ORDER],
        seq=HISTORY_SEQ,
        lag={
            "previous_discharge_date": "discharge_date",
            "previous_encounter_id": "encounter_id",
            "previous_admission_date": "admission_date",
        },
    )
    gap = F.datediff(F.col("admission_date"), F.col("previous_discharge_date"))
    return ordered.withColumn("gap_days", gap).withColumn(
        "is_30d_readmission",
        F.when(F.col("gap_days").between(0, days), 1).otherwise(0),
    )


def readmission_flag_changes(stays: DataFrame, states: Sequence[int], days: int = READMISSION_DAYS) -> DataFrame:
    """The flags of :func:`readmission_flags` in many states of a table at once, each only where it is new or has changed.

    A stay stands in the states from ``valid_from`` on and before ``valid_to`` (null: all later ones); ``states`` are
    ascending. Gives each stay with its flag in the first state that has it, where ``flag_before`` is null, and in every
    state where its flag differs from ``flag_before``, that in the state before. ``batch`` names the state.

    Every history is sorted and read once, whatever the number of states: the only thing to remember on the way is the last
    discharge in each state. One such row per partition is collected, to continue histories that cross partitions.
    """
    first = ("patient_id", *HISTORY_ORDER)
    order = [F.col(c).asc_nulls_last() for c in (*first, *(c for c in stays.columns if c not in first))]
    ranged = stays.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialise(ranged.withColumn(kernels.PARTITION, F.spark_partition_id()), "sorted-stays")
    numbers = np.array(states, dtype=np.int64)

    ends = f"{kernels.PARTITION} int, first_patient string, last_patient string, discharged array<int>"
    carried, before = {}, None
    for number, first, last, discharged in sorted(
        ranged.mapInArrow(lambda batches: kernels.last_discharges(batches, numbers), ends).collect(), key=lambda row: row[0]
    ):
        discharged = np.array(discharged, dtype=np.int32)
        if before is not None:
            carried[number] = before
            if before[0] == first == last:
                discharged = np.where(discharged == kernels.NO_STAY, before[1], discharged)
        before = last, discharged

    schema = StructType([field for field in ranged.schema if field.name != kernels.PARTITION])
    schema = schema.add("previous_discharge_date", DateType()).add("is_30d_readmission", IntegerType())
    schema = schema.add("batch", LongType()).add("flag_before", IntegerType())
    return ranged.mapInArrow(lambda batches: kernels.flag_changes(batches, numbers, carried, days), schema)


def readmission_pairs(flags: DataFrame) -> DataFrame:
    """Every readmission with the stay it followed."""
    return flags.filter(F.col("is_30d_readmission") == 1).select(
        "encounter_id",
        "patient_id",
        "admission_date",
        "previous_encounter_id",
        "previous_admission_date",
        "previous_discharge_date",
        "gap_days",
    )


def readmission_chains(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of back-to-back readmissions in a history, two or more stays long.

    A chain starts at a stay that is not a readmission; every later stay in
    it is one. The chain's start is filled forward along the history, then
    chains are aggregated (partial aggregates keep a long chain off one task).
    """
    starts = flags.withColumn(
        "_chain_start", F.when(F.col("is_30d_readmission") == 0, F.col(HISTORY_SEQ))
    )
    filled = sequence_within(
        starts, [*by, "patient_id"], [F.col(HISTORY_SEQ).asc()], ffill={"chain_start": "_chain_start"}
    )
    return (
        filled.groupBy(*by, "patient_id", "chain_start")
        .agg(
            F.min_by("encounter_id", HISTORY_SEQ).alias("first_encounter_id"),
            F.min_by("admission_date", HISTORY_SEQ).alias("first_admission_date"),
            F.max_by("discharge_date", HISTORY_SEQ).alias("last_discharge_date"),
            F.count(F.lit(1)).alias("stays"),
        )
        .filter(F.col("stays") >= 2)
        .select(*by, "patient_id", "first_encounter_id", "first_admission_date", "last_discharge_date", "stays")
    )
