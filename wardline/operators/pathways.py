"""Patient pathways over gold: continuous spells and the way from the front door to a bed.

A patient's rows are first reduced to one row per calendar day. Windows run
over those days only, so even a placeholder patient holding a large share of
all encounters brings no more rows to a task than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.publish import stay_cohort


def continuous_spells(gold: DataFrame) -> DataFrame:
    """Join each patient's stays that share a day, directly or through other stays, into spells.

    A stay covers its admission and discharge days and all between; one that
    starts the day after a discharge opens a new spell. Stays without a
    patient are left out. ``overlap_days`` says how many bed days adding up
    the single stays would count too often.
    """
    days = (
        stay_cohort(gold)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "admission_date")
        .agg(
            F.max("discharge_date").alias("discharge_date"),
            F.count(F.lit(1)).alias("stays"),
            F.sum("length_of_stay_days").alias("stay_days"),
        )
    )
    history = Window.partitionBy("patient_id").orderBy("admission_date")
    reached = F.max("discharge_date").over(history.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("admission_date") <= F.col("_reached"), 0).otherwise(1)
    spells = days.withColumn("_reached", reached).withColumn("_spell", F.sum(opens).over(history))
    joined = spells.groupBy("patient_id", "_spell").agg(
        F.min("admission_date").alias("spell_start"),
        F.max("discharge_date").alias("spell_end"),
        F.sum("stays").alias("stays"),
        F.sum("stay_days").alias("_stay_days"),
    )
    bed_days = F.datediff("spell_end", "spell_start").cast("bigint")
    return joined.select(
        "patient_id",
        "spell_start",
        "spell_end",
        "stays",
        bed_days.alias("bed_days"),
        (F.col("_stay_days") - bed_days).alias("overlap_days"),
    )


def emergency_to_admission(gold: DataFrame) -> DataFrame:
    """Each emergency encounter with the patient's next admission on or after its date, and the days until it.

    Both are null when no admission follows or the patient is unknown.
    """
    emergencies = gold.filter(F.col("is_emergency") == 1)
    seen = emergencies.select("patient_id", F.col("encounter_date").alias("day"), F.lit(None).cast("date").alias("_in"))
    admitted = stay_cohort(gold).select("patient_id", F.col("admission_date").alias("day"), F.col("admission_date").alias("_in"))
    days = (
        seen.unionByName(admitted)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "day")
        .agg(F.max("_in").alias("_in"))
    )
    onwards = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = days.select(
        F.col("patient_id").alias("_patient"), F.col("day").alias("_day"), F.min("_in").over(onwards).alias("next_admission_date")
    )
    same_day = (F.col("patient_id") == F.col("_patient")) & (F.col("encounter_date") == F.col("_day"))
    return emergencies.join(following, same_day, "left").select(
        "encounter_id",
        "patient_id",
        "encounter_date",
        "department",
        "primary_diagnosis",
        "severity_level",
        "next_admission_date",
        F.datediff("next_admission_date", "encounter_date").alias("days_to_admission"),
    )
